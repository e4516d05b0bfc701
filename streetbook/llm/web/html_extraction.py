"""Extract the main text of web pages using per-host wrapper induction.

Pages are parsed map-side, so only their compact trees are shuffled. Each host's trees are
partitioned into groups of bounded size. One task induces templates from all pages in a group and
applies them to those pages. Large hosts are grouped by layout, which takes an extra parsing pass
but avoids materializing their trees in addition to the shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from streetbook.llm.text.batches import apply_arrow_udf, sanitize_text
from streetbook.llm.web.layouts import assign_group_number, page_shape, plan_groups
from streetbook.llm.web.page_trees import serialize_tree, parse_page, deserialize_tree
from streetbook.llm.web.urls import url_host
from streetbook.llm.web.wrappers import induce_templates, extract_page_text
from streetbook.operators.relational import join_lookup_table
from streetbook.sources.scratch import materialize


def extract_main_text(pages: DataFrame, pages_per_group: int = 100) -> DataFrame:
    """Replace each page's full ``html`` with its main ``text``.

    The main text comes from the template's content slot, excluding static template text and
    elements marked up as menus, ads, forms, comments or similar boilerplate. Character references
    are decoded, and blocks and words are joined by single spaces. A host with more than
    ``pages_per_group`` pages is split by layout, and each layout into groups of about that size.

    A page is processed on its own if its ``url`` is null or has no host, or its layout is unique.
    Duplicate articles count once, and null HTML yields empty text. All rows are preserved,
    including duplicates, as are all other columns except an existing ``text`` column. Empty input
    produces empty output.
    """
    host = url_host("url").alias("host")
    host_counts = pages.groupBy(host).agg(F.count("*").alias("host_pages"))
    large_hosts = materialize(host_counts.where(F.col("host_pages") > pages_per_group))
    large_host_pages = join_lookup_table(
        pages.select(host, "html"), large_hosts.where("host != ''"), "host", "inner"
    )
    shape = apply_arrow_udf(_shapes, "shape binary", sanitize_text("html"))[
        "shape"
    ].alias("shape")
    plan = plan_groups(
        large_host_pages.select("host", "host_pages", shape), pages_per_group
    )

    row = (
        F.struct("*")
        .withField("text", F.lit(""))
        .dropFields("html", "text")
        .alias("row")
    )
    parsed = apply_arrow_udf(
        _parse_pages, "tree binary, shape binary", sanitize_text("html")
    ).alias("parsed")
    shape_id = F.xxhash64("parsed.shape").alias("shape_id")
    trees = pages.select(row, host, parsed).select(
        "row", "host", "parsed.tree", shape_id
    )
    trees = join_lookup_table(
        join_lookup_table(trees, large_hosts, "host"), plan, ["host", "shape_id"]
    )
    row_hash = F.xxhash64(F.col("row").cast("string"), "tree")
    # Pages without a host have no plan entry, so they are simply bucketed by hash.
    hash_bucket = F.pmod(row_hash, F.ceil(F.col("host_pages") / pages_per_group))
    group = F.coalesce(assign_group_number(row_hash), hash_bucket)
    schema = trees.select("row").schema.add("text", "string")
    assigned = trees.select("row", "tree", "host", "layout", group.alias("group"))
    grouped = assigned.groupBy("host", "layout", "group")
    # Spark passes timestamps in the session time zone, but only accepts them back in UTC.
    arrow_schema = to_arrow_schema(schema)
    extracted = grouped.applyInArrow(
        lambda rows: _extract_group_texts(rows).cast(arrow_schema), schema
    )
    return extracted.select("row.*", "text")


def _shapes(htmls: pa.StringArray) -> dict:
    return {"shape": [page_shape(parse_page(html)) for html in htmls.to_pylist()]}


def _parse_pages(htmls: pa.StringArray) -> dict:
    pages = map(parse_page, htmls.to_pylist())
    trees, shapes = zip(*((serialize_tree(page), page_shape(page)) for page in pages))
    return {"tree": trees, "shape": shapes}


def _extract_group_texts(group: pa.Table) -> pa.Table:
    trees = group["tree"].to_pylist()
    pages = {tree: deserialize_tree(tree) for tree in sorted(set(trees))}
    templates = induce_templates(pages.values()) if group["host"][0].as_py() else []
    texts = {tree: extract_page_text(page, templates) for tree, page in pages.items()}
    return pa.table({"row": group["row"], "text": [texts[tree] for tree in trees]})
