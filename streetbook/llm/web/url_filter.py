"""Allow or block pages by URL using built-in expressions, without a join.

A rule's lookup key is its host followed by its path, and a blocklist entry's key is its domain.
Each URL has one candidate key per possible match: a host suffix followed by a path prefix. The
candidate keys of all URLs form the universe of a Bloom cascade, which identifies exactly those that
are listed. A further cascade, built over the rules alone, identifies the blocking rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetbook.llm.text.batches import ascii_lower
from streetbook.llm.web.bloom_cascade import MAX_CASCADE_BYTES, build_cascade
from streetbook.llm.web.urls import url_host, url_path

ALLOW, BLOCK = "allow", "block"


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: DataFrame,
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``listed_domain``, ``rule`` and ``verdict`` columns for each ``url``.

    Each ``domain`` in ``blocklist`` is blocked along with its subdomains. ``rules`` take
    precedence: a rule applies its ``verdict`` to its ``host`` and subdomains when the URL's path
    starts with its ``path``, which may be empty or null. The longest rule wins, with ties going to
    the longer host and then to ``block``. Entries are ignored if they have no host, a non-empty
    path that does not start with ``/``, or a verdict other than ``allow`` or ``block``.

    Unmatched URLs are allowed, including nulls and strings without ``://``, whose host and path are
    empty. All rows are preserved, including duplicates, and existing columns with the five output
    names are overwritten. Empty input produces empty output, and empty lists allow every page.
    """
    pages = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    domains = _with_lookup_key(
        blocklist.select(F.col("domain").alias("host"), F.lit("").alias("path"))
    )
    rules = _with_lookup_key(
        rules.select("host", "path", "verdict").filter(rules.verdict.isin(ALLOW, BLOCK))
    )
    matches = {
        "listed_domain": _find_longest_match(pages, domains, max_cascade_bytes),
        "rule": _find_longest_match(pages, rules, max_cascade_bytes),
    }
    block_cascade = build_cascade(
        rules.filter(rules.verdict == BLOCK), rules, max_cascade_bytes
    )

    rule = F.col("rule")
    is_listed = F.col("listed_domain").isNotNull()
    blocked = F.when(rule.isNull(), is_listed).otherwise(block_cascade.contains(rule))
    return pages.withColumns(matches).withColumn(
        "verdict", F.when(blocked, BLOCK).otherwise(ALLOW)
    )


def _with_lookup_key(entries: DataFrame) -> DataFrame:
    """Filter to valid ``entries`` and add ``key`` and ``shape`` (host label count, path length)."""
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    valid_entries = entries.filter(
        host.rlike("^[^/]+$") & ((path == "") | path.startswith("/"))
    )
    shape = F.array(F.size(F.split(host, r"\.")), F.length(path))
    return valid_entries.withColumns({"key": F.concat(host, path), "shape": shape})


def _find_longest_match(
    pages: DataFrame, entries: DataFrame, max_cascade_bytes: int
) -> Column:
    """Return the longest key in ``entries`` that matches each page's ``host`` and ``path``.

    Only key shapes present in ``entries`` are tried. There are few of these regardless of list
    size, and a very long URL has no more candidate keys than a short one.
    """
    shapes = sorted(row.shape for row in entries.select("shape").distinct().collect())

    def build_candidate(shape: Column) -> Column:
        host = F.call_function("substring_index", F.col("host"), F.lit("."), -shape[0])
        key = F.concat(host, F.left("path", shape[1]))
        return F.struct(F.length(key), F.length(host), key.alias("key"))

    candidates = F.transform(F.lit(shapes).cast("array<array<int>>"), build_candidate)
    universe = pages.select(F.explode(candidates["key"]).alias("key"))
    cascade = build_cascade(entries, universe, max_cascade_bytes)
    return F.array_max(F.filter(candidates, lambda x: cascade.contains(x["key"])))[
        "key"
    ]
