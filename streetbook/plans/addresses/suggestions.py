"""Build the prefix index for street autocomplete in address forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.operators.crowds import find_skewed_keys
from streetbook.operators.partitioning import repartition_for_sort
from streetbook.operators.relational import (
    join_lookup_table,
    top_k_per_group,
    union_parts,
)
from streetbook.plans.addresses.requests import (
    build_normalized_postal_rows,
    normalize_addresses,
)
from streetbook.sources.scratch import (
    materialize,
    resolve_output_folder,
    temporary_tables,
    write_table,
)
from streetbook.sources.tables import read_release

MIN_PREFIX_LENGTH = 3
LOCAL_RANKING_LIMIT = 50_000

_LOCALITY_KEY = ["uf", "locality"]
_STREET_KEY = [*_LOCALITY_KEY, "street"]


def build_street_suggestions(
    addresses: DataFrame,
    normalized_postal: DataFrame,
    per_text: int,
    local_limit: int = LOCAL_RANKING_LIMIT,
) -> DataFrame:
    """Return the ``per_text`` most requested matching streets per locality and ``typed_text``.

    Input of three or more characters matches a prefix of any word in the street name; shorter
    input must match a whole word. Request counts come from the normalised ``addresses``.

    A street has a dozen prefixes or more, so they are exploded only after the last shuffle. A
    locality with at most ``local_limit`` streets is ranked in one task. Larger localities are also
    partitioned by ``stem``, the first three characters of a word.
    """
    combined = union_parts(
        [
            normalized_postal.select(*_STREET_KEY),
            addresses.select(*_STREET_KEY, "request_id"),
        ]
    )
    n_requests = F.count("request_id")
    in_postal_table = F.bool_or(F.col("request_id").isNull())
    is_candidate = in_postal_table & F.concat(*_STREET_KEY).isNotNull()
    candidates = combined.groupBy(*_STREET_KEY).agg(
        F.when(is_candidate, n_requests).alias("n_requests")
    )
    candidates = materialize(candidates.dropna(subset="n_requests"))
    max_prefixes = candidates.agg(F.sum(F.length("street"))).first()[0] or 0

    words = F.split("street", " ")
    skewed_keys = find_skewed_keys(candidates, _LOCALITY_KEY, local_limit)
    unskewed_rows = (
        candidates
        if skewed_keys is None
        else join_lookup_table(candidates, skewed_keys, _LOCALITY_KEY, "left_anti")
    )
    ranked = _rank_suggestions(
        unskewed_rows, words, _LOCALITY_KEY, max_prefixes, per_text
    )
    if skewed_keys is None:
        return ranked

    # Prune early: a street outside the top k for a word is also outside the top k for its prefixes.
    skewed_rows = join_lookup_table(candidates, skewed_keys, _LOCALITY_KEY, "left_semi")
    by_word = skewed_rows.withColumn("word", F.explode(F.array_distinct(words)))
    top_per_word = _top_k_by_requests(by_word, [*_LOCALITY_KEY, "word"], per_text)
    by_stem = top_per_word.select(
        *candidates.columns, _min_length_prefix(F.col("word")).alias("stem")
    ).distinct()
    stem_words = F.filter(words, lambda word: _min_length_prefix(word) == F.col("stem"))
    return ranked.union(
        _rank_suggestions(
            by_stem, stem_words, [*_LOCALITY_KEY, "stem"], max_prefixes, per_text
        )
    )


def _rank_suggestions(
    candidates: DataFrame,
    words: Column,
    partition_keys: list[str],
    max_prefixes: int,
    per_text: int,
) -> DataFrame:
    """Rank streets for each prefix of ``words``, with each ``partition_keys`` group in one task."""

    def generate_prefixes(word: Column) -> Column:
        lengths = F.sequence(
            F.least(F.length(word), F.lit(MIN_PREFIX_LENGTH)), F.length(word)
        )
        return F.transform(lengths, lambda length: F.left(word, length))

    prefixes = F.array_distinct(F.flatten(F.transform(words, generate_prefixes)))
    matches = repartition_for_sort(candidates, partition_keys, max_prefixes).withColumn(
        "typed_text", F.explode(prefixes)
    )
    rank = F.col("rank").alias("suggestion_rank")
    ranked = _top_k_by_requests(matches, [*partition_keys, "typed_text"], per_text)
    return ranked.select(*_LOCALITY_KEY, "typed_text", rank, "street", "n_requests")


def _top_k_by_requests(
    candidates: DataFrame, group_keys: list[str], k: int
) -> DataFrame:
    return top_k_per_group(candidates, group_keys, [F.desc("n_requests"), "street"], k)


def _min_length_prefix(word: Column) -> Column:
    return F.left(word, F.lit(MIN_PREFIX_LENGTH))


def publish_street_suggestions(
    spark: SparkSession, data_dir: str, output: str | None = None, per_text: int = 5
) -> DataFrame:
    """Publish street autocomplete suggestions for each locality and word prefix.

    Overwrites ``output/street_suggestions``.
    """
    normalized_postal = build_normalized_postal_rows(
        *read_release(spark, data_dir), keep_street_repeats=True
    )
    output_dir = resolve_output_folder(spark, output, "publish_street_suggestions")
    with temporary_tables(spark):
        suggestions = build_street_suggestions(
            normalize_addresses(spark, data_dir), normalized_postal, per_text
        )
        return write_table(suggestions, f"{output_dir}/street_suggestions")
