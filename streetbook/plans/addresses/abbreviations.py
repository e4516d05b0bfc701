"""An abbreviation dictionary mined from full and abbreviated street names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.functions.text import fold
from streetbook.operators.relational import join_lookup_table
from streetbook.sources.scratch import materialize
from streetbook.sources.tables import read_table

MIN_STREETS = 5


def find_abbreviations(streets: DataFrame, min_streets: int = MIN_STREETS) -> DataFrame:
    """Return the position-aligned short/full word pairs in at least ``min_streets`` street ids.

    ``share`` is the pair's fraction of all expansions of its short word, including rarer ones.
    """
    names = streets.filter(
        F.col("log_nu").isNotNull() & F.col("log_no_abrev").isNotNull()
    ).select(
        "log_nu",
        F.split(fold("log_no_abrev"), " ").alias("short_word"),
        F.split(fold(F.concat_ws(" ", "tlo_tx", "log_no")), " ").alias("full_word"),
    )
    same_word_count = F.size("short_word") == F.size("full_word")
    aligned = F.when(same_word_count, F.arrays_zip("short_word", "full_word"))
    words = names.select("log_nu", F.inline(aligned))
    counts = materialize(
        words.filter(F.length("short_word") < F.length("full_word"))
        .groupBy("short_word", "full_word")
        .agg(F.count_distinct("log_nu").alias("n_streets"))
    )
    pairs = counts.filter(_is_abbreviation(F.col("short_word"), F.col("full_word")))
    totals = pairs.groupBy("short_word").agg(F.sum("n_streets").alias("total"))
    frequent_pairs = join_lookup_table(
        pairs.filter(F.col("n_streets") >= min_streets), totals, "short_word"
    )
    return frequent_pairs.withColumn("share", F.col("n_streets") / F.col("total")).drop(
        "total"
    )


def mine_abbreviations(
    spark: SparkSession, data_dir: str, min_streets: int = MIN_STREETS
) -> DataFrame:
    """Derive a dictionary of word abbreviations from the streets' full and short names."""
    return find_abbreviations(read_table(spark, data_dir, "streets"), min_streets)


def _is_abbreviation(short: Column, full: Column) -> Column:
    """Check that normalized ``short`` is a subsequence of ``full`` with the same first letter."""
    subsequence_pattern = F.concat(
        F.lit(r"\A"), F.regexp_replace(short, "(.)", "[^$1]*+$1")
    )
    return full.startswith(F.left(short, F.lit(1))) & F.regexp_like(
        full, subsequence_pattern
    )
