"""An exact edit-distance join that uses blocking to avoid all-pairs comparison within a group.

It relies on the pigeonhole principle, as in Pass-Join (Li, Deng, Wang and Feng, VLDB 2011): split a
target into ``k + 1`` segments, and any string within ``k`` edits contains one of them unchanged,
near its original position. Strings are compared only if they share such a segment.

Street names share long substrings (``avenida professor``), so one segment can still produce an
oversized block. Two strings stay within ``k`` edits when their shared segment is removed, so an
oversized block is split again on the remainders, until every block is small. No candidate is lost.

Every split multiplies the rows to shuffle, so small groups are not split at all. Within a block,
length and character filters prune most pairs at a fraction of the cost of an edit distance.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, digits

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetbook.operators.relational import join_lookup_table, union_parts
from streetbook.sources.scratch import materialize

COMPARISONS_PER_TEXT = 512

# (segment index, string length minus target length, shift of the segment's position)
Alignment = tuple[int, int, int]


def find_fuzzy_matches(
    probes: DataFrame,
    targets: DataFrame,
    group_cols: Sequence[str],
    max_distance: int,
    comparisons_per_text: int = COMPARISONS_PER_TEXT,
) -> DataFrame:
    """Return all ``probe`` and ``target`` pairs in the same group within ``max_distance`` edits.

    Both inputs must be deduplicated and cheap to read twice. The result has ``group_cols``,
    ``probe``, ``target`` and their Levenshtein ``distance``. A block is split until it needs at
    most ``comparisons_per_text`` comparisons per string; this setting only affects performance.
    """
    # The blocking key is a 64-bit hash of the group and segments, which keeps shuffled rows narrow.
    block_key = F.xxhash64(*group_cols, *map(F.isnull, group_cols)).alias("block")
    sides = [
        probes.select(*group_cols, "probe", block_key, F.col("probe").alias("rest")),
        targets.select("target", block_key, F.col("target").alias("rest")),
    ]
    probe_alignments = _get_segment_alignments(max_distance)
    target_alignments = [(segment, 0, 0) for segment in range(max_distance + 1)]
    pairs = []
    while True:
        oversized = materialize(
            _find_oversized_blocks(*sides, max_distance, comparisons_per_text)
        )
        if oversized.isEmpty():
            pairs.append(_find_candidate_pairs(*sides, group_cols, max_distance))
            break
        small_block_sides = (
            join_lookup_table(df, oversized, "block", "left_anti") for df in sides
        )
        pairs.append(
            _find_candidate_pairs(*small_block_sides, group_cols, max_distance)
        )
        sides = [
            materialize(join_lookup_table(df, oversized, "block", "left_semi"))
            for df in sides
        ]
        sides = [
            _split(df, a, max_distance)
            for df, a in zip(sides, (probe_alignments, target_alignments))
        ]
    distance = F.levenshtein("probe", "target", max_distance)
    return (
        union_parts(pairs)
        .distinct()
        .withColumn("distance", distance)
        .filter("distance >= 0")
    )


def join_closest_matches(
    df: DataFrame,
    reference_df: DataFrame,
    group_cols: Sequence[str],
    text_col: str,
    max_distance: int,
    keep_ties: bool = True,
) -> DataFrame:
    """Inner-join each row to its group's closest ``text_col`` match in ``reference_df``.

    The match must be within ``max_distance`` edits and is added as ``target``, with its
    ``distance``. Ties produce one row each; without ``keep_ties`` only the smallest target is kept.
    """
    probes = materialize(
        df.select(*group_cols, F.col(text_col).alias("probe")).distinct()
    )
    matches = find_fuzzy_matches(
        probes,
        reference_df.withColumnRenamed(text_col, "target"),
        group_cols,
        max_distance,
    )
    order = ["distance"] if keep_ties else ["distance", "target"]
    rank = F.rank().over(Window.partitionBy(*group_cols, "probe").orderBy(*order))
    closest = matches.withColumn("rank", rank).filter("rank = 1").drop("rank")
    return join_lookup_table(
        df,
        closest.withColumnRenamed("probe", text_col),
        [*group_cols, text_col],
        "inner",
    )


def _get_segment_alignments(k: int) -> list[Alignment]:
    """Return the alignments at which a probe may contain a target's segment.

    Some segment ``i`` is unchanged, with at most ``i`` edits before it and ``k - i`` after it.
    """
    return [
        (segment, length_diff, shift)
        for segment in range(k + 1)
        for shift in range(-segment, segment + 1)
        for length_diff in range(shift - (k - segment), shift + (k - segment) + 1)
    ]


def _split(df: DataFrame, alignments: Sequence[Alignment], k: int) -> DataFrame:
    """Explode each string into one sub-block per candidate segment, removing that segment."""
    alignment_rows = F.inline(F.expr(f"array({', '.join(map(str, alignments))})"))
    segment = F.col("segment")
    target_length = F.col("length") - F.col("surplus")
    start, end = (
        (i * target_length / (k + 1)).cast("int") for i in (segment, segment + 1)
    )
    position = start + F.col("shift") + 1
    size = end - start
    sub_block_cols = {
        "block": F.xxhash64(
            "block", target_length, segment, F.substring("rest", position, size)
        ),
        "rest": F.overlay("rest", F.lit(""), position, size),
    }
    return (
        df.withColumn("length", F.length("rest"))
        .select("*", alignment_rows.alias("segment", "surplus", "shift"))
        .filter((target_length >= 0) & position.between(1, F.col("length") - size + 1))
        .withColumns(sub_block_cols)
        .select(*df.columns)
    )


def _find_oversized_blocks(
    probes: DataFrame, targets: DataFrame, k: int, comparisons_per_text: int
) -> DataFrame:
    """Return the blocks that exceed the comparison limit and need another split."""
    # Targets with at most k characters left cannot be split, and are within k edits of each other.
    target_flags = targets.select("block", (F.length("rest") > k).alias("divisible"))
    n_probes = F.count_if(F.col("divisible").isNull())
    n_targets = F.count_if("divisible")
    is_oversized = (
        n_probes.cast("double") * n_targets > F.count("*") * comparisons_per_text
    )
    blocks = union_parts([probes.select("block"), target_flags]).groupBy("block")
    return (
        blocks.agg(is_oversized.alias("is_crowded"))
        .filter("is_crowded")
        .select("block")
    )


def _find_candidate_pairs(
    probes: DataFrame, targets: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Return the pairs in each block whose remainders (``rest``) are within ``k`` edits."""
    target_features = _with_length_and_char_mask(targets).withColumnsRenamed(
        {name: f"other_{name}" for name in ("rest", "size", "letters")}
    )
    # Each edit removes at most one character and adds at most one.
    union_mask = F.col("letters").bitwiseOR(F.col("other_letters"))
    missing_char_counts = (
        F.bit_count(union_mask - F.col(mask)) for mask in ("letters", "other_letters")
    )
    min_distance = F.greatest(
        F.abs(F.col("size") - F.col("other_size")), *missing_char_counts
    )
    is_match = (F.col("rest") == F.col("other_rest")) | (
        F.levenshtein("rest", "other_rest", k) >= 0
    )
    # The planner does not know that splitting multiplied both sides, and might broadcast one.
    pairs = _with_length_and_char_mask(probes).join(
        target_features.hint("merge"), "block"
    )
    return pairs.filter((min_distance <= k) & is_match).select(
        *group_cols, "probe", "target"
    )


def _with_length_and_char_mask(df: DataFrame) -> DataFrame:
    """Add ``size``, the length of ``rest``, and ``letters``, a bitmask of the a-z and 0-9 in it."""
    bits = (
        f"if(contains(rest, '{char}'), {1 << bit}L, 0L)"
        for bit, char in enumerate(ascii_lowercase + digits)
    )
    return df.withColumns(
        {"size": F.length("rest"), "letters": F.expr(" | ".join(bits))}
    )
