"""Point-in-interval range joins that avoid a Cartesian product of points and intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetbook.operators.crowds import find_skewed_keys
from streetbook.operators.ordered import RangePartitionedRows
from streetbook.operators.relational import join_lookup_table, union_parts
from streetbook.sources.scratch import materialize

NO_LOWER_BOUND = -(1 << 63)
NO_UPPER_BOUND = (1 << 63) - 1
DIRECT_JOIN_LIMIT = 256


def with_covering_values(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    direct_join_limit: int = DIRECT_JOIN_LIMIT,
) -> DataFrame:
    """Add ``n_values`` and ``min_value`` to each point, aggregated over its covering intervals.

    ``points`` has the ``keys`` columns and the integer ``at``; identical rows are deduplicated.
    ``intervals`` has the ``keys`` columns, the integers ``start`` (inclusive) and ``end``
    (exclusive), and an orderable ``value``. Each distinct value counts once per point. Null values
    are ignored, and null join keys never match.

    Groups of at most ``direct_join_limit`` intervals are joined directly to their points. Larger
    groups use a segment tree, which gives the same result in near-linear time.
    """
    valid_intervals = intervals.filter(F.col("start") < F.col("end")).select(
        *keys, "start", "end", "value"
    )
    valid_intervals = materialize(valid_intervals.distinct()).dropna(
        subset=[*keys, "value"]
    )
    skewed_keys = find_skewed_keys(valid_intervals, keys, direct_join_limit)
    if skewed_keys is None:
        return _cover_by_join(points, valid_intervals, keys)

    direct_results = materialize(
        _cover_by_join(
            points,
            join_lookup_table(valid_intervals, skewed_keys, keys, "left_anti"),
            keys,
        )
    )
    skewed_points = (
        join_lookup_table(direct_results, skewed_keys, keys, "left_semi")
        .select(*keys, "at")
        .distinct()
    )
    disjoint_intervals = _remove_overlaps(
        join_lookup_table(valid_intervals, skewed_keys, keys, "left_semi"), keys
    )
    return join_lookup_table(
        direct_results,
        _cover_by_segment_tree(skewed_points, disjoint_intervals, keys),
        [*keys, "at"],
    ).select(
        *points.columns,
        F.coalesce("n_covering", "n_values").alias("n_values"),
        F.coalesce("smallest", "min_value").alias("min_value"),
    )


def _cover_by_join(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    in_range = (F.col("start") <= F.col("at")) & (F.col("at") < F.col("end"))
    values = F.collect_set("value")
    n_values = F.size(values).cast("bigint").alias("n_values")
    min_value = F.array_min(values).alias("min_value")
    joined = join_lookup_table(points, intervals, keys, "left", in_range)
    return joined.groupBy(*points.columns).agg(n_values, min_value)


def _remove_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each value's intervals into disjoint intervals that cover the same points."""
    bounds = intervals.select(
        *keys, "value", F.posexplode(F.array("end", "start")).alias("opens", "start")
    )
    deltas = bounds.groupBy(*keys, "value", "start").agg(
        F.sum(2 * F.col("opens") - 1).alias("step")
    )
    # Each value's deltas sum to zero, so one global running total works for all values.
    segments = (
        RangePartitionedRows(deltas, [*keys, "value", "start"])
        .add_running_totals({"depth": F.col("step")})
        .add_next({"start": "end"})
    )
    return segments.rows.filter(F.col("depth") > 0)


def _cover_by_segment_tree(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the intervals covering each point and find their minimum value.

    Points are ranked so that each interval covers a range of ranks, and each range is split into
    aligned cells whose lengths are powers of two. A point lies in at most one cell of each length,
    so both sides of the join grow by only a logarithmic factor.
    """
    intervals = intervals.groupBy(*keys, "start", "end").agg(
        F.count("*").alias("n_covering"), F.min("value").alias("smallest")
    )
    aggregates = F.sum("n_covering").alias("n_covering"), F.min("smallest").alias(
        "smallest"
    )
    ranked_events = _rank_points_and_bounds(points, intervals, keys)
    rank_ranges = (
        ranked_events.filter(~F.col("is_place"))
        .groupBy(*intervals.columns)
        .agg(F.min("places_before").alias("low"), F.max("places_before").alias("high"))
        .filter(F.col("low") < F.col("high"))
    )
    cells = materialize(
        _split_into_aligned_cells(rank_ranges)
        .groupBy(*keys, "level", "cell")
        .agg(*aggregates)
    )

    # A group has at most 63 levels.
    levels = cells.groupBy(*keys).agg(F.collect_set("level").alias("levels"))
    probes = (
        join_lookup_table(
            ranked_events.filter("is_place").select(*keys, "at", "places_before"),
            levels,
            keys,
            "inner",
        )
        .withColumn("level", F.explode("levels"))
        .withColumn("cell", _cell_index(F.col("places_before")))
    )
    matches = join_lookup_table(probes, cells.drop(*keys), ["level", "cell"], "inner")
    return matches.groupBy(*keys, "at").agg(*aggregates)


def _rank_points_and_bounds(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Rank each point and interval bound by the number of points that precede it."""
    bounds = intervals.withColumn("at", F.explode(F.array("start", "end")))
    events = union_parts([bounds, points]).withColumn(
        "is_place", F.col("start").isNull()
    )
    # Bounds sort before points at the same position, making starts inclusive and ends exclusive.
    sorted_events = RangePartitionedRows(
        events, [*keys, "at", "is_place", "start", "end"]
    )
    is_point = F.col("is_place").cast("bigint")
    running_counts = sorted_events.add_running_totals({"places_so_far": is_point}).rows
    return materialize(
        running_counts.withColumn("places_before", F.col("places_so_far") - is_point)
    )


def _split_into_aligned_cells(rank_ranges: DataFrame) -> DataFrame:
    """Split each range ``low <= n < high`` into cells; ``n`` belongs to cell ``n >> level``."""
    max_level = F.length(F.bin(F.col("high") - F.col("low"))) - 1
    start_cell = _cell_index(F.col("low") - 1) + 1
    end_cell = _cell_index(F.col("high"))
    # Of the cells fully contained in the range, only the first and last can lack their sibling.
    unpaired = F.array(
        F.when(start_cell % 2 == 1, start_cell), F.when(end_cell % 2 == 1, end_cell - 1)
    )
    return (
        rank_ranges.withColumn("level", F.explode(F.sequence(F.lit(0), max_level)))
        .filter(start_cell < end_cell)
        .withColumn("cell", F.explode(unpaired))
        .filter(F.col("cell").isNotNull())
    )


def _cell_index(rank: Column) -> Column:
    return F.call_function("shiftright", rank, F.col("level"))
