"""Measure drift in a feed's postal table between consecutive downloads.

A download can parse successfully and still be missing a state's file or most of its rows. This
can only be detected by comparing it with the previous download.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetbook.layout import Layout
from streetbook.operators.ordered import RangePartitionedRows
from streetbook.operators.relational import join_lookup_table
from streetbook.plans.changes.differences import compare_row_counts
from streetbook.plans.releases.contents import OK
from streetbook.plans.releases.ingest import ParsedReleases
from streetbook.sources.scratch import keeps_only_result, materialize
from streetbook.sources.tables import read_table


@keeps_only_result
def feed_drift(archives: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Count the postal rows added and removed between consecutive valid downloads of each feed.

    Counts include duplicates. A feed's first valid download has a null ``previous_path`` and all
    its rows count as added.
    """
    releases = ParsedReleases.from_archives(
        archives, layout, carry=["feed_id", "fetched_at"]
    )
    sort_cols = ["feed_id", "fetched_at", "release"]
    valid_releases = RangePartitionedRows(
        releases.inventory.filter(F.col("status") == OK).select(*sort_cols), sort_cols
    )
    release_pairs_df = materialize(
        valid_releases.add_previous(
            {"release": "previous_path"}, within=["feed_id"]
        ).rows
    )

    postal_df = materialize(releases.postal_rows(releases.inventory))
    renamed_df = postal_df.withColumnRenamed("release", "previous_path")
    previous_df = join_lookup_table(
        renamed_df, release_pairs_df, "previous_path", "inner"
    ).select(*postal_df.columns)
    count_delta = F.col("n_after") - F.col("n_before")
    metrics = {
        "n_rows": F.col("n_after"),
        "n_added": F.greatest(count_delta, F.lit(0)),
        "n_removed": F.greatest(-count_delta, F.lit(0)),
    }
    agg_exprs = (F.sum(expr).alias(name) for name, expr in metrics.items())
    release_metrics_df = (
        compare_row_counts(previous_df, postal_df).groupBy("release").agg(*agg_exprs)
    )
    return (
        release_pairs_df.join(release_metrics_df, "release", "left")
        .fillna(0, list(metrics))
        .select(
            "feed_id", F.col("release").alias("archive_path"), "previous_path", *metrics
        )
    )


def compare_feed_releases(
    spark: SparkSession, data_dir: str, layout: Layout = Layout()
) -> DataFrame:
    """Count the postal rows that each valid download adds to and removes from its feed."""
    return feed_drift(read_table(spark, data_dir, "release_archives"), layout)
