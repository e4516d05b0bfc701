"""Test the physical plan properties that affect performance on a cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from streetbook.jobs import JOBS
from streetbook.operators.ordered import RangePartitionedRows
from streetbook.operators.partitioning import repartition_for_write
from streetbook.operators.relational import join_lookup_table, top_k_per_group
from streetbook.plans.postal.table import postal_rows
from streetbook.plans.releases.downloads import unpack_archives
from streetbook.session import settings_changed
from streetbook.sources.scratch import materialize
from streetbook.sources.tables import read_release, read_table
from tests.support import get_executed_plan

# Lower the thresholds so Spark plans a few thousand rows as it would billions on a cluster.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def as_if_large(spark):
    with settings_changed(spark, LARGE_INPUT_CONF):
        yield


def create_skewed_df(spark, n_rows: int = 60_000):
    """Create a DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(n_rows, numPartitions=16).withColumn("key", key)


def max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_postal_table_runs_in_jvm_and_prunes_columns(spark, data_root):
    plan = get_executed_plan(
        JOBS["build_postal_table"](spark, str(data_root / "sf0.01"))
    )
    assert plan.count("BroadcastHashJoin") == 2
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 3
    assert not re.search("Python|Arrow|log_no_abrev|bai_nu_fim", plan)


@pytest.mark.parametrize(
    ("job", "n_tables"),
    [
        ("validate_releases", 1),
        ("diff_street_releases", 2),
        ("approx_distinct_coverage", 1),
        ("sample_streets_for_audit", 3),
        ("nearest_postal_code", 5),
    ],
)
def test_reused_inputs_are_not_rescanned(spark, data_root, job, n_tables):
    assert (
        get_executed_plan(JOBS[job](spark, str(data_root / "sf0.01"))).count("FileScan")
        == n_tables
    )


def test_archives_are_extracted_in_one_pass_before_any_shuffle(spark, data_root):
    plan = get_executed_plan(
        JOBS["validate_releases"](spark, str(data_root / "sf0.01"))
    )
    assert plan.count("MapInArrow") == 1
    assert "Exchange" not in plan.partition("MapInArrow")[2]


def test_unpacking_reads_each_archive_once(spark, data_root, tmp_path):
    archives_df = read_table(spark, str(data_root / "sf0.01"), "release_archives")
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(lambda content: read_count.add(1) or content, "binary")
    instrumented_df = archives_df.withColumn(
        "archive_bytes", count_reads_udf("archive_bytes")
    )
    unpack_archives(instrumented_df, str(tmp_path)).collect()
    assert read_count.value == archives_df.count()


def test_large_locality_triggers_skew_join(spark, data_root, as_if_large):
    streets, neighbourhoods, localities = read_release(spark, str(data_root / "sf0.01"))
    skewed_key = F.when(F.crc32("log_nu") % 3 == 0, "1").otherwise(F.col("loc_nu"))
    plan = get_executed_plan(
        postal_rows(
            streets.withColumn("loc_nu", skewed_key), neighbourhoods, localities
        )
    )
    assert "SortMergeJoin(skew=true) [cod_localidade" in plan


def test_aggregated_lookup_table_uses_skew_join(spark, as_if_large):
    df = create_skewed_df(spark)
    assert "skew=true" in get_executed_plan(
        join_lookup_table(df, df.groupBy("key").count(), "key")
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    plan = get_executed_plan(
        top_k_per_group(create_skewed_df(spark), ["key"], ["id"], 10)
    )
    assert re.search(r"(?s)Exchange.*WindowGroupLimit[^\n]*Partial", plan)


def test_range_partitioning_splits_hot_key_across_partitions(spark, as_if_large):
    ordered = RangePartitionedRows(create_skewed_df(spark), ["key", "id"])
    df = ordered.add_next({"id": "next"}, within=["key"]).rows
    assert max_partition_fraction(df.filter("next > id")) < 0.2


@pytest.mark.parametrize("n_rows", [60_000, 6_000_000])
def test_large_output_partition_is_written_by_multiple_tasks(
    spark, as_if_large, tmp_path, n_rows
):
    df = create_skewed_df(spark, n_rows).withColumn("key", F.col("key") % 7)
    repartition_for_write(df, ["key"]).write.partitionBy("key").parquet(
        f"{tmp_path}/table"
    )
    assert len(list(tmp_path.glob("table/key=0/part-*"))) > 1
