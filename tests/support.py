"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import io
import warnings
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from streetbook.sources import scratch
from streetbook.sources.tables import SCHEMAS

# Disable partition coalescing and automatic broadcast joins so small inputs run like large ones.
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at_hour(hours: float) -> datetime:
    """Return 2024-03-01 00:00 UTC plus the given number of hours."""
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def create_arrow_table(
    schema: str, rows: Iterable[Mapping[str, Any] | tuple]
) -> pa.Table:
    """Create an Arrow table, filling omitted columns with nulls.

    ``schema`` is an input table name or a flat DDL string.
    """
    fields = (field.split() for field in SCHEMAS.get(schema, schema).split(","))
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    records = [
        dict(zip(arrow_schema.names, r)) if isinstance(r, tuple) else r for r in rows
    ]
    assert all(set(record) <= set(arrow_schema.names) for record in records)
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, Any] | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_tables(data_dir: Path, **rows_by_table: Iterable[Mapping[str, Any]]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def land_file(data_dir: Path, table: str, rows: Iterable[Mapping[str, Any]]) -> None:
    """Add a Parquet file to an input table's directory to simulate streaming input."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir())):03}.parquet",
    )


def read_table_rows(data_dir: Path | str, table: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def list_data_files(directory: Path) -> dict[str, int]:
    """Map each data file under ``directory`` to its modification time in nanoseconds."""
    return {str(file): file.stat().st_mtime_ns for file in directory.rglob("part-*")}


def to_multiset(result: DataFrame | pa.Table | Iterable[tuple]) -> Counter[tuple]:
    """Count the occurrences of each row, ignoring order. Timestamp columns are cast to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if not isinstance(result, pa.Table):
        return Counter(result)
    timestamp_type = _ARROW_TYPES["timestamp"]
    columns = (
        c.cast(timestamp_type) if pa.types.is_timestamp(c.type) else c
        for c in result.columns
    )
    return Counter(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(actual: Any, expected: Any) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = (actual - expected).most_common(5)
    missing = (expected - actual).most_common(5)
    assert not unexpected and not missing, f"surplus: {unexpected}\nmissing: {missing}"


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def make_zip(
    members: Mapping[str, bytes] | list[tuple[str, bytes]], stored: bool = False
) -> bytes:
    """Build a ZIP archive. Pass ``members`` as a list to allow duplicate paths."""
    buffer = io.BytesIO()
    compression = zipfile.ZIP_STORED if stored else zipfile.ZIP_DEFLATED
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for path, content in (
            members.items() if isinstance(members, Mapping) else members
        ):
            archive.writestr(zipfile.ZipInfo(path), content, compression)
    return buffer.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle(
    compute: Callable[[], DataFrame], metric: str = "shuffleRecordsWritten"
) -> tuple[DataFrame, int]:
    """Return the result of ``compute`` and the sum of ``metric`` over its shuffles.

    The total includes shuffles in materialized intermediate steps.
    """
    metric_values = []
    original_write_table = scratch.write_table

    def collect_metrics(node: Any) -> None:
        node_name = node.nodeName()
        children = node.children()
        if node_name == "AdaptiveSparkPlan":
            collect_metrics(node.executedPlan())
        elif node_name.endswith("QueryStage"):
            collect_metrics(node.plan())
        elif node_name == "Exchange":
            metric_values.append(node.metrics().apply(metric).value())
        for child_index in range(children.size()):
            collect_metrics(children.apply(child_index))

    def run_and_measure(df: DataFrame) -> DataFrame:
        df.collect()
        collect_metrics(df._jdf.queryExecution().executedPlan())
        return df

    with patch.object(
        scratch,
        "write_table",
        lambda df, *args: original_write_table(run_and_measure(df), *args),
    ):
        result_df = run_and_measure(compute())
    return result_df, sum(metric_values)


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, compute: Callable
) -> Iterator[dict[Any, Future]]:
    """Submit ``compute`` to a thread pool for the ``case`` of each selected test in the module.

    A single small job leaves most cores idle, so this makes the module run several times faster.
    """
    items = (item for item in request.session.items if item.module is request.module)
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {
            (case := item.callspec.params["case"]): pool.submit(compute, case)
            for item in items
        }
    finally:
        pool.shutdown(cancel_futures=True)
