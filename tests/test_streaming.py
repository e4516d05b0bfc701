"""Test that streams match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

import random
import shutil
from pathlib import Path

import pytest

from streetbook.jobs import JOBS
from streetbook.plans.changes.feed import read_quarantine
from streetbook.sql import load_sql_statements
from streetbook.streaming.releases import read_ingested_rows
from tests import release_model as model
from tests.support import assert_same_rows, land_file, run_sql, read_table_rows


def run_stream_with_restart(
    spark, job: str, source_dir: Path | str, table: str, work_dir: Path
):
    """Stream ``table`` in random order from overlapping files, simulating a crash and restart."""
    data_dir = work_dir / "data"
    output_dir = work_dir / "output"
    shutil.copytree(source_dir, data_dir, ignore=shutil.ignore_patterns(f"{table}.*"))
    data_dir.chmod(0o700)
    rows = read_table_rows(source_dir, table)
    random.Random(0).shuffle(rows)
    third = len(rows) // 3

    land_file(data_dir, table, rows[:third])
    JOBS[job](spark, str(data_dir), str(output_dir))
    # Clear the commit log so the micro-batch is replayed, as after a crash just before the commit.
    for commit_file in (output_dir / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    land_file(data_dir, table, rows[third // 2 : 2 * third])
    land_file(data_dir, table, rows[third:] + rows[-2:])
    return JOBS[job](spark, str(data_dir), str(output_dir), files_per_batch=1)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("stream_change_counts", "street_changes"),
        ("stream_unknown_code_counts", "address_requests"),
    ],
)
def test_streaming_counts_match_batch_results(spark, odd_data, tmp_path, job, table):
    result_df = run_stream_with_restart(spark, job, odd_data, table, tmp_path)
    assert_same_rows(result_df, run_sql(load_sql_statements()[job], odd_data))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "output/checkpoint/offsets/0").read_text()
    )


def test_upserts_valid_changes_and_quarantines_invalid_changes(
    spark, odd_data, tmp_path
):
    sql = load_sql_statements()
    result_df = run_stream_with_restart(
        spark, "stream_postal_upserts", odd_data, "street_changes", tmp_path
    )
    assert_same_rows(result_df, run_sql(sql["stream_postal_upserts"], odd_data))
    assert_same_rows(
        read_quarantine(spark, f"{tmp_path}/output").drop("reason"),
        run_sql(
            f"SELECT * FROM street_changes EXCEPT ({sql['usable_changes']})", odd_data
        ),
    )


def test_each_archive_is_ingested_exactly_once(spark, data_root, tmp_path):
    source_dir = data_root / "sf0.01"
    ingest_log_df = run_stream_with_restart(
        spark, "stream_release_ingest", source_dir, "release_archives", tmp_path
    )

    expected_log, expected_rows = [], []
    for archive in read_table_rows(source_dir, "release_archives"):
        _, status, rows = model.ingest_archive(archive["archive_bytes"])
        codes = {row[0] for row in rows} - {None}
        complete_rows = [
            row for row in rows if None not in (row[0], row[1], row[3], row[4])
        ]
        expected_log.append(
            (archive["archive_path"], status, len(rows), len(codes), len(complete_rows))
        )
        expected_rows += [(archive["archive_path"], *row) for row in rows]
    assert_same_rows(ingest_log_df, expected_log)
    assert_same_rows(
        read_ingested_rows(spark, f"{tmp_path}/output").drop("batch_id"), expected_rows
    )
