"""Tests for incremental updates to stored tables, and for street history on handwritten rows."""

from __future__ import annotations

import pytest

from streetbook.plans.changes import differences, feed, history
from streetbook.sources.stored_table import StoredTable
from streetbook.sources.tables import read_table
from streetbook.sql import load_sql_statements
from tests.support import (
    assert_same_rows,
    list_data_files,
    create_df,
    timestamp_at_hour,
    run_sql,
    write_tables,
)

SQL = load_sql_statements()
INVALID_CHANGES_SQL = f"SELECT * FROM street_changes EXCEPT ({SQL['usable_changes']})"


def make_change(
    change_id: int, hour: float, log_nu: str, cep: int | None, change_kind: str = "UPD"
) -> dict:
    street = {"log_nu": log_nu, "cep": cep and str(cep), "log_no": f"v{change_id}"}
    timestamps = {
        "changed_at": timestamp_at_hour(hour),
        "received_at": timestamp_at_hour(99),
    }
    return {"change_id": change_id, "change_kind": change_kind, **timestamps, **street}


def test_merge_handles_out_of_order_and_replayed_changes(spark, odd_data, tmp_path):
    streets, changes = (
        read_table(spark, odd_data, table) for table in ("streets", "street_changes")
    )
    for batch in (
        changes.filter(changes.changed_at > timestamp_at_hour(50)),
        changes,
        changes,
    ):
        merged = feed.merge_changes(streets, batch, str(tmp_path), compact_after=2)
    assert_same_rows(merged, run_sql(SQL["merge_street_changes"], odd_data))
    quarantined = feed.read_quarantine(spark, str(tmp_path))
    assert_same_rows(quarantined.drop("reason"), run_sql(INVALID_CHANGES_SQL, odd_data))


def test_small_merge_does_not_rewrite_existing_files(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    feed.merge_street_changes(spark, data_dir, str(tmp_path))
    files_before = list_data_files(tmp_path)
    changes = [
        make_change(-1 - n, 9000, str(n), 5, "UPD" if n else "???") for n in range(100)
    ]
    streets = read_table(spark, data_dir, "streets")
    merged = feed.merge_changes(
        streets, create_df(spark, "street_changes", changes), str(tmp_path)
    )

    files_after = list_data_files(tmp_path)
    assert files_before.items() < files_after.items()
    assert spark.read.parquet(*files_after.keys() - files_before.keys()).count() == 100
    assert merged.filter("last_change_id < 0").count() == 99


def test_refresh_recovers_from_interruption_and_is_idempotent(
    spark, odd_data, tmp_path, monkeypatch
):
    def interrupt_append(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "append", interrupt_append)
        differences.refresh_postal_table(spark, odd_data, str(tmp_path))
    changes = differences.refresh_postal_table(spark, odd_data, str(tmp_path))

    assert_same_rows(changes, run_sql(SQL["refresh_postal_table"], odd_data))
    assert differences.refresh_postal_table(spark, odd_data, str(tmp_path), 2).isEmpty()
    assert_same_rows(changes, run_sql(SQL["refresh_postal_table"], odd_data))
    stored = differences.read_stored_postal_table(spark, str(tmp_path))
    assert_same_rows(stored, run_sql(SQL["build_postal_table"], odd_data))


def test_redirects_follow_chained_postal_code_changes(spark, tmp_path):
    streets = [
        {"log_nu": street_id, "cep": str(cep)}
        for street_id, cep in zip("abcde", (1, 10, 20, 30, 31))
    ]
    changes = [
        make_change(1, 1, "a", 2),
        make_change(2, 1, "a", 3),
        make_change(3, 1, "b", 11),
        make_change(4, 2, "b", 12, "DEL"),
        make_change(5, 1, "c", 21),
        make_change(6, 2, "c", 20),
        make_change(7, 3, "c", None),
        make_change(8, 1, "d", 31),
    ]
    data_dir = write_tables(tmp_path, streets=streets, street_changes=changes)
    unresolved = [(10, None, None), (20, None, None), (21, None, None)]
    redirects = history.postal_code_redirects(spark, data_dir)
    assert_same_rows(redirects, [(1, 3, 2), (2, 3, 1), (30, 31, 1), *unresolved])


def test_as_of_lookup_uses_half_open_validity_intervals(spark, tmp_path):
    postal_code = 1001000
    streets = [
        {"log_nu": "a", "cep": str(postal_code), "log_no": name}
        for name in ("old", None)
    ]
    changes = [
        make_change(1, 2, "a", 5),
        make_change(2, 1, "b", postal_code),
        make_change(3, 3, "b", None, "DEL"),
    ]
    requests = [
        {
            "request_id": n,
            "requested_at": timestamp_at_hour(n),
            "typed_cep": str(postal_code),
        }
        for n in range(4)
    ]
    data_dir = write_tables(
        tmp_path, streets=streets, street_changes=changes, address_requests=requests
    )
    assert_same_rows(
        history.addresses_as_of(spark, data_dir).drop("cep"),
        [(0, 1, "a", "old"), (1, 2, "a", "old"), (2, 1, "b", "v2"), (3, 0, None, None)],
    )
