"""Test archives, file selection, delimited text, stored tables and the shared scratch directory."""

from __future__ import annotations

import csv
import io
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from streetbook.layout import NEIGHBOURHOOD_COLUMNS, NULL_TOKENS, InputDialect
from streetbook.sources import delimited, scratch
from streetbook.sources.archives import expand_archives
from streetbook.sources.filesystem import ManagedFolder, StoragePath
from streetbook.sources.stored_table import StoredTable
from tests import release_model as model
from tests.support import assert_same_rows, list_data_files, create_df, make_zip

TABLE_SCHEMA = "id string, version int, value string"


def generate_random_rows(
    seed: int, alphabet: str, n_rows: int = 400
) -> list[list[str]]:
    rng = random.Random(seed)

    def generate_field() -> str:
        random_text = "".join(rng.choices(alphabet, k=rng.randint(0, 4)))
        return rng.choice([random_text] * 5 + [rng.choice(NULL_TOKENS)])

    return [[generate_field() for _ in range(rng.randint(1, 7))] for _ in range(n_rows)]


@pytest.mark.parametrize("record_end", ["\r", "\r\n"])
def test_delimited_reader_matches_python_csv_module(spark, tmp_path, record_end):
    buffer = io.StringIO()
    rows = generate_random_rows(1, '@"\\ \t\n#aé\x85') + [['"' * 20_000, "@" * 20_000]]
    csv.writer(buffer, delimiter="@", lineterminator=record_end).writerows(rows)
    content = buffer.getvalue().encode("latin-1")
    (tmp_path / "LOG_BAIRRO.TXT").write_bytes(content)
    expected = model.rows(content, "BAIRRO")

    from_disk_df = delimited.read_delimited(spark, str(tmp_path), NEIGHBOURHOOD_COLUMNS)
    assert_same_rows(from_disk_df.drop("file_path"), expected)
    assert_same_rows(from_disk_df.select("ufe_sg"), [row[1:2] for row in expected])
    assert from_disk_df.count() == len(expected)

    blocks_df = delimited.split_into_text_blocks(
        create_df(spark, "content binary", [(content,)]), InputDialect(), 50
    )
    from_binary_df = delimited.parse_text(
        blocks_df.select("text"), NEIGHBOURHOOD_COLUMNS, InputDialect()
    )
    assert_same_rows(from_binary_df, expected)


def test_delimited_writer_matches_python_csv_module(spark, tmp_path):
    text_pairs = [
        row[:2]
        for row in generate_random_rows(2, ';"\\ \t\r\n#,aé🏠\x00')
        if len(row) > 1
    ]
    rows = [(n, *row) for n, row in enumerate(text_pairs)] + [
        (None, "", None),
        (None, None, None),
    ]
    output_dir = tmp_path / "new" / "folder"
    df = create_df(spark, "n bigint, a string, b string", rows)
    delimited.write_delimited(df.repartition(3), str(output_dir))
    delimited.write_delimited(df, str(output_dir), single_file=True)

    def parse_records(content: str) -> list[list[str]]:
        return list(csv.reader(io.StringIO(content, newline=""), delimiter=";"))

    [part_file] = output_dir.glob("part-*")
    written = part_file.read_bytes().decode("utf-8")
    header, *records = parse_records(written)
    assert header == ["n", "a", "b"]
    assert sorted(records) == sorted(
        [str("" if c is None else c) for c in row] for row in rows
    )
    minimally_quoted = io.StringIO()
    csv.writer(minimally_quoted, delimiter=";", lineterminator="\n").writerows(
        parse_records(written)
    )
    assert written == minimally_quoted.getvalue()


def test_archive_members_are_streamed_in_record_aligned_blocks(spark):
    content = b"".join(b"x" * (n % 90) + b"\r\n" for n in range(300)) + b"last"
    archive = make_zip(
        {"a.txt": content, "empty.txt": b"", "skipped.bin": b"1", "folder/": b""}
    )
    archives_df = create_df(
        spark, "id int, content binary", [(1, archive), (2, None), (3, b"junk")]
    )
    rows = expand_archives(
        archives_df, r".*\.txt", record_end=b"\r", block_size=64
    ).collect()

    blocks = sorted((r.block_no, r.content) for r in rows if r.member_path == "a.txt")
    assert b"".join(block for _, block in blocks) == content
    assert all(block.endswith(b"\r") and len(block) < 200 for _, block in blocks[:-1])
    assert {
        (r.id, r.member_path, r.content, bool(r.error)) for r in rows if not r.content
    } == {
        (1, "empty.txt", b"", False),
        (1, "skipped.bin", None, False),
        (1, "folder/", None, False),
        (1, None, None, False),
        (2, None, None, False),
        (3, None, None, True),
    }


def test_corrupt_archives_do_not_fail_job(spark):
    # Corrupt each byte of a synthetic archive in turn.
    intact = make_zip({"a.txt": b"abc" * 50, "ção.txt": b"d"})
    mutated_archives = [
        (
            offset * 256 + mask,
            intact[:offset] + bytes([byte ^ mask]) + intact[offset + 1 :],
        )
        for offset, byte in enumerate(intact)
        for mask in (1, 4, 6, 0x40, 0x80, 0xFF)
    ]
    rows = expand_archives(
        create_df(spark, "id int, content binary", mutated_archives)
    ).collect()
    assert {row.id for row in rows} == {
        archive_id for archive_id, _ in mutated_archives
    }
    corrupt_ids = {row.id for row in rows if row.error}
    assert {row.content for row in rows if row.id not in corrupt_ids} == {
        None,
        b"abc" * 50,
        b"d",
    }


def create_updates_df(spark, *rows: tuple):
    """Create updates from ``TABLE_SCHEMA`` rows, marking those with a null value as deletes."""
    return create_df(spark, TABLE_SCHEMA, rows).withColumn(
        "live", F.col("value").isNotNull()
    )


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path), TABLE_SCHEMA, ["id"], ["version"])


def test_reads_latest_version_before_and_after_compaction(spark, table, tmp_path):
    assert table.read().isEmpty()
    unchanged_rows = [(None, None, "no id"), ("c", None, "twice"), ("c", None, "twice")]
    table.create(
        create_updates_df(
            spark, *unchanged_rows, ("a", None, "base"), ("b", None, "base")
        )
    )
    base_files = list_data_files(tmp_path)

    latest_rows = [("a", 2, "x"), ("a", 2, "x"), ("a", 2, "y")]
    table.append(create_updates_df(spark, *latest_rows, ("b", 2, None)))
    for min_deltas in (9, 1, 9):
        table.append(create_updates_df(spark, *latest_rows, ("b", 1, "late")))
        table.compact(min_deltas)
        assert_same_rows(table.read(), unchanged_rows + latest_rows)
    assert base_files.items() < list_data_files(tmp_path).items()
    scanned_dirs = {file.split("/")[-2] for file in table.read().inputFiles()}
    assert scanned_dirs == {"0000000004-snapshot", "0000000005-delta"}


def test_uncommitted_writes_are_ignored_and_cleaned_up(spark, table, tmp_path):
    table.create(create_updates_df(spark, ("a", 1, "old"), ("b", 1, "kept")))
    table.append(create_updates_df(spark, ("b", 2, "half written")))
    (tmp_path / "0000000001-delta" / "_SUCCESS").unlink()
    assert_same_rows(table.read(), [("a", 1, "old"), ("b", 1, "kept")])

    table.append(create_updates_df(spark, ("a", 2, "new")))
    assert_same_rows(table.read(), [("a", 2, "new"), ("b", 1, "kept")])
    table.compact(min_deltas=1)
    (tmp_path / "0000000002-snapshot" / "_SUCCESS").unlink()
    table.append(create_updates_df(spark, ("b", 2, None)))
    assert_same_rows(table.read(), [("a", 2, "new")])
    assert all((folder / "_SUCCESS").exists() for folder in tmp_path.iterdir())


def test_materialize_writes_to_shared_directory(spark):
    [file] = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert scratch.get_shared_folder(spark).removeprefix("file:") in file


def test_only_temporary_tables_are_deleted_on_context_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.temporary_tables(spark) as retain:
        [file] = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
        retained_df = retain(spark.read.parquet(file))
        assert StoragePath(spark, file).exists()
    assert not StoragePath(spark, file).exists()
    assert outer_df.count() == retained_df.count() == 3


def test_shared_directory_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert scratch.get_shared_folder(session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))
