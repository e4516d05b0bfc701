"""Tests for ingesting archives and extracted folders into postal rows and CSV files."""

from __future__ import annotations

import hashlib

import pytest

from streetbook.layout import Layout
from streetbook.plans.releases import downloads, drift, ingest
from tests import release_model as model
from tests.sample_release import (
    EXPECTED_CSV,
    make_archive_row,
    parse_csv_records,
    make_download,
    make_file_rows,
    release_files,
    read_output_files,
)
from tests.support import (
    assert_same_rows,
    to_multiset,
    list_data_files,
    create_df,
    read_table_rows,
    write_tables,
    make_zip,
)

STREET_FILES = ("Delimitado/LOG_LOGRADOURO_AC.TXT", "Delimitado/LOG_LOGRADOURO_SP.TXT")


def make_release_without(*paths: str) -> dict[str, bytes]:
    files = release_files(decoys=False)
    return {path: content for path, content in files.items() if path not in paths}


def make_release_with_street(record: bytes) -> dict[str, bytes]:
    return make_release_without(*STREET_FILES) | {STREET_FILES[0]: record}


def make_corrupt_downloads() -> dict[str, tuple[bytes, str]]:
    """Return deliberately malformed archives and their expected statuses, keyed by case name."""
    inner_name = "eDNE_Basico_1.zip"
    valid_zip = make_zip(release_files())
    readme = {"LEIAME.TXT": b"some notes"}
    corrupt_inner = make_zip(release_files() | readme, stored=True).replace(
        b"some notes", b"sOme notes"
    )
    corrupt_outer = make_zip({inner_name: valid_zip} | readme, stored=True).replace(
        b"some notes", b"sOme notes"
    )
    invalid_locality = {"Delimitado/LOG_LOCALIDADE.TXT": b"1@SP@Um@@1@M@@Um@n/d"}
    return {
        "not a zip": (b"<html>", "corrupt"),
        "no bytes": (b"", "corrupt"),
        "cut off": (make_download(release_files())[:-30], "corrupt"),
        "outer checksum": (corrupt_outer, "corrupt"),
        "inner checksum": (make_zip({inner_name: corrupt_inner}), "corrupt"),
        "first inner damaged": (
            make_zip({inner_name: b"x", "eDNE_Basico_2.zip": valid_zip}),
            "corrupt",
        ),
        "second inner damaged": (
            make_zip({inner_name: valid_zip, "eDNE_Basico_2.zip": b"x"}),
            "ok",
        ),
        "last entry counts": (
            make_zip([(inner_name, b"x"), (inner_name, valid_zip)]),
            "ok",
        ),
        "empty": (make_zip({}), "no_inner_archive"),
        "misplaced": (
            make_zip({f"sub/{inner_name}": valid_zip, f"{inner_name}.tmp": valid_zip}),
            "no_inner_archive",
        ),
        "empty inner": (make_download({}), "no_data_folder"),
        "file for folder": (
            make_download({"Delimitado": b"", "Delimitado_2/a": b""}),
            "no_data_folder",
        ),
        "empty first folder": (
            make_download(release_files() | {"A_Delimitado/": b""}),
            "no_localities",
        ),
        "no towns": (
            make_download(make_release_without("Delimitado/LOG_LOCALIDADE.TXT")),
            "no_localities",
        ),
        "no quarters": (
            make_download(make_release_without("Delimitado/LOG_BAIRRO.TXT")),
            "no_neighbourhoods",
        ),
        "no streets": (
            make_download(make_release_without(*STREET_FILES)),
            "no_streets",
        ),
        "empty streets": (make_download(make_release_with_street(b"")), "ok"),
        "bad cep": (
            make_download(make_release_with_street(b"1@SP@1@10@@Um@@s/cep@Rua")),
            "bad_code",
        ),
        "bad cep skipped": (
            make_download(make_release_with_street(b"1@SP@1@10@@Um@@s/cep@Rua@@@")),
            "ok",
        ),
        "bad municipality": (
            make_download(release_files() | invalid_locality),
            "bad_code",
        ),
    }


def test_sample_release_produces_expected_files(spark, tmp_path):
    line_endings = {"a/cr.zip": "\r", "a/crlf.zip": "\r\n", "b/cr.zip": "\r"}
    rows = [
        make_archive_row(path, make_download(release_files(ending)))
        for path, ending in line_endings.items()
    ]
    ingest.ingest_archives(create_df(spark, "release_archives", rows), str(tmp_path))

    output_files = read_output_files(tmp_path)
    assert {path: parse_csv_records(parts) for path, parts in output_files.items()} == {
        path: sorted(EXPECTED_CSV) for path in line_endings
    }


def test_failed_releases_are_reported_and_write_no_output(
    spark, tmp_path, many_partitions
):
    cases = make_corrupt_downloads()
    archives = create_df(
        spark,
        "release_archives",
        [make_archive_row(name, content) for name, (content, _) in cases.items()],
    )
    rows = ingest.ingest_archives(archives, str(tmp_path))

    report = {
        row.release: row for row in spark.read.parquet(f"{tmp_path}/report").collect()
    }
    assert {name: row.status for name, row in report.items()} == {
        name: status for name, (_, status) in cases.items()
    }
    assert "LEIAME.TXT" in report["inner checksum"].detail
    assert report["no quarters"].detail == "Delimitado has no BAIRRO file"
    assert report["bad cep"].detail == f"{STREET_FILES[0]}: cep 's/cep' is not numeric"
    assert report["outer checksum"].inner_archive is None
    assert report["inner checksum"].inner_archive == "eDNE_Basico_1.zip"

    nonempty_releases = {"second inner damaged", "last entry counts"}
    assert {row.archive_path for row in rows.collect()} == nonempty_releases
    output_files = read_output_files(tmp_path)
    assert {
        name for name, parts in output_files.items() if parse_csv_records(parts)
    } == nonempty_releases
    assert set(output_files) == {
        name for name, row in report.items() if row.status == "ok"
    }


def test_rerun_overwrites_output(spark, tmp_path):
    first_batch = make_file_rows("one", release_files()) + make_file_rows(
        "two", release_files()
    )
    second_batch = make_file_rows("one", release_files()) + make_file_rows(
        "two", make_release_without(*STREET_FILES)
    )
    for files in (first_batch, second_batch):
        ingest.ingest_files(
            create_df(spark, "release_files", files), str(tmp_path), single_file=True
        )

    output_files = read_output_files(tmp_path)
    assert {name: len(parts) for name, parts in output_files.items()} == {"one": 1}
    assert parse_csv_records(output_files["one"]) == sorted(EXPECTED_CSV)


def test_writes_releases_with_long_or_path_unsafe_names(spark, tmp_path):
    names = ["plain", "=ç%" * 333 + "1", "2" + "=ç%" * 333 + "1", ".."]
    archives = [
        make_archive_row(name, make_download(release_files())) for name in names
    ]
    files = [row for name in names for row in make_file_rows(name, release_files())]
    ingest.ingest_archives(
        create_df(spark, "release_archives", archives), f"{tmp_path}/packed"
    )
    ingest.ingest_files(
        create_df(spark, "release_files", files), f"{tmp_path}/unpacked"
    )

    for output_dir in tmp_path.iterdir():
        records = {
            name: parse_csv_records(parts)
            for name, parts in read_output_files(output_dir).items()
        }
        assert records == dict.fromkeys(names, sorted(EXPECTED_CSV))


def test_report_is_empty_after_failed_write(spark, tmp_path, monkeypatch):
    def fail_write(*_, **__):
        raise OSError("disk full")

    files = create_df(spark, "release_files", make_file_rows("one", release_files()))
    ingest.ingest_files(files, str(tmp_path))
    monkeypatch.setattr(ingest, "write_postal_csv", fail_write)
    with pytest.raises(OSError):
        ingest.ingest_files(files, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/report").isEmpty()


def test_multi_block_street_file_is_ingested_without_data_loss(spark, tmp_path):
    postal_codes = range(1_000_000, 1_080_000)
    streets = "".join(
        f"{cep}@SP@1@10@@Número {cep}@@{cep}@Rua@S@R\r\n" for cep in postal_codes
    )
    content = streets.encode("latin-1")
    archive = make_archive_row("big", make_download(make_release_with_street(content)))
    archives = create_df(spark, "release_archives", [archive])

    rows = ingest.ingest_archives(archives, str(tmp_path)).select("cep", "logradouro")
    assert_same_rows(rows, [(cep, f"Rua Número {cep}") for cep in postal_codes])
    members = downloads.unpack_archives(archives, str(tmp_path))
    blocks = (
        members.filter(members.member_path == STREET_FILES[0])
        .orderBy("block_no")
        .collect()
    )
    assert len(blocks) > 3 and b"".join(block.content for block in blocks) == content
    assert blocks[-1].sha256 == hashlib.sha256(content).hexdigest()


def test_folder_ingestion_matches_reference_model(spark, tmp_path):
    releases = {
        "localidade +50% ç": release_files("\r\n"),
        "empty quarters": release_files() | {"Delimitado/LOG_BAIRRO.TXT": b""},
        "incomplete": make_release_without("Delimitado/LOG_BAIRRO.TXT"),
        "_hidden release": release_files(),
        "hidden files": {
            path.replace("/LOG_LOGRADOURO_", "/_LOG_LOGRADOURO_").replace(
                "/LOG_B", "/.LOG_B"
            ): content
            for path, content in make_release_without().items()
        },
    }
    root = tmp_path / "un packed"
    for name, files in releases.items():
        for path, content in files.items():
            (root / name / path).parent.mkdir(parents=True, exist_ok=True)
            (root / name / path).write_bytes(content)

    rows = ingest.ingest_folders(spark, str(root), str(tmp_path / "out"))
    expected = [
        (release, *row)
        for release, files in releases.items()
        for row in model.ingest_files(files)[1]
    ]
    assert len(expected) == 4 * len(EXPECTED_CSV)
    assert_same_rows(rows, expected)


def test_layout_settings_are_honoured(spark, tmp_path):
    layout = Layout.from_settings(
        {
            "inner_archive": r"base\.zip",
            "data_folder": "dados",
            "data_file": r"[a-z]+\.psv",
            "neighbourhood_columns": ["bai_no", "bai_nu", "loc_nu"],
            "input_dialect": {
                "separator": "|",
                "encoding": "UTF-8",
                "record_end": "\n",
                "quote": "'",
                "null_tokens": ["", "-"],
            },
            "output_dialect": {"separator": ",", "header": False, "record_end": "\r\n"},
        }
    )
    files = {
        "dados/localidades.psv": "1|SP|São Teste||1|M|||3500001\n".encode(),
        "dados/bairros.psv": b"NA|10|1\n",
        "dados/logradouros.psv": b"1|SP|1|10||'d''Um|Dois, 3'|-|01001000|Rua\n",
    }
    row = make_archive_row("x", make_zip({"base.zip": make_zip(files)}))
    ingest.ingest_archives(
        create_df(spark, "release_archives", [row]), str(tmp_path), layout
    )

    expected = '1001000,"Rua d\'Um|Dois, 3",,NA,São Teste,MUNICIPIO,3500001,SP\r\n'
    assert read_output_files(tmp_path) == {"x": [expected.encode()]}


def test_archive_ingestion_matches_reference_model(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    model_results = {
        row["archive_path"]: model.ingest_archive(row["archive_bytes"])
        for row in read_table_rows(data_dir, "release_archives")
    }
    expected_statuses = [
        (path, inner_name, status)
        for path, (inner_name, status, _) in model_results.items()
    ]
    assert_same_rows(ingest.validate_releases(spark, data_dir), expected_statuses)
    expected_rows = [
        (path, *row) for path, (_, _, table) in model_results.items() for row in table
    ]
    assert_same_rows(ingest.ingest_releases(spark, data_dir), expected_rows)


def test_extracted_release_ingestion_matches_reference_model(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    releases = model.group_by_release(read_table_rows(data_dir, "release_files"))
    expected = [
        (release, *row)
        for release, files in releases.items()
        for row in model.ingest_files(files)[1]
    ]
    assert_same_rows(ingest.ingest_extracted_releases(spark, data_dir), expected)


def test_unpacking_lists_two_levels_and_reports_corrupt_archives(
    spark, data_root, tmp_path
):
    nested_zip = make_zip(
        {"a.zip": make_zip({"b.zip": make_zip({"c": b"c"}), "d/": b"", "d/e": b""})}
    )
    archives = read_table_rows(data_root / "sf0.01", "release_archives") + [
        make_archive_row("deep", nested_zip)
    ]
    archives += [
        make_archive_row(name, content)
        for name, (content, _) in make_corrupt_downloads().items()
    ]
    expected_members, expected_corrupt = [], []

    def add_expected_rows(path: str, inner_name: str | None, content: bytes) -> None:
        if (files := model.unzip(content)) is None:
            expected_corrupt.append((path, inner_name))
        for name, member_bytes in (files or {}).items():
            if not name.endswith("/"):
                expected_members.append(
                    (
                        path,
                        inner_name,
                        name,
                        len(member_bytes),
                        hashlib.sha256(member_bytes).hexdigest(),
                    )
                )
            if inner_name is None and name.endswith(".zip"):
                add_expected_rows(path, name, member_bytes)

    for row in archives:
        add_expected_rows(row["archive_path"], None, row["archive_bytes"])
    data_dir = write_tables(tmp_path / "data", release_archives=archives)
    assert_same_rows(
        downloads.unpack_release_archives(spark, data_dir, str(tmp_path)),
        expected_members,
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/corrupt_archives").drop("error"),
        expected_corrupt,
    )
    stored_members = downloads.read_members(spark, str(tmp_path))
    assert stored_members.filter("sha2(content, 256) = sha256").count() == len(
        expected_members
    )


def test_published_feeds_match_reference_model(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    latest_by_feed = {}
    archives = read_table_rows(data_dir, "release_archives")
    for row in sorted(
        archives, key=lambda row: (row["fetched_at"], row["archive_path"])
    ):
        _, status, table = model.ingest_archive(row["archive_bytes"])
        if status == "ok":
            latest_by_feed[row["feed_id"]] = [
                (row["feed_id"], row["archive_path"], *record) for record in table
            ]
    expected = [row for table in latest_by_feed.values() for row in table]
    assert_same_rows(downloads.publish_latest_releases(spark, data_dir), expected)


def test_feed_drift_matches_reference_model(spark, data_root, tmp_path):
    archives = read_table_rows(data_root / "sf0.01", "release_archives")
    shrinking_downloads = (
        make_download(release_files()),
        b"",
        make_download(make_release_with_street(b"")),
    )
    archives += [
        make_archive_row(f"shrinking {n}", content, at=n)
        for n, content in enumerate(shrinking_downloads)
    ]
    last_valid_by_feed, expected = {}, []
    for row in sorted(
        archives, key=lambda row: (row["fetched_at"], row["archive_path"])
    ):
        _, status, table = model.ingest_archive(row["archive_bytes"])
        if status == "ok":
            feed_id = row["feed_id"]
            path = row["archive_path"]
            rows = to_multiset(table)
            previous_path, previous_rows = last_valid_by_feed.get(
                feed_id, (None, to_multiset([]))
            )
            change_counts = (rows - previous_rows).total(), (
                previous_rows - rows
            ).total()
            expected.append((feed_id, path, previous_path, len(table), *change_counts))
            last_valid_by_feed[feed_id] = path, rows
    data_dir = write_tables(tmp_path, release_archives=archives)
    assert_same_rows(drift.compare_feed_releases(spark, data_dir), expected)


def test_incremental_publish_replaces_only_feeds_with_newer_valid_release(
    spark, tmp_path
):
    full_zip = make_download(release_files())
    one_street_zip = make_download(
        make_release_with_street(b"1@SP@1@10@@Um@@1001000@Rua")
    )

    def publish(*rows: dict) -> dict:
        published = downloads.publish_feeds(
            create_df(spark, "release_archives", rows), str(tmp_path)
        )
        return dict(to_multiset(published.select("feed_id", "archive_path")))

    publish(
        *(
            make_archive_row(f"first {feed_id}", full_zip, feed_id, at=5)
            for feed_id in range(1, 6)
        )
    )
    files_before = list_data_files(tmp_path / "feeds")
    second_batch = (
        make_archive_row("newer", one_street_zip, feed=1, at=6),
        make_archive_row("older", one_street_zip, feed=2, at=4),
        make_archive_row("broken", b"", feed=3, at=6),
        make_archive_row(
            "emptied", make_download(make_release_with_street(b"")), feed=4, at=6
        ),
        make_archive_row("tie a", full_zip, feed=6),
        make_archive_row("tie b", one_street_zip, feed=6),
        make_archive_row("never good", b"", feed=7),
    )
    unchanged_feeds = {
        (feed_id, f"first {feed_id}"): len(EXPECTED_CSV) for feed_id in (2, 3, 5)
    }
    assert publish(*second_batch) == unchanged_feeds | {
        (1, "newer"): 1,
        (6, "tie b"): 1,
    }
    files_after = list_data_files(tmp_path / "feeds")
    assert files_before.items() <= files_after.items()
    added_rows = spark.read.parquet(*files_after.keys() - files_before.keys())
    assert_same_rows(added_rows.select("feed_id").distinct(), [(1,), (4,), (6,)])
    failed_feeds = spark.read.parquet(f"{tmp_path}/failed_feeds").select(
        "feed_id", "status"
    )
    assert_same_rows(failed_feeds, [(3, "corrupt"), (7, "corrupt")])


def test_rejects_invalid_layout_settings():
    with pytest.raises(ValueError, match="delimiter"):
        Layout.from_settings({"input_dialect": {"delimiter": ";"}})
    with pytest.raises(ValueError, match="different characters"):
        Layout.from_settings({"input_dialect": {"separator": "\r"}})
