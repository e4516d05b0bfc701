"""Tests for the command-line interface."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from streetbook import cli
from streetbook.jobs import JOBS
from tests.sample_release import (
    EXPECTED_CSV,
    parse_csv_records,
    make_download,
    release_files,
    read_output_files,
)
from tests.support import assert_same_rows, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_job_is_listed_and_documented(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_run_passes_and_validates_job_parameters(spark, tmp_path):
    streets = [
        {"ufe_sg": "SP", "loc_nu": "1", "log_no": name} for name in ("Um", "Dois")
    ]
    data_dir = write_tables(tmp_path / "data", streets=streets)
    result_dir = str(tmp_path / "result")
    cli.main(
        [
            "run",
            "top_street_names",
            data_dir,
            "--set",
            "per_state=1",
            "--result",
            result_dir,
        ]
    )
    assert_same_rows(spark.read.parquet(result_dir), [("sp", 1, "dois", 1)])
    with pytest.raises(SystemExit, match="has no parameter output"):
        cli.main(["run", "top_street_names", data_dir, "--output", result_dir])


def test_ingest_writes_valid_releases_then_exits_with_error_for_invalid_ones(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    layout_path = tmp_path / "layout.json"
    (landing_dir / "march").mkdir(parents=True)
    files = {
        path.replace("Delimitado", "Dados"): content
        for path, content in release_files().items()
    }
    (landing_dir / "march" / "good.zip").write_bytes(make_download(files))
    (landing_dir / "broken.zip").write_bytes(b"made up for the test, and not a zip")
    (landing_dir / "march" / "empty.zip").touch()
    (landing_dir / "_hidden.zip").write_bytes(make_download(files))
    layout_path.write_text(json.dumps({"data_folder": "Dados"}))

    with pytest.raises(SystemExit, match=r"2 of 4 release\(s\) failed"):
        cli.main(
            [
                "ingest",
                str(landing_dir),
                str(tmp_path),
                "--single-file",
                "--layout",
                str(layout_path),
            ]
        )
    output_files = read_output_files(tmp_path)
    assert sorted(output_files) == ["_hidden.zip", "march/good.zip"]
    report = spark.read.parquet(f"{tmp_path}/report").filter("status = 'corrupt'")
    assert_same_rows(report.select("release"), [("broken.zip",), ("march/empty.zip",)])
    assert parse_csv_records(output_files["march/good.zip"]) == sorted(EXPECTED_CSV)
