"""Command-line interface: ``python -m streetbook list | run | ingest``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from typing import Any

from streetbook.jobs import JOBS
from streetbook.layout import Layout
from streetbook.plans.releases.contents import OK
from streetbook.plans.releases.ingest import ingest_archives, ingest_folders
from streetbook.session import build_session
from streetbook.sources.archives import read_archives


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("streetbook").setLevel(logging.INFO)
    options.command(options)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="streetbook", description="Data jobs on Spark."
    )
    parser.set_defaults(jobs=jobs)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", help="run a job on a folder of Parquet tables"
    )
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument("data_dir", help="the folder that holds <table>.parquet")
    run_parser.add_argument(
        "--output", help="where a job that keeps tables or files puts them"
    )
    run_parser.add_argument(
        "--result", help="write the result to this new Parquet folder, not the screen"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="a further parameter of the job, such as strict=true",
    )

    ingest_parser = subparsers.add_parser(
        "ingest", help="turn releases in a folder into postal CSV files"
    )
    ingest_parser.set_defaults(command=_run_ingest)
    ingest_parser.add_argument("source", help="a folder of downloaded zip archives")
    ingest_parser.add_argument(
        "output", help="the folder for the CSV files and the report"
    )
    ingest_parser.add_argument(
        "--unpacked", action="store_true", help="SOURCE has a folder per release"
    )
    ingest_parser.add_argument(
        "--single-file", action="store_true", help="write one file per release"
    )

    for subparser in (run_parser, ingest_parser):
        subparser.add_argument(
            "--layout", type=_load_layout, help="a JSON file of layout settings"
        )
    return parser


def _parse_setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


def _load_layout(path: str) -> Layout:
    try:
        return Layout.from_settings(json.loads(Path(path).read_text("utf-8")))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _list_jobs(options: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in options.jobs.items()
    }
    print(
        "".join(f"{name:32} {summary}\n" for name, summary in summaries.items()), end=""
    )


def _run_job(options: argparse.Namespace) -> None:
    job = options.jobs[options.job]
    cli_params = {
        "output": options.output,
        "layout": options.layout,
        **dict(options.set),
    }
    job_kwargs = {
        name: value for name, value in cli_params.items() if value is not None
    }
    if unknown_params := sorted(
        set(job_kwargs) - set(inspect.signature(job).parameters)
    ):
        raise SystemExit(f"{options.job} has no parameter {', '.join(unknown_params)}")
    result_df = job(build_session(), options.data_dir, **job_kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=40)


def _run_ingest(options: argparse.Namespace) -> None:
    """Ingest all releases, then exit with an error if none were found or any failed."""
    spark = build_session()
    ingest_args = (options.output, options.layout or Layout(), options.single_file)
    if options.unpacked:
        ingest_folders(spark, options.source, *ingest_args)
    else:
        ingest_archives(read_archives(spark, options.source), *ingest_args)

    report_df = spark.read.parquet(f"{options.output}/report")
    if report_df.isEmpty():
        raise SystemExit(f"no release found in {options.source}")
    failed_df = report_df.filter(report_df.status != OK).select(
        "release", "status", "detail"
    )
    if n_failed := failed_df.count():
        failed_df.show(truncate=False)
        raise SystemExit(f"{n_failed} of {report_df.count()} release(s) failed")
