"""Command-line interface to update the lakehouse tables, show a dashboard, or run a single job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from airshed.lakehouse import Lakehouse
from airshed.operators.dashboards import DASHBOARDS
from airshed.plans.jobs import JOBS, get_job_description
from airshed.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the command-line arguments by default) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("airshed").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airshed", description="Air-quality telemetry on Apache Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default the one given to spark-submit, or local",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of printing it",
    )
    output.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to print (default: %(default)s)",
    )

    feed = argparse.ArgumentParser(add_help=False)
    feed.add_argument("root", help="storage root of the bronze, silver and gold tables")
    feed.add_argument(
        "--landing", required=True, help="folder of the feed's JSON documents"
    )
    feed.add_argument(
        "--within",
        default="",
        help="search only this part of it, such as year=2024/month=03",
    )

    follow = subparsers.add_parser(
        "follow", parents=[feed], help="raise alerts for new documents"
    )
    follow.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running; by default stop when caught up",
    )
    follow.set_defaults(command=_cmd_follow)

    update = subparsers.add_parser(
        "update", parents=[feed, output], help="take in new files and update all tables"
    )
    update.add_argument(
        "--archive",
        required=True,
        help="folder of the stations' CSV files and their registry",
    )
    update.add_argument(
        "--schema-prefix", default="airshed", help="start of the catalog schemas' names"
    )
    update.set_defaults(command=_cmd_update)

    dashboard = subparsers.add_parser(
        "dashboard",
        parents=[output],
        help="a dashboard's figures as of the last update",
    )
    dashboard.add_argument("name", choices=DASHBOARDS)
    dashboard.add_argument(
        "root", help="storage root of the bronze, silver and gold tables"
    )
    dashboard.set_defaults(command=_cmd_dashboard)

    superseded = subparsers.add_parser(
        "superseded", help="list the old table versions that may be removed"
    )
    superseded.add_argument(
        "root", help="storage root of the bronze, silver and gold tables"
    )
    superseded.set_defaults(command=_cmd_superseded)

    subparsers.add_parser(
        "jobs", help="list the jobs and what they are for"
    ).set_defaults(command=_cmd_jobs)

    run = subparsers.add_parser("run", parents=[output], help="run one job")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument(
        "data_dir",
        help="a storage root kept by update, or a folder of telemetry tables",
    )
    run.add_argument(
        "--store",
        help="where the job keeps its tables and progress from one run to the next",
    )
    run.add_argument(
        "--day",
        type=_parse_utc_date,
        help="the day that a predictive model is for, as YYYY-MM-DD",
    )
    run.set_defaults(command=_cmd_run)
    return parser


def _cmd_update(options: argparse.Namespace) -> None:
    lakehouse = Lakehouse(build_session(options.master), options.root)
    lakehouse.update(
        options.landing, options.archive, options.schema_prefix, options.within
    )
    _write_or_show(lakehouse.contents(), options)


def _cmd_follow(options: argparse.Namespace) -> None:
    lakehouse = Lakehouse(build_session(options.master), options.root)
    lakehouse.follow(options.landing, options.every, options.within).awaitTermination()


def _cmd_dashboard(options: argparse.Namespace) -> None:
    _write_or_show(
        Lakehouse(build_session(options.master), options.root).dashboard(options.name),
        options,
    )


def _cmd_superseded(options: argparse.Namespace) -> None:
    for folder in Lakehouse(build_session(options.master), options.root).superseded():
        print(folder)


def _cmd_jobs(options: argparse.Namespace) -> None:
    for name in JOBS:
        print(f"{name:31}{get_job_description(name)}")


def _cmd_run(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    job_kwargs = {
        name: value for name in ("store", "day") if (value := getattr(options, name))
    }
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{options.job} takes no --{min(unsupported)}")
    _write_or_show(
        job(build_session(options.master), options.data_dir, **job_kwargs), options
    )


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=40)


def _parse_utc_date(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d").replace(tzinfo=UTC)
