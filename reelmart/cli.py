"""The command line: `python -m reelmart <command>`."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from reelmart.model import RATINGS, TABLES
from reelmart.operators.profiling import preview
from reelmart.operators.quality import QualityGateError, require_passed
from reelmart.plans.backfill import LOAD_AUDIT, backfill
from reelmart.plans.files import profile_movies
from reelmart.plans.gate import check_warehouse
from reelmart.plans.loading import (
    COUNTS_SCHEMA,
    STEPS,
    LoadOptions,
    LoadStopped,
    load_files,
)
from reelmart.session import build_session
from reelmart.sources.csv_files import read_inferred, read_text_fields
from reelmart.sources.reports import create_report_df
from reelmart.sources.warehouse import Warehouse, drop_all_tables

log = logging.getLogger(__name__)

JOB_PACKAGES = ("plans", "analytics", "recommend", "models", "streaming")

_MAX_REPORT_ROWS = 1_000


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The jobs by name: the public functions of the job packages that take `(spark, data_dir)`."""
    jobs = {}
    for package in JOB_PACKAGES:
        for found in pkgutil.iter_modules(
            import_module(f"reelmart.{package}").__path__
        ):
            module = import_module(f"reelmart.{package}.{found.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_own = function.__module__ == module.__name__ and not name.startswith(
                    "_"
                )
                if is_own and inspect.getfullargspec(inspect.unwrap(function)).args == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.namespace)


def _show(report: DataFrame) -> None:
    report.show(_MAX_REPORT_ROWS, truncate=False)


def _create(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the namespace and its tables wherever they are missing."""
    _warehouse(spark, args).create_tables(TABLES)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one delivery of three CSV files, and fail unless the quality gate passes."""
    options = LoadOptions(args.retries, args.retry_wait, args.stop_after)
    choices = {"all_dates": args.all_dates, "strict_genres": args.strict_genres}
    report = load_files(
        _warehouse(spark, args), args.input, args.delivery, options, **choices
    )
    _show(create_report_df(spark, report.counts, COUNTS_SCHEMA))
    require_passed(report.gate)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a dataset's past deliveries in order, and fail unless the quality gate passes."""
    report = backfill(
        _warehouse(spark, args),
        args.dataset,
        LoadOptions(args.retries, args.retry_wait),
    )
    _show(create_report_df(spark, report.counts, LOAD_AUDIT.schema))
    require_passed(report.gate)


def _gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fail unless every table has rows and no dimension has a null key."""
    require_passed(check_warehouse(_warehouse(spark, args)))


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Describe the tables, and list the old versions that may be dropped."""
    warehouse = _warehouse(spark, args)
    _show(warehouse.describe())
    print("superseded versions:", ", ".join(warehouse.superseded_versions()) or "none")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the ratings as one version, so that those of all earlier loads are superseded."""
    warehouse = _warehouse(spark, args)
    warehouse.publish(warehouse.prepare(RATINGS, warehouse.read(RATINGS)))


def _reset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop every table of a namespace, with its data."""
    drop_all_tables(spark, args.namespace)


def _peek(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first rows and the schema of any CSV file."""
    read = read_inferred if args.infer else read_text_fields
    preview(read(spark, args.path, multiline=True), args.rows, with_schema=True)


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile a delivery's movie file."""
    _show(profile_movies(spark, args.input))


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job on a dataset, and show or save its result."""
    result = discover_jobs()[args.job](spark, args.dataset)
    if args.save:
        result.write.parquet(args.save)
    else:
        preview(result, args.rows)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelmart", description="A movie-ratings warehouse on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    commands.add_parser("jobs", help="List the jobs that `run` knows.")
    sub = {}
    for action in (
        _create,
        _load,
        _backfill,
        _gate,
        _status,
        _compact,
        _reset,
        _peek,
        _profile,
        _run,
    ):
        sub[action] = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__
        )
        sub[action].set_defaults(action=action)

    def option(actions: Sequence[Callable], name: str, **details) -> None:
        for action in actions:
            sub[action].add_argument(name, **details)

    on_warehouse = [_create, _load, _backfill, _gate, _status, _compact]
    option(
        on_warehouse,
        "--warehouse",
        required=True,
        help="the folder or URI that holds the tables",
    )
    option(on_warehouse, "--namespace", default="movies")
    option(
        [_load, _profile],
        "--input",
        required=True,
        help="the folder or URI that holds the files",
    )
    option(
        [_load], "--delivery", help="the load's name; give it again to resume the load"
    )
    option(
        [_load],
        "--stop-after",
        choices=STEPS,
        help="end after this step, to inspect its result",
    )
    option(
        [_load],
        "--all-dates",
        action="store_true",
        help="take dates from incomplete records too",
    )
    option(
        [_load],
        "--strict-genres",
        action="store_true",
        help="quarantine over-long genre names",
    )
    option([_load, _backfill], "--retries", type=int, default=5)
    option(
        [_load, _backfill], "--retry-wait", type=float, default=60, metavar="SECONDS"
    )
    option([_reset], "namespace")
    option([_peek], "path")
    option([_peek], "--infer", action="store_true", help="infer the column types")
    option([_run], "job", choices=discover_jobs(), metavar="job")
    option(
        [_run, _backfill],
        "dataset",
        help="a folder of Parquet tables, or catalog:NAMESPACE",
    )
    option(
        [_run], "--save", metavar="PATH", help="write the result as a new Parquet table"
    )
    option([_run, _peek], "--rows", type=int, default=20, help="how many rows to show")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, and return the exit status: 1 if the quality gate failed."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)
    settings = dict(setting.partition("=")[::2] for setting in args.conf)
    try:
        args.action(spark or build_session(settings=settings, metastore=True), args)
    except LoadStopped as stop:
        log.info("%s", stop)
    except QualityGateError as error:
        log.error("the quality gate failed: %s", error)
        return 1
    return 0
