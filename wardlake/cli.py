"""The command line: ``python -m wardlake <command>``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.names import KEY_COLUMN
from wardlake.ingest.load import LoadOptions, load_folder
from wardlake.ingest.validation import validate_deliveries
from wardlake.operators.cleaning import Rules
from wardlake.plans import (
    deliveries,
    estimates,
    extracts,
    indicators,
    loads,
    oversight,
    quality,
    releases,
    reports,
    streams,
)
from wardlake.reporting.dashboard import refresh_dashboard
from wardlake.reporting.sql_script import metrics_script, run_query, run_script
from wardlake.session import build_session, child_session
from wardlake.sources.catalog import crawl_store, describe_tables
from wardlake.sources.landing import list_deliveries
from wardlake.sources.loaded import PERFORMANCE_TABLE, PROVIDER_TABLE
from wardlake.sources.store import DEFAULT_PREFIX, Store, StoredTable
from wardlake.streaming.loading import watch_folder
from wardlake.streaming.runner import AVAILABLE_NOW

_JOB_MODULES = (
    deliveries,
    loads,
    quality,
    releases,
    indicators,
    oversight,
    reports,
    streams,
    estimates,
    extracts,
)


def get_jobs_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The jobs of ``wardlake.plans``, by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, and only then start Spark and run the command."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in get_jobs_by_name().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardlake").setLevel(logging.INFO)
    args.handler(build_session(f"wardlake {args.command}"), args)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean the new CSV files of a landing folder and merge them into the store."""
    load_folder(
        spark,
        args.landing,
        args.store,
        args.prefix,
        args.registry,
        _build_load_options(args),
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files as they arrive in a landing folder."""
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW
    watch_folder(
        spark,
        args.landing,
        args.store,
        args.checkpoint,
        args.prefix,
        args.registry,
        _build_load_options(args),
        trigger,
    ).awaitTermination()


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the CSV files of a landing folder, and quarantine their bad records."""
    landed = list_deliveries(spark, args.landing, args.registry)
    report = validate_deliveries(
        landed, Store(spark, args.store, args.prefix).quarantine(), args.key_columns
    )
    report.show(len(landed), truncate=False)


def _crawl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register every stored table in a database, and list the columns."""
    columns = describe_tables(
        spark, crawl_store(Store(spark, args.store, args.prefix), args.database)
    )
    columns.show(columns.count(), truncate=False)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small writes of every stored table, and list the folders that are no longer in use."""
    store = Store(spark, args.store, args.prefix)
    for name in store.table_names():
        print(f"{name}: merged {store.table(name).compact()} writes")
        for folder in store.table(name).unused_folders():
            print(f"unused: {folder}")


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL script, by default the standard metrics, and save each result."""
    _crawl_if_requested(spark, args)
    session = child_session(spark)
    session.catalog.setCurrentDatabase(args.database)
    _preview(run_script(session, args.script or metrics_script(), args.output))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one SQL statement, and save its result."""
    _crawl_if_requested(spark, args)
    run_query(spark, args.statement, args.database, args.output).show()


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the tables behind the dashboard."""
    _crawl_if_requested(spark, args)
    _preview(
        refresh_dashboard(
            spark,
            args.database,
            args.output,
            args.provider_table,
            args.performance_table,
        )
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named job on a folder of datasets."""
    result = get_jobs_by_name()[args.job](spark, args.data)
    if args.output:
        table = StoredTable(spark, args.output)
        table.replace(result)
        result = table.read()
    _preview({args.job: result})


def _build_load_options(args: argparse.Namespace) -> LoadOptions:
    return LoadOptions(
        args.key_columns,
        Rules(skip_zero_iqr=args.skip_zero_iqr, rank_error=args.rank_error),
    )


def _crawl_if_requested(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.store:
        crawl_store(Store(spark, args.store, args.prefix), args.database)


def _preview(results: dict[str, DataFrame]) -> None:
    for name, result in results.items():
        print(name)
        result.show()


def _file_text(path: str) -> str:
    try:
        return Path(path).read_text(encoding="utf-8")
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _registry(path: str) -> dict[str, str]:
    return {
        file_name.lower(): table
        for file_name, table in json.loads(_file_text(path)).items()
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlake", description="Load, clean and analyse nursing home data."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(handler: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        added.set_defaults(handler=handler)
        return added

    load, watch, validate = map(command, (_load, _watch, _validate))
    crawl, compact, sql, query, dashboard = map(
        command, (_crawl, _compact, _sql, _query, _dashboard)
    )
    for each in (load, watch, validate):
        each.add_argument("--landing", required=True, help="folder of CSV files")
        each.add_argument(
            "--registry",
            type=_registry,
            help="JSON file that maps file names to table names",
        )
        each.add_argument(
            "--key-columns",
            nargs="*",
            type=str.lower,
            default=[KEY_COLUMN],
            help="identifier headers",
        )
    for each in (load, watch, validate, crawl, compact):
        each.add_argument("--store", required=True, help="root of the stored tables")
    for each in (sql, query, dashboard):
        each.add_argument(
            "--store",
            help="register this store's tables first; needed without a metastore",
        )
        each.add_argument(
            "--output", required=True, help="folder for the result tables"
        )
    for each in (load, watch, validate, crawl, compact, sql, query, dashboard):
        each.add_argument(
            "--prefix",
            default=DEFAULT_PREFIX,
            help="what precedes a table's name in the store",
        )
    for each in (load, watch):
        each.add_argument(
            "--skip-zero-iqr",
            action="store_true",
            help="don't cap a column whose quartiles are equal",
        )
        each.add_argument(
            "--rank-error",
            type=float,
            help="use approximate quantiles with this error, such as 0.001",
        )
    for each in (crawl, sql, query, dashboard):
        each.add_argument(
            "--database", required=True, help="catalog database of the tables"
        )
    watch.add_argument(
        "--checkpoint", required=True, help="shared folder for the stream's progress"
    )
    watch.add_argument(
        "--every", help="keep running and look this often, such as '1 minute'"
    )
    sql.add_argument("--script", type=_file_text, help="file of SQL statements")
    query.add_argument("statement", help="SQL text")
    dashboard.add_argument("--provider-table", default=PROVIDER_TABLE)
    dashboard.add_argument("--performance-table", default=PERFORMANCE_TABLE)

    run = command(_run)
    run.add_argument(
        "job", choices=get_jobs_by_name(), metavar="job", help="see the jobs command"
    )
    run.add_argument("--data", required=True, help="folder of Parquet datasets")
    run.add_argument("--output", help="location of a table to save the result in")
    commands.add_parser("jobs", help="List the named jobs.")
    return parser
