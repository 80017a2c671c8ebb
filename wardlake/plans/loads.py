"""Load source files and parsed datasets into a store and report on its contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlake.functions.columns import union_with_label
from wardlake.functions.facility import padded_ccn
from wardlake.functions.numbers import format_count
from wardlake.ingest.inventory import build_compression_report, describe_contents
from wardlake.ingest.load import LoadOptions
from wardlake.ingest.parsed import clean_and_store
from wardlake.ingest.rules import ForeignKeyRule, RowRules, set_aside_invalid_rows
from wardlake.plans.workspace import Workspace
from wardlake.session import create_local_dataframe
from wardlake.sources.catalog import crawl_store, describe_tables, private_database
from wardlake.sources.datasets import (
    FACILITY_DATASETS,
    read_dataset,
    read_raw_dataset,
    drop_arrival_time,
)
from wardlake.sources.loaded import PROVIDER_TABLE, VACCINATION_TABLE, read_loaded_table
from wardlake.sources.scratch import new_run_folder
from wardlake.sources.store import Store

CHECKED_DATASETS = (
    "provider_info",
    "facility_performance",
    "quality_measures",
    "penalties",
    "health_citations",
)


def ingest_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all listed files into a new store and return control totals for reconciliation.

    Returns one row per stored column, with the table's row count, the null count and, if numeric, the sum.
    """
    workspace = Workspace(spark, data_dir)
    workspace.fetch().load()
    return describe_contents(workspace.store)


def ingest_incremental_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files incrementally by delivery run and return the rows added and stored per run and table.

    Every run scans the whole landing folder. Loads are idempotent: files and rows already stored are not re-added.
    """
    workspace = Workspace(spark, data_dir)
    history = []
    for run_no in workspace.run_numbers():
        report = workspace.fetch(run_no).load()
        history += [
            (run_no, table, report.rows_added[table], n_rows)
            for table, n_rows in report.rows_stored.items()
        ]
    return create_local_dataframe(
        spark,
        history,
        "run_no int, table_name string, rows_added bigint, rows_stored bigint",
    )


def ingest_provider_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all provider files and return the provider table that downstream metrics read.

    Each file is cleaned using its own statistics, so a raw row present in two files may be stored in two versions.
    """
    workspace = Workspace(spark, data_dir, PROVIDER_TABLE)
    workspace.fetch().load()
    return read_loaded_table(workspace.store, PROVIDER_TABLE)


def ingest_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load vaccination files with schema drift, committing each separately, and return the resulting table.

    The table schema is the union of all file schemas. Columns missing from a file are null in that file's rows.
    """
    workspace = Workspace(spark, data_dir, VACCINATION_TABLE)
    workspace.fetch().load(LoadOptions(commit_each_file=True))
    return read_loaded_table(workspace.store, VACCINATION_TABLE)


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all listed files, register their tables in the catalog, and return the catalog's column metadata."""
    workspace = Workspace(spark, data_dir)
    workspace.fetch().load()
    with private_database(spark) as database:
        return describe_tables(spark, crawl_store(workspace.store, database))


def storage_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all listed files and compare each table's size on disk with that of its source CSV files."""
    workspace = Workspace(spark, data_dir)
    report = workspace.fetch().load()
    return build_compression_report(
        workspace.store, [file.delivery for file in report.files]
    )


def expected_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all listed files and return the row count of each table in the registry, or 0 if it never arrived."""
    workspace = Workspace(spark, data_dir)
    workspace.fetch().load()
    tables = {
        name: workspace.store.table(name)
        for name in sorted(set(workspace.registry.values()))
    }
    rows = [
        (name, table.version().number > 0, table.read("ccn string").count())
        for name, table in tables.items()
    ]
    return create_local_dataframe(
        spark, rows, "table_name string, has_arrived boolean, n_rows bigint"
    )


def clean_and_store_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply standard cleaning to every parsed dataset, store the results, and return row and cell counts.

    Columns are classified by data type only. Only ``ccn`` and columns ending in ``_id`` are exempt from cleaning.
    """
    datasets = {
        name: drop_arrival_time(read_dataset(spark, data_dir, name))
        for name in FACILITY_DATASETS
    }
    return clean_and_store(datasets, Store(spark, new_run_folder(spark, "cleaned")))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split five datasets into valid and quarantined rows, and return the number of rows written per outcome.

    A valid row must reference a known facility, and any state, citation tag, percentage or other numeric value
    in it must pass validation.
    """
    datasets = {
        name: read_raw_dataset(spark, data_dir, name) for name in CHECKED_DATASETS
    }
    foreign_key_rules = {
        "unknown_facility": ForeignKeyRule(
            "ccn", datasets["provider_info"], padded_ccn
        ),
        "unknown_tag": ForeignKeyRule(
            "tag_code", read_dataset(spark, data_dir, "citation_tags")
        ),
    }
    return set_aside_invalid_rows(
        datasets,
        RowRules(references=foreign_key_rules),
        Store(spark, new_run_folder(spark, "checked")),
    )


def archive_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every parsed dataset, uncleaned, as Snappy Parquet and return the row counts of the written tables."""
    store = Store(spark, new_run_folder(spark, "archive"))
    archived_tables = store.replace_tables(
        {name: read_dataset(spark, data_dir, name) for name in FACILITY_DATASETS}
    )
    row_counts = {
        name: df.selectExpr("count(*) AS n_rows")
        for name, df in archived_tables.items()
    }
    return union_with_label(row_counts, "table_name").withColumn(
        "report", format_count(col("n_rows"), "rows")
    )
