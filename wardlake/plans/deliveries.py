"""List, read and validate CSV files in the landing folder without loading them into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit

from wardlake.functions.facility import padded_ccn
from wardlake.ingest.profile import describe_columns, profile_files
from wardlake.ingest.rows import apply_declared_schema, select_text_columns
from wardlake.ingest.validation import validate_deliveries
from wardlake.plans.workspace import Workspace
from wardlake.sources.csv_records import read_records
from wardlake.sources.datasets import read_datasets
from wardlake.sources.file_store import filter_csv_files, route_files, with_sizes
from wardlake.sources.loaded import (
    PERFORMANCE_TABLE,
    PROVIDER_TABLE,
    get_expected_schema,
)
from wardlake.sources.store import DEFAULT_PREFIX


def list_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files the next load would ingest, with their sizes and target table keys.

    A file is listed if it has the CSV MIME type, is directly in the landing folder and is not trashed.
    """
    files, records, registry = read_datasets(
        spark, data_dir, "landing_files", "landing_records", "dataset_registry"
    )
    table_key = concat(lit(DEFAULT_PREFIX), "table_name").alias("table_key")
    listing = with_sizes(route_files(filter_csv_files(files), registry), records)
    return listing.select("file_id", "file_name", "size_bytes", "registered", table_key)


def volume_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, unregistered file count and total bytes for each target table."""
    return (
        list_csv_files(spark, data_dir)
        .groupBy("table_key")
        .agg(
            count("*").alias("n_files"),
            count_if(~col("registered")).alias("n_unregistered"),
            F.sum("size_bytes").alias("size_bytes"),
        )
    )


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of the provider files, for tracing a stored value back to its source.

    All fields remain strings, under short column names. Values are unchanged, except that enclosing quotes
    are stripped and missing-value tokens become null.
    """
    deliveries = Workspace(spark, data_dir, PROVIDER_TABLE).fetch().deliveries()
    return select_text_columns(
        read_records(spark, deliveries),
        deliveries,
        get_expected_schema(PROVIDER_TABLE).names,
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred type and missing-value count for each column of each listed file.

    This shows where a single non-numeric value, such as '<11', makes a numeric column infer as a string.
    """
    deliveries = Workspace(spark, data_dir).fetch().deliveries()
    return describe_columns(
        spark, profile_files(read_records(spark, deliveries), deliveries)
    )


def read_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the performance files with the declared schema, for consumers that need stable types.

    Keys are zero-padded. Non-numeric rates become null and are counted in ``n_unparsed``. A file that is
    missing an expected column raises an error.
    """
    deliveries = Workspace(spark, data_dir, PERFORMANCE_TABLE).fetch().deliveries()
    typed_df = apply_declared_schema(
        read_records(spark, deliveries),
        deliveries,
        get_expected_schema(PERFORMANCE_TABLE),
    )
    return typed_df.withColumn("ccn", padded_ccn())


def validate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a pre-load data quality report for each listed file.

    The report counts blank, malformed and short records, rows with a missing key, and columns added or
    removed since the table's previous file. Malformed records are quarantined.
    """
    workspace = Workspace(spark, data_dir).fetch()
    return validate_deliveries(workspace.deliveries(), workspace.store.quarantine())
