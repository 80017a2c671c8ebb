"""Register stored tables in the Spark catalog so they can be queried by name in SQL."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlake.functions.columns import quoted
from wardlake.session import create_local_dataframe
from wardlake.sources.filesystem import escape_glob, unique_name
from wardlake.sources.scratch import new_run_folder
from wardlake.sources.store import Store


def catalog_name(name: str) -> str:
    """Lowercase ``name`` and replace characters that are invalid in catalog identifiers with underscores."""
    return re.sub(r"[^a-z0-9_]", "_", name.lower())


def qualified_name(database: str, table: str) -> str:
    """Return the quoted ``database.table`` identifier of a registered table."""
    return f"{quoted(database)}.{quoted(catalog_name(table))}"


def register_table(
    spark: SparkSession, database: str, table: str, location: str, schema: StructType
) -> str:
    """Create or replace an external Parquet table and return its qualified name. Data files are not modified."""
    name = qualified_name(database, table)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} exists and is not an external table; it is left as it is"
            )
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=location, source="parquet", schema=schema)
    return name


def crawl_store(store: Store, database: str) -> dict[str, str]:
    """Register every stored table with its current schema and return the qualified names, keyed by table.

    If names collide after ``catalog_name`` sanitizes them, those that it changed get a checksum suffix.
    """
    table_names = store.table_names()
    alias_counts = Counter(map(catalog_name, table_names))
    store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    registered = {}
    for name in table_names:
        alias = catalog_name(name)
        if alias != name and alias_counts[alias] > 1:
            alias += f"_{zlib.crc32(name.encode()):08x}"
        table = store.table(name)
        registered[name] = register_table(
            store.spark,
            database,
            alias,
            escape_glob(table.path),
            table.version().schema,
        )
    return registered


def describe_tables(spark: SparkSession, registered: Mapping[str, str]) -> DataFrame:
    """Return catalog metadata for the tables registered by ``crawl_store``, one row per column."""
    rows = [
        (table, column, position, data_type)
        for table, name in registered.items()
        for position, (column, data_type) in enumerate(
            spark.table(name).dtypes, start=1
        )
    ]
    return create_local_dataframe(
        spark,
        rows,
        "table_name string, column_name string, position int, data_type string",
    )


@contextmanager
def private_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary database for one job's external tables, yield its name and drop it on exit."""
    database = catalog_name(unique_name("wardlake"))
    location = (
        new_run_folder(spark, "database").replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    try:
        yield database
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
