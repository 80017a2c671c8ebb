"""Control totals computed from the stored files, for reconciling a load against its sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, map_from_arrays, try_divide

from wardlake.functions.columns import constant, numeric_columns, quoted, union_all
from wardlake.functions.names import KEY_COLUMN
from wardlake.session import create_local_dataframe, run_concurrently
from wardlake.sources.landing import FILE_MARKER_PREFIX, Delivery
from wardlake.sources.store import Store

_CONTENTS_SCHEMA = (
    "table_name string, column_name string, n_rows bigint, n_null bigint, total double"
)
_TOTALS_SCHEMA = "table_name string, n_files bigint, n_rows bigint, n_facilities bigint, total double"
_COMPRESSION_SCHEMA = (
    "table_name string, n_files bigint, csv_bytes bigint, parquet_bytes bigint"
)


def describe_contents(store: Store) -> DataFrame:
    """Return the row count, null count and sum (if numeric) for each column of each table."""

    def describe_table(name: str) -> DataFrame:
        df = store.table(name).read()
        sum_exprs = {column: f"sum({quoted(column)})" for column in numeric_columns(df)}
        stats_exprs = ", ".join(
            f"struct(count({quoted(column)}) AS n_present, CAST({sum_exprs.get(column, 'NULL')} AS double) AS total)"
            for column in df.columns
        )
        stats_by_column = map_from_arrays(
            constant(df.columns, "array<string>"), "figures"
        )
        return (
            df.selectExpr("count(*) AS n_rows", f"array({stats_exprs}) AS figures")
            .select(
                lit(name).alias("table_name"),
                "n_rows",
                explode(stats_by_column).alias("column_name", "of"),
            )
            .selectExpr(
                "table_name",
                "column_name",
                "n_rows",
                "n_rows - of.n_present AS n_null",
                "of.total",
            )
        )

    stats_dfs = run_concurrently(store.spark, describe_table, store.table_names())
    return union_all(
        [create_local_dataframe(store.spark, [], _CONTENTS_SCHEMA), *stats_dfs]
    )


def describe_totals(store: Store, key_column: str = KEY_COLUMN) -> DataFrame:
    """Return each table's loaded file count, row count, distinct key count and sum of all numeric values."""
    stats_dfs = [create_local_dataframe(store.spark, [], _TOTALS_SCHEMA)]
    for name in store.table_names():
        version = store.table(name).version()
        df = store.table(name).read_version(version)
        n_files = sum(marker.startswith(FILE_MARKER_PREFIX) for marker in version.marks)
        n_keys = (
            f"count(DISTINCT {quoted(key_column)})"
            if key_column in df.columns
            else "0L"
        )
        sums = ", ".join(
            [
                "CAST(NULL AS double)",
                *(f"sum({quoted(column)})" for column in numeric_columns(df)),
            ]
        )
        total = f"aggregate(array({sums}), CAST(NULL AS double), (total, part) -> coalesce(total + part, total, part))"
        stats_df = df.selectExpr(
            "count(*) AS n_rows", f"{n_keys} AS n_facilities", f"{total} AS total"
        )
        stats_dfs.append(
            stats_df.withColumns({"table_name": lit(name), "n_files": lit(n_files)})
        )
    return union_all(stats_dfs)


def build_compression_report(store: Store, deliveries: Sequence[Delivery]) -> DataFrame:
    """Return each table's source CSV and Parquet sizes in bytes, and the fraction of space saved."""
    rows = []
    for name in store.table_names():
        sizes = [
            delivery.size_bytes
            for delivery in deliveries
            if delivery.table_name == name
        ]
        rows.append((name, len(sizes), sum(sizes), store.table(name).size_bytes()))
    sizes = create_local_dataframe(store.spark, rows, _COMPRESSION_SCHEMA)
    return sizes.withColumn("reduction", 1 - try_divide("parquet_bytes", "csv_bytes"))
