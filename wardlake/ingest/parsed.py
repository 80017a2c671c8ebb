"""Clean and store already-parsed deliveries with arbitrary schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wardlake.operators.cleaning import Rules, clean
from wardlake.operators.merge import merge_distinct
from wardlake.operators.shape import TableStats
from wardlake.session import create_local_dataframe, run_concurrently
from wardlake.sources.scratch import ScratchSpace
from wardlake.sources.store import Store

_REPORT_SCHEMA = """
    table_name string, rows_read bigint, cells_filled bigint, rows_deduplicated bigint, rows_stored bigint"""


def identifier_columns(df: DataFrame) -> list[str]:
    """Return the identifier column names: ``ccn`` and any ending in ``_id``."""
    return [name for name in df.columns if name == "ccn" or name.endswith("_id")]


def clean_and_store(deliveries: Mapping[str, DataFrame], store: Store) -> DataFrame:
    """Clean each delivery, merge it into the table of the same name, and return one row of load metrics per table."""

    def load_table(name: str) -> tuple:
        df, table = deliveries[name], store.table(name)
        with ScratchSpace(store.spark) as scratch:
            result = clean(df, Rules(protect=identifier_columns(df)), scratch=scratch)
            merge_distinct(table, result.distinct_rows, is_distinct=True)
        n_filled = _count_filled_cells(df, result.shape)
        return (
            name,
            result.shape.n_rows,
            n_filled,
            result.n_deduplicated,
            table.version().n_rows,
        )

    return create_local_dataframe(
        store.spark,
        run_concurrently(store.spark, load_table, deliveries),
        _REPORT_SCHEMA,
    )


def _count_filled_cells(df: DataFrame, stats: TableStats) -> int:
    """Count imputed cells. All missing values are imputed, except in non-string columns that have no values."""
    dtypes = dict(df.dtypes)
    return sum(
        n
        for name, n in stats.gaps.items()
        if n < stats.n_rows or dtypes[name] == "string"
    )
