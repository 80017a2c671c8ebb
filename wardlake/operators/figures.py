"""Column statistics that are computed once and reused in row-level expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, lit, map_from_entries, struct

from wardlake.functions.columns import quoted
from wardlake.operators.joins import lookup_join
from wardlake.sources.scratch import ScratchSpace


class ColumnStats:
    """Table-wide statistics for ``columns``, inlined into query plans as literals.

    ``stats_df`` has one row per ``column_name`` and one column per statistic. Missing columns have null statistics.
    """

    def __init__(self, columns: Sequence[str] = (), stats_df: DataFrame | None = None):
        self.columns = columns
        self._rows = (
            {}
            if stats_df is None
            else {row.column_name: row.asDict() for row in stats_df.collect()}
        )

    def of(self, column_name: str, stat_name: str) -> Column:
        """Return one statistic of a column as an expression for use in ``with_columns``."""
        return lit(self._rows.get(column_name, {}).get(stat_name))

    def with_columns(self, df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Apply ``df.withColumns(columns)`` with expressions that may reference these statistics."""
        return df.withColumns(dict(columns))


class GroupedColumnStats(ColumnStats):
    """Per-group column statistics, joined to the input rows on the ``by`` columns.

    ``is_small`` indicates that the statistics are known to be small enough to broadcast.
    """

    def __init__(
        self,
        columns: Sequence[str],
        stats_df: DataFrame,
        by: Sequence[str],
        is_small: bool,
        scratch: ScratchSpace,
    ):
        super().__init__(columns)
        self._by, self._is_small = by, is_small
        self._holders = {
            name: f"_figures_{index}" for index, name in enumerate(columns)
        }
        stats_struct = struct(
            *(name for name in stats_df.columns if name not in (*by, "column_name"))
        )
        stats_by_column = map_from_entries(
            collect_list(struct("column_name", stats_struct))
        )
        agg_exprs = [
            stats_by_column[name].alias(alias) for name, alias in self._holders.items()
        ]
        self._per_group = scratch.hold(
            stats_df.groupBy(*map(quoted, by)).agg(*agg_exprs), is_small
        )

    def of(self, column_name: str, stat_name: str) -> Column:
        return col(f"{self._holders[column_name]}.{stat_name}")

    def with_columns(self, df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        joined_df = lookup_join(df, self._per_group, self._by, self._is_small)
        return joined_df.withColumns(dict(columns)).drop(*self._holders.values())
