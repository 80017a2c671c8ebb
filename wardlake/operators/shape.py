"""Table statistics that operators use to choose a safe execution strategy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlake.functions.columns import quoted


@dataclass(frozen=True)
class TableStats:
    """Upper bounds on table and group sizes, plus null counts (``gaps``) for the columns that contain nulls."""

    n_rows: int
    n_groups: int
    largest_group: int
    gaps: Mapping[str, int]


def collect_table_stats(
    df: DataFrame, by: Sequence[str] = (), columns: Sequence[str] = ()
) -> TableStats:
    """Count the rows, the ``by`` groups and the nulls in ``columns`` in a single scan."""
    non_null_counts = [
        expr(f"count({quoted(name)}) AS _present_{index}")
        for index, name in enumerate(columns)
    ]
    group_counts = df.groupBy(*map(quoted, by)).agg(
        expr("count(*) AS _rows"), *non_null_counts
    )
    n_rows, n_groups, max_group_size, *null_counts = group_counts.selectExpr(
        "sum(_rows)",
        "count(*)",
        "max(_rows)",
        *(f"sum(_rows - _present_{index})" for index in range(len(columns))),
    ).first()
    return TableStats(
        n_rows or 0,
        n_groups,
        max_group_size or 0,
        {name: n for name, n in zip(columns, null_counts, strict=True) if n},
    )
