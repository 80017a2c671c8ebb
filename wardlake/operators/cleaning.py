"""Clean a table of any schema: impute nulls, deduplicate, then cap outliers.

The order matters. Fill values are computed with duplicates included, deduplication runs on imputed rows,
and IQR fences are computed after deduplication. Duplicates introduced by capping are retained.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, struct
from pyspark.sql.types import (
    BooleanType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from wardlake.functions.columns import (
    aggregate_columns,
    column,
    columns_of_type,
    nan_to_null,
    numeric_columns,
    quoted,
    union_all,
)
from wardlake.functions.numbers import clamp
from wardlake.operators.figures import ColumnStats, GroupedColumnStats
from wardlake.operators.frequencies import compute_modes
from wardlake.operators.quantiles import (
    MAX_VALUES_IN_TASK,
    compute_approx_quantiles,
    compute_exact_quantiles,
)
from wardlake.operators.shape import TableStats, collect_table_stats
from wardlake.sources.scratch import ScratchSpace

# Distance from each quartile to its outlier fence, in interquartile ranges (IQR), and the
# fill value for all-null string columns.
IQR_MULTIPLIER = 1.5
UNKNOWN = "Unknown"

_CATEGORY_TYPES = (StringType, BooleanType, DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class Rules:
    """Configuration for imputation and outlier capping.

    protect: identifier columns, which are neither imputed nor capped. Other numeric columns are cast to double.
    by: grouping columns, which are also protected. Each group is cleaned independently.
    reach: the IQR multiplier that sets the distance from quartile to fence.
    skip_zero_iqr: skip capping for columns with zero IQR, which would otherwise become constant.
    rank_error: if set, use approximate medians and quartiles with this rank error instead of exact ones.
    max_values_in_task: the maximum number of values or statistics held by a single task or broadcast.
    """

    protect: Sequence[str] = ()
    by: Sequence[str] = ()
    reach: float = IQR_MULTIPLIER
    skip_zero_iqr: bool = False
    rank_error: float | None = None
    max_values_in_task: int = MAX_VALUES_IN_TASK

    def measures(self, df: DataFrame) -> list[str]:
        """Return the numeric columns to impute with the median and cap."""
        return numeric_columns(df, {*self.protect, *self.by})

    def categories(self, df: DataFrame) -> list[str]:
        """Return the categorical columns to impute with the mode."""
        return columns_of_type(df, _CATEGORY_TYPES, {*self.protect, *self.by})


@dataclass(frozen=True)
class CleaningResult:
    """The input statistics (``shape``), fill values, deduplicated rows and IQR fences of a cleaning run.

    If the deduplicated rows were materialized, ``n_deduplicated`` is the row count captured during the write.
    """

    shape: TableStats
    fills: ColumnStats
    deduplicated: DataFrame
    fences: ColumnStats
    n_deduplicated: int | None = None

    @property
    def rows(self) -> DataFrame:
        """The cleaned table."""
        return self.fences.with_columns(
            self.deduplicated, _build_capped_columns(self.fences)
        )

    @property
    def distinct_rows(self) -> DataFrame:
        """``rows`` without duplicates introduced by capping. Only rows with a value on a fence need to be shuffled."""
        fence_conditions = []
        for name in self.fences.columns:
            lower = self.fences.of(name, "lower_fence")
            upper = self.fences.of(name, "upper_fence")
            # No value lies between equal fences. The explicit check lets Spark skip the scan for rows inside them.
            fence_conditions.append(
                (lower == upper) | (column(name) <= lower) | (column(name) >= upper)
            )
        on_fence = reduce(
            lambda acc, condition: acc | condition, fence_conditions, lit(False)
        )
        capped_df = self.fences.with_columns(
            self.deduplicated,
            {**_build_capped_columns(self.fences), "_on_fence": on_fence},
        )
        return (
            capped_df.filter("_on_fence IS NOT TRUE")
            .union(capped_df.filter("_on_fence").distinct())
            .drop("_on_fence")
        )


def clean(
    df: DataFrame,
    rules: Rules = Rules(),
    table_stats: TableStats | None = None,
    scratch: ScratchSpace | None = None,
) -> CleaningResult:
    """Impute nulls, deduplicate and cap outliers. The result's ``rows`` property is the cleaned table.

    The number of Spark jobs is independent of the number of columns and groups. If the input is large
    or ``scratch`` is provided, the deduplicated rows are materialized once to avoid repeating the
    shuffle for each consumer. Passing precomputed ``table_stats`` saves a scan.
    """
    input_df = _cast_measures_to_double(df, rules)
    table_stats = table_stats or _collect_input_stats(input_df, rules)
    should_materialize = (
        scratch is not None
        or table_stats.n_rows * len(input_df.columns) > rules.max_values_in_task
    )
    scratch = scratch or ScratchSpace(df.sparkSession)
    fill_values = _compute_fill_values(input_df, rules, table_stats, scratch)
    deduplicated_df = _apply_fill_values(input_df, fill_values).distinct()
    n_deduplicated = None
    if should_materialize:
        # Sorting by group lets a query on one group skip the data pages of the others.
        deduplicated_df, n_deduplicated = scratch.keep_counted(
            deduplicated_df.sortWithinPartitions(*map(quoted, rules.by))
            if rules.by
            else deduplicated_df
        )
    return CleaningResult(
        table_stats,
        fill_values,
        deduplicated_df,
        _compute_fences(deduplicated_df, rules, table_stats, scratch),
        n_deduplicated,
    )


def impute_nulls(df: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Impute numeric columns with the median and categorical columns with the mode (smallest on ties).

    All-null string columns are filled with ``UNKNOWN``; other all-null columns stay null.
    """
    input_df = _cast_measures_to_double(df, rules)
    return _apply_fill_values(
        input_df,
        _compute_fill_values(
            input_df,
            rules,
            _collect_input_stats(input_df, rules),
            ScratchSpace(df.sparkSession),
        ),
    )


def cap_at_fences(df: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Cap outliers at their column's lower and upper IQR fences."""
    input_df = _cast_measures_to_double(df, rules)
    fences = _compute_fences(
        input_df,
        rules,
        collect_table_stats(input_df, rules.by),
        ScratchSpace(df.sparkSession),
    )
    return fences.with_columns(input_df, _build_capped_columns(fences))


def clean_to_fixed_point(
    df: DataFrame, rules: Rules = Rules()
) -> tuple[DataFrame, int]:
    """Impute once, then deduplicate and cap until no duplicates remain. Return the rows and the pass count.

    Every pass but the last removes rows, so the loop terminates. Each pass reads a materialized table.
    """
    scratch = ScratchSpace(df.sparkSession)
    result = clean(df, rules, scratch=scratch)
    n_passes = 1
    while True:
        previous_scratch = scratch
        scratch = ScratchSpace(df.sparkSession)
        distinct_df, n_rows = scratch.keep_counted(result.distinct_rows)
        previous_scratch.close()
        if n_rows == result.n_deduplicated:
            return distinct_df, n_passes
        fences = _compute_fences(distinct_df, rules, result.shape, scratch)
        result = replace(
            result, deduplicated=distinct_df, fences=fences, n_deduplicated=n_rows
        )
        n_passes = n_passes + 1


def clean_and_audit(
    df: DataFrame, rules: Rules = Rules(), tolerance: float = 0.0
) -> tuple[DataFrame, DataFrame]:
    """Clean a table without grouping. Return the cleaned rows and an audit table with one row per measure.

    The audit reports ``fill_value``, ``q1``, ``q3``, imputed nulls (``n_filled``), remaining rows (``n_rows``),
    values capped by more than ``tolerance`` (``n_raised``, ``n_lowered``), ``mean_before`` and ``mean_after``.
    """
    if rules.by:
        raise ValueError("a cleaning by groups cannot be audited")
    input_df = _cast_measures_to_double(df, rules)
    measures = rules.measures(df)
    table_stats = _collect_input_stats(input_df, rules)
    # A column without nulls needs no fill value, but the audit still reports its median.
    result = clean(
        input_df,
        rules,
        replace(table_stats, gaps={**dict.fromkeys(measures, 0), **table_stats.gaps}),
    )

    audit_columns = {
        name: struct(
            result.fills.of(name, "median").cast("double").alias("median"),
            *(
                result.fences.of(name, quartile).cast("double").alias(quartile)
                for quartile in ("q1", "q3")
            ),
            capped.alias("capped"),
            (capped - column(name)).alias("shift"),
        )
        for name, capped in _build_capped_columns(result.fences).items()
    }
    input_metrics = {
        "n_filled": "if(count({0}) > 0, count(*) - count({0}), 0)",
        "mean_before": "avg({0})",
    }
    output_metrics = {
        "fill_value": "max({0}.median)",
        "q1": "max({0}.q1)",
        "q3": "max({0}.q3)",
        "n_rows": "count(*)",
        "n_raised": f"count_if({{0}}.shift > {tolerance}D)",
        "n_lowered": f"count_if({{0}}.shift < -{tolerance}D)",
        "mean_after": "avg({0}.capped)",
    }
    audit_df = aggregate_columns(input_df, measures, input_metrics).join(
        aggregate_columns(
            result.deduplicated.withColumns(audit_columns), measures, output_metrics
        ),
        "column_name",
    )
    return result.rows, audit_df


def with_fences(
    quartiles_df: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add ``lower_fence`` and ``upper_fence`` columns computed from ``q1`` and ``q3``."""
    margin = f"(q3 - q1) * {iqr_multiplier}D"
    return quartiles_df.selectExpr(
        "*", f"q1 - {margin} AS lower_fence", f"q3 + {margin} AS upper_fence"
    )


def _cast_measures_to_double(df: DataFrame, rules: Rules) -> DataFrame:
    """Cast measures to double so that the schema doesn't depend on whether a batch had nulls."""
    dtypes = dict(df.dtypes)
    casts = {
        name: column(name).cast("double")
        for name in rules.measures(df)
        if dtypes[name] != "double"
    }
    return nan_to_null(df).withColumns(casts)


def _collect_input_stats(df: DataFrame, rules: Rules) -> TableStats:
    return collect_table_stats(
        df, rules.by, [*rules.measures(df), *rules.categories(df)]
    )


def _compute_fill_values(
    df: DataFrame, rules: Rules, table_stats: TableStats, scratch: ScratchSpace
) -> ColumnStats:
    measures = [name for name in rules.measures(df) if name in table_stats.gaps]
    categories = [name for name in rules.categories(df) if name in table_stats.gaps]
    keys = [*map(quoted, rules.by), "column_name"]
    stats_dfs = []
    if measures:
        medians_df = _compute_quantiles(
            df, measures, [0.5], rules, table_stats, scratch
        )
        stats_dfs.append(
            medians_df.selectExpr(
                *keys, "quantiles[0] AS median", "string(NULL) AS mode_value"
            )
        )
    if categories:
        modes_df = compute_modes(df, categories, rules.by)
        stats_dfs.append(
            modes_df.selectExpr(*keys, "double(NULL) AS median", "mode_value")
        )
    return (
        _figures(
            measures + categories, union_all(stats_dfs), rules, table_stats, scratch
        )
        if stats_dfs
        else ColumnStats()
    )


def _compute_fences(
    df: DataFrame, rules: Rules, table_stats: TableStats, scratch: ScratchSpace
) -> ColumnStats:
    if not (measures := rules.measures(df)):
        return ColumnStats()
    quartiles_df = _compute_quantiles(
        df, measures, [0.25, 0.75], rules, table_stats, scratch
    ).selectExpr(
        *map(quoted, rules.by),
        "column_name",
        "quantiles[0] AS q1",
        "quantiles[1] AS q3",
    )
    if rules.skip_zero_iqr:
        quartiles_df = quartiles_df.filter("q1 < q3")
    return _figures(
        measures, with_fences(quartiles_df, rules.reach), rules, table_stats, scratch
    )


def _compute_quantiles(
    df: DataFrame,
    columns: list[str],
    probabilities: list[float],
    rules: Rules,
    table_stats: TableStats,
    scratch: ScratchSpace,
) -> DataFrame:
    if rules.rank_error is not None:
        return compute_approx_quantiles(
            df, columns, probabilities, rules.rank_error, rules.by
        )
    return compute_exact_quantiles(
        df,
        columns,
        probabilities,
        rules.by,
        table_stats,
        scratch,
        rules.max_values_in_task,
    )


def _figures(
    columns: list[str],
    stats_df: DataFrame,
    rules: Rules,
    table_stats: TableStats,
    scratch: ScratchSpace,
) -> ColumnStats:
    """Build column statistics. NaNs caused by infinite inputs become null, so imputation and capping ignore them."""
    if not rules.by:
        return ColumnStats(columns, nan_to_null(stats_df))
    is_small = table_stats.n_groups * len(columns) <= rules.max_values_in_task
    return GroupedColumnStats(
        columns, nan_to_null(stats_df), rules.by, is_small, scratch
    )


def _apply_fill_values(df: DataFrame, fill_values: ColumnStats) -> DataFrame:
    dtypes = dict(df.dtypes)

    def impute_column(name: str) -> Column:
        if dtypes[name] == "double":
            return coalesce(quoted(name), fill_values.of(name, "median"))
        if dtypes[name] == "string":
            return coalesce(
                quoted(name), fill_values.of(name, "mode_value"), lit(UNKNOWN)
            )
        return coalesce(
            quoted(name), fill_values.of(name, "mode_value").cast(dtypes[name])
        )

    return fill_values.with_columns(
        df, {name: impute_column(name) for name in fill_values.columns}
    )


def _build_capped_columns(fences: ColumnStats) -> dict[str, Column]:
    return {
        name: clamp(
            column(name), fences.of(name, "lower_fence"), fences.of(name, "upper_fence")
        )
        for name in fences.columns
    }
