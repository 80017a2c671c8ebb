"""Exact and approximate quantiles of multiple columns, for groups of any size.

Both variants return one row per group and column with non-null values: the grouping keys, ``column_name``,
the value count ``n``, and the ``quantiles`` array. Missing values must be null, not NaN.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardlake.functions.columns import (
    aggregate_columns,
    unpivot_non_null,
    quoted,
    union_all,
    with_column_names,
)
from wardlake.operators.joins import lookup_join
from wardlake.operators.shape import TableStats, collect_table_stats
from wardlake.sources.scratch import ScratchSpace

MAX_VALUES_IN_TASK = 1_000_000

# Spark's exact percentile buffers the values of up to this many groups in one task's memory.
_GROUPS_IN_TASK = 128

_LOGARITHMIC_BIN = ("signum(value)", "floor(ln(abs(value)) * 256)")
_LINEAR_BIN = ("floor((value - low) / (high - low) * 65536)",)


def compute_exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    stats: TableStats | None = None,
    scratch: ScratchSpace | None = None,
    max_values_in_task: int = MAX_VALUES_IN_TASK,
) -> DataFrame:
    """Compute each quantile p exactly, interpolating linearly at position (n - 1) * p of the sorted values.

    Small groups use Spark's built-in ``percentile``. Otherwise, the values at the target ranks are
    located with histograms, in a few scans that neither sort nor shuffle the input rows. Pass
    precomputed ``stats`` to skip the scan that selects the strategy.
    """
    stats = stats or collect_table_stats(df, by)
    if (
        min(stats.n_rows, stats.largest_group * _GROUPS_IN_TASK) * len(columns)
        <= max_values_in_task
    ):
        return _aggregate_quantiles(
            df, columns, f"percentile(double({{0}}), {_array_sql(probabilities)})", by
        )
    values_df = unpivot_non_null(df, columns, "double", by)
    group_cols = [*by, "column_no"]
    has_few_ranks = (
        stats.n_groups * len(columns) * 2 * len(probabilities) <= max_values_in_task
    )
    ranks_df = _find_values_at_ranks(
        values_df,
        group_cols,
        probabilities,
        has_few_ranks,
        scratch or ScratchSpace(df.sparkSession),
    )
    return with_column_names(_interpolate(ranks_df, group_cols, probabilities), columns)


def compute_approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute approximate quantiles in one scan, each within ``rank_error`` * n of its true rank."""
    return _aggregate_quantiles(
        df, columns, _sketch_sql("{0}", probabilities, rank_error), by
    )


def quantile_sketch(
    column_name: str, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Return an aggregate that computes a column's approximate quantiles as an array."""
    return F.expr(_sketch_sql(quoted(column_name), probabilities, rank_error))


def _sketch_sql(expr: str, probabilities: Sequence[float], rank_error: float) -> str:
    """Build the ``percentile_approx`` SQL, reserving half the error budget for merging per-task sketches."""
    return f"percentile_approx(double({expr}), {_array_sql(probabilities)}, {math.ceil(2 / rank_error)})"


def _array_sql(probabilities: Sequence[float]) -> str:
    return f"array({', '.join(f'{p}D' for p in probabilities)})"


def _aggregate_quantiles(
    df: DataFrame, columns: Sequence[str], agg_template: str, by: Sequence[str]
) -> DataFrame:
    return aggregate_columns(
        df, columns, {"n": "count({0})", "quantiles": agg_template}, by
    ).filter("n > 0")


def _find_values_at_ranks(
    values_df: DataFrame,
    group_cols: Sequence[str],
    probabilities: Sequence[float],
    has_few_ranks: bool,
    scratch: ScratchSpace,
) -> DataFrame:
    """Refine histograms until each target ``rank`` is in a bin ``[low, high]`` with one distinct value.

    The initial bins are logarithmic, so outliers don't widen them. Each later scan splits only the
    bins that contain a target rank, tracking its offset within the bin in ``place``. Two scans
    are typical, and four exhaust double precision.
    """
    keys = [quoted(name) for name in group_cols]
    ranks_sql = ", ".join(
        f"{round_fn}((n - 1) * {p}D)"
        for p in probabilities
        for round_fn in ("floor", "ceil")
    )
    bins = (
        _build_histogram(values_df, keys, _LOGARITHMIC_BIN)
        .withColumn("n", F.sum("in_cell").over(Window.partitionBy(*keys)))
        .selectExpr("*", f"explode(array_distinct(array({ranks_sql}))) AS rank")
        .selectExpr("*", "rank AS place")
    )
    resolved_bins = []
    while True:
        target_bins = bins.filter(
            "place - before BETWEEN 0 AND in_cell - 1"
        ).selectExpr(
            *keys,
            "n",
            "rank",
            "place - before AS place",
            "cell_low AS low",
            "cell_high AS high",
        )
        target_bins = scratch.hold(target_bins, has_few_ranks)
        resolved_bins.append(target_bins.filter("low = high"))
        if (pending_bins := target_bins.filter("low < high")).isEmpty():
            return union_all(resolved_bins)
        candidates = lookup_join(
            values_df, pending_bins, group_cols, has_few_ranks
        ).filter("value BETWEEN low AND high")
        bins = _build_histogram(candidates, [*keys, "n", "rank", "place"], _LINEAR_BIN)


def _build_histogram(
    values_df: DataFrame, keys: Sequence[str], bin_exprs: Sequence[str]
) -> DataFrame:
    """Return each non-empty bin's range and count, and the cumulative count of preceding bins (``before``)."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("cell_low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        values_df.groupBy(*keys, *map(F.expr, bin_exprs))
        .agg(
            F.expr("count(*) AS in_cell"),
            F.expr("min(value) AS cell_low"),
            F.expr("max(value) AS cell_high"),
        )
        .withColumn("before", F.sum("in_cell").over(cumulative_window) - col("in_cell"))
    )


def _interpolate(
    ranks_df: DataFrame, group_cols: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Interpolate linearly between adjacent ranks, matching Spark's ``percentile`` bit for bit."""

    def quantile_sql(probability: float) -> str:
        pos = f"((n - 1) * {probability}D)"
        lower, upper = (
            f"max(if(rank = {round_fn}({pos}), low, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"if({lower} = {upper}, {lower}, (ceil({pos}) - {pos}) * {lower} + ({pos} - floor({pos})) * {upper})"

    quantiles = F.expr(
        f"array({', '.join(map(quantile_sql, probabilities))}) AS quantiles"
    )
    return ranks_df.groupBy(*map(quoted, group_cols), "n").agg(quantiles)
