"""Correlation and regression over all row pairs that share a join key, without materializing the pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from wardlake.functions.columns import quoted


def compute_moments_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, suffix: str
) -> DataFrame:
    """Compute the count, mean, variance, min and max of non-null values per key, in columns ending in ``suffix``."""
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias(f"n_{suffix}"),
            exact_mean(value_col).alias(f"mean_{suffix}"),
            var_pop(value_col).alias(f"var_{suffix}"),
            F.min(value_col).alias(f"min_{suffix}"),
            F.max(value_col).alias(f"max_{suffix}"),
        )
    )


def exact_mean(value_col: str) -> Column:
    """Return a mean aggregate that avoids floating-point error when all values are equal."""
    return when(
        F.min(value_col) == F.max(value_col), F.min(value_col).cast("double")
    ).otherwise(avg(value_col))


def compute_pair_moments(
    x_df: DataFrame,
    x: str,
    y_df: DataFrame,
    y: str,
    join_key: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute moments of (x, y) over the inner join of both inputs on ``join_key``, per ``by`` group of ``y_df``.

    Null values are ignored. Returns ``n_pairs``, ``mean_x``, ``mean_y``, the Pearson
    ``correlation`` (null if either value is constant) and the least-squares ``slope`` of y on x
    (null if x is constant). Without ``by``, the result has exactly one row.

    Each side is pre-aggregated by key before the join, so a key with a rows on one side and b on
    the other costs a + b rather than a * b. Keys of equal weight a * b are then pooled with Spark's
    numerically stable aggregates, and the few resulting pools are combined around the overall mean.
    """
    key_moments = compute_moments_per_key(y_df, [join_key, *by], y, "y").join(
        compute_moments_per_key(x_df, [join_key], x, "x"), join_key
    )
    pooled_moments = key_moments.groupBy(*by, F.expr("n_x * n_y").alias("weight")).agg(
        F.expr("sum(n_x * n_y) AS n"),
        F.expr("avg(mean_x) AS x"),
        F.expr("avg(mean_y) AS y"),
        F.expr("var_pop(mean_x) + avg(var_x) AS xx"),
        F.expr("var_pop(mean_y) + avg(var_y) AS yy"),
        F.expr("covar_pop(mean_x, mean_y) AS xy"),
        F.expr("min(min_x) AS min_x"),
        F.expr("max(max_x) AS max_x"),
        F.expr("min(min_y) AS min_y"),
        F.expr("max(max_y) AS max_y"),
    )
    group_moments = pooled_moments.groupBy(*by).agg(
        F.expr("coalesce(sum(n), 0) AS n_pairs"),
        F.expr("sum(n * x) / sum(n) AS mean_x"),
        F.expr("sum(n * y) / sum(n) AS mean_y"),
        F.expr("min(min_x) < max(max_x) AS x_varies"),
        F.expr("min(min_y) < max(max_y) AS y_varies"),
        collect_list(struct("n", "x", "y", "xx", "yy", "xy")).alias("pools"),
    )
    sxx = _sum_centered_products("x", "x")
    syy = _sum_centered_products("y", "y")
    sxy = _sum_centered_products("x", "y")
    return group_moments.select(
        *by,
        "n_pairs",
        "mean_x",
        "mean_y",
        when(F.expr("x_varies AND y_varies"), try_divide(sxy, sqrt(sxx * syy))).alias(
            "correlation"
        ),
        when(col("x_varies"), try_divide(sxy, sxx)).alias("slope"),
    )


def correlation(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate over rows where both values are non-null; null if either is constant.

    On a constant column, Spark's ``corr`` either fails in ANSI mode or returns floating-point noise.
    """
    return F.expr(correlation_sql(quoted(x), quoted(y)))


def correlation_sql(x: str, y: str, clauses: str = "") -> str:
    """Build SQL for the ``correlation`` of two expressions. ``clauses`` holds any FILTER and OVER clauses."""
    paired_x = f"if(({y}) IS NULL, NULL, {x})"
    paired_y = f"if(({x}) IS NULL, NULL, {y})"
    both_vary = " AND ".join(
        f"min({expr}){clauses} < max({expr}){clauses}" for expr in (paired_x, paired_y)
    )
    stddev_product = (
        f"stddev_pop({paired_x}){clauses} * stddev_pop({paired_y}){clauses}"
    )
    return f"if({both_vary}, try_divide(covar_pop({x}, {y}){clauses}, {stddev_product}), NULL)"


def _sum_centered_products(a: str, b: str) -> Column:
    """Sum (a - mean_a) * (b - mean_b) over all pairs by adding the within-pool and between-pool terms."""
    pool_term = (
        f"pool.n * (pool.{a}{b} + (pool.{a} - mean_{a}) * (pool.{b} - mean_{b}))"
    )
    return F.expr(f"aggregate(pools, 0D, (total, pool) -> total + {pool_term})")
