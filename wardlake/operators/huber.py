"""Robust linear regression per group, minimizing the total Huber loss.

All groups are fitted together. Each iteration is one aggregation that reduces the points to a few
sums per group, so groups can be arbitrarily large. Coefficients are stored as DataFrame rows and
updated with column expressions, so there is no limit on the number of groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_prepend,
    col,
    expr,
    lit,
    min_by,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from wardlake.functions.columns import union_all
from wardlake.operators.joins import lookup_join
from wardlake.sources.scratch import ScratchSpace

MAX_BROADCAST_GROUPS = 100_000

# Weights applied to outliers in the Hessian. At 1 the step is iteratively reweighted least squares, which
# descends safely; near 0 it is a Newton step, which converges exactly. Each scan evaluates every factor.
_DAMPING_FACTORS = (1.0, 0.3, 0.1, 0.02, 1e-3, 1e-5, 1e-8)
_ABSOLUTE_TOLERANCE = 1e-13


def fit_huber_regression(
    points_df: DataFrame,
    group_column: str,
    delta: float,
    min_weight: int = 2,
    relative_tolerance: float = 1e-5,
    grids: DataFrame | None = None,
    max_broadcast_groups: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Regress ``y`` on ``x`` over points weighted by ``weight`` and any ``grids`` from ``build_weighted_pairs``.

    The loss for a residual r is r * r / 2 up to ``delta`` and linear beyond. Returns ``n`` (the total
    weight), ``intercept``, ``slope`` and ``loss`` for each non-null group with a total weight of at least
    ``min_weight`` and at least two distinct x values. A group has converged when its relative duality
    gap is within ``relative_tolerance``, or when no step reduces its loss.
    """
    spark = points_df.sparkSession
    with ScratchSpace(spark) as scratch:
        points_df = scratch.keep(
            points_df.selectExpr(f"{group_column} AS key", "x", "y", "weight").filter(
                "key IS NOT NULL"
            )
        )
        if grids is not None:
            grids = scratch.keep(grids.withColumnRenamed(group_column, "key"))
        all_points_df = (
            points_df
            if grids is None
            else points_df.unionByName(_summarize_grids_as_points(grids))
        )
        groups_df, n_active = scratch.keep_counted(
            _initialize_fits(all_points_df, min_weight)
        )
        exceeds_tolerance = (
            col("loss") - _dual_lower_bound(delta)
            > relative_tolerance * col("loss") + _ABSOLUTE_TOLERANCE
        )
        converged_dfs = []
        while n_active or not converged_dfs:
            is_small = n_active <= max_broadcast_groups
            best_candidates_df = (
                lookup_join(
                    _evaluate_candidates(points_df, grids, groups_df, is_small, delta),
                    groups_df,
                    ["key"],
                    is_small,
                )
                .groupBy("key")
                .agg(min_by(struct("*"), struct("loss", "trial")).alias("line"))
                .select("line.*")
            )
            # After the first iteration, trial 0 is the previous iteration's fit.
            is_active = expr("trial > 0 OR size(trials) = 1") & exceeds_tolerance
            fits_df, n_active = scratch.keep_summed(
                best_candidates_df.withColumn("is_open", is_active), col("is_open")
            )
            converged_dfs.append(fits_df.filter("NOT is_open"))
            groups_df = fits_df.filter("is_open").select(
                "key", "n", "centre", "width", _damped_newton_steps().alias("trials")
            )
        output_columns = (
            f"key AS {group_column}",
            "n",
            "level - slope * centre AS intercept",
            "slope",
            "loss",
        )
        return ScratchSpace(spark).keep(
            union_all(converged_dfs).selectExpr(*output_columns)
        )


def _initialize_fits(points_df: DataFrame, min_weight: int) -> DataFrame:
    """Compute each group's total weight, x mean (``centre``), x range (``width``) and an initial constant fit at mean y."""
    return (
        points_df.groupBy("key")
        .agg(
            expr("sum(weight) AS n"),
            expr("sum(weight * x) / sum(weight) AS centre"),
            expr("max(x) - min(x) AS width"),
            expr(
                "array(struct(sum(weight * y) / sum(weight) AS level, 0D AS slope)) AS trials"
            ),
        )
        .filter((col("n") >= min_weight) & (col("width") > 0))
    )


def _summarize_grids_as_points(grids: DataFrame) -> DataFrame:
    """Reduce the grids to points with the same total weight, means and x range."""
    return (
        grids.withColumn("n_y", expr("aggregate(ys, 0L, (n, y) -> n + y.weight)"))
        .withColumn(
            "y",
            expr("aggregate(ys, 0D, (total, y) -> total + y.weight * y.value) / n_y"),
        )
        .selectExpr("key", "y", "n_y", "inline(xs)")
        .selectExpr("key", "value AS x", "y", "weight * n_y AS weight")
    )


def _evaluate_candidates(
    points_df: DataFrame,
    grids: DataFrame | None,
    groups_df: DataFrame,
    is_small: bool,
    delta: float,
) -> DataFrame:
    """Compute the loss, gradient and Hessian of each candidate fit, defined by its ``level`` at mean x and its ``slope``.

    Sums run over segments: pairs that share a ``y`` and whose residuals are all within ``delta``, or all beyond it on
    the same side. ``d`` and ``variance`` are the mean and variance of a segment's centred x; a single point has variance 0.
    """

    def join_candidates(df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            df, groups_df.select("key", "centre", "trials"), ["key"], is_small
        )
        return joined_df.selectExpr(
            *df.columns, "centre", "posexplode(trials) AS (trial, line)"
        ).select("*", "line.*")

    segments_df = join_candidates(points_df).selectExpr(
        "key",
        "trial",
        "level",
        "slope",
        "y",
        "double(weight) AS weight",
        "x - centre AS d",
        "0D AS variance",
    )
    if grids is not None:
        segments_df = segments_df.union(
            _aggregate_grid_segments(
                join_candidates(grids), delta, segments_df.schema.toNullable()
            )
        )
    return (
        segments_df.selectExpr(
            "*",
            "y - level - slope * d AS r",
            "d * d + variance AS dd",
            "slope * variance AS tilt",
        )
        .selectExpr(
            "*",
            f"greatest(-{delta}D, least({delta}D, r)) AS pull",
            f"if(abs(r) <= {delta}D, weight, 0D) AS near",
            f"if(abs(r) <= {delta}D, 0D, weight * {delta}D / abs(r)) AS far",
        )
        .groupBy("key", "trial", "level", "slope")
        .agg(
            expr(
                "sum(weight * pull * (r - pull / 2) + near * slope * tilt / 2) AS loss"
            ),
            expr("sum(weight * pull * pull + near * slope * tilt) AS pull_squared"),
            expr("sum(weight * dd) AS d_squared"),
            expr(
                "array(sum(weight * pull), sum(weight * pull * d - near * tilt)) AS descent"
            ),
            expr("array(sum(weight * r), sum(weight * (r * d - tilt))) AS residual"),
            expr("array(sum(near), sum(near * d), sum(near * dd)) AS near_curvature"),
            expr("array(sum(far), sum(far * d), sum(far * dd)) AS far_curvature"),
        )
    )


def _aggregate_grid_segments(
    grids: DataFrame, delta: float, schema: StructType
) -> DataFrame:
    """Split each grid's x values into three segments per y using binary search and prefix sums, avoiding a cross join."""
    column_names = schema.names

    def unpack_values_and_weights(grid_axis):
        return [field.to_numpy() for field in grid_axis.values.flatten()]

    def build_segments(grid):
        (x, x_weights), (y, y_weights) = unpack_values_and_weights(
            grid["xs"]
        ), unpack_values_and_weights(grid["ys"])
        d = x - grid["centre"].as_py()
        predictions = grid["level"].as_py() + grid["slope"].as_py() * d
        order = np.argsort(predictions)
        prefix_sums = np.pad(
            (x_weights * [d**0, d, d * d])[:, order].cumsum(axis=1), [(0, 0), (1, 0)]
        )
        boundaries = np.searchsorted(
            predictions[order], y[:, None] + [-np.inf, -delta, delta, np.inf]
        )
        segment_sums = np.diff(prefix_sums[:, boundaries]).reshape(3, -1)
        non_empty_indices = segment_sums[0].nonzero()[0]
        (n, sum_d, sum_d_squared), y_indices = (
            segment_sums[:, non_empty_indices],
            non_empty_indices // 3,
        )
        candidate_columns = [
            pa.repeat(grid[name], len(y_indices))
            for name in ("key", "trial", "level", "slope")
        ]
        variance = np.maximum(sum_d_squared / n - (sum_d / n) ** 2, 0)
        return pa.record_batch(
            [
                *candidate_columns,
                y[y_indices],
                y_weights[y_indices] * n,
                sum_d / n,
                variance,
            ],
            column_names,
        )

    def segment_batches(batches):
        for batch in batches:
            yield from map(build_segments, batch.to_struct_array())

    return grids.mapInArrow(segment_batches, schema)


def _damped_newton_steps() -> Column:
    """Return the current fit and a candidate per damping factor, solving each 2x2 Newton system by Cramer's rule."""
    level, slope, descent = map(col, ("level", "slope", "descent"))

    def apply_step(damping: Column) -> Column:
        a, b, c = (
            col("near_curvature")[i] + damping * col("far_curvature")[i]
            for i in range(3)
        )
        level_numerator = c * descent[0] - b * descent[1]
        slope_numerator = a * descent[1] - b * descent[0]
        determinant = a * c - b * b
        candidate = struct(
            (level + level_numerator / determinant).alias("level"),
            (slope + slope_numerator / determinant).alias("slope"),
        )
        return when(determinant > 0, candidate)

    candidates = array_compact(transform(lit(list(_DAMPING_FACTORS)), apply_step))
    return array_distinct(array_prepend(candidates, struct(level, slope)))


def _dual_lower_bound(delta: float) -> Column:
    """Return the dual lower bound on the loss, sum(u * r - u * u / 2), for u within ``delta`` and orthogonal to 1 and x.

    A feasible u is built by removing the linear trend from the clipped residuals and scaling them down.
    """
    descent, residual, clipped_sum_squares = map(
        col, ("descent", "residual", "pull_squared")
    )
    trend_level = descent[0] / col("n")
    trend_slope = descent[1] / col("d_squared")
    scale = delta / (delta + F.abs(trend_level) + F.abs(trend_slope) * col("width"))
    u_times_r = (
        col("loss")
        + clipped_sum_squares / 2
        - trend_level * residual[0]
        - trend_slope * residual[1]
    )
    u_squared = (
        clipped_sum_squares - trend_level * descent[0] - trend_slope * descent[1]
    )
    return scale * u_times_r - scale * scale * u_squared / 2
