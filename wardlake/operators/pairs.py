"""Build a compact, weighted representation of all value pairs that share a join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, expr, pmod, xxhash64

from wardlake.operators.joins import salted_join
from wardlake.sources.scratch import ScratchSpace

MAX_POINTS_PER_Y = 32
MAX_GRID_SIDE = 50_000


def build_weighted_pairs(
    x_df: DataFrame,
    y_df: DataFrame,
    join_key: str,
    group_col: str,
    max_points_per_y: int = MAX_POINTS_PER_Y,
    max_grid_side: int = MAX_GRID_SIDE,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the inner join of ``x_df`` and ``y_df`` on ``join_key`` as weighted points and grids.

    ``x_df`` provides ``x``, and ``y_df`` provides ``group_col`` and ``y``. Rows with nulls are dropped, and
    duplicate counts become weights. Keys with at most ``max_points_per_y`` distinct x values produce
    *points* (``group_col``, ``x``, ``y``, ``weight``). Other keys produce *grids* (``group_col``, ``xs``, ``ys``):
    two bounded arrays of weighted values that represent their Cartesian product. Every pair belongs
    to exactly one point or grid. The second result is None if no key needs a grid.
    """
    x_df = (
        x_df.select(join_key, "x")
        .dropna()
        .groupBy(join_key, "x")
        .agg(count("*").alias("n_x"))
    )
    y_df = (
        y_df.select(join_key, group_col, "y")
        .dropna()
        .groupBy(join_key, group_col, "y")
        .agg(count("*").alias("n_y"))
    )
    hot_keys = (
        x_df.groupBy(join_key)
        .count()
        .filter(col("count") > max_points_per_y)
        .select(join_key)
    )
    grids = None
    if not hot_keys.isEmpty():
        scratch = ScratchSpace(x_df.sparkSession)
        x_df, y_df, hot_keys = map(scratch.keep, (x_df, y_df, hot_keys))
        chunked_dfs = [
            scratch.keep(
                _collect_chunked_values(
                    salted_join(df, hot_keys, [join_key], "left_semi"),
                    keys,
                    value_col,
                    max_grid_side,
                )
            )
            for df, keys, value_col in (
                (x_df, [join_key], "x"),
                (y_df, [join_key, group_col], "y"),
            )
        ]
        grids = salted_join(*chunked_dfs, [join_key], "inner", rows_per_slice=4).select(
            group_col, "xs", "ys"
        )
        x_df = salted_join(x_df, hot_keys, [join_key], "left_anti")
    points = salted_join(y_df, x_df, [join_key]).filter("x IS NOT NULL")
    return points.selectExpr(group_col, "x", "y", "n_x * n_y AS weight"), grids


def _collect_chunked_values(
    df: DataFrame, keys: Sequence[str], value_col: str, max_length: int
) -> DataFrame:
    """Hash-partition each key's values into arrays of up to roughly ``max_length`` elements."""
    chunk_counts = df.groupBy(*keys).agg(
        ceil(count("*") / max_length).alias("n_arrays")
    )
    return (
        salted_join(df, chunk_counts, keys)
        .groupBy(*keys, pmod(xxhash64(value_col), "n_arrays"))
        .agg(
            expr(
                f"collect_list(struct({value_col} AS value, n_{value_col} AS weight)) AS {value_col}s"
            )
        )
        .select(*keys, f"{value_col}s")
    )
