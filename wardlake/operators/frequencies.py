"""Frequency statistics for multiple columns at once: modes, frequent values and distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from wardlake.functions.columns import (
    aggregate_columns,
    unpivot_non_null,
    quoted,
    with_column_names,
)

_HASH_BUCKETS = 4096
# 2**14 registers give a standard error of 0.8%.
_HLL_LOG2_REGISTERS = 14


def compute_modes(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``mode_value`` (as a string), its count ``n`` and ``n_tied`` per group and column with non-null values.

    The mode is the smallest of the ``n_tied`` most frequent values. Unlike Spark's ``mode``, which counts
    in a single buffer, this counts through a shuffle, so it is safe for high-cardinality free text.
    """
    keys = [*map(quoted, by), "column_no"]
    return (
        unpivot_non_null(df, columns, "string", by)
        .groupBy(*keys, "value")
        .agg(expr("count(*) AS n"))
        .groupBy(*keys, "n")
        .agg(expr("min(value) AS mode_value"), expr("count(*) AS n_tied"))
        .groupBy(*keys)
        .agg(expr("max_by(struct(mode_value, n, n_tied), n) AS top"))
        .selectExpr(*keys, "top.*")
        .transform(with_column_names, columns)
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the values that make up at least ``min_share`` of a column's ``n_values``, with their count ``n``.

    The first scan counts values per hash bucket. A frequent value must fall in a frequent bucket, and a
    column has at most 1 / ``min_share`` of those. The second scan counts only values in those buckets,
    so the long tail is never shuffled and the result is still exact.
    """
    bucket = expr(
        f"column_no * {_HASH_BUCKETS} + pmod(xxhash64(value), {_HASH_BUCKETS})"
    )
    values_df = unpivot_non_null(df, columns, "string").withColumn("bucket", bucket)
    is_frequent = col("n") / col("n_values") >= min_share
    frequent_buckets_df = (
        values_df.groupBy("bucket")
        .agg(count("*").alias("n"))
        .withColumn(
            "n_values",
            F.sum("n").over(Window.partitionBy(expr(f"bucket DIV {_HASH_BUCKETS}"))),
        )
        .filter(is_frequent)
        .drop("n")
    )
    return (
        values_df.join(broadcast(frequent_buckets_df), "bucket")
        .groupBy("column_no", "value", "n_values")
        .agg(count("*").alias("n"))
        .filter(is_frequent)
        .transform(with_column_names, columns)
    )


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count ``n_values`` and a HyperLogLog ``approx_distinct`` per ``column_name``."""
    # Hash the values first: the sketch ignores empty strings, which must count as a value here.
    sketch = f"hll_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {_HLL_LOG2_REGISTERS})"
    metrics = {
        "n_values": "count({0})",
        "approx_distinct": f"hll_sketch_estimate({sketch})",
    }
    return aggregate_columns(df, columns, metrics)
