"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from wardlake.functions.columns import column, constant, quoted

KEY_BUCKETS = 4096
ROWS_PER_SALT = 50_000
PAIRS_PER_TILE = 250_000
_TILES_PER_PARTITION = 8


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join in which null keys match. Each key column appears once in the output."""
    key_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    conditions = [
        f"{quoted(key)} {'<=>' if left.schema[key].nullable else '='} {alias}"
        for key, alias in key_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    ).drop(*key_aliases.values())


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], is_small: bool
) -> DataFrame:
    """Perform a null-safe left join, broadcasting ``lookup`` if it is known to be small and salting otherwise."""
    if is_small:
        return null_safe_join(rows, broadcast(lookup), keys, "left")
    return salted_join(rows, lookup, keys, null_safe=True)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    rows_per_slice: int = ROWS_PER_SALT,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join on ``keys``, salting hot keys to spread them across tasks. Key types must match on both sides.

    Adaptive query execution (AQE) does not split a skewed join against a side that was just aggregated
    on the join key, as most lookups are. Instead, rows are first counted per hash bucket of the key.
    Rows in a skewed bucket are salted, and the other side's rows in that bucket are replicated once per
    salt. Left, semi and anti joins salt the left side. Inner joins salt both sides, including keys with
    few input rows but many output pairs. Without hot keys this is a plain join.

    Left, semi and anti joins derive the salt from the input partition ID, which also spreads identical rows and is
    stable across task retries; ``spread_by`` columns further spread the rows within a partition. Inner joins
    salt row by row, after sorting each partition by content so that retried tasks assign the same salts.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    bucket = pmod(xxhash64(*map(column, keys)), lit(KEY_BUCKETS)).cast("int")
    salt_columns = []
    if how == "inner":
        n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        left_salt_counts, right_salt_counts = _compute_join_salt_counts(
            left, right, keys, bucket, rows_per_slice, n_partitions
        )
        if left_salt_counts or right_salt_counts:
            salt_columns = ["_left_slice", "_right_slice"]
            n_left_salts, n_right_salts = (
                _lookup_salt_count(salt_counts, bucket)
                for salt_counts in (left_salt_counts, right_salt_counts)
            )
            left = _replicate_per_salt(
                _add_salt(left, n_left_salts, salt_columns[0]),
                n_right_salts,
                salt_columns[1],
            )
            right = _replicate_per_salt(
                _add_salt(right, n_right_salts, salt_columns[1]),
                n_left_salts,
                salt_columns[0],
            )
            # An explicit partition count stops AQE from coalescing small partitions that produce many output pairs.
            left, right = (
                side.repartition(n_partitions, *map(quoted, keys), *salt_columns)
                for side in (left, right)
            )
    elif salt_counts := _compute_salt_counts(
        dict(left.groupBy(bucket).count().collect()), rows_per_slice
    ):
        salt_columns, n_salts = ["_left_slice"], _lookup_salt_count(salt_counts, bucket)
        salt_source = spark_partition_id().cast("bigint") + (
            F.hash(*map(column, spread_by)) if spread_by else 0
        )
        left, right = left.withColumn(
            salt_columns[0], pmod(salt_source, n_salts).cast("int")
        ), _replicate_per_salt(right, n_salts, salt_columns[0])
    join_keys = [*keys, *salt_columns]
    return (
        null_safe_join(left, right, join_keys, how)
        if null_safe
        else left.join(right, join_keys, how)
    ).drop(*salt_columns)


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    rows_per_slice: int = ROWS_PER_SALT,
    rows_per_task: int = ROWS_PER_SALT,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into non-skewed rows, repartitioned by key, and rows whose key falls in a skewed hash bucket.

    A single scan of ``keys`` counts rows in a fixed number of buckets. The counts also determine how many
    partitions are needed for about ``rows_per_task`` rows each.
    """
    bucket = pmod(xxhash64(*map(column, keys)), lit(KEY_BUCKETS))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    hot_buckets = _compute_salt_counts(bucket_counts, rows_per_slice)
    n_partitions = (
        sum(
            n_rows
            for bucket_id, n_rows in bucket_counts.items()
            if bucket_id not in hot_buckets
        )
        // rows_per_task
        + 1
    )
    is_hot = bucket.isin(list(hot_buckets))
    return df.filter(~is_hot).repartition(n_partitions, *map(quoted, keys)), df.filter(
        is_hot
    )


def _compute_salt_counts(
    bucket_counts: Mapping[int, int], rows_per_slice: int
) -> dict[int, int]:
    """Return the number of salts for each skewed bucket.

    The row limit per salt is at least twice the mean bucket size, so a uniform other side grows by at most 50%.
    """
    max_rows_per_salt = max(
        rows_per_slice, 2 * sum(bucket_counts.values()) / KEY_BUCKETS
    )
    return {
        bucket_id: math.ceil(n_rows / max_rows_per_salt)
        for bucket_id, n_rows in bucket_counts.items()
        if n_rows > max_rows_per_salt
    }


def _compute_join_salt_counts(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    rows_per_slice: int,
    n_partitions: int,
) -> tuple[dict[int, int], dict[int, int]]:
    """Return per-bucket salt counts for both sides of an inner join.

    Counts are based on bucket size, then raised to split the cross product of each bucket's largest key into near-square tiles.
    """
    quoted_keys = list(map(quoted, keys))
    tagged_keys_df = left.selectExpr(*quoted_keys, "1D AS _a", "0D AS _b").union(
        right.selectExpr(*quoted_keys, "0D", "1D")
    )
    bucket_stats = (
        tagged_keys_df.groupBy(*quoted_keys)
        .agg(expr("sum(_a) AS _a"), expr("sum(_b) AS _b"))
        .groupBy(bucket.alias("number"))
        .agg(
            *map(
                expr,
                [
                    "sum(_a) AS a",
                    "sum(_b) AS b",
                    "sum(_a * _b) AS pairs",
                    "max((_a * _b, _a, _b)) AS top",
                ],
            )
        )
        .collect()
    )
    left_salt_counts, right_salt_counts = (
        _compute_salt_counts(
            {row.number: row[side] for row in bucket_stats}, rows_per_slice
        )
        for side in "ab"
    )
    max_pairs_per_tile = max(
        PAIRS_PER_TILE,
        sum(row.pairs for row in bucket_stats) / (_TILES_PER_PARTITION * n_partitions),
    )
    for row in bucket_stats:
        n_pairs, n_left_rows, n_right_rows = row.top
        if (n_tiles := math.ceil(n_pairs / max_pairs_per_tile)) > 1:
            n_left_salts = min(
                n_tiles, math.ceil(math.sqrt(n_tiles * n_left_rows / n_right_rows))
            )
            left_salt_counts[row.number] = max(
                n_left_salts, left_salt_counts.get(row.number, 1)
            )
            right_salt_counts[row.number] = max(
                math.ceil(n_tiles / n_left_salts), right_salt_counts.get(row.number, 1)
            )
    return left_salt_counts, right_salt_counts


def _lookup_salt_count(salt_counts: Mapping[int, int], bucket: Column) -> Column:
    return constant(
        [salt_counts.get(bucket_id, 1) for bucket_id in range(KEY_BUCKETS)],
        "array<int>",
    )[bucket]


def _add_salt(df: DataFrame, n_salts: Column, salt_column: str) -> DataFrame:
    sorted_df = df.sortWithinPartitions(xxhash64(*map(column, df.columns)))
    return sorted_df.withColumn(
        salt_column, pmod(xxhash64(monotonically_increasing_id()), n_salts).cast("int")
    )


def _replicate_per_salt(df: DataFrame, n_salts: Column, salt_column: str) -> DataFrame:
    return df.withColumn(salt_column, explode(sequence(lit(0), n_salts - 1)))
