"""Rank rows globally or within groups of any size, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    rank,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from wardlake.operators.joins import null_safe_join
from wardlake.session import create_local_dataframe
from wardlake.sources.scratch import ScratchSpace


def with_ranks(
    df: DataFrame,
    sort_key: Column,
    unique_key: str,
    rank_specs: Mapping[str, Sequence[str]],
) -> tuple[DataFrame, int]:
    """Add one bigint rank column per entry in ``rank_specs``, and return the DataFrame and its row count.

    ``{"state_rank": ["state"], "rank": []}`` ranks within each state and globally. A rank is 1 plus
    the number of rows in the group with a smaller ``sort_key``, which must be non-null and may be a
    struct. As with SQL ``RANK``, ties share a rank and leave a gap.

    Rows are range-partitioned by ``sort_key`` and ``unique_key``, which keeps partitions balanced even
    under heavy skew. Each row is ranked within its partition, then offset by the preceding row count.
    """
    scratch = ScratchSpace(df.sparkSession)
    keyed_df = df.withColumn("_value", sort_key)
    # Range boundaries are sampled, so materialize the partition assignment before reading it twice.
    partitioned_df = scratch.keep(
        keyed_df.repartitionByRange("_value", unique_key).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range")
        .agg(F.min("_value").alias("start"), count("*").alias("n"))
        .collect()
    )
    ranked_df = _with_rank_buckets(partitioned_df, partition_stats)

    grouping_sets = [list(by) for by in rank_specs.values()]
    group_cols = list(dict.fromkeys(name for by in grouping_sets for name in by))
    offset_window = (
        Window.partitionBy("_scope", *group_cols)
        .orderBy("_cell")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        ranked_df.groupingSets(
            [[*by, "_range", "_cell"] for by in grouping_sets],
            "_range",
            "_cell",
            *group_cols,
        )
        .agg(F.grouping_id().alias("_scope"), count("*").alias("_n"))
        .withColumn("_before", coalesce(F.sum("_n").over(offset_window), lit(0)))
    )
    bucket_windows = {
        name: Window.partitionBy("_range", "_cell", *by).orderBy("_value")
        for name, by in rank_specs.items()
    }
    ranked_df = ranked_df.repartition("_range").withColumns(
        {name: rank().over(window) for name, window in bucket_windows.items()}
    )
    for name, by in rank_specs.items():
        join_keys = ["_range", "_cell", *by]
        grouping_id = sum(
            1 << bit
            for bit, group_col in enumerate(reversed(group_cols))
            if group_col not in by
        )
        rank_offsets = offsets.filter(col("_scope") == grouping_id).select(
            *join_keys, "_before"
        )
        ranked_df = (
            null_safe_join(ranked_df, rank_offsets, join_keys)
            .withColumn(name, col(name) + col("_before"))
            .drop("_before")
        )
    return ranked_df.drop("_value", "_range", "_cell"), sum(
        row.n for row in partition_stats
    )


def _with_rank_buckets(
    partitioned_df: DataFrame, partition_stats: Sequence
) -> DataFrame:
    """Assign order-preserving bucket IDs (``_cell``) so that equal values share a bucket.

    Only a partition's minimum value can also occur in an earlier partition. Each such value gets its
    own even-numbered bucket, and the partition's other values go in an odd-numbered bucket after it.
    """
    first_partition_by_value: dict[object, int] = {}
    for row in partition_stats:
        first_partition_by_value.setdefault(row.start, row["_range"])
    boundaries = [
        (
            row["_range"],
            row.start,
            2 * first_partition_by_value[row.start],
            next_row.start,
            2 * first_partition_by_value[next_row.start],
        )
        for row, next_row in zip(
            partition_stats, [*partition_stats[1:], *partition_stats[-1:]], strict=True
        )
    ]
    value_type = partitioned_df.schema["_value"].dataType
    schema = StructType().add("_range", "integer")
    schema.add("_start", value_type).add("_start_cell", "integer").add(
        "_next", value_type
    ).add("_next_cell", "integer")
    bucket_id = expr(
        "CASE _value WHEN _start THEN _start_cell WHEN _next THEN _next_cell ELSE 2 * _range + 1 END"
    )
    boundaries_df = broadcast(
        create_local_dataframe(partitioned_df.sparkSession, boundaries, schema)
    )
    return partitioned_df.join(boundaries_df, "_range").select(
        *partitioned_df.columns, bucket_id.alias("_cell")
    )
