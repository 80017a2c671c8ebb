"""Compute running totals over groups of any size using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id, zeroifnull

from wardlake.operators.joins import null_safe_join
from wardlake.sources.scratch import ScratchSpace


def with_exclusive_prefix_sum(
    df: DataFrame,
    amount: Column,
    order: Column,
    scratch: ScratchSpace,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the preceding rows of the same group, sorted by ``order``.

    Rows are range-partitioned evenly, so a large group is spread across tasks. Only the first group in a partition
    can have started in an earlier one, so the broadcast offsets have at most one row per partition.
    """
    partitioned = scratch.keep(
        df.repartitionByRange(*by, order).withColumn("_range", spark_partition_id())
    )
    preceding_partitions = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offsets = (
        partitioned.groupBy("_range", *by)
        .agg(F.sum(amount).alias("_total"))
        .select(
            "_range", *by, F.sum("_total").over(preceding_partitions).alias("_carry")
        )
        .filter("_carry IS NOT NULL")
    )
    preceding_rows = (
        Window.partitionBy("_range", *by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return null_safe_join(
        partitioned, broadcast(partition_offsets), ["_range", *by], "left"
    ).select(
        *df.columns,
        (zeroifnull("_carry") + zeroifnull(F.sum(amount).over(preceding_rows))).alias(
            "before"
        ),
    )
