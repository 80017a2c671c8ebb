"""Hash-partition rows into bounded-size blocks and apply a function to each block as an Arrow table."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray | list]


def in_blocks(df: DataFrame, n_blocks: float, *keys: str) -> DataFrame:
    """Add a ``block`` column by hashing ``keys``. Equal keys map to the same block, even across task retries."""
    return df.withColumn(
        "block", pmod(xxhash64(*keys), lit(max(1, math.ceil(n_blocks))))
    )


def map_blocks(
    blocks_df: DataFrame, func: Callable[[pa.Table], Columns], schema: str, *keys: str
) -> DataFrame:
    """Apply ``func`` to each block, or to each group of ``keys`` if any are given."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return blocks_df.groupBy(*keys or ["block"]).applyInArrow(
        lambda block: pa.table(func(block), arrow_schema), schema
    )


def map_blocks_with_messages(
    blocks_df: DataFrame,
    messages_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup ``blocks_df`` and ``messages_df`` by ``block``, and apply ``func`` to each block and its messages."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    # Messages usually derive from the blocks, so re-alias the block columns to avoid ambiguous self-join references.
    cogrouped = (
        blocks_df.toDF(*blocks_df.columns)
        .groupBy("block")
        .cogroup(messages_df.groupBy("block"))
    )
    return cogrouped.applyInArrow(
        lambda block, messages: pa.table(func(block, messages), arrow_schema), schema
    )
