"""Split a large CSV file across tasks, even when it contains multiline fields.

Each task concatenates the lines of its input split into blocks. Nearly every block is already
aligned to record boundaries. If a block may start inside a quoted field, its leading lines are moved
to the preceding block; only those blocks are shuffled. Quotes too far apart to enclose a field are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    last,
    lead,
    length,
    lit,
    regexp_extract,
    when,
)

from wardlake.sources.csv_dialect import (
    HAS_QUOTE,
    MAX_MULTILINE_CHARS,
    MAY_CLOSE_FIELD,
    MAY_OPEN_FIELD,
    UNTIL_RECORD_ENDS,
)
from wardlake.sources.scratch import ScratchSpace

_PART_KEYS = ["file_id", "part"]
_MAX_BROADCAST_BOUNDARIES = 2_000_000

# Small row groups limit read memory: Spark decodes thousands of rows per batch, but never more than one row group.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(2 << 20),
    "parquet.page.size.row.check.min": "4",
}


def build_record_aligned_blocks(
    lines: DataFrame, block_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return blocks aligned to record boundaries: ``file_id``, ``text`` and ``is_top`` (first in its part file).

    ``lines`` must come directly from a scan, with ``file_id``, ``part``, ``split_start`` and LF-terminated ``text``.
    """
    blocks = scratch.keep(
        _group_lines_into_blocks(lines, block_bytes), _SMALL_ROW_GROUPS
    )
    boundaries, n_boundaries = scratch.keep_counted(_find_block_boundaries(blocks))
    blocks = blocks.join(
        (
            broadcast(boundaries)
            if n_boundaries <= _MAX_BROADCAST_BOUNDARIES
            else boundaries
        ),
        [*_PART_KEYS, "block"],
        "left",
    )
    aligned_blocks = blocks.filter("starts_inside IS NULL").selectExpr(
        "file_id", "text", "false AS is_top"
    )
    return aligned_blocks.union(
        _merge_split_records(blocks.filter("starts_inside IS NOT NULL"))
    )


def _group_lines_into_blocks(lines: DataFrame, block_bytes: int) -> DataFrame:
    """Concatenate consecutive lines into ``text`` blocks; ``block`` is the sort key within a part file."""

    def concat_lines(batches):
        for batch in batches:
            split_keys = batch.drop_columns("text")
            block_ids = (
                pc.binary_length(batch["text"]).to_numpy().cumsum() // block_bytes
            )
            block_starts = np.flatnonzero(
                np.diff([block_ids, *split_keys.columns], prepend=-1).any(axis=0)
            )
            block_lines = pa.ListArray.from_arrays(
                [*block_starts, len(batch)], batch["text"]
            )
            yield split_keys.take(block_starts).append_column(
                "text", pc.binary_join(block_lines, pa.scalar("", batch["text"].type))
            )

    blocks = lines.mapInArrow(concat_lines, lines.schema.toNullable())
    return blocks.selectExpr(
        *_PART_KEYS,
        "struct(split_start, monotonically_increasing_id() AS number) AS block",
        "text",
    )


def _find_block_boundaries(blocks: DataFrame) -> DataFrame:
    """Find blocks that are first in their part file or may start or end inside a quoted field.

    ``earlier`` identifies the preceding block that would receive a block's leading lines.
    ``starts_inside`` is true if the previous quote may open a field, the next quote may close one, and
    the blocks between them could fit the field size limit, allowing for every character being an escaped quote.
    """
    text = col("text")
    part_window = Window.partitionBy(*_PART_KEYS)
    preceding_window = part_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining_window = part_window.orderBy(desc("block")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    quote_span_window = Window.partitionBy(*_PART_KEYS, "n_quoted_above")
    starts_inside = (
        last("may_open", True).over(preceding_window)
        & last("may_close", True).over(remaining_window)
        & (
            F.sum(expr("if(may_open IS NULL, n_chars, 0)")).over(quote_span_window)
            <= 2 * MAX_MULTILINE_CHARS
        )
    )
    return (
        blocks.select(
            *_PART_KEYS,
            "block",
            when(text.rlike(HAS_QUOTE), text.rlike(MAY_OPEN_FIELD)).alias("may_open"),
            when(text.rlike(HAS_QUOTE), text.rlike(MAY_CLOSE_FIELD)).alias("may_close"),
            text.rlike(rf"(?>{UNTIL_RECORD_ENDS})(?!\z)").alias("starts_a_record"),
            length(text).alias("n_chars"),
        )
        .withColumn("n_quoted_above", count("may_open").over(preceding_window))
        .withColumn("starts_inside", coalesce(starts_inside, lit(False)))
        .withColumn(
            "ends_inside", lead("starts_inside").over(part_window.orderBy("block"))
        )
        .withColumn(
            "taker", expr("if(starts_a_record OR NOT starts_inside, block, NULL)")
        )
        .withColumn("earlier", last("taker", True).over(preceding_window))
        .filter("starts_inside OR ends_inside OR earlier IS NULL")
        .select(*_PART_KEYS, "block", "starts_inside", "earlier")
    )


def _merge_split_records(blocks: DataFrame) -> DataFrame:
    """Move the leading lines of each block that starts inside a quoted field to the end of its ``earlier`` block."""
    head = when(
        col("starts_inside"), regexp_extract("text", UNTIL_RECORD_ENDS, 0)
    ).otherwise("")
    fragments_expr = "stack(2, earlier, head, block, substr(text, length(head) + 1)) AS (taker, piece)"
    return (
        blocks.withColumn("head", head)
        .selectExpr(*_PART_KEYS, "block", "earlier", fragments_expr)
        .filter("piece != ''")
        .groupBy(*_PART_KEYS, "taker")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(block, piece))).piece, '') AS text"
            ),
            expr("bool_or(earlier IS NULL) AS is_top"),
        )
        .select("file_id", "text", "is_top")
    )
