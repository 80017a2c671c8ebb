"""Merge a batch into a stored table, by full-row deduplication or by upserting the latest row per key.

Columns are always matched by name. Comparisons are null-safe, and NaN is treated as null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    max_by,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from wardlake.functions.columns import nan_to_null, quoted, union_all
from wardlake.sources.scratch import ScratchSpace
from wardlake.sources.store import StoredTable

# Maximum 64-bit cells in a broadcast Bloom filter. With 25 million rows inserted, it rejects 98% of non-matching rows.
MAX_FILTER_CELLS = 4_000_000
# Tables with a row count below this fraction of the cell limit are faster to shuffle than to prefilter.
_SMALL_TABLE_SHARE = 1 / 8
# The filter has one row per block of cells, and a hash sets one bit in each cell of its block. Full blocks keep
# the broadcast to about a byte per hash; small filters are left sparse to lower the false positive rate.
_CELLS_PER_BLOCK = 4
_HASHES_PER_BLOCK = 28
_MIN_BLOCKS = 4096

_ROWS_AT_REWRITE = "upsert:rows_at_rewrite"
_COPIES_PER_TASK = 100_000


def common_schema(*schemas: StructType) -> StructType:
    """Merge schemas, keeping columns in order of first appearance and widening conflicting types.

    Mixed integer types widen to bigint and mixed numeric types to double; other conflicts fall back to string.
    """
    types: dict[str, DataType] = {}
    for schema in schemas:
        for field in schema:
            types[field.name] = _resolve_common_type(
                types.get(field.name, field.dataType), field.dataType
            )
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast the columns of ``df`` to match ``schema``, adding missing columns as null."""
    existing_columns = set(df.columns)
    return nan_to_null(df).selectExpr(
        *(
            f"CAST({quoted(field.name) if field.name in existing_columns else 'NULL'} AS {field.dataType.simpleString()})"
            f" AS {quoted(field.name)}"
            for field in schema
        )
    )


def union_aligned(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, allowing missing columns and differing types."""
    schema = common_schema(*(df.schema for df in dfs))
    return union_all(conform_to_schema(df, schema) for df in dfs)


def find_new_rows(
    batch_df: DataFrame, history_df: DataFrame, copies_per_task: int = _COPIES_PER_TASK
) -> DataFrame:
    """Return the rows of ``batch_df`` that are not in ``history_df``, preserving duplicates.

    Duplicates are collapsed to a count for the shuffle and expanded afterwards, across several tasks for large counts.
    """
    schema = common_schema(batch_df.schema, history_df.schema)
    return (
        _count_new_rows(
            conform_to_schema(batch_df, schema), conform_to_schema(history_df, schema)
        )
        .selectExpr("*", f"explode(sequence(_copies, 1, -{copies_per_task})) AS _left")
        .repartition(*map(quoted, schema.names), "_left")
        .selectExpr(
            "*", f"explode(sequence(1, least(_left, {copies_per_task}))) AS _copy"
        )
        .drop("_copies", "_left", "_copy")
    )


def prefilter_stored_rows(
    stored_df: DataFrame,
    n_stored: int,
    batch_df: DataFrame,
    scratch: ScratchSpace,
    max_filter_cells: int = MAX_FILTER_CELLS,
    n_batch: int | None = None,
) -> DataFrame:
    """Return the rows of ``stored_df`` that may match ``batch_df`` on the batch's columns. Column types must match.

    A Bloom filter of the batch's row hashes is applied map-side, so only candidate matches need to be shuffled.
    If the batch is too large for the filter, its hashes are first semi-joined with the table's, which shuffles
    8 bytes per row. A table that is small, or no larger than the batch, is returned unfiltered.
    Passing the batch row count as ``n_batch`` saves a scan.
    """
    if n_stored < max_filter_cells * _SMALL_TABLE_SHARE:
        return stored_df
    n_hashes = batch_df.count() if n_batch is None else n_batch
    if n_hashes >= n_stored:
        return stored_df
    row_hash = xxhash64(*map(quoted, batch_df.columns))
    hashes_df = batch_df.select(row_hash.alias("hash"))
    if n_hashes > max_filter_cells:
        # Force a sort-merge join: Spark estimates from file size and would broadcast every hash of a well-compressed table.
        stored_hashes_df = (
            stored_df.select(row_hash.alias("hash")).distinct().hint("merge")
        )
        hashes_df, n_hashes = scratch.keep_counted(
            hashes_df.distinct().join(stored_hashes_df, "hash", "left_semi")
        )
    n_blocks = max(n_hashes // _HASHES_PER_BLOCK, _MIN_BLOCKS)
    n_blocks = max(1, min(n_blocks, max_filter_cells // _CELLS_PER_BLOCK))

    def get_block_index(hash_value: Column) -> Column:
        return shiftrightunsigned(hash_value, 6 * _CELLS_PER_BLOCK) % n_blocks

    def get_bit_mask(hash_value: Column, cell: int) -> Column:
        bit_position = shiftright(hash_value, 6 * cell).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), bit_position)

    cells = range(_CELLS_PER_BLOCK)
    bloom_filter_df = hashes_df.groupBy(
        get_block_index(col("hash")).alias("_block")
    ).agg(
        *(
            bit_or(get_bit_mask(col("hash"), cell)).alias(f"_cell{cell}")
            for cell in cells
        )
    )
    bit_checks = (
        get_bit_mask(row_hash, cell).bitwiseAND(col(f"_cell{cell}")) != 0
        for cell in cells
    )
    might_contain = reduce(
        lambda acc, condition: acc & condition,
        bit_checks,
        get_block_index(row_hash) == col("_block"),
    )
    return stored_df.join(broadcast(bloom_filter_df), might_contain, "left_semi")


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key, using map-side partial aggregation."""
    value_columns = [quoted(name) for name in df.columns if name not in keys]
    return (
        df.groupBy(*map(quoted, keys))
        .agg(
            max_by(struct(*value_columns), struct(*map(quoted, order))).alias("_latest")
        )
        .select(
            *(
                quoted(name) if name in keys else f"_latest.{quoted(name)}"
                for name in df.columns
            )
        )
    )


def merge_distinct(
    table: StoredTable,
    batch_df: DataFrame,
    commit_metadata: Mapping[str, str | int] | None = None,
    stamp: Mapping[str, Column] | None = None,
    is_distinct: bool = False,
    max_filter_cells: int = MAX_FILTER_CELLS,
    n_batch: int | None = None,
) -> int:
    """Insert the distinct rows of ``batch_df`` that are not already in ``table`` and return the number inserted.

    The merge is insert-only and idempotent. Only new rows are written, unless a column type changes,
    in which case the table is rewritten. ``stamp`` holds audit columns that are added to new rows
    and ignored when comparing rows. If ``is_distinct`` is set, the table's first batch is written
    without a shuffle. Passing the batch row count as ``n_batch`` saves a scan; it affects only
    the query plan, never the result.
    """
    stamp = dict(stamp or {})
    version = table.recover()
    if version.number == 0:
        initial_df = nan_to_null(batch_df)
        return table.append(
            (initial_df if is_distinct else initial_df.distinct()).withColumns(stamp),
            commit_metadata,
        )

    schema = common_schema(version.schema, batch_df.withColumns(stamp).schema)
    dedup_schema = StructType([field for field in schema if field.name not in stamp])
    stored_df = conform_to_schema(table.read_version(version), schema)
    incoming_df = conform_to_schema(batch_df, dedup_schema)
    with ScratchSpace(table.spark) as scratch:
        candidates_df = prefilter_stored_rows(
            stored_df.drop(*stamp),
            version.n_rows,
            incoming_df,
            scratch,
            max_filter_cells,
            n_batch,
        )
        new_rows_df = conform_to_schema(
            _count_new_rows(incoming_df, candidates_df).withColumns(stamp), schema
        )
        if _preserves_types(version.schema, schema):
            return table.append(new_rows_df, commit_metadata)
        return (
            table.replace(stored_df.unionByName(new_rows_df), commit_metadata)
            - version.n_rows
        )


def upsert_latest(
    table: StoredTable,
    batch_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    commit_metadata: Mapping[str, str | int] | None = None,
) -> None:
    """Upsert by key, keeping the row with the greatest ``order`` values. Read the result with ``get_latest_rows``.

    Late-arriving rows never replace newer ones, so batches can be replayed or arrive out of order. Each batch only
    appends its own latest rows. The table is compacted to drop superseded rows whenever it doubles in size, so it
    holds at most twice as many rows as keys, and total write volume stays proportional to the input.
    """
    version = table.recover()
    schema = common_schema(version.schema, batch_df.schema)
    incoming_df = get_latest_rows(conform_to_schema(batch_df, schema), keys, order)
    if not _preserves_types(version.schema, schema):
        table.replace(conform_to_schema(table.read(), schema))
    n_rows_at_rewrite = version.marks.get(_ROWS_AT_REWRITE) or version.n_rows
    n_rows = version.n_rows + table.append(
        incoming_df, {**(commit_metadata or {}), _ROWS_AT_REWRITE: n_rows_at_rewrite}
    )
    if n_rows > 2 * n_rows_at_rewrite > 0:
        table.replace(get_latest_rows(table.read(), keys, order), {_ROWS_AT_REWRITE: 0})
        table.expire()


def _preserves_types(stored_schema: StructType, merged_schema: StructType) -> bool:
    return all(
        merged_schema[field.name].dataType == field.dataType for field in stored_schema
    )


def _resolve_common_type(left_type: DataType, right_type: DataType) -> DataType:
    if left_type == right_type:
        return left_type
    for base_type, widest_type in (
        (IntegralType, LongType()),
        (NumericType, DoubleType()),
    ):
        if isinstance(left_type, base_type) and isinstance(right_type, base_type):
            return widest_type
    return StringType()


def _count_new_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return each distinct incoming row not in ``existing_df`` with its count in ``_copies``, pre-aggregating map-side."""
    return (
        incoming_df.selectExpr("*", "false AS _is_known")
        .unionByName(existing_df.selectExpr("*", "true AS _is_known"))
        .groupBy(*map(quoted, incoming_df.columns))
        .agg(expr("count(*) AS _copies"), expr("max(_is_known) AS _is_known"))
        .filter("NOT _is_known")
        .drop("_is_known")
    )
