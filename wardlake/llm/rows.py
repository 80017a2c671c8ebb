"""Build document keys and join results back to the input rows, preserving the caller's other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from wardlake.functions.columns import column
from wardlake.operators.joins import null_safe_join

MAX_ID = 2**63 - 1

JoinFunction = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def sanitize_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8(column(name)), lit(""))


def total_bytes(df: DataFrame, text: Column) -> int:
    """Return the total size of all texts in bytes. Jobs use this to choose their number of blocks."""
    return df.agg(F.sum(octet_length(text))).first()[0] or 0


def document_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Return the non-null composite key that identifies and orders documents: ``id`` and the tiebreaker ``tie``."""
    doc_id = column(id_column).cast("bigint")
    return {
        "id": coalesce(doc_id, lit(MAX_ID)),
        "tie": xxhash64(doc_id, column(text_column)),
    }


def deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Keep the first row per ``(id, tie)`` in each partition, so heavily duplicated rows cannot skew a reducer."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            is_new = []
            for key in zip(
                batch["id"].to_pylist(), batch["tie"].to_pylist(), strict=True
            ):
                is_new.append(key not in seen)
                seen.add(key)
            yield batch if all(is_new) else batch.filter(is_new)

    return df.mapInArrow(deduplicate_batches, df.schema)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column; the struct is computed once."""
    tmp_col = unique_column_name(df, "fields")
    tmp_df = df.withColumn(tmp_col, struct)
    return tmp_df.withColumns(
        {name: col(tmp_col)[name] for name in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def _left_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    return null_safe_join(rows, table, keys, "left")


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Mapping[str, Column],
    build_columns: Callable[[Column], Mapping[str, Column]] | None = None,
    join: JoinFunction = _left_join,
) -> DataFrame:
    """Add ``build_columns(match)`` to ``rows``, where ``match`` is the matching ``table`` row as a struct, or null.

    ``keys`` maps each join key column of ``table`` to the expression over ``rows`` that must equal it.
    By default, all non-key columns of ``table`` are added.
    """
    key_aliases = {key: unique_column_name(rows, f"key_{key}") for key in keys}
    match_col = unique_column_name(rows, "found")
    value_cols = [name for name in table.columns if name not in keys]
    joined = join(
        rows.withColumns({key_aliases[key]: value for key, value in keys.items()}),
        table.select(
            *(col(key).alias(name) for key, name in key_aliases.items()),
            F.struct(*value_cols).alias(match_col),
        ),
        list(key_aliases.values()),
    )
    new_cols = (
        build_columns(col(match_col))
        if build_columns
        else {name: col(match_col)[name] for name in value_cols}
    )
    return joined.withColumns(dict(new_cols)).drop(match_col, *key_aliases.values())
