"""Schema-agnostic helpers for selecting, quoting and reshaping columns."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, lit, map_from_arrays
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference the column ``name`` without treating dots as nested field access."""
    return col(quoted(name))


def columns_of_type(
    frame: DataFrame,
    dtype: type[DataType] | tuple[type[DataType], ...],
    exclude: Collection[str] = (),
) -> list[str]:
    """Return the names of the columns of the given type or types, in schema order."""
    return [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, dtype) and field.name not in exclude
    ]


def numeric_columns(frame: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the integer, decimal and floating-point columns."""
    return columns_of_type(frame, NumericType, exclude)


def nan_to_null(frame: DataFrame) -> DataFrame:
    """Replace NaN with null so that aggregates skip it and comparisons treat it as missing."""
    float_columns = columns_of_type(frame, (DoubleType, FloatType))
    # Unlike nanvl, multiplication lets the optimizer push IS NOT NULL predicates down to the Parquet scan.
    replacements = {
        name: expr(f"{quoted(name)} * if(isnan({quoted(name)}), NULL, 1F)")
        for name in float_columns
    }
    return frame.withColumns(replacements) if replacements else frame


def constant(value: object, data_type: str) -> Column:
    """Build an array or other nested literal via JSON, since ``F.lit`` would build it element by element."""
    return from_json(lit(json.dumps(value)), data_type)


def aggregate_columns(
    frame: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute one ``(*by, column_name, *aggregates)`` row per group and column in a single aggregation.

    ``aggregates`` maps output names to SQL templates where ``{0}`` is the column, e.g. ``{"n": "count({0})"}``.
    """
    group_keys = [quoted(name) for name in by]
    struct_template = f"struct({', '.join(f'{aggregate} AS {name}' for name, aggregate in aggregates.items())})"
    structs = expr(
        f"array({', '.join(struct_template.format(quoted(name)) for name in columns)})"
    )
    return (
        frame.groupBy(*group_keys)
        .agg(
            map_from_arrays(constant(columns, "array<string>"), structs).alias(
                "_per_column"
            )
        )
        .selectExpr(*group_keys, "explode(_per_column) AS (column_name, _figures)")
        .selectExpr(*group_keys, "column_name", "_figures.*")
    )


def unpivot_non_null(
    frame: DataFrame, columns: Sequence[str], value_type: str, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one ``(*by, column_no, value)`` row per non-null cell, so all ``columns`` can share one shuffle."""
    cast_exprs = ", ".join(f"CAST({quoted(name)} AS {value_type})" for name in columns)
    unpivoted_df = frame.selectExpr(
        *map(quoted, by), f"posexplode(array({cast_exprs})) AS (column_no, value)"
    )
    return unpivoted_df.filter("value IS NOT NULL")


def with_column_names(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the ``column_no`` index from ``unpivot_non_null`` with ``column_name``."""
    named_df = frame.withColumn(
        "column_no", constant(columns, "array<string>")[col("column_no")]
    )
    return named_df.withColumnRenamed("column_no", "column_name")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, frames)


def union_with_label(frames: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the DataFrames, prepending each one's mapping key as ``label_column``."""
    return union_all(
        frame.select(lit(key).alias(label_column), "*") for key, frame in frames.items()
    )
