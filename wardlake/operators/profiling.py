"""Profile tables before cleaning: missing values, duplicates, distributions and data types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count

from wardlake.functions.columns import (
    aggregate_columns,
    column,
    constant,
    nan_to_null,
    numeric_columns,
    quoted,
)
from wardlake.operators.cleaning import with_fences
from wardlake.operators.frequencies import compute_modes
from wardlake.operators.quantiles import (
    compute_approx_quantiles,
    compute_exact_quantiles,
)
from wardlake.session import create_local_dataframe

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def count_missing(frame: DataFrame) -> DataFrame:
    """Return the row count (``n_rows``) and the null or NaN count (``n_missing``) per ``column_name``."""
    aggregates = {"n_rows": "count(*)", "n_missing": "count(*) - count({0})"}
    return aggregate_columns(nan_to_null(frame), frame.columns, aggregates)


def count_duplicates(frame: DataFrame) -> DataFrame:
    """Return one row with ``n_rows`` and ``n_duplicates``. A row's first occurrence is not a duplicate."""
    return (
        nan_to_null(frame)
        .groupBy(*map(quoted, frame.columns))
        .agg(count("*").alias("_copies"))
        .selectExpr(
            "coalesce(sum(_copies), 0) AS n_rows",
            "coalesce(sum(_copies - 1), 0) AS n_duplicates",
        )
    )


def describe_modes(frame: DataFrame) -> DataFrame:
    """Run ``compute_modes`` on every column. Columns with no values get a null mode and zero counts."""
    return _add_missing_column_rows(frame, compute_modes(frame, frame.columns)).fillna(
        0
    )


def describe_quartiles(frame: DataFrame, rank_error: float | None = None) -> DataFrame:
    """Compute the count, quartiles and outlier fences for each column of an all-numeric table.

    The quartiles are exact unless ``rank_error`` is set.
    """
    normalized_df = nan_to_null(frame)
    probabilities = (0.25, 0.5, 0.75)
    if rank_error is None:
        quartiles_df = compute_exact_quantiles(
            normalized_df, frame.columns, probabilities
        )
    else:
        quartiles_df = compute_approx_quantiles(
            normalized_df, frame.columns, probabilities, rank_error
        )
    return with_fences(
        _add_missing_column_rows(frame, quartiles_df).selectExpr(
            "column_name",
            "coalesce(n, 0) AS n",
            "quantiles[0] AS q1",
            "quantiles[1] AS median",
            "quantiles[2] AS q3",
        )
    )


def downcast_integers(frame: DataFrame) -> DataFrame:
    """Cast each numeric column to the narrowest integer type that holds all its values exactly.

    Columns that are all null or contain fractional or out-of-range values keep their type.
    """
    frame = nan_to_null(frame)
    numeric_cols = numeric_columns(frame)
    if not numeric_cols:
        return frame
    column_stats = frame.selectExpr(
        *(
            f"struct(min({name}), max({name}), bool_and({name} % 1 = 0))"
            for name in map(quoted, numeric_cols)
        )
    ).first()
    casts = {}
    for name, (min_value, max_value, is_integral) in zip(
        numeric_cols, column_stats, strict=True
    ):
        for dtype, bits in INTEGER_BITS.items():
            if (
                is_integral
                and -(2 ** (bits - 1)) <= min_value
                and max_value < 2 ** (bits - 1)
            ):
                casts[name] = column(name).cast(dtype)
                break
    return frame.withColumns(casts)


def describe_conversion(original_df: DataFrame, converted_df: DataFrame) -> DataFrame:
    """Report each numeric column's ``old_type``, ``new_type`` and non-null count after conversion (``n_values``)."""
    type_cols = [
        constant(dict(frame.dtypes), "map<string, string>")[col("column_name")].alias(
            name
        )
        for name, frame in (("old_type", original_df), ("new_type", converted_df))
    ]
    counts = aggregate_columns(
        converted_df, numeric_columns(original_df), {"n_values": "count({0})"}
    )
    return counts.select("column_name", *type_cols, "n_values")


def _add_missing_column_rows(frame: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Add a row of nulls for each column that is absent from ``stats_df`` because it has no values."""
    names_df = create_local_dataframe(
        frame.sparkSession, [(name,) for name in frame.columns], "column_name string"
    )
    return names_df.join(broadcast(stats_df), "column_name", "left")
