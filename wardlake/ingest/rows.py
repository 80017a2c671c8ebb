"""Map CSV record fields to named columns using each file's own header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import FractionalType, IntegralType, StringType, StructType

from wardlake.functions.columns import column
from wardlake.functions.names import short_name
from wardlake.functions.numbers import parse_number, parse_integer
from wardlake.sources.csv_records import ROW
from wardlake.sources.landing import Delivery, lookup_by_file_id


class MissingColumnError(ValueError):
    """Raised when a file's header is missing a column required by the declared schema."""


def select_text_columns(
    records_df: DataFrame, deliveries: Sequence[Delivery], names: Sequence[str]
) -> DataFrame:
    """Select ``file_id`` and the given columns by short name, as raw strings. Columns missing from a file are null."""
    headers = {
        delivery.file_id: [short_name(name) for name in delivery.columns]
        for delivery in deliveries
    }
    positions = {
        file_id: [header.index(name) if name in header else -1 for name in names]
        for file_id, header in headers.items()
    }
    field_exprs = [
        expr(f"get(fields, positions[{index}])").alias(name)
        for index, name in enumerate(names)
    ]
    return (
        records_df.filter(col("status") == ROW)
        .withColumn("positions", lookup_by_file_id(positions, "array<int>"))
        .select("file_id", *field_exprs)
    )


def apply_declared_schema(
    records_df: DataFrame, deliveries: Sequence[Delivery], schema: StructType
) -> DataFrame:
    """Return ``file_id``, the columns of ``schema`` cast to their declared types, and ``n_unparsed``.

    Non-null values that fail to parse become null and are counted per row in ``n_unparsed``.
    """
    for delivery in deliveries:
        missing_columns = [
            name
            for name in schema.names
            if name not in map(short_name, delivery.columns)
        ]
        if missing_columns:
            raise MissingColumnError(
                f"{delivery.file_name} has no column {', '.join(missing_columns)}"
            )
    parsed, n_unparsed = {}, lit(0)
    for field in schema:
        if isinstance(field.dataType, StringType):
            continue
        raw_value = value = column(field.name)
        if isinstance(field.dataType, IntegralType):
            value = parse_integer(raw_value)
        elif isinstance(field.dataType, FractionalType):
            value = parse_number(raw_value)
        parsed[field.name] = value.try_cast(field.dataType)
        n_unparsed += (raw_value.isNotNull() & parsed[field.name].isNull()).cast("int")
    return select_text_columns(records_df, deliveries, schema.names).withColumns(
        {**parsed, "n_unparsed": n_unparsed}
    )
