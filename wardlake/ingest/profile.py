"""Count each delivery's records and infer its column types from a full scan of the file."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, posexplode_outer, when

from wardlake.functions.names import KEY_COLUMN
from wardlake.functions.numbers import NUMBER_PATTERN, parse_integer
from wardlake.session import create_local_dataframe
from wardlake.sources.csv_records import MALFORMED_STATUSES, BLANK, ROW
from wardlake.sources.landing import Delivery

# Field value categories used for type inference.
_MISSING, _WHOLE, _FRACTIONAL, _BOOLEAN, _TEXT = _LOOKS = (
    "missing",
    "whole",
    "fractional",
    "boolean",
    "text",
)


@dataclass(frozen=True)
class ColumnProfile:
    """Profile of one column in a file. ``data_type`` is ``bigint``, ``double``, ``boolean`` or ``string``."""

    name: str
    data_type: str
    n_missing: int
    is_key: bool


@dataclass(frozen=True)
class FileProfile:
    """A delivery's blank, malformed and valid record counts, and its column profiles in header order."""

    delivery: Delivery
    n_blank: int
    n_bad: int
    n_rows: int
    n_short: int
    columns: tuple[ColumnProfile, ...]


def profile_files(
    records_df: DataFrame,
    deliveries: Sequence[Delivery],
    key_columns: Collection[str] = (KEY_COLUMN,),
) -> list[FileProfile]:
    """Profile all deliveries in a single aggregation, collecting only a few counts per file and column.

    ``key_columns`` are always typed as strings: identifiers such as ``015009`` and ``14E247`` are not numbers.
    """
    field = col("field")
    # Cheap comparisons skip the regexes for most fields: only a string that sorts before ':' can be numeric.
    is_number = (field < ":") & field.rlike(NUMBER_PATTERN)
    is_fractional = field.contains(".") | parse_integer(field).isNull()
    is_boolean = octet_length(field).between(4, 5) & field.rlike(
        r"(?i)\A(true|false)\z"
    )
    category_expr = (
        when(col("status") != ROW, col("status"))
        .when(field.isNull(), _MISSING)
        .when(is_number, when(is_fractional, _FRACTIONAL).otherwise(_WHOLE))
        .when(is_boolean, _BOOLEAN)
        .otherwise(_TEXT)
    )
    fields_df = records_df.select(
        "file_id", "status", posexplode_outer("fields").alias("position", "field")
    )
    counts_by_file: dict[int, Counter] = {
        delivery.file_id: Counter() for delivery in deliveries
    }
    for file_id, position, category, n in (
        fields_df.groupBy("file_id", "position", category_expr).count().collect()
    ):
        counts_by_file[file_id][position, category] = n
    return [
        _build_file_profile(delivery, counts_by_file[delivery.file_id], key_columns)
        for delivery in deliveries
    ]


def describe_columns(spark: SparkSession, profiles: Sequence[FileProfile]) -> DataFrame:
    """Return one row per file and column, with its 1-based position, inferred type and missing value count."""
    rows = [
        (
            profile.delivery.file_id,
            position,
            column.name,
            column.data_type,
            column.n_missing,
        )
        for profile in profiles
        for position, column in enumerate(profile.columns, start=1)
    ]
    schema = "file_id bigint, position int, column_name string, data_type string, n_missing bigint"
    return create_local_dataframe(spark, rows, schema)


def _build_file_profile(
    delivery: Delivery, counts: Counter, key_columns: Collection[str]
) -> FileProfile:
    def count_fields(position: int) -> int:
        return sum(counts[position, category] for category in _LOOKS)

    n_rows = count_fields(0)
    columns = []
    for position, name in enumerate(delivery.columns):
        n_missing = n_rows - count_fields(position) + counts[position, _MISSING]
        categories = {category for category in _LOOKS if counts[position, category]} - {
            _MISSING
        }
        is_key = name in key_columns
        data_type = (
            "string" if is_key or n_rows == 0 else _infer_type(categories, n_missing)
        )
        columns.append(ColumnProfile(name, data_type, n_missing, is_key))
    n_bad = sum(counts[None, status] for status in MALFORMED_STATUSES)
    n_short = n_rows - count_fields(len(delivery.columns) - 1)
    return FileProfile(
        delivery, counts[None, BLANK], n_bad, n_rows, n_short, tuple(columns)
    )


def _infer_type(categories: set[str], n_missing: int) -> str:
    """Infer a column's type. A single mismatched value widens it, and an all-null column is ``double``."""
    if categories == {_WHOLE} and n_missing == 0:
        return "bigint"
    if categories <= {_WHOLE, _FRACTIONAL}:
        return "double"
    return "boolean" if categories == {_BOOLEAN} else "string"
