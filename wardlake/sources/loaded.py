"""Expected schemas and readers for the tables that the load job builds for downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructType

from wardlake.functions.columns import column, columns_of_type
from wardlake.functions.names import with_short_names
from wardlake.functions.numbers import parse_number
from wardlake.sources.store import Store

PROVIDER_TABLE = "provider_parquet"
PERFORMANCE_TABLE = "performance_parquet"
PENALTIES_TABLE = "penalties_parquet"
VACCINATION_TABLE = "vaccination_parquet"

_SCHEMAS = {
    PROVIDER_TABLE: """
        ccn string, provider_name string, state string, provider_type string, certified_beds double,
        residents_per_day double, nurse_hours double, fines_usd double, turnover_pct double,
        in_hospital boolean""",
    PERFORMANCE_TABLE: "ccn string, provider_name string, state string, baseline_rate double, readmission_rate double",
    PENALTIES_TABLE: """
        ccn string, state string, penalty_date string, penalty_type string, fine_amount double,
        denial_days double""",
    VACCINATION_TABLE: """
        ccn string, state string, resident_pct double, staff_pct double, passed_check string,
        doses_given double""",
}


def get_expected_schema(table: str) -> StructType:
    """Return the schema that consumers of ``table`` expect, using short column names."""
    return StructType.fromDDL(_SCHEMAS[table])


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Rename columns to their short names and cast those in the schema of ``table`` to their expected types.

    A single placeholder such as ``---`` in any file causes a numeric column to be stored as a string.
    Such columns are parsed back to numbers, with placeholders becoming null.
    """
    df = with_short_names(df)
    string_columns = columns_of_type(df, StringType)
    casts = {}
    for field in get_expected_schema(table):
        if field.name in string_columns and field.dataType == DoubleType():
            casts[field.name] = parse_number(column(field.name))
        elif (
            field.name in df.columns
            and df.schema[field.name].dataType != field.dataType
        ):
            casts[field.name] = column(field.name).try_cast(field.dataType)
    return df.withColumns(casts)


def read_loaded_table(store: Store, table: str) -> DataFrame:
    """Read a stored table with its expected schema; the result is empty if no files have been loaded yet."""
    schema = get_expected_schema(table)
    return conform_to_schema(store.table(table).read(schema), table).to(schema)
