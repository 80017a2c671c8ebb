"""Map between the published files' headers and the library's short column names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardlake.functions.columns import nan_to_null

KEY_COLUMN = "cms certification number (ccn)"

# Lowercase published headers whose short name is not simply the header in snake_case.
SHORT_NAMES = {
    KEY_COLUMN: "ccn",
    "number of certified beds": "certified_beds",
    "average number of residents per day": "residents_per_day",
    "reported total nurse staffing hours per resident per day": "nurse_hours",
    "total amount of fines in dollars": "fines_usd",
    "nurse turnover (%)": "turnover_pct",
    "performance period: fy 2022 risk-standardized readmission rate": "readmission_rate",
}
_PUBLISHED_NAMES = {short: header for header, short in SHORT_NAMES.items()}


def short_name(header: str) -> str:
    """Return the short name for a published header. Short names are returned unchanged."""
    return SHORT_NAMES.get(header.lower(), header.lower().replace(" ", "_"))


def published_name(short: str) -> str:
    """Return the lowercase published header for a short name."""
    return _PUBLISHED_NAMES.get(short, short.replace("_", " "))


def with_short_names(df: DataFrame) -> DataFrame:
    """Rename columns to their short names and replace NaN with null, as the metrics expect."""
    return nan_to_null(df.toDF(*map(short_name, df.columns)))


def with_published_names(df: DataFrame) -> DataFrame:
    """Rename columns to their published headers, for SQL written against the published files."""
    return df.toDF(*map(published_name, df.columns))
