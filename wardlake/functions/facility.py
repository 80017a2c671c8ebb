"""Facility keys, benchmarks and derived metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    length,
    lpad,
    to_date,
    trim,
    try_divide,
    when,
)

from wardlake.functions.numbers import TOLERANCE

CCN_LENGTH = 6

# Benchmarks: nurse hours per resident per day, annual turnover as a percentage, and the readmission
# rate and bed utilization as fractions.
ADEQUATE_HOURS = 4.1
LOW_HOURS = 3.5
HIGH_TURNOVER = 75.0
HIGH_READMISSION = 0.22
TARGET_UTILIZATION = (0.85, 0.90)

# Increase in nurse hours assumed by the what-if estimates.
STAFFING_INCREASE = 0.15

# A row is late if it arrives more than this many days after its event date.
LATE_AFTER_DAYS = 30

UTILIZATION_BANDS = (
    "below_target",
    "target",
    "above_target",
    "over_capacity",
    "unknown",
)

# Citation severity codes that indicate resident harm.
HARM_SEVERITIES = "GHIJKL"


def padded_ccn(name: str = "ccn") -> Column:
    """Left-pad the certification number with zeros, without truncating longer values."""
    ccn = col(name).cast("string")
    return when(length(ccn) < CCN_LENGTH, lpad(ccn, CCN_LENGTH, "0")).otherwise(ccn)


def filter_valid_ccn(df: DataFrame, pad: bool = True) -> DataFrame:
    """Drop rows with a null ``ccn``, cast it to string and optionally zero-pad it."""
    return df.filter(col("ccn").isNotNull()).withColumn(
        "ccn", padded_ccn() if pad else col("ccn").cast("string")
    )


def state_code() -> Column:
    """Trim and uppercase ``state``."""
    return F.upper(trim("state")).alias("state")


def utilization() -> Column:
    """Return residents per certified bed, or null if the bed count is zero or null."""
    return try_divide("residents_per_day", "certified_beds")


def mean_utilization() -> Column:
    """Aggregate utilization as mean residents divided by mean beds. Each mean skips nulls independently."""
    return try_divide(avg("residents_per_day"), avg("certified_beds"))


def utilization_band(
    ratio: Column, target_range: tuple[float, float] = TARGET_UTILIZATION
) -> Column:
    """Bucket ``ratio`` into ``UTILIZATION_BANDS``. The target range is inclusive, and 100% is not over capacity."""
    lower, upper = target_range
    return (
        when(ratio.isNull(), "unknown")
        .when(ratio < lower - TOLERANCE, "below_target")
        .when(ratio <= upper + TOLERANCE, "target")
        .when(ratio <= 1 + TOLERANCE, "above_target")
        .otherwise("over_capacity")
    )


def arrival_delay_days(event_date_column: str) -> Column:
    """Return the number of calendar days from ``event_date_column`` to ``arrived_at``."""
    return datediff(to_date("arrived_at"), event_date_column)


def is_harm() -> Column:
    """Check whether a citation's ``severity`` indicates harm (case-insensitive)."""
    return col("severity").isin(*HARM_SEVERITIES, *HARM_SEVERITIES.lower())
