"""Parse, clamp, round and format numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_number,
    format_string,
    lit,
    regexp_extract,
    signum,
    when,
)

# Floating-point sums depend on the order of addition. Values this close to a threshold or rounding
# midpoint are treated as equal to it, so that results don't depend on partitioning.
TOLERANCE = 1e-9

# Accepted formats for numbers, integers and percentages. Spark's casts are more permissive and
# also accept strings such as '12D' and 'Infinity'.
NUMBER_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
PERCENTAGE_PATTERN = r"\A *([0-9]+(?:\.[0-9]+)?)%? *\z"


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if invalid."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer (no decimal point or exponent), returning null if invalid."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_percentage(text: Column) -> Column:
    """Parse a string such as ``' 72.6%'`` as a value from 0 to 100, returning null if invalid or out of range."""
    value = regexp_extract(text, PERCENTAGE_PATTERN, 1).try_cast("double")
    return when(value <= 100, value)


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp ``value`` to ``[lower, upper]``. Null values are preserved and null bounds are ignored."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def round_half_away(value: Column, scale: int) -> Column:
    """Round to ``scale`` decimal places, with ties (within ``TOLERANCE``) rounded away from zero."""
    return F.round(value + signum(value) * TOLERANCE, scale)


def format_percent(percent: Column) -> Column:
    """Format a percentage to one decimal place, e.g. ``80.04`` as ``'80.0%'``. Nulls are preserved."""
    return when(
        percent.isNotNull(), format_string("%.1f%%", round_half_away(percent, 1))
    )


def format_count(count: Column, unit: str) -> Column:
    """Format a count with thousands separators and a unit, e.g. ``'12,029 rows'``."""
    return concat(format_number(count, 0), lit(f" {unit}"))
