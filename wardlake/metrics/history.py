"""Track facility changes across monthly releases.

The feed is first deduplicated to one row per facility and release. Each facility's window partition then holds
at most one row per release, regardless of how many corrections and duplicates the feed contains.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    struct,
    trunc,
    try_element_at,
    when,
)

from wardlake.functions.facility import (
    ADEQUATE_HOURS,
    filter_valid_ccn,
    mean_utilization,
    state_code,
)
from wardlake.operators.merge import get_latest_rows
from wardlake.operators.quantiles import quantile_sketch
from wardlake.sources.datasets import RELEASE_CONTENT

TRACKED_COLUMNS = ("certified_beds", "nurse_hours", "overall_rating")
_CHANGE_TYPES = ("added", "removed", "changed", "unchanged")


def get_latest_release_rows(releases: DataFrame) -> DataFrame:
    """Return the latest row by ``update_id`` per facility and release, so corrections supersede earlier rows."""
    return get_latest_rows(
        filter_valid_ccn(releases, pad=False), ["ccn", "release_date"], ["update_id"]
    )


def collect_distinct_dates(df: DataFrame, date_column: Column | str) -> list[date]:
    """Collect the sorted distinct dates. The result size is bounded by the date range, not the row count."""
    return sorted(row[0] for row in df.select(date_column).distinct().collect())


def build_scd2_history(
    releases: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return one row per period ``[valid_from, valid_to)`` in which a facility's ``tracked_columns`` were unchanged."""
    values = struct(*tracked_columns)
    window = _facility_release_window()
    return (
        get_latest_release_rows(
            releases.select("ccn", "release_date", "update_id", *tracked_columns)
        )
        .withColumn("is_same", values.eqNullSafe(lag(values).over(window)))
        .filter(~col("is_same"))
        .select(
            "ccn",
            col("release_date").alias("valid_from"),
            lead("release_date").over(window).alias("valid_to"),
            *tracked_columns,
        )
    )


def count_changes_per_release(
    releases: DataFrame, content_columns: Sequence[str] = RELEASE_CONTENT
) -> DataFrame:
    """Count the facilities added, removed, changed and unchanged in each release relative to the previous one."""
    release_dates = _release_dates_array(filter_valid_ccn(releases, pad=False))
    release_number = col("number")
    values = struct(*content_columns)
    window = _facility_release_window()
    current_change = (
        when(~lag(release_number).over(window).eqNullSafe(release_number - 1), "added")
        .when(values.eqNullSafe(lag(values).over(window)), "unchanged")
        .otherwise("changed")
    )
    next_change = when(
        ~lead(release_number).over(window).eqNullSafe(release_number + 1), "removed"
    )
    return (
        get_latest_release_rows(releases)
        .withColumn(
            "number", array_position(release_dates, col("release_date")).cast("int")
        )
        .select(release_number, array(current_change, next_change).alias("changes"))
        .select(release_number, posexplode("changes").alias("step", "change"))
        .select(
            try_element_at(release_dates, release_number + col("step")).alias(
                "release_date"
            ),
            "change",
        )
        .dropna()
        .groupBy("release_date")
        .agg(
            *(
                count_if(col("change") == change).alias(f"n_{change}")
                for change in _CHANGE_TYPES
            )
        )
    )


def compute_quarterly_trends(releases: DataFrame) -> DataFrame:
    """Compute staffing, turnover and occupancy per state and calendar quarter, plus the previous quarter's staffing."""
    quarter_window = Window.partitionBy("state").orderBy("quarter_start")
    is_consecutive = lag("quarter_start").over(quarter_window) == add_months(
        "quarter_start", -3
    )
    return (
        get_latest_release_rows(releases)
        .groupBy(state_code(), trunc("release_date", "quarter").alias("quarter_start"))
        .agg(
            count_distinct("ccn").alias("n_facilities"),
            avg("nurse_hours").alias("avg_nurse_hours"),
            avg("turnover_pct").alias("avg_turnover"),
            mean_utilization().alias("bed_utilization"),
        )
        .withColumn(
            "prev_avg_nurse_hours",
            when(is_consecutive, lag("avg_nurse_hours").over(quarter_window)),
        )
    )


def compute_staffing_percentiles(
    releases: DataFrame, rank_error: float = 0.01
) -> DataFrame:
    """Compute approximate 10th, 50th and 90th percentiles of nurse hours per state, without deduplicating the feed.

    Returns one row per state and release, plus a per-state rollup over all releases with a null ``release_date``.
    """
    return (
        releases.select(state_code(), "release_date", "nurse_hours")
        .dropna()
        .groupingSets([["state", "release_date"], ["state"]], "state", "release_date")
        .agg(
            count("*").alias("n"),
            quantile_sketch("nurse_hours", (0.1, 0.5, 0.9), rank_error).alias("found"),
        )
        .selectExpr(
            "state",
            "release_date",
            "n",
            "found[0] AS p10",
            "found[1] AS p50",
            "found[2] AS p90",
        )
    )


def find_understaffed_streaks(
    releases: DataFrame, min_releases: int = 3, adequate_hours: float = ADEQUATE_HOURS
) -> DataFrame:
    """Find each facility's maximal runs of at least ``min_releases`` consecutive releases below ``adequate_hours``."""
    release_number = array_position(_release_dates_array(releases), col("release_date"))
    return (
        get_latest_release_rows(
            releases.select("ccn", "release_date", "update_id", "nurse_hours")
        )
        .filter(col("nurse_hours") < adequate_hours)
        # Gaps and islands: the release number minus the row number is constant within a streak.
        .withColumn(
            "spell", release_number - row_number().over(_facility_release_window())
        )
        .groupBy("ccn", "spell")
        .agg(
            F.min("release_date").alias("first_release"),
            F.max("release_date").alias("last_release"),
            count("*").alias("n_releases"),
            avg("nurse_hours").alias("avg_nurse_hours"),
        )
        .filter(col("n_releases") >= min_releases)
        .drop("spell")
    )


def _facility_release_window() -> WindowSpec:
    return Window.partitionBy("ccn").orderBy("release_date")


def _release_dates_array(releases: DataFrame) -> Column:
    return lit(
        [day.isoformat() for day in collect_distinct_dates(releases, "release_date")]
    ).cast("array<date>")
