"""Weekly state-level reports, computed as of the end of each week."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    explode,
    expr,
    lead,
    lit,
    struct,
    to_date,
    trunc,
)

from wardlake.functions.columns import constant
from wardlake.functions.facility import ADEQUATE_HOURS, filter_valid_ccn, state_code
from wardlake.metrics.history import collect_distinct_dates
from wardlake.operators.merge import union_aligned
from wardlake.sources.datasets import drop_arrival_time
from wardlake.sources.filesystem import escape_glob
from wardlake.sources.partitions import replace_partitions

REPORT_SCHEMA = """
    week_start date, state string, n_facilities bigint, avg_nurse_hours double, n_below bigint,
    new_citations bigint, new_fines double"""


def compute_weekly_metrics(
    releases: DataFrame,
    penalties: DataFrame,
    citations: DataFrame,
    weeks: Collection[date] | None = None,
    adequate_hours: float = ADEQUATE_HOURS,
) -> DataFrame:
    """Aggregate staffing, new citations and new fines by week and state.

    Staffing uses each facility's latest record as of that week; citations and fines count in the week they first
    arrived. ``weeks`` are Mondays and default to every week with an arrival. Rows are pre-aggregated by validity
    interval before being exploded into weeks, so the cost does not scale with weeks * rows.
    """
    if weeks is None:
        weeks = collect_distinct_dates(
            union_aligned(releases, penalties, citations).dropna(subset="arrived_at"),
            _arrival_week(),
        )
    week_starts = constant([week.isoformat() for week in weeks], "array<date>")
    weekly_staffing = (
        _weekly_facility_versions(releases)
        .groupBy(state_code(), "since", "until")
        .agg(
            count("*").alias("facilities"),
            F.sum("nurse_hours").alias("hours"),
            count("nurse_hours").alias("reporting"),
            count_if(col("nurse_hours") < adequate_hours).alias("below"),
        )
        .withColumn("week_start", explode(week_starts))
        .filter("week_start >= since AND (week_start < until OR until IS NULL)")
    )
    new_citations = _first_arrivals(citations).select(
        "week_start", state_code(), lit(1).alias("citation")
    )
    new_fines = _first_arrivals(penalties).select(
        "week_start", state_code(), "fine_amount"
    )
    return (
        union_aligned(weekly_staffing, new_citations, new_fines)
        .groupBy("week_start", "state")
        .agg(
            expr("zeroifnull(sum(facilities)) AS n_facilities"),
            expr("try_divide(sum(hours), sum(reporting)) AS avg_nurse_hours"),
            expr("zeroifnull(sum(below)) AS n_below"),
            expr("count(citation) AS new_citations"),
            expr("zeroifnull(sum(fine_amount)) AS new_fines"),
        )
        .filter(array_contains(week_starts, col("week_start")))
    )


def write_weekly_reports(metrics: DataFrame, output_dir: str) -> None:
    """Write ``metrics`` partitioned by ``week_start``, overwriting only the weeks it contains."""
    replace_partitions(metrics.repartition("week_start"), output_dir, "week_start")


def read_weekly_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all weekly reports from ``output_dir``."""
    reports = spark.read.schema(REPORT_SCHEMA).parquet(escape_glob(output_dir))
    return reports.select("week_start", *reports.drop("week_start").columns)


def _arrival_week() -> Column:
    return trunc(to_date("arrived_at"), "week")


def _weekly_facility_versions(releases: DataFrame) -> DataFrame:
    """Return each facility's latest record as of every week it was updated, valid over [``since``, ``until``)."""
    facility_window = Window.partitionBy("ccn").orderBy("since")
    return (
        filter_valid_ccn(releases, pad=False)
        .groupBy("ccn", _arrival_week().alias("since"))
        .agg(
            F.max(struct("release_date", "update_id", "state", "nurse_hours")).alias(
                "newest"
            )
        )
        .select(
            "since",
            lead("since").over(facility_window).alias("until"),
            F.max("newest").over(facility_window).alias("row"),
        )
        .select("since", "until", "row.state", "row.nurse_hours")
    )


def _first_arrivals(feed: DataFrame) -> DataFrame:
    return feed.groupBy(*drop_arrival_time(feed).columns).agg(
        F.min(_arrival_week()).alias("week_start")
    )
