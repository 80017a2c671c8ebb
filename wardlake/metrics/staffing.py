"""Nurse staffing and turnover metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, try_divide

from wardlake.functions.facility import (
    ADEQUATE_HOURS,
    HIGH_TURNOVER,
    LOW_HOURS,
    filter_valid_ccn,
    state_code,
)
from wardlake.functions.numbers import round_half_away
from wardlake.operators.moments import compute_pair_moments
from wardlake.operators.ranking import with_ranks


def compute_hours_by_provider(providers: DataFrame) -> DataFrame:
    """Compute mean nurse hours per provider name, across all states and facilities sharing that name."""
    return providers.groupBy("provider_name").agg(
        round_half_away(avg("nurse_hours"), 2).alias("avg_staffing_hours_per_resident")
    )


def risk_aggregates(low_hours: float = LOW_HOURS) -> list[Column]:
    """Return aggregate expressions over provider rows: ``avg_nurse_hours``, ``total_fines`` and ``at_risk``.

    A group is at risk if its unrounded mean hours are below ``low_hours`` and its total fines are
    non-null, regardless of the amount.
    """
    avg_hours = avg("nurse_hours")
    total_fines = F.sum("fines_usd")
    return [
        round_half_away(avg_hours, 2).alias("avg_nurse_hours"),
        total_fines.alias("total_fines"),
        (
            avg_hours.isNotNull() & (avg_hours < low_hours) & total_fines.isNotNull()
        ).alias("at_risk"),
    ]


def find_understaffed_with_fines(
    providers: DataFrame, by: str = "state", low_hours: float = LOW_HOURS
) -> DataFrame:
    """Return at-risk groups sorted by total fines descending. Rows with null hours are excluded, as are their fines."""
    providers_with_hours = providers.filter(col("nurse_hours").isNotNull())
    return filter_at_risk_groups(
        providers_with_hours.groupBy(by).agg(*risk_aggregates(low_hours)), by
    )


def filter_at_risk_groups(group_stats: DataFrame, by: str = "state") -> DataFrame:
    """Filter groups aggregated with ``risk_aggregates`` to those at risk, sorted by total fines descending."""
    return (
        group_stats.filter("at_risk").drop("at_risk").orderBy(desc("total_fines"), by)
    )


def compute_understaffed_share(
    providers: DataFrame, adequate_hours: float = ADEQUATE_HOURS
) -> DataFrame:
    """Return one row with the count of rows reporting hours, and the count and share below ``adequate_hours``."""
    n_reported = count("nurse_hours")
    n_below = count_if(col("nurse_hours") < adequate_hours)
    return providers.agg(
        n_reported.alias("n"),
        n_below.alias("n_below"),
        try_divide(n_below, n_reported).alias("share_below"),
    )


def summarize_turnover(
    providers: DataFrame, performance: DataFrame, high_turnover: float = HIGH_TURNOVER
) -> DataFrame:
    """Return one row with mean turnover, the share above ``high_turnover`` and the correlation with readmission."""
    n_reported = count("turnover_pct")
    turnover_stats = providers.agg(
        n_reported.alias("n"),
        avg("turnover_pct").alias("avg_turnover"),
        try_divide(count_if(col("turnover_pct") > high_turnover), n_reported).alias(
            "share_high"
        ),
    )
    moments = compute_pair_moments(
        filter_valid_ccn(providers),
        "turnover_pct",
        filter_valid_ccn(performance),
        "readmission_rate",
        "ccn",
    )
    combined_stats = turnover_stats.unionByName(
        moments.selectExpr("n_pairs", "correlation AS corr_readmission"),
        allowMissingColumns=True,
    )
    return combined_stats.agg(
        *(F.max(name).alias(name) for name in combined_stats.columns)
    )


def rank_facilities_by_staffing(providers: DataFrame) -> DataFrame:
    """Rank facilities by minimum reported nurse hours ascending, within each state and nationally."""
    facilities = (
        filter_valid_ccn(providers, pad=False)
        .groupBy("ccn")
        .agg(
            F.min(state_code()).alias("state"),
            F.min("nurse_hours").alias("nurse_hours"),
        )
        .filter(col("nurse_hours").isNotNull())
    )
    ranked, n_facilities = with_ranks(
        facilities,
        col("nurse_hours"),
        "ccn",
        {"state_rank": ["state"], "national_rank": []},
    )
    return ranked.withColumn(
        "national_percentile", (col("national_rank") - 1) / max(n_facilities - 1, 1)
    )
