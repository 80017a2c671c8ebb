"""Staffing shortfalls against the benchmark, and workforce budget allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from wardlake.functions.facility import ADEQUATE_HOURS, state_code
from wardlake.functions.numbers import TOLERANCE
from wardlake.metrics.facilities import compute_facility_means
from wardlake.metrics.risk import DEFAULT_TOP_STATES, rank_states_by_risk

FULL_TIME_HOURS_PER_WEEK = 40
WORKFORCE_BUDGET_USD = 25_000_000.0


def compute_staffing_shortfalls(
    providers: DataFrame, adequate_hours: float = ADEQUATE_HOURS
) -> DataFrame:
    """Compute daily ``hours_short`` and full-time equivalent ``nurses_short`` per facility below the benchmark.

    Hours and residents are averaged over each facility's rows. Facilities with no residents are excluded.
    """
    hours = col("nurse_hours")
    residents = col("residents_per_day")
    return (
        compute_facility_means(
            providers,
            ["nurse_hours", "residents_per_day"],
            F.min(state_code()).alias("state"),
        )
        .filter((hours < adequate_hours - TOLERANCE) & (residents > 0))
        .select(
            "ccn",
            "state",
            hours,
            residents,
            ((adequate_hours - hours) * residents).alias("hours_short"),
        )
        .withColumn("nurses_short", col("hours_short") * 7 / FULL_TIME_HOURS_PER_WEEK)
    )


def allocate_funding(
    providers: DataFrame,
    performance: DataFrame,
    budget: float = WORKFORCE_BUDGET_USD,
    top_n: int = DEFAULT_TOP_STATES,
) -> DataFrame:
    """Allocate ``budget`` across the ``top_n`` highest-risk states in proportion to their nurse shortfall."""
    state_shortfalls = (
        compute_staffing_shortfalls(providers)
        .groupBy("state")
        .agg(
            count("*").alias("n_understaffed"),
            F.sum("nurses_short").alias("nurses_short"),
        )
    )
    # The unpartitioned window only covers the top_n states.
    budget_share = try_divide(
        "nurses_short", F.sum("nurses_short").over(Window.partitionBy())
    )
    return (
        rank_states_by_risk(providers, performance, top_n)
        .select("state", "risk_rank")
        .join(state_shortfalls, "state", "left")
        .fillna(0)
        .withColumn("funding_usd", budget_share * budget)
    )
