"""Facility-level views that join multiple tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from wardlake.functions.facility import (
    filter_valid_ccn,
    padded_ccn,
    state_code,
    utilization,
)
from wardlake.operators.joins import salted_join
from wardlake.operators.moments import exact_mean
from wardlake.sources.datasets import drop_arrival_time


def compute_facility_means(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column, pad: bool = True
) -> DataFrame:
    """Compute the mean of each column per ``ccn``, along with any ``extra_aggs``."""
    return (
        filter_valid_ccn(df, pad)
        .groupBy("ccn")
        .agg(*(exact_mean(name).alias(name) for name in columns), *extra_aggs)
    )


def deduplicate_facts(df: DataFrame) -> DataFrame:
    """Deduplicate rows ignoring arrival time, then pad ``ccn`` and drop rows without a valid one."""
    return filter_valid_ccn(drop_arrival_time(df).distinct())


def with_readmission_rate(providers: DataFrame, performance: DataFrame) -> DataFrame:
    """Add the facility's mean ``readmission_rate``, or null, to each provider row. Preserves the row count."""
    rates = compute_facility_means(performance, ["readmission_rate"]).withColumnRenamed(
        "ccn", "facility"
    )
    return salted_join(
        providers.withColumn("facility", padded_ccn()), rates, ["facility"]
    ).drop("facility")


def build_state_drilldown(
    providers: DataFrame, performance: DataFrame, state: str
) -> DataFrame:
    """Return occupancy, staffing, turnover, fines and readmission rate for each provider row in ``state``."""
    state_providers = providers.filter(state_code() == state.strip().upper())
    return with_readmission_rate(state_providers, performance).select(
        "ccn",
        "provider_name",
        utilization().alias("utilization"),
        "nurse_hours",
        "turnover_pct",
        "fines_usd",
        "readmission_rate",
    )


def build_scorecards(
    providers: DataFrame,
    performance: DataFrame,
    measures: DataFrame,
    penalties: DataFrame,
    citations: DataFrame,
    owners: DataFrame,
) -> DataFrame:
    """Return one row per facility in ``providers``, with a metric from each fact table.

    Each table is pre-aggregated to one row per facility, which avoids both join fan-out
    and skew from facilities with many fact rows.
    """
    long_stay = measures.filter(col("resident_type") == "Long stay")
    aggregations = (
        (
            deduplicate_facts(performance),
            avg("readmission_rate").alias("readmission_rate"),
        ),
        (deduplicate_facts(long_stay), avg("year_score").alias("long_stay_score")),
        (deduplicate_facts(penalties), F.sum("fine_amount").alias("itemized_fines")),
        (deduplicate_facts(citations), count("*").alias("n_citations")),
        (filter_valid_ccn(owners), count_distinct("owner_id").alias("n_owners")),
    )
    scorecards = (
        deduplicate_facts(providers)
        .groupBy("ccn")
        .agg(avg("nurse_hours").alias("nurse_hours"))
    )
    for facts, agg_expr in aggregations:
        scorecards = scorecards.join(facts.groupBy("ccn").agg(agg_expr), "ccn", "left")
    return scorecards.fillna(0, ["itemized_fines", "n_citations", "n_owners"])
