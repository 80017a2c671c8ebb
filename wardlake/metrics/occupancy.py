"""Bed utilization metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc_nulls_last, try_divide

from wardlake.functions.facility import (
    TARGET_UTILIZATION,
    UTILIZATION_BANDS,
    mean_utilization,
    state_code,
    utilization,
    utilization_band,
)
from wardlake.functions.numbers import format_percent, round_half_away
from wardlake.metrics.facilities import with_readmission_rate


def compute_utilization_by_provider(providers: DataFrame) -> DataFrame:
    """Compute total residents divided by total beds per provider name, state and type, sorted descending."""
    total_beds = F.sum("certified_beds")
    total_residents = F.sum("residents_per_day")
    return (
        providers.groupBy("provider_name", "state", "provider_type")
        .agg(
            total_beds.alias("no_of_certified_beds"),
            total_residents.alias("total_avg_residents_per_day"),
            round_half_away(try_divide(total_residents, total_beds), 2).alias(
                "bed_utilization_rate"
            ),
        )
        .orderBy(
            desc_nulls_last("bed_utilization_rate"),
            "provider_name",
            "state",
            "provider_type",
        )
    )


def utilization_aggregates() -> list[Column]:
    """Return aggregate expressions over provider rows: mean residents, mean beds and the ratio of the unrounded means."""
    return [
        round_half_away(avg("residents_per_day"), 2).alias("avg_residents"),
        round_half_away(avg("certified_beds"), 2).alias("avg_beds"),
        round_half_away(mean_utilization(), 3).alias("avg_bed_utilization_ratio"),
    ]


def compute_utilization_by_state(providers: DataFrame) -> DataFrame:
    """Compute ``utilization_aggregates`` per state, without normalizing state values."""
    return providers.groupBy("state").agg(*utilization_aggregates())


def compute_national_utilization(state_utilization: DataFrame) -> DataFrame:
    """Aggregate the output of ``compute_utilization_by_state`` into one row, weighting states equally."""
    utilization_pct = round_half_away(avg("avg_bed_utilization_ratio") * 100, 1)
    return state_utilization.agg(
        utilization_pct.alias("national_bed_utilization_pct"),
        format_percent(utilization_pct).alias("utilization_label"),
        count("*").alias("states_covered"),
    )


def with_utilization_bands(
    providers: DataFrame, target_range: tuple[float, float] = TARGET_UTILIZATION
) -> DataFrame:
    """Add each row's ``utilization`` and its ``band`` relative to the target range."""
    return providers.withColumn("utilization", utilization()).withColumn(
        "band", utilization_band(col("utilization"), target_range)
    )


def count_bands_by_state(
    providers: DataFrame, target_range: tuple[float, float] = TARGET_UTILIZATION
) -> DataFrame:
    """Count provider rows per state, with one column per utilization band."""
    band_counts = [
        count_if(col("band") == band).alias(f"n_{band}") for band in UTILIZATION_BANDS
    ]
    return (
        with_utilization_bands(providers, target_range)
        .groupBy(state_code())
        .agg(*band_counts)
    )


def summarize_outcomes_by_band(
    providers: DataFrame,
    performance: DataFrame,
    target_range: tuple[float, float] = TARGET_UTILIZATION,
) -> DataFrame:
    """Compute the mean rating, nurse hours and readmission rate of the provider rows in each band."""
    return (
        with_utilization_bands(
            with_readmission_rate(providers, performance), target_range
        )
        .groupBy("band")
        .agg(
            count("*").alias("n_rows"),
            avg("overall_rating").alias("avg_rating"),
            avg("nurse_hours").alias("avg_nurse_hours"),
            avg("readmission_rate").alias("avg_readmission_rate"),
        )
    )
