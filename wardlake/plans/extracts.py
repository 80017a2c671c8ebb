"""Simple extracts and aggregates for analysts, each a single scan of one dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    desc_nulls_last,
    lower,
    regexp_replace,
    spark_partition_id,
    try_divide,
)

from wardlake.functions.columns import numeric_columns
from wardlake.functions.facility import mean_utilization, padded_ccn, state_code
from wardlake.functions.numbers import (
    format_count,
    parse_percentage,
    format_percent,
    round_half_away,
)
from wardlake.operators.moments import correlation
from wardlake.sources.datasets import read_dataset


def facility_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each facility's ID, name, location and ownership type, with columns renamed for a public directory."""
    return _read_providers(spark, data_dir).selectExpr(
        "ccn AS certification_number",
        "provider_name AS facility",
        "city",
        "state",
        "ownership_type AS run_by",
    )


def provider_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ``ccn`` and all numeric measures from the provider table."""
    providers = _read_providers(spark, data_dir)
    return providers.select("ccn", *numeric_columns(providers, exclude=["chain_id"]))


def fully_reporting_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider rows with no nulls in the columns the dashboard requires."""
    required_cols = [
        "ccn",
        "state",
        "certified_beds",
        "residents_per_day",
        "nurse_hours",
        "fines_usd",
    ]
    return (
        _read_providers(spark, data_dir)
        .select(required_cols)
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in required_cols))
    )


def providers_by_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all provider rows sorted by total fines, descending with nulls last."""
    fines_df = _read_providers(spark, data_dir).select(
        "ccn", "provider_name", "state", "fines_usd"
    )
    # Using the partition ID as the last sort key spreads duplicate rows across tasks to reduce skew.
    return fines_df.orderBy(
        desc_nulls_last("fines_usd"), asc_nulls_last("ccn"), spark_partition_id()
    )


def fines_for_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fines per bed and per resident for each provider row; null if the denominator is zero or null."""
    return _read_providers(spark, data_dir).select(
        "ccn",
        try_divide("fines_usd", "certified_beds").alias("fines_per_bed"),
        try_divide("fines_usd", "residents_per_day").alias("fines_per_resident"),
    )


def capacity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum beds, residents and fines by state and provider type."""
    totals = [
        F.sum(name).alias(name)
        for name in ("certified_beds", "residents_per_day", "fines_usd")
    ]
    return (
        _read_providers(spark, data_dir)
        .groupBy(state_code(), "provider_type")
        .agg(*totals)
    )


def ownership_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean staffing, turnover and rating by ownership type."""
    means = [
        avg(name).alias(f"avg_{name}")
        for name in ("nurse_hours", "turnover_pct", "overall_rating")
    ]
    return _read_providers(spark, data_dir).groupBy("ownership_type").agg(*means)


def staffing_turnover_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between nurse hours and turnover per state; null if either is constant."""
    by_state = _read_providers(spark, data_dir).groupBy(state_code())
    return by_state.agg(correlation("nurse_hours", "turnover_pct").alias("correlation"))


def state_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each state's utilization and bed count as display labels, such as '80.4%' and '12,029 beds'."""
    by_state = _read_providers(spark, data_dir).groupBy(state_code())
    return by_state.agg(
        format_percent(mean_utilization() * 100).alias("utilization_label"),
        format_count(F.sum("certified_beds"), "beds").alias("beds_label"),
    )


def published_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the performance results rounded to their display precision."""
    decimal_places = {
        "readmission_rate": 4,
        "incentive_multiplier": 3,
        "performance_score": 2,
    }
    rounded_cols = [
        round_half_away(col(name), n).alias(name) for name, n in decimal_places.items()
    ]
    return read_dataset(spark, data_dir, "facility_performance").select(
        "ccn", *rounded_cols
    )


def penalty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the penalty row count, mean fine and mean payment denial duration."""
    return read_dataset(spark, data_dir, "penalties").selectExpr(
        "count(*) AS n_rows",
        "avg(fine_amount) AS avg_fine",
        "avg(denial_days) AS avg_denial_days",
    )


def vaccination_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each vaccination row's percentages as numbers. Invalid values become null."""
    rates = [
        parse_percentage(col(name)).alias(name)
        for name in ("resident_pct", "staff_pct")
    ]
    return read_dataset(spark, data_dir, "vaccinations").select("ccn", *rates)


def holdings_with_text_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facility ownership records with both keys as strings, so spreadsheets don't coerce them to numbers."""
    return read_dataset(spark, data_dir, "facility_owners").select(
        padded_ccn().alias("ccn"),
        col("owner_id").cast("string"),
        "owner_role",
        "share_pct",
    )


def owner_search_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build distinct search keys per owner by lowercasing names and removing whitespace and punctuation."""
    search_key = regexp_replace(
        lower("owner_name"), r"[\p{IsWhite_Space}\p{P}]", ""
    ).alias("search_key")
    return (
        read_dataset(spark, data_dir, "facility_owners")
        .select("owner_id", search_key)
        .dropna()
        .distinct()
    )


def _read_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "provider_info")
