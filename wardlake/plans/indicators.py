"""Key occupancy, staffing, readmission and risk indicators, computed from the provider and performance tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.columns import nan_to_null
from wardlake.functions.facility import HIGH_READMISSION
from wardlake.metrics import occupancy, readmission, risk, staffing
from wardlake.sources.datasets import read_dataset, read_datasets, read_raw_dataset


def bed_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bed utilization (total residents / total beds) per provider, sorted in descending order.

    Rows are grouped by name, state and provider type, so a chain's facilities may be aggregated into one row.
    """
    return occupancy.compute_utilization_by_provider(_read_providers(spark, data_dir))


def state_bed_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean residents, mean beds and their ratio (bed utilization) per state."""
    return occupancy.compute_utilization_by_state(_read_providers(spark, data_dir))


def national_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures: national bed utilization, and the number of states covered.

    The utilization is the plain mean of the states' rounded ratios, so a small state weighs as much as a
    large one.
    """
    return occupancy.compute_national_utilization(
        state_bed_utilization(spark, data_dir)
    )


def utilization_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider row's bed utilization and its band relative to the 85-90% target.

    Utilization above 100% is over capacity. The band is unknown if the bed or resident count is missing.
    """
    return occupancy.with_utilization_bands(_read_providers(spark, data_dir)).select(
        "ccn", "utilization", "band"
    )


def risk_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count provider rows by state and utilization band, with one row per state and one column per band."""
    return occupancy.count_bands_by_state(_read_providers(spark, data_dir))


def quality_by_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rating, staffing and readmission by utilization band, to check if the target band performs best."""
    return occupancy.summarize_outcomes_by_band(
        *_read_providers_and_performance(spark, data_dir)
    )


def staffing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean nurse hours per resident per day, grouped by provider name."""
    return staffing.compute_hours_by_provider(_read_providers(spark, data_dir))


def staffing_adequacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of rows below the 4.1-hour staffing benchmark, excluding rows with null hours."""
    return staffing.compute_understaffed_share(_read_providers(spark, data_dir))


def low_staffing_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return states that average under 3.5 nurse hours, ordered by total fines.

    Rows with null hours are excluded, along with their fines. States whose fines are all null are omitted.
    """
    return staffing.find_understaffed_with_fines(_read_providers(spark, data_dir))


def low_staffing_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chains that average under 3.5 nurse hours, with their total fines."""
    return staffing.find_understaffed_with_fines(
        _read_providers(spark, data_dir).filter("chain_id IS NOT NULL"), by="chain_id"
    )


def facility_staffing_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank facilities by minimum reported nurse hours, within their state and nationally; rank 1 is the lowest.

    Ties share a rank. The percentile ranges from 0 for the first facility to 1 for the last.
    """
    return staffing.rank_facilities_by_staffing(_read_providers(spark, data_dir))


def nurse_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize nurse turnover: its mean, the share of rows above 75%, and its correlation with readmission rate."""
    return staffing.summarize_turnover(
        *_read_providers_and_performance(spark, data_dir)
    )


def avg_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean readmission rate per provider name and state, sorted in ascending order."""
    return readmission.compute_rate_by_provider(
        read_dataset(spark, data_dir, "facility_performance")
    )


def national_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national mean readmission rate and the number of published rates at or above 22%."""
    return readmission.compute_national_rate(
        read_dataset(spark, data_dir, "facility_performance")
    )


def staffing_readmission_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join readmission rates to nurse hours by facility, returning the pairs used to compute the correlation.

    Join keys must match exactly, so a performance row whose key has lost its leading zeros is left unmatched.
    """
    return readmission.build_staffing_pairs(
        *_read_providers_and_performance(spark, data_dir)
    ).drop("ccn")


def repaired_staffing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staffing-readmission pairs with their join key, including those that match only after zero-padding."""
    return readmission.build_staffing_pairs(
        *_read_providers_and_performance(spark, data_dir), pad=True
    )


def staffing_readmission_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of nurse hours and readmission rate per state, sorted in ascending order.

    The correlation is null for a state where either variable has zero variance.
    """
    return readmission.compute_sorted_state_correlations(
        *_read_providers_and_performance(spark, data_dir)
    )


def correlation_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states with the lowest and highest staffing-readmission correlation."""
    return readmission.find_correlation_extremes(
        readmission.compute_state_correlations(
            *_read_providers_and_performance(spark, data_dir)
        )
    )


def national_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall correlation of nurse hours and readmission rate across all states."""
    return readmission.compute_overall_correlation(
        *_read_providers_and_performance(spark, data_dir)
    )


def high_risk_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facilities with both under 3.5 nurse hours and a readmission rate of at least 22%.

    If a facility has conflicting rows, its minimum hours and maximum rate are used.
    """
    performance = read_raw_dataset(spark, data_dir, "facility_performance")
    high_rates = performance.filter(f"readmission_rate >= {HIGH_READMISSION}D")
    return risk.find_high_risk_facilities(
        _read_providers(spark, data_dir), nan_to_null(high_rates)
    )


def state_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top nine states by share of high-risk staffing-readmission pairs, to prioritize intervention."""
    return risk.rank_states_by_risk(*_read_providers_and_performance(spark, data_dir))


def _read_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "provider_info")


def _read_providers_and_performance(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return read_datasets(spark, data_dir, "provider_info", "facility_performance")
