"""Facility oversight reports: drill-downs, quality measures, inspections, ownership and reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.columns import union_with_label
from wardlake.metrics import (
    care,
    compliance,
    facilities,
    integrity,
    matching,
    ownership,
    risk,
    workforce,
)
from wardlake.sources.datasets import (
    EVENT_DATES,
    FACT_DATASETS,
    read_dataset,
    read_datasets,
)


def facility_drilldown(
    spark: SparkSession, data_dir: str, state: str = "QA"
) -> DataFrame:
    """Return the provider rows for one state with their key metrics.

    Facilities without a published readmission rate are kept, with a null rate.
    """
    return facilities.build_state_drilldown(
        *read_datasets(spark, data_dir, "provider_info", "facility_performance"), state
    )


def facility_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per facility summarizing staffing, readmissions, quality, fines, citations and owners.

    Duplicate rows are counted once.
    """
    fact_names = (
        "facility_performance",
        "quality_measures",
        "penalties",
        "health_citations",
        "facility_owners",
    )
    return facilities.build_scorecards(
        *read_datasets(spark, data_dir, "provider_info", *fact_names)
    )


def ownership_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group facilities into connected components linked by shared owners or managers.

    Each facility is returned with its group's minimum ``ccn``, the group size, and the number of members under
    4.1 nurse hours.
    """
    return ownership.find_ownership_groups(
        *read_datasets(spark, data_dir, "facility_owners", "provider_info")
    )


def state_national_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median annual score of each quality measure, per state and nationally."""
    return care.summarize_scores_by_area(
        read_dataset(spark, data_dir, "quality_measures")
    )


def turnover_quality_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each quality measure and nurse turnover.

    Also returns separate mean scores for facilities above 75% turnover and for those at or below it.
    """
    return care.summarize_scores_by_turnover(
        *read_datasets(spark, data_dir, "provider_info", "quality_measures")
    )


def vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize resident and staff vaccination rates by state.

    Percentages are parsed from strings; values that are non-numeric or outside 0-100 are excluded from the
    counts and means.
    """
    return care.summarize_vaccination_by_state(
        read_dataset(spark, data_dir, "vaccinations")
    )


def citations_by_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare citations by category between understaffed facilities and those that meet 4.1 nurse hours.

    Counts distinct citations, harm-level citations and cited facilities.
    """
    tables = read_datasets(
        spark, data_dir, "health_citations", "provider_info", "citation_tags"
    )
    return compliance.count_citations_by_staffing_level(*tables)


def days_to_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of the days taken to correct a deficiency, grouped by severity."""
    return compliance.summarize_correction_times(
        read_dataset(spark, data_dir, "health_citations")
    )


def staffing_at_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each citation to its facility's nurse hours as of the inspection date.

    Hours come from the latest release on or before that date, with no lookback limit, and are null if none exists.
    """
    citations, releases = read_datasets(
        spark, data_dir, "health_citations", "provider_releases"
    )
    return compliance.with_published_staffing(
        citations.select("ccn", "survey_id", "survey_date", "tag_code"), releases
    )


def inspection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each facility inspection: citation count, worst severity and tags repeated from the previous one.

    Duplicate citations are counted once. Comparison columns are null for a first or undated inspection.
    """
    return compliance.build_inspection_history(
        read_dataset(spark, data_dir, "health_citations")
    )


def inspection_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank high-risk facilities for inspection by their number of harm-level citations.

    Ties are broken by last citation date, with never-cited facilities first and then the least recently cited.
    """
    providers, performance, citations = read_datasets(
        spark, data_dir, "provider_info", "facility_performance", "health_citations"
    )
    return risk.rank_by_inspection_priority(
        risk.find_high_risk_facilities(providers, performance), citations
    )


def staffing_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the additional daily hours and full-time nurses each understaffed facility needs to reach 4.1 hours."""
    return workforce.compute_staffing_shortfalls(
        read_dataset(spark, data_dir, "provider_info")
    )


def workforce_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate a $25 million budget across the nine highest-risk states in proportion to their nurse shortfall."""
    return workforce.allocate_funding(
        *read_datasets(spark, data_dir, "provider_info", "facility_performance")
    )


def fines_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each facility's reported total fines against its itemized penalties, to the cent."""
    return compliance.reconcile_fines(
        *read_datasets(spark, data_dir, "provider_info", "penalties")
    )


def join_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row loss and fan-out from joining each fact table to the provider table.

    Each row's join key is classified as null, an exact match, a match only after zero-padding, or an
    orphan.
    """
    fact_tables = {name: read_dataset(spark, data_dir, name) for name in FACT_DATASETS}
    return integrity.compute_key_coverage(
        read_dataset(spark, data_dir, "provider_info"), fact_tables
    )


def match_lost_keys(
    spark: SparkSession, data_dir: str, max_edits: int = matching.MAX_EDIT_DISTANCE
) -> DataFrame:
    """Fuzzy-match performance rows with a missing or unknown certification number to facilities.

    Selects the closest name by edit distance within the same state, ignoring case, accents and punctuation.
    Ties are left unmatched.
    """
    tables = read_datasets(spark, data_dir, "facility_performance", "provider_info")
    return matching.fuzzy_match_facilities(*tables, max_edits)


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays by feed and quarter, to determine when a report can be considered final."""
    delays = {
        name: integrity.summarize_delays_by_quarter(
            read_dataset(spark, data_dir, name), event_date_col
        )
        for name, event_date_col in EVENT_DATES.items()
    }
    return union_with_label(delays, "table_name")


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facilities with conflicting provider rows and the columns that differ.

    Conflicts arise when a correction is inserted alongside the original row; both are then included in every
    metric.
    """
    return integrity.find_conflicting_keys(
        read_dataset(spark, data_dir, "provider_info")
    )


def mismatched_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance rows for known facilities whose name and state match none of their provider rows."""
    return integrity.find_identity_mismatches(
        *read_datasets(spark, data_dir, "provider_info", "facility_performance")
    )
