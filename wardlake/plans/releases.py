"""Store the monthly provider releases and track facility changes across them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date, trunc

from wardlake.functions.columns import union_with_label
from wardlake.functions.numbers import format_count
from wardlake.ingest.releases import (
    HISTORY_SCHEMA,
    merge_release,
    get_new_release_rows,
    read_current,
    upsert_current,
)
from wardlake.metrics import history
from wardlake.operators.merge import union_aligned
from wardlake.sources.datasets import read_dataset, drop_arrival_time
from wardlake.sources.scratch import ScratchSpace, new_run_folder
from wardlake.sources.store import StoredTable


def replace_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the earliest release, overwrite it with all later releases, and summarize the table at each stage.

    The table reads as empty before its first write. An overwrite becomes visible only once it is complete.
    """
    releases = _read_releases(spark, data_dir)
    table = StoredTable(spark, new_run_folder(spark, "releases"))
    is_earliest = col("release_date") == releases.agg(F.min("release_date")).first()[0]

    def summarize_table() -> DataFrame:
        stats = table.read(releases.schema).agg(
            count("*").alias("n_rows"),
            F.min("update_id").alias("min_update_id"),
            F.max("update_id").alias("max_update_id"),
            format_count(count("*"), "rows").alias("report"),
        )
        return ScratchSpace(spark).hold(stats, is_small=True)

    summaries = {"absent": summarize_table()}
    for stage, condition in (("first", is_earliest), ("replaced", ~is_earliest)):
        table.replace(releases.filter(condition))
        summaries[stage] = summarize_table()
    return union_with_label(summaries, "stage")


def anti_join_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows of the latest release whose content appears in no earlier release, preserving duplicates."""
    return get_new_release_rows(_read_releases(spark, data_dir))


def incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge releases into a deduplicated table, tagging each row with the release that added it.

    The latest release is merged twice to simulate the next scheduled run. The merge is idempotent.
    """
    releases = _read_releases(spark, data_dir)
    table = StoredTable(spark, new_run_folder(spark, "history"))
    dates = history.collect_distinct_dates(releases, "release_date")
    for release_date in [*dates, *dates[-1:]]:
        merge_release(table, releases, release_date)
    return table.read(HISTORY_SCHEMA)


def upsert_latest_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert updates in batches by arrival quarter and return the latest record for each facility.

    The latest release takes precedence, then its latest correction, regardless of arrival order. A facility
    that stops reporting keeps its last record.
    """
    releases = _read_releases(spark, data_dir)
    table = StoredTable(spark, new_run_folder(spark, "current"))
    arrival_quarter = trunc(to_date("arrived_at"), "quarter")
    for quarter_start in history.collect_distinct_dates(releases, arrival_quarter):
        upsert_current(table, releases.filter(arrival_quarter == quarter_start))
    return read_current(table)


def all_provider_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the provider table and all releases by column name, filling missing columns with nulls."""
    return union_aligned(
        read_dataset(spark, data_dir, "provider_info"),
        drop_arrival_time(_read_releases(spark, data_dir)),
    )


def provider_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each facility's beds, staffing and rating for point-in-time lookups.

    Each version covers ``[valid_from, valid_to)``, and ``valid_to`` is null for the current version. A
    version stays open when the facility is missing from a release.
    """
    return history.build_scd2_history(_read_releases(spark, data_dir))


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes between consecutive releases to help detect partial or stale deliveries.

    Each facility in either release is classified as added, removed, changed or unchanged.
    """
    return history.count_changes_per_release(_read_releases(spark, data_dir))


def quarterly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate staffing, turnover and occupancy by state and calendar quarter.

    Corrections supersede the original rows. Each row also includes the previous quarter's staffing.
    """
    return history.compute_quarterly_trends(_read_releases(spark, data_dir))


def approx_staffing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of nurse hours per state, with at most 1% rank error.

    Each state has one row per release, plus a rollup row with a null date covering all releases.
    """
    return history.compute_staffing_percentiles(_read_releases(spark, data_dir))


def chronic_understaffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive releases in which a facility is below 4.1 nurse hours.

    A streak ends when the facility or its hours are missing from a release.
    """
    return history.find_understaffed_streaks(_read_releases(spark, data_dir))


def _read_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "provider_releases")
