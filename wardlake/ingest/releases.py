"""Store the monthly provider releases as a deduplicated history or as the latest record per facility."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wardlake.functions.facility import filter_valid_ccn
from wardlake.operators.merge import (
    get_latest_rows,
    merge_distinct,
    find_new_rows,
    prefilter_stored_rows,
    upsert_latest,
)
from wardlake.sources.datasets import RELEASE_CONTENT
from wardlake.sources.scratch import ScratchSpace
from wardlake.sources.store import StoredTable

HISTORY_SCHEMA = """
    ccn string, state string, certified_beds bigint, residents_per_day double, nurse_hours double,
    turnover_pct double, overall_rating double, added_by date"""
CURRENT_SCHEMA = """
    ccn string, update_id bigint, release_date date, state string, certified_beds bigint,
    residents_per_day double, nurse_hours double, turnover_pct double, overall_rating double"""

_RECENCY_COLUMNS = ["release_date", "update_id"]


def get_new_release_rows(releases_df: DataFrame) -> DataFrame:
    """Return the latest release's content rows that appear in no earlier release, keeping duplicates."""
    latest_date, n_rows = releases_df.selectExpr(
        "max(release_date)", "count(*)"
    ).first()
    is_latest = col("release_date") == latest_date
    batch_df, history_df = (
        releases_df.filter(cond).select(*RELEASE_CONTENT)
        for cond in (is_latest, ~is_latest)
    )
    return find_new_rows(
        batch_df,
        prefilter_stored_rows(
            history_df, n_rows, batch_df, ScratchSpace(releases_df.sparkSession)
        ),
    )


def merge_release(
    history_table: StoredTable, releases_df: DataFrame, release_date: date
) -> int:
    """Insert one release's new content rows into the history table, setting ``added_by`` to the release date."""
    batch_df = releases_df.filter(col("release_date") == release_date).select(
        *RELEASE_CONTENT
    )
    return merge_distinct(
        history_table, batch_df, stamp={"added_by": lit(release_date)}
    )


def select_facility_updates(updates_df: DataFrame) -> DataFrame:
    """Select the ``CURRENT_SCHEMA`` columns from the updates with a non-null ``ccn``."""
    return filter_valid_ccn(updates_df, pad=False).select(
        "ccn", "update_id", "release_date", *RELEASE_CONTENT[1:]
    )


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest record for each facility, by ``release_date`` and then ``update_id``."""
    return get_latest_rows(df, ["ccn"], _RECENCY_COLUMNS)


def upsert_current(facilities_table: StoredTable, updates_df: DataFrame) -> None:
    """Upsert the updates so that ``read_current`` returns the latest record for each facility."""
    upsert_latest(
        facilities_table, select_facility_updates(updates_df), ["ccn"], _RECENCY_COLUMNS
    )


def read_current(facilities_table: StoredTable) -> DataFrame:
    """Read the latest record for each facility from a table written by ``upsert_current``."""
    return get_latest_records(facilities_table.read(CURRENT_SCHEMA))
