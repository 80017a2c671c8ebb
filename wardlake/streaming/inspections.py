"""Streaming reports on citations and penalties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    floor,
    sequence,
    unix_date,
    weekday,
)
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.facility import (
    LATE_AFTER_DAYS,
    arrival_delay_days,
    is_harm,
    state_code,
)
from wardlake.metrics.compliance import with_category
from wardlake.operators.merge import get_latest_rows
from wardlake.sources.store import StoredTable
from wardlake.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    append_batch_once,
    deduplicate_stream,
    start_stream,
)

FINE_WITHIN_DAYS = 90

WEEKLY_SCHEMA = "week_start date, state string, category string, n_citations bigint, n_harm bigint, n_late bigint"
MATCHES_SCHEMA = "ccn string, survey_date date, penalty_date date, fine_amount double, days_after int"

_DAYS_PER_BUCKET = 30


def count_citations_weekly(
    citations_df: DataFrame,
    tags_df: DataFrame,
    report_path: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain citation counts by week, state and rule category. Late rows update their survey week.

    The table size is bounded by the number of weeks, states and rules, so each batch rewrites it in full for readers.
    """
    group_keys = ["week_start", "state", "category"]
    week_start = date_sub("survey_date", weekday("survey_date"))
    is_late = arrival_delay_days("survey_date") > LATE_AFTER_DAYS
    counts_df = (
        with_category(citations_df.filter(col("survey_date").isNotNull()), tags_df)
        .withColumns({"week_start": week_start, "state": state_code()})
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_citations"),
            count_if(is_harm()).alias("n_harm"),
            count_if(is_late).alias("n_late"),
        )
    )

    def upsert_report(batch_df: DataFrame, _batch_id: int) -> None:
        # Counts only increase, so the highest count is the latest and replaying a batch is idempotent.
        report = StoredTable(batch_df.sparkSession, report_path)
        report.replace(
            get_latest_rows(
                report.read(WEEKLY_SCHEMA).unionByName(batch_df),
                group_keys,
                ["n_citations"],
            )
        )
        report.expire()

    return start_stream(counts_df, upsert_report, checkpoint, trigger, "update")


def match_fines_to_harm(
    citations_df: DataFrame,
    penalties_df: DataFrame,
    matches_path: str,
    checkpoint: str,
    within_days: int = FINE_WITHIN_DAYS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Join a facility's harm citation dates to fines up to ``within_days`` days later, appending each match once.

    Either side may arrive first. Both are deduplicated before the join, leaving one row per facility and
    harm date regardless of the citation count. The join key includes the fine's 30-day bucket, which
    spreads a facility's history across tasks and limits comparisons to rows that are close in time.
    """
    harm_dates_df = deduplicate_stream(
        citations_df.filter(is_harm()).select("ccn", "survey_date").dropna()
    )
    fines_df = deduplicate_stream(
        penalties_df.select("ccn", "penalty_date", "fine_amount").dropna()
    )
    candidate_buckets = sequence(
        _date_bucket("survey_date"), _date_bucket("survey_date", within_days)
    )
    matches_df = (
        harm_dates_df.withColumn("bucket", explode(candidate_buckets))
        .join(
            fines_df.withColumn("bucket", _date_bucket("penalty_date")),
            ["ccn", "bucket"],
        )
        .withColumn("days_after", datediff("penalty_date", "survey_date"))
        .filter(col("days_after").between(0, within_days))
        .drop("bucket")
    )
    return start_stream(
        matches_df, append_batch_once(matches_path), checkpoint, trigger
    )


def _date_bucket(date_col: str, offset_days: int = 0) -> Column:
    return floor((unix_date(date_col) + offset_days) / _DAYS_PER_BUCKET)
