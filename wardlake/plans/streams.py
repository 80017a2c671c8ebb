"""Replay the full history through each streaming query, with checkpoint restarts, and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.ingest.inventory import describe_totals
from wardlake.plans.workspace import Workspace
from wardlake.sources.datasets import read_dataset, read_datasets, drop_arrival_time
from wardlake.sources.filesystem import join_path
from wardlake.sources.scratch import new_run_folder
from wardlake.sources.store import StoredTable
from wardlake.streaming.backfill import backfill
from wardlake.streaming.inspections import (
    MATCHES_SCHEMA,
    WEEKLY_SCHEMA,
    count_citations_weekly,
    match_fines_to_harm,
)
from wardlake.streaming.loading import merge_stream, watch_folder
from wardlake.streaming.monitoring import (
    get_current_alerts,
    get_current_state_metrics,
    raise_alerts,
    track_state_metrics,
)


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream files from a landing folder, one load run at a time, and return each table's control totals."""
    workspace = Workspace(spark, data_dir)
    checkpoint = join_path(workspace.folder, "checkpoint")
    for run_no in workspace.run_numbers():
        workspace.fetch(run_no)
        query = watch_folder(
            spark,
            workspace.landing,
            workspace.store.root,
            checkpoint,
            registry=workspace.registry,
        )
        query.awaitTermination()
    return describe_totals(workspace.store)


def stream_merge_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream penalties into a deduplicated table, regardless of how often or how late they are delivered."""
    source_path, checkpoint, table_path = _create_stream_paths(spark, "penalties")
    history = {"penalties": read_dataset(spark, data_dir, "penalties")}
    backfill(
        spark,
        history,
        source_path,
        lambda stream: merge_stream(drop_arrival_time(stream), table_path, checkpoint),
    )
    return StoredTable(spark, table_path).read(
        drop_arrival_time(history["penalties"]).schema
    )


def stream_state_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupancy and staffing per state from each facility's latest update."""
    source_path, checkpoint, table_path = _create_stream_paths(spark, "states")
    history = {"provider_releases": read_dataset(spark, data_dir, "provider_releases")}
    backfill(
        spark,
        history,
        source_path,
        lambda updates: track_state_metrics(
            updates, f"{table_path}_facilities", table_path, checkpoint
        ),
    )
    return get_current_state_metrics(StoredTable(spark, table_path))


def stream_monitoring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts per facility: under 4.1 nurse hours, more residents than beds, or over 75% turnover.

    Each alert has the first and last release in breach and the number of such releases. Corrections do not
    retract alerts.
    """
    source_path, checkpoint, table_path = _create_stream_paths(spark, "alerts")
    history = {"provider_releases": read_dataset(spark, data_dir, "provider_releases")}
    backfill(
        spark,
        history,
        source_path,
        lambda updates: raise_alerts(updates, table_path, checkpoint),
    )
    return get_current_alerts(StoredTable(spark, table_path))


def stream_weekly_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citations by inspection week, state and tag category.

    Late-arriving rows always count toward their inspection week; ``n_late`` counts those over 30 days late.
    """
    source_path, checkpoint, table_path = _create_stream_paths(
        spark, "weekly_citations"
    )
    citations, tags = read_datasets(
        spark, data_dir, "health_citations", "citation_tags"
    )
    history = {
        "health_citations": citations.select(
            "arrived_at", "survey_date", "state", "tag_code", "severity"
        )
    }
    backfill(
        spark,
        history,
        source_path,
        lambda stream: count_citations_weekly(stream, tags, table_path, checkpoint),
    )
    return StoredTable(spark, table_path).read(WEEKLY_SCHEMA)


def stream_fines_after_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each inspection date with a harm citation to the facility's fines within the following 90 days."""
    source_path, checkpoint, table_path = _create_stream_paths(
        spark, "fines_after_harm"
    )
    citations, penalties = read_datasets(
        spark, data_dir, "health_citations", "penalties"
    )
    history = {
        "health_citations": citations.select(
            "arrived_at", "ccn", "survey_date", "severity"
        ),
        "penalties": penalties.select(
            "arrived_at", "ccn", "penalty_date", "fine_amount"
        ),
    }
    backfill(
        spark,
        history,
        source_path,
        lambda *streams: match_fines_to_harm(*streams, table_path, checkpoint),
    )
    return StoredTable(spark, table_path).read(MATCHES_SCHEMA)


def _create_stream_paths(spark: SparkSession, table: str) -> tuple[str, str, str]:
    """Return a stream's source, checkpoint and output table paths under a new run folder."""
    folder = new_run_folder(spark, "stream")
    return (
        join_path(folder, "feeds"),
        join_path(folder, "checkpoint"),
        join_path(folder, table),
    )
