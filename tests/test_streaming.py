"""Tests for streaming jobs on synthetic input: late data, out-of-order arrival and mid-batch failures."""

from datetime import date, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows
from wardlake.session import create_local_dataframe
from wardlake.sources.datasets import SCHEMAS
from wardlake.sources.store import Store, StoredTable
from wardlake.streaming.inspections import count_citations_weekly, match_fines_to_harm
from wardlake.streaming.loading import merge_stream, watch_folder
from wardlake.streaming.monitoring import (
    get_current_alerts,
    get_current_state_metrics,
    raise_alerts,
    track_state_metrics,
)
from wardlake.streaming.runner import read_feed, create_stateful_session

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


class StreamSource:
    def __init__(self, session, root, dataset):
        self._session = session
        self._folder = root / dataset
        self._numbers = count()
        self._schema = StructType.fromDDL(SCHEMAS[dataset])
        self._folder.mkdir()
        self.stream = read_feed(session, str(self._folder), dataset)

    def deliver(self, *rows):
        values = [[row.get(name) for name in self._schema.names] for row in rows]
        create_local_dataframe(self._session, values, self._schema).write.parquet(
            str(self._folder / str(next(self._numbers)))
        )


@pytest.fixture
def session(spark):
    return create_stateful_session(spark, state_partitions=2)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def run_with_a_crash(monkeypatch):
    """Return a runner that crashes a query between its first write and its checkpoint commit, then restarts it."""
    original_publish = StoredTable._publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise RuntimeError("crashed")

    def run(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crashed"
        ):
            patch.setattr(StoredTable, "_publish", publish_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_watched_files_are_loaded_exactly_once(
    spark, tmp_path, checkpoint, run_with_a_crash
):
    landing = tmp_path / "in box"
    store_path = str(tmp_path / "store")
    (landing / "archive").mkdir(parents=True)
    (landing / "archive" / "a.csv").write_text("name\nold\n")
    for name, text in (("A 100%+.csv", "name\nx\ny\n"), ("b.csv", "name\ny\nz\n")):
        (landing / name).write_text(text)
        registry = {"a 100%+.csv": "names", "b.csv": "names"}
        run_with_a_crash(
            lambda: watch_folder(
                spark, str(landing), store_path, checkpoint, registry=registry
            )
        )
    assert Store(spark, store_path).table_names() == ["names"]
    assert_same_rows(Store(spark, store_path).table("names").read(), ["x", "y", "z"])


def test_merge_stream_deduplicates_across_batches(
    session, tmp_path, table, checkpoint, run_with_a_crash
):
    source = StreamSource(session, tmp_path, "penalties")
    for amounts in ([1.0, 1.0, None], [float("nan"), 1.0, 2.0]):
        source.deliver(*({"fine_amount": amount} for amount in amounts))
        run_with_a_crash(lambda: merge_stream(source.stream, table.path, checkpoint))
    assert_same_rows(table.read().select("fine_amount"), [(1.0,), (2.0,), (None,)])


def test_state_metrics_apply_newer_updates_and_skip_stale_ones(
    session, tmp_path, table, checkpoint, run_with_a_crash
):
    source = StreamSource(session, tmp_path, "provider_releases")
    updates = [(FEBRUARY, "QA", 3.0), (MARCH, "qb ", 5.0), (JANUARY, "QC", 1.0)]
    for i, (release, state, hours) in enumerate(updates):
        source.deliver(
            {
                "update_id": i,
                "release_date": release,
                "ccn": "1",
                "state": state,
                "nurse_hours": hours,
            }
        )
        run_with_a_crash(
            lambda: track_state_metrics(
                source.stream, str(tmp_path / "facilities"), table.path, checkpoint
            )
        )
    assert_same_rows(get_current_state_metrics(table), [("QB", 1, 0, 5.0, None)])


def test_only_new_and_changed_alerts_are_logged(
    session, tmp_path, table, checkpoint, run_with_a_crash
):
    source = StreamSource(session, tmp_path, "provider_releases")
    over_capacity = {
        "ccn": "1",
        "release_date": MARCH,
        "certified_beds": 10,
        "residents_per_day": 11.0,
        "nurse_hours": 4.0,
    }
    at_threshold = {
        "ccn": "2",
        "release_date": MARCH,
        "nurse_hours": 4.1,
        "turnover_pct": float("nan"),
    }
    for rows in (
        [over_capacity, at_threshold],
        [over_capacity, {"ccn": "1", "release_date": JANUARY, "nurse_hours": 2.0}],
    ):
        source.deliver(*rows)
        run_with_a_crash(lambda: raise_alerts(source.stream, table.path, checkpoint))
    current_alerts = [
        ("1", "over_capacity", MARCH, MARCH, 1),
        ("1", "understaffed", JANUARY, MARCH, 2),
    ]
    assert_same_rows(get_current_alerts(table), current_alerts)
    assert_same_rows(
        table.read(), [*current_alerts, ("1", "understaffed", MARCH, MARCH, 1)]
    )


def test_alerts_are_raised_without_reading_alert_log(
    session, tmp_path, table, checkpoint, monkeypatch
):
    source = StreamSource(session, tmp_path, "provider_releases")
    monkeypatch.delattr(StoredTable, "read_version")
    for _ in range(2):
        source.deliver({"ccn": "1", "release_date": MARCH, "nurse_hours": 2.0})
        raise_alerts(source.stream, table.path, checkpoint).awaitTermination()
    assert table.version().n_rows == 1


def test_late_citation_updates_its_event_time_week(
    session, tmp_path, table, checkpoint, run_with_a_crash
):
    source = StreamSource(session, tmp_path, "health_citations")
    tags = create_local_dataframe(
        session, [("T1", "Safety")], "tag_code string, category string"
    )
    for severity, arrived_at in (
        ("B", datetime(2024, 2, 6, 23, 59)),
        ("g", datetime(2024, 2, 7)),
    ):
        source.deliver(
            {
                "survey_date": date(2024, 1, 7),
                "tag_code": "T1",
                "severity": severity,
                "arrived_at": arrived_at,
            }
        )
        run_with_a_crash(
            lambda: count_citations_weekly(source.stream, tags, table.path, checkpoint)
        )
    assert_same_rows(table.read(), [(JANUARY, None, "Safety", 2, 1, 1)])


def test_fines_match_harm_dates_once_in_either_arrival_order(
    session, tmp_path, table, checkpoint, run_with_a_crash
):
    citations = StreamSource(session, tmp_path, "health_citations")
    penalties = StreamSource(session, tmp_path, "penalties")
    days = [date(2023, 12, 31), JANUARY, date(2024, 3, 31), date(2024, 4, 1)]
    for cited_ccns, fined_ccns in (("1", "2"), ("12", "12")):
        citations.deliver(
            *(
                {"ccn": ccn, "survey_date": JANUARY, "severity": level}
                for ccn in cited_ccns
                for level in "GL"
            )
        )
        penalties.deliver(
            *(
                {"ccn": ccn, "penalty_date": day, "fine_amount": 5.0}
                for ccn in fined_ccns
                for day in days
            )
        )
        run_with_a_crash(
            lambda: match_fines_to_harm(
                citations.stream, penalties.stream, table.path, checkpoint
            )
        )
    expected = [
        (ccn, JANUARY, day, 5.0, (day - JANUARY).days)
        for ccn in "12"
        for day in days[1:3]
    ]
    assert_same_rows(table.read(), expected)
