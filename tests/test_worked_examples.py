"""Tests for named jobs on small synthetic datasets with hand-computed expected results."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows
from wardlake.ingest.rules import ForeignKeyRule, RowRules, set_aside_invalid_rows
from wardlake.metrics.ownership import find_ownership_groups
from wardlake.plans import extracts, indicators, oversight, releases, reports
from wardlake.reporting import weekly
from wardlake.session import create_local_dataframe
from wardlake.sources.datasets import (
    FACT_DATASETS,
    SCHEMAS,
    dataset_path,
    read_datasets,
)
from wardlake.sources.store import Store

JAN, FEB, MAR, APR, MAY = (date(2024, month, 1) for month in range(1, 6))
NAN = float("nan")

# Facility 1 is corrected in February and missing in March; 2 is understaffed until April; 3 opens in March.
RELEASES = (
    "ccn release_date update_id nurse_hours",
    *[
        ("1", JAN, 1, 3.0),
        ("1", FEB, 2, 9.0),
        ("1", FEB, 3, 3.0),
        ("1", APR, 4, 3.0),
        ("1", MAY, 5, 3.5),
    ],
    *[
        ("2", JAN, 6, 2.0),
        ("2", FEB, 7, 4.0),
        ("2", MAR, 8, 3.0),
        ("2", MAR, 8, 3.0),
        ("2", APR, 9, 4.1),
    ],
    *[("3", MAR, 10, None), ("3", APR, 11, NAN), (None, MAY, 12, 1.0)],
)


@pytest.fixture
def folder_of(spark, tmp_path):
    """Return a writer for all datasets, each given as (column names, *rows). Omitted data is null or empty."""

    def write(**datasets):
        for name, schema in SCHEMAS.items():
            columns, *rows = datasets.get(name, [""])
            records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
            table = pa.Table.from_pylist(
                records, to_arrow_schema(StructType.fromDDL(schema))
            )
            pq.write_table(table, dataset_path(str(tmp_path), name))
        return str(tmp_path)

    return write


def test_provider_history(spark, folder_of):
    history = releases.provider_history(spark, folder_of(provider_releases=RELEASES))
    expected = [("1", JAN, MAY, 3.0), ("1", MAY, None, 3.5), ("3", MAR, None, None)]
    expected += [
        ("2", JAN, FEB, 2.0),
        ("2", FEB, MAR, 4.0),
        ("2", MAR, APR, 3.0),
        ("2", APR, None, 4.1),
    ]
    assert_same_rows(
        history.select("ccn", "valid_from", "valid_to", "nurse_hours"), expected
    )


def test_release_changes(spark, folder_of):
    expected = [
        (JAN, 2, 0, 0, 0),
        (FEB, 0, 0, 1, 1),
        (MAR, 1, 1, 1, 0),
        (APR, 1, 0, 1, 1),
        (MAY, 0, 2, 1, 0),
    ]
    assert_same_rows(
        releases.release_changes(spark, folder_of(provider_releases=RELEASES)), expected
    )


def test_chronic_understaffing(spark, folder_of):
    streaks = releases.chronic_understaffing(
        spark, folder_of(provider_releases=RELEASES)
    )
    assert_same_rows(streaks, [("2", JAN, MAR, 3, 3.0)])


def test_staffing_at_inspection(spark, folder_of):
    citations = [
        ("1", 1, date(2023, 12, 31)),
        ("1", 2, FEB),
        ("1", 3, date(2024, 3, 31)),
        ("3", 4, MAY),
        ("9", 5, MAY),
    ]
    data_dir = folder_of(
        provider_releases=RELEASES,
        health_citations=("ccn survey_id survey_date", *citations),
    )
    actual = oversight.staffing_at_inspection(spark, data_dir).select(
        "survey_id", "release_date", "nurse_hours"
    )
    assert_same_rows(
        actual,
        [
            (1, None, None),
            (2, FEB, 3.0),
            (3, FEB, 3.0),
            (4, APR, None),
            (5, None, None),
        ],
    )


def test_fines_reconciliation(spark, folder_of):
    providers = (
        "ccn fines_usd",
        ("000001", 30.0),
        ("000001", 5.0),
        ("000002", 7.0),
        ("000003", NAN),
        ("000004", 0.0),
    )
    early = datetime(2024, 1, 1)
    late = datetime(2024, 6, 1)
    fines = [
        ("1", 10.0, early),
        ("1", 10.0, late),
        ("000001", 20.0, late),
        ("2", 8.0, late),
        ("5", 1.0, late),
    ]
    data_dir = folder_of(
        provider_info=providers, penalties=("ccn fine_amount arrived_at", *fines)
    )
    expected = [
        ("000001", 30.0, 30.0, "match"),
        ("000002", 7.0, 8.0, "mismatch"),
        ("000004", 0.0, 0.0, "match"),
    ]
    expected += [
        ("000003", None, 0.0, "not_reported"),
        ("000005", None, 1.0, "no_provider"),
    ]
    assert_same_rows(oversight.fines_reconciliation(spark, data_dir), expected)


def test_join_key_coverage(spark, folder_of):
    providers = ["015009", "015009", "14E247"]
    penalties = [None, "015009", "15009", "15009", "14E247", "14e247"]
    data_dir = folder_of(
        provider_info=("ccn", *zip(providers)), penalties=("ccn", *zip(penalties))
    )
    expected = dict.fromkeys(FACT_DATASETS, (0, 0, 0, 0, 0)) | {
        "penalties": (1, 2, 2, 1, 7)
    }
    assert_same_rows(
        oversight.join_key_coverage(spark, data_dir),
        [(name, *row) for name, row in expected.items()],
    )


def test_low_staffing_chains(spark, folder_of):
    rows = [
        (1, 3.0, 100.0),
        (1, 3.98, 50.0),
        (1, None, 999.0),
        (2, 3.5, 10.0),
        (3, 2.0, None),
        (None, 1.0, 5.0),
    ]
    chains = indicators.low_staffing_chains(
        spark, folder_of(provider_info=("chain_id nurse_hours fines_usd", *rows))
    )
    assert_same_rows(chains, [(1, 3.49, 150.0)])


def test_overcrowding_counts_each_facility_once(spark, folder_of):
    rows = [("1", "AA", 10, 12.0)] * 2 + [
        ("1", "AA", 10, 11.0),
        ("2", "AA", 5, 5.5),
        ("3", "AA", 5, 5.0),
    ]
    rows += [(None, "AA", 1, 9.0), ("4", "BB", 0, 3.0)]
    data_dir = folder_of(
        provider_info=("ccn state certified_beds residents_per_day", *rows)
    )
    assert_same_rows(reports.overcrowding_by_state(spark, data_dir), [("AA", 2, 2.5)])


def test_search_keys_strip_whitespace_and_punctuation(spark, folder_of):
    names = ["O'Neil-Care, Inc.", "ONEIL\u00a0CARE\tINC", "(O’Neil)\u2003Care\nInc"]
    data_dir = folder_of(
        facility_owners=("owner_id owner_name", *((1, name) for name in names))
    )
    assert_same_rows(extracts.owner_search_keys(spark, data_dir), [(1, "oneilcareinc")])


def test_graph_contraction_preserves_ownership_groups(spark, sample_dir):
    tables = read_datasets(spark, sample_dir, "facility_owners", "provider_info")
    assert_same_rows(
        find_ownership_groups(*tables, max_edges_in_task=20),
        find_ownership_groups(*tables).collect(),
    )


def test_inspection_history(spark, folder_of):
    rows = [
        ("1", 9, JAN, "A", "d"),
        ("1", 9, JAN, "A", "d"),
        ("1", 9, MAR, "B", "C"),
        ("1", 4, FEB, "A", "Z"),
    ]
    rows += [
        ("1", 4, FEB, None, None),
        ("1", 5, FEB, None, "L"),
        ("1", 6, None, "A", "B"),
        ("1", 7, None, "A", "B"),
    ]
    rows += [(None, 1, JAN, "A", "B")]
    data_dir = folder_of(
        health_citations=("ccn survey_id survey_date tag_code severity", *rows)
    )
    expected = [
        (9, JAN, 2, "D", None, None, None),
        (4, FEB, 2, None, 9, 31, 1),
        (5, FEB, 1, "L", 4, 0, 0),
    ]
    expected += [(survey_id, None, 1, "B", None, None, None) for survey_id in (6, 7)]
    assert_same_rows(
        oversight.inspection_history(spark, data_dir).drop("ccn"), expected
    )


def test_match_lost_keys(spark, folder_of):
    providers = [
        ("1", "Élan Care", "AA"),
        ("1", "Elan Cars", "AA"),
        ("2", "Oak Hill", "aa "),
        ("3", "Oak Mill", "AA"),
    ]
    providers += [(None, "Nameless", "AA"), ("4", "?", "AA"), ("5", "Ab", "AA")]
    expected = [
        (None, "elan-care!", "AA", 0, 1, "000001"),
        ("000009", "Elan Car", "AA", 1, 1, "000001"),
        ("000009", "Oak Pill", " aa", 1, 2, None),
        (None, "Oak Hillside", "AA", None, 0, None),
        (None, "Oak Hill", "BB", None, 0, None),
        (None, "Nameless", "AA", None, 0, None),
        (None, "--", "AA", None, 0, None),
        (None, None, None, None, 0, None),
    ]
    performance = [
        ("000002", "Oak Hill", "AA"),
        ("9", "Elan Car", "AA"),
        *(row[:3] for row in expected),
    ]
    columns = "ccn provider_name state"
    data_dir = folder_of(
        provider_info=(columns, *providers),
        facility_performance=(columns, *performance),
    )
    assert_same_rows(oversight.match_lost_keys(spark, data_dir), expected)


def test_weekly_reports_use_arrival_time_and_overwrite_only_selected_partitions(
    spark, folder_of, tmp_path
):
    sunday = datetime(2024, 1, 7, 23, 59)
    monday = datetime(2024, 1, 8)
    second_week = date(2024, 1, 8)
    updates = [
        ("1", FEB, 1, "aa", 3.0, sunday),
        ("1", JAN, 2, "BB", 9.0, monday),
        ("2", JAN, 3, "AA", 5.0, monday),
    ]
    data_dir = folder_of(
        provider_releases=(
            "ccn release_date update_id state nurse_hours arrived_at",
            *updates,
        ),
        penalties=(
            "state fine_amount arrived_at",
            ("AA", 7.0, sunday),
            ("AA", 7.0, monday),
        ),
        health_citations=("state arrived_at", (None, monday)),
    )
    feeds = read_datasets(
        spark, data_dir, "provider_releases", "penalties", "health_citations"
    )
    output = tmp_path / "out"
    week1_row = (JAN, "AA", 1, 3.0, 1, 0, 7.0)
    for weeks, adequate_hours, n_below in (None, 4.1, 1), ([second_week], 1.0, 0):
        weekly.write_weekly_reports(
            weekly.compute_weekly_metrics(*feeds, weeks, adequate_hours), str(output)
        )
        week2_rows = [
            (second_week, "AA", 2, 4.0, n_below, 0, 0.0),
            (second_week, None, 0, None, 0, 1, 0.0),
        ]
        assert_same_rows(
            weekly.read_weekly_reports(spark, str(output)), [week1_row, *week2_rows]
        )
    assert_same_rows(
        spark.read.parquet(str(output / f"week_start={JAN}")), [week1_row[1:]]
    )


def test_custom_rules_quarantine_invalid_rows_unchanged(spark, tmp_path):
    rows = [
        ("1", "AA", NAN, -1),
        ("1", None, 5.0, 1),
        (None, "AA\n", -0.1, 1),
        ("2", "AA", 5.1, 1),
    ]
    df = create_local_dataframe(
        spark, rows, "ccn string, state string, stars double, a_id int"
    )
    store = Store(spark, str(tmp_path))
    rules = RowRules(
        references={"closed": ForeignKeyRule("ccn", df.limit(1))},
        upper_limits={"stars": 5},
    )
    counts = set_aside_invalid_rows({"ratings": df}, rules, store).drop("table_name")
    assert_same_rows(
        counts,
        [
            ("accepted", 2),
            ("bad_state,missing_key,negative", 1),
            ("closed,too_large", 1),
        ],
    )
    written_df = (
        store.table("ratings")
        .read()
        .union(store.quarantine("ratings").read().drop("outcome"))
    )
    assert written_df.count() == 4 and df.exceptAll(written_df).isEmpty()


def test_user_sql_result_preserves_sort_order_on_read(spread_spark, sample_dir):
    values = [
        row.correlation
        for row in reports.run_user_sql(spread_spark, sample_dir).collect()
    ]
    assert None in values and values == sorted(
        values, key=lambda value: (value is None, value)
    )
