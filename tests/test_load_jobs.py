"""Test the CSV ingestion jobs against a pure-Python reference implementation."""

import re
from pathlib import Path

import pyarrow as pa
import pytest

from tests import brute_force
from tests.compare import assert_same_rows, connect
from wardlake.functions.names import KEY_COLUMN, short_name
from wardlake.plans import deliveries, loads, reports, streams
from wardlake.plans.common_sql import MEAN_UTILIZATION, pearson, rounded
from wardlake.plans.workspace import Workspace

with_edge_case_files = pytest.mark.parametrize(
    "data_dir", ["sample", "messy", "awkward"], indirect=True
)


@pytest.fixture(scope="module")
def files(data_dir):
    return brute_force.listed_files(data_dir)


@pytest.fixture(scope="module")
def tables(files):
    return brute_force.load(files)


def iter_rows_with_short_names(files, table_name):
    for file in files:
        if file.table == table_name:
            for row in file.rows:
                yield {"file_id": file.file_id} | {
                    short_name(name): text for name, text in row.items()
                }


def total(table, columns):
    numeric_columns = [name for name in columns if table.types[name] == "double"]
    values = [
        value
        for name in numeric_columns
        for value in brute_force.non_null_values(table.rows, name)
    ]
    return sum(values) if values else None


def test_scan_csv_preserves_raw_text(spark, data_dir, files):
    result_df = deliveries.scan_csv(spark, data_dir)
    assert_same_rows(
        result_df,
        [
            [row[name] for name in result_df.columns]
            for row in iter_rows_with_short_names(files, "provider_parquet")
        ],
    )


@with_edge_case_files
def test_column_types_are_inferred_per_file(spark, data_dir, files):
    expected = []
    for file in files:
        for position, name in enumerate(file.columns, start=1):
            values = brute_force.non_null_values(file.rows, name)
            data_type = file.type_of(name)
            n_missing = len(file.rows) - len(values)
            if (
                data_type == "double"
                and n_missing == 0
                and not re.search("[.eE]", "".join(values))
            ):
                data_type = "bigint"
            expected.append((file.file_id, position, name, data_type, n_missing))
    assert_same_rows(deliveries.infer_column_types(spark, data_dir), expected)


def test_declared_schema_counts_parse_failures(spark, data_dir, files):
    expected = []
    for row in iter_rows_with_short_names(files, "performance_parquet"):
        raw_rates = [row["baseline_rate"], row["readmission_rate"]]
        rates = [
            float(text) if brute_force.is_number(text) else None for text in raw_rates
        ]
        ccn = row["ccn"] and row["ccn"].rjust(6, "0")
        n_unparsed = rates.count(None) - raw_rates.count(None)
        expected.append(
            (
                row["file_id"],
                ccn,
                row["provider_name"],
                row["state"],
                *rates,
                n_unparsed,
            )
        )
    assert_same_rows(deliveries.read_declared_schema(spark, data_dir), expected)


@with_edge_case_files
def test_validation_accounts_for_every_record(spark, data_dir, files):
    expected, headers = [], {}
    for file in files:
        header = set(file.columns)
        prev_header, headers[file.table] = headers.get(file.table, header), header
        n_missing_key = len(file.rows) - len(
            brute_force.non_null_values(file.rows, KEY_COLUMN)
        )
        counts = (
            file.counts["blank"],
            file.counts["bad"],
            len(file.rows),
            file.counts["short"],
            n_missing_key,
        )
        expected.append(
            (
                file.file_id,
                file.table,
                *counts,
                len(header - prev_header),
                len(prev_header - header),
            )
        )
    assert_same_rows(deliveries.validate_landing_files(spark, data_dir), expected)


@with_edge_case_files
def test_folder_load_stores_every_table(spark, data_dir, tables):
    expected = [
        (
            name,
            column,
            len(table.rows),
            sum(row[column] is None for row in table.rows),
            total(table, [column]),
        )
        for name, table in tables.items()
        for column in table.types
    ]
    assert_same_rows(loads.ingest_folder(spark, data_dir), expected)


@with_edge_case_files
def test_each_run_adds_only_new_rows(spark, data_dir, files):
    expected, stored_counts = [], {}
    for run_no in sorted({file.run_no for file in files}):
        for name, table in brute_force.load(
            [file for file in files if file.run_no <= run_no]
        ).items():
            expected.append(
                (
                    run_no,
                    name,
                    len(table.rows) - stored_counts.get(name, 0),
                    len(table.rows),
                )
            )
            stored_counts[name] = len(table.rows)
    assert_same_rows(loads.ingest_incremental_runs(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loads.ingest_provider_table, "provider_parquet"),
        (loads.ingest_schema_drift, "vaccination_parquet"),
    ],
)
def test_stored_rows_match_reference(spark, data_dir, tables, job, table):
    result_df = job(spark, data_dir)
    assert_same_rows(result_df, tables[table].select(result_df.columns))


@with_edge_case_files
def test_catalog_lists_columns_in_order_of_first_appearance(spark, data_dir, tables):
    expected = [
        (name, column, position, data_type)
        for name, table in tables.items()
        for position, (column, data_type) in enumerate(table.types.items(), start=1)
    ]
    assert_same_rows(loads.catalog_tables(spark, data_dir), expected)


def test_streaming_ingest_matches_batch_load(spark, data_dir, tables):
    expected = []
    for name, table in tables.items():
        n_facilities = len(set(brute_force.non_null_values(table.rows, KEY_COLUMN)))
        expected.append(
            (
                name,
                len(table.files),
                len(table.rows),
                n_facilities,
                total(table, table.types),
            )
        )
    assert_same_rows(streams.stream_ingest_files(spark, data_dir), expected)


def test_dashboard_metrics_use_cleaned_tables(spark, data_dir, tables):
    views = {
        "provider_parquet": [
            "ccn",
            "state",
            "residents_per_day",
            "certified_beds",
            "nurse_hours",
            "fines_usd",
        ],
        "performance_parquet": ["ccn", "state", "readmission_rate"],
    }
    with connect(data_dir) as conn:
        for name, columns in views.items():
            conn.register(
                name,
                pa.table(
                    list(zip(*tables[name].select(columns), strict=True)), columns
                ),
            )
        expected = conn.sql(f"""
            SELECT states.*, correlation
            FROM (
                SELECT state, {rounded(MEAN_UTILIZATION, 3)}, {rounded("avg(nurse_hours)", 2)}, sum(fines_usd),
                       avg(nurse_hours) < 3.5
                FROM provider_parquet GROUP BY state) states
            LEFT JOIN (
                SELECT result.state, {rounded(pearson("nurse_hours", "readmission_rate"), 4)} AS correlation
                FROM performance_parquet result JOIN provider_parquet USING (ccn) GROUP BY 1) pairs
            ON states.state IS NOT DISTINCT FROM pairs.state""").fetchall()
    assert_same_rows(reports.landing_to_dashboard(spark, data_dir), expected)


def test_expected_tables_reports_missing_tables(spark, sample_dir):
    loaded = brute_force.load(brute_force.listed_files(sample_dir))
    table_names = {
        row["table_name"]
        for row in brute_force.read_rows(sample_dir, "dataset_registry")
    }
    expected = [
        (name, name in loaded, len(loaded[name].rows) if name in loaded else 0)
        for name in table_names
    ]
    assert_same_rows(loads.expected_tables(spark, sample_dir), expected)


def test_storage_reduction_compares_csv_and_parquet_bytes(spark, sample_dir):
    loaded = brute_force.load(brute_force.listed_files(sample_dir))
    rows = loads.storage_reduction(spark, sample_dir).collect()
    sizes = [
        (name, len(table.files), sum(file.size_bytes for file in table.files))
        for name, table in loaded.items()
    ]
    assert_same_rows([row[:3] for row in rows], sizes)
    assert all(
        row.parquet_bytes > 0 and row.reduction == 1 - row.parquet_bytes / row.csv_bytes
        for row in rows
    )


def test_fetch_writes_complete_files_and_is_idempotent(spark, sample_dir):
    workspace = Workspace(spark, sample_dir).fetch(through_run=1).fetch().fetch()
    expected = [
        (file.file_id, file.table, file.size_bytes)
        for file in brute_force.listed_files(sample_dir)
    ]
    assert [
        (file.file_id, file.table_name, file.size_bytes)
        for file in workspace.deliveries()
    ] == expected
    assert len(list(Path(workspace.landing.removeprefix("file:")).iterdir())) == len(
        expected
    )
