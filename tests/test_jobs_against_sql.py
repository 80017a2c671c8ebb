"""Test that each job with a reference SQL query returns the same columns, types and rows as that query."""

import importlib

import pytest

from tests.compare import assert_matches_sql
from wardlake.cli import get_jobs_by_name
from wardlake.plans import extracts, indicators

JOBS = get_jobs_by_name()
SQL_STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), SQL_STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql_on_empty_input(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), SQL_STATEMENTS[name], empty_dir)


@pytest.mark.parametrize("name", [name for name in JOBS if name not in SQL_STATEMENTS])
def test_job_without_reference_sql_handles_empty_input(spark, empty_dir, name):
    expected_row_counts = {
        "approx_clean_table": 5,
        "approx_distinct_profile": 32,
        "approx_iqr_fences": 10,
        "readmission_drivers": 5,
    }
    assert len(JOBS[name](spark, empty_dir).collect()) == expected_row_counts.get(
        name, 0
    )


@pytest.mark.parametrize(
    ("job", "column", "descending"),
    [
        (indicators.bed_utilization, "bed_utilization_rate", True),
        (indicators.avg_readmission, "avg_readmission_rate", False),
        (
            indicators.staffing_readmission_corr,
            "correlation_staffing_readmission",
            False,
        ),
        (indicators.low_staffing_fines, "total_fines", True),
        (extracts.providers_by_fines, "fines_usd", True),
    ],
)
def test_ranked_reports_are_sorted_with_nulls_last(
    spark, sample_dir, job, column, descending
):
    values = [row[column] for row in job(spark, sample_dir).collect()]
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert len(sorted_non_null) > 1
    assert values == sorted_non_null + [None] * (len(values) - len(sorted_non_null))
