"""Tests for the jobs' physical plans: scans, shuffles and Python UDF usage."""

import re

import pytest

from wardlake.cli import get_jobs_by_name
from wardlake.plans import extracts, indicators, oversight, quality

JOBS = get_jobs_by_name()
QUERIES = [
    name
    for name, job in JOBS.items()
    if job.__module__ in (extracts.__name__, indicators.__name__, oversight.__name__)
]

# These queries use an unpartitioned window, but only to rank or sum the nine highest-risk states.
GLOBAL_WINDOW_QUERIES = ("state_risk_ranking", "workforce_funding")


@pytest.fixture
def plan_of(spread_spark, sample_dir, capsys):
    def explain(job):
        job(spread_spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", QUERIES)
def test_queries_avoid_cross_joins_python_udfs_and_unexpected_global_windows(
    plan_of, name
):
    plan = plan_of(JOBS[name])
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    windows = re.findall(r"\(\d+\) Window\n.*\nArguments: (.*)", plan)
    unpartitioned = [
        window
        for window in windows
        if not re.search(r"\], \[(?![^\]]* (ASC|DESC) )", window)
    ]
    assert bool(unpartitioned) == (name in GLOBAL_WINDOW_QUERIES)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (indicators.staffing_adequacy, {"nurse_hours"}),
        (
            indicators.staffing_readmission_corr,
            {"ccn", "state", "nurse_hours", "readmission_rate"},
        ),
        (oversight.join_key_coverage, {"ccn"}),
        (
            oversight.turnover_quality_corr,
            {"ccn", "measure_code", "year_score", "turnover_pct"},
        ),
    ],
)
def test_scans_prune_unused_columns(plan_of, job, columns):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of(job))
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (indicators.avg_readmission, "IsNotNull(readmission_rate)"),
        (indicators.low_staffing_fines, "IsNotNull(nurse_hours)"),
        (indicators.high_risk_facilities, "GreaterThanOrEqual(readmission_rate,0.22)"),
        (oversight.facility_scorecard, "EqualTo(resident_type,Long stay)"),
        (oversight.staffing_at_inspection, "GreaterThanOrEqual(survey_date,"),
    ],
)
def test_filters_are_pushed_down(plan_of, job, pushed):
    assert pushed in "".join(re.findall("PushedFilters: .*", plan_of(job)))


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        (indicators.utilization_bands, 0),
        (quality.impute_median, 0),
        (quality.cap_outliers, 0),
        (indicators.risk_heatmap, 1),
        (quality.drop_duplicates, 1),
        (quality.clean_table, 1),
    ],
)
def test_jobs_avoid_unnecessary_shuffles(plan_of, job, n_shuffles):
    assert len(re.findall(r"\(\d+\) Exchange", plan_of(job))) == n_shuffles


def test_correlation_extremes_avoids_global_sort(plan_of):
    assert "rangepartitioning" in plan_of(indicators.staffing_readmission_corr)
    assert "rangepartitioning" not in plan_of(indicators.correlation_extremes)
