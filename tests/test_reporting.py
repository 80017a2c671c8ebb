"""Tests for SQL scripts, the dashboard and the CLI."""

import json

import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_same_rows
from wardlake.cli import main
from wardlake.reporting.dashboard import refresh_dashboard
from wardlake.reporting.sql_script import run_script, run_statement, split_statements
from wardlake.sources.store import Store, StoredTable

PROVIDERS_CSV = """\
CMS Certification Number (CCN),Provider Name,State,Provider Type,Number of Certified Beds,\
Average Number of Residents per Day,Reported Total Nurse Staffing Hours per Resident per Day,\
Total Amount of Fines in Dollars
015001,"ALPHA, INC.",AA,Skilled,100,90,3.0,1000
015002,BETA,AA,Skilled,50,30,3.5,500
"""
PERFORMANCE_CSV = """\
CMS Certification Number (CCN),Provider Name,State,Performance Period: FY 2022 Risk-Standardized Readmission Rate
015001,"ALPHA, INC.",AA,0.22
015002,BETA,AA,0.18
015003,GAMMA,AA,---
"""


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    script = "-- name: first\nSELECT ';' AS \"a;b\" /* ; */; -- it's; over\n\nSELECT 2;\n-- the end;\n"
    assert list(split_statements(script)) == ["first", "statement_2"]
    with pytest.raises(ValueError, match="named twice"):
        split_statements("-- name: twice\nSELECT 1;\n-- name: twice\nSELECT 2")


def test_supports_ansi_quoting_and_casts(spark):
    statement = r'''SELECT CAST("a ""b""" AS VARCHAR), 'it''s "c" \ as varchar)' FROM (SELECT 7 AS "a ""b""") -- "'''
    assert_same_rows(
        run_statement(spark, statement), [("7", 'it\'s "c" \\ as varchar)')]
    )


@pytest.mark.parametrize(
    ("order", "expected"),
    [("", [1, None]), ("asc", [1, None]), ("ASC NULLS FIRST", [None, 1])],
)
def test_ascending_order_defaults_to_nulls_last(spark, order, expected):
    statement = f'SELECT * FROM VALUES (NULL), (1) t("asc") ORDER BY "asc" {order}'
    assert [row[0] for row in run_statement(spark, statement).collect()] == expected


@pytest.mark.parametrize(
    ("statement", "expected"),
    [
        (
            "SELECT * FROM (SELECT x FROM t ORDER BY coalesce(x, abs(x)), 'a, b' /* , */ LIMIT 1)",
            [1],
        ),
        (
            "SELECT x AS offset FROM t ORDER BY offset -- ORDER BY\nLIMIT 2 OFFSET 1",
            [2, None],
        ),
        (
            "SELECT rank() OVER (PARTITION BY 1 ORDER BY x) FROM t ORDER BY x NULLS FIRST",
            [3, 1, 2],
        ),
        (
            "SELECT sum(x) OVER w FROM t WINDOW w AS (ORDER BY x ROWS UNBOUNDED PRECEDING) ORDER BY 1 DESC",
            [3, 3, 1],
        ),
        ("SELECT CORR(x, round(abs(coalesce(x * 0, (1))), 1)) FROM t", [None]),
        ("SELECT round(CORR(x, -x) FILTER (WHERE x > 0)) FROM t", [-1]),
        ("SELECT round(corr (x, x) OVER (ORDER BY x)) FROM t ORDER BY x", [None, 1, 1]),
        ("SELECT 'ORDER BY (x' FROM t LIMIT 1", ["ORDER BY (x"]),
    ],
)
def test_null_ordering_and_corr_semantics_apply_at_any_nesting_depth(
    spark, statement, expected
):
    result = run_statement(
        spark, f"WITH t AS (SELECT * FROM VALUES (NULL), (2), (1) v(x)) {statement}"
    )
    assert [row[0] for row in result.collect()] == expected


def test_sql_correlation_is_null_for_constant_column(spark):
    values_clause = "VALUES (1, 0.1, 1), (1, 0.1, 2), (1, 0.1, 4), (2, 1, 4), (2, 2, 2), (2, 9, NULL), (3, 1, 1) t(g, x, y)"
    statement = f'SELECT g, ROUND(CORR("x", coalesce(y, NULL)), 4) FROM {values_clause} GROUP BY 1'
    assert_same_rows(run_statement(spark, statement), [(1, None), (2, -1.0), (3, None)])


def test_script_with_invalid_statement_raises_and_writes_no_output(spark, tmp_path):
    with pytest.raises(AnalysisException):
        run_script(
            spark,
            'SELECT 1 AS one; SELECT "no such column" FROM range(1)',
            str(tmp_path),
        )
    assert list(tmp_path.iterdir()) == []


def test_refresh_dashboard_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException):
        refresh_dashboard(spark, "default", str(tmp_path))


def test_cli_end_to_end_from_csv_to_reports(spark, tmp_path, capsys):
    landing = tmp_path / "landing"
    registry = tmp_path / "registry.json"
    output = str(tmp_path / "output")
    landing.mkdir()
    registry.write_text(json.dumps({"Results.csv": "performance_parquet"}))
    store_args = ["--store", str(tmp_path / "store")]
    source_args = ["--landing", str(landing), "--registry", str(registry), *store_args]

    (landing / "Provider.csv").write_text(PROVIDERS_CSV)
    main(["load", *source_args])
    (landing / "RESULTS.CSV").write_text(PERFORMANCE_CSV)
    main(["validate", *source_args])
    main(["watch", *source_args, "--checkpoint", str(tmp_path / "checkpoint")])
    main(["crawl", *store_args, "--database", "care"])
    assert "number of certified beds" in capsys.readouterr().out
    main(["sql", "--database", "care", "--output", output])
    main(["dashboard", "--database", "care", "--output", output])
    main(
        [
            "query",
            'SELECT max("state") FROM provider_parquet',
            "--database",
            "care",
            "--output",
            f"{output}/own",
        ]
    )

    results = Store(spark, output, prefix="")
    assert_same_rows(
        results.table("staffing_hours").read(), [("ALPHA, INC.", 3.0), ("BETA", 3.5)]
    )
    assert_same_rows(results.table("correlation").read(), [("AA", -1.0)])
    assert_same_rows(results.table("tiles").read(), [(80.0, "80.0%", 1)])
    assert_same_rows(results.table("risk").read(), [("AA", 3.25, 1500.0)])
    assert_same_rows(results.table("own").read(), [("AA",)])
    assert spark.catalog.currentDatabase() == "default"


def test_cli_lists_and_runs_named_jobs(spark, sample_dir, tmp_path, capsys):
    main(["jobs"])
    assert "national_summary: The headline figures" in capsys.readouterr().out
    main(["run", "national_summary", "--data", sample_dir, "--output", str(tmp_path)])
    assert StoredTable(spark, str(tmp_path)).read().count() == 1
