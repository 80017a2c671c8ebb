"""Tests for quantiles, cleaning and profiling on synthetic data."""

import random
from dataclasses import replace
from datetime import date

import pytest

from tests import brute_force
from tests.compare import assert_same_rows
from tests.reads import ReadCounter
from wardlake.ingest.parsed import clean_and_store
from wardlake.operators.cleaning import (
    Rules,
    cap_at_fences,
    clean,
    clean_and_audit,
    clean_to_fixed_point,
    impute_nulls,
)
from wardlake.operators.frequencies import compute_modes, estimate_distinct_counts
from wardlake.operators.profiling import downcast_integers
from wardlake.operators.quantiles import compute_exact_quantiles
from wardlake.session import create_local_dataframe
from wardlake.sources.scratch import ScratchSpace
from wardlake.sources.store import Store

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture(
    params=[Rules(), Rules(max_values_in_task=0)], ids=["small", "as_if_large"]
)
def rules(request):
    return request.param


@pytest.mark.parametrize("max_values", [0, 100], ids=["many_groups", "few_groups"])
def test_histogram_quantiles_exactly_match_sort_based_quantiles(
    spread_spark, max_values
):
    rng = random.Random(3)
    probabilities = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    groups = {
        "normal": [rng.gauss(0, 1) for _ in range(3000)],
        "adjacent doubles": [1 + rng.randrange(40) * 2**-52 for _ in range(200)]
        + [1.001, 1 + 1e-9, 1 + 1e-13],
        "all magnitudes": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-320, 300) for _ in range(500)
        ],
        "mostly zero": [0.0] * 400 + [-0.0] * 50 + [rng.random() for _ in range(151)],
        "infinite ends": [-INFINITY, INFINITY, *map(float, range(30))],
        None: [2.5],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    args = (
        create_local_dataframe(spread_spark, rows, "`a.b` string, `{x}` double"),
        ["{x}"],
        probabilities,
        ["a.b"],
    )
    by_sorting, by_histogram = (
        {
            row[0]: (row.n, row.quantiles)
            for row in compute_exact_quantiles(*args, **limits).collect()
        }
        for limits in ({}, {"max_values_in_task": max_values})
    )
    assert by_histogram == by_sorting
    for key, values in groups.items():
        assert by_histogram[key] == (
            len(values),
            pytest.approx([brute_force.quantile(values, p) for p in probabilities]),
        )


def test_imputes_nulls_with_median_or_smallest_mode(spark, rules):
    earlier_date = date(2024, 1, 2)
    later_date = date(2024, 10, 1)
    rows = [
        (None, 1, 1.0, "b", True, later_date, None, None, None),
        ("k", 2, NAN, "a", False, earlier_date, None, None, None),
        ("k", 3, 2.0, "b", None, None, None, None, None),
        ("k", 100, None, "a", None, None, None, None, None),
        ("k", None, 6.0, None, None, None, None, None, None),
    ]
    schema = "id string, `n.o` int, x double, value string, flag boolean, day date, note string, y double, z boolean"
    expected = [
        (None, 1.0, 1.0, "b", True, later_date),
        ("k", 2.0, 2.0, "a", False, earlier_date),
        ("k", 3.0, 2.0, "b", False, earlier_date),
        ("k", 100.0, 2.0, "a", False, earlier_date),
        ("k", 2.5, 6.0, "a", False, earlier_date),
    ]
    imputed_df = impute_nulls(
        create_local_dataframe(spark, rows, schema), replace(rules, protect=["id"])
    )
    assert_same_rows(imputed_df, [(*row, "Unknown", None, None) for row in expected])


def test_mode_ties_break_by_code_point_and_empty_strings_are_counted(spark):
    df = create_local_dataframe(
        spark, [("\U0001f600", ""), ("\uffff", ""), (None, "x")], "a string, b string"
    )
    assert_same_rows(
        compute_modes(df, ["a", "b"]), [("a", "\uffff", 1, 2), ("b", "", 2, 1)]
    )
    assert_same_rows(
        estimate_distinct_counts(df, ["a", "b"]), [("a", 2, 2), ("b", 3, 2)]
    )


def test_zero_iqr_caps_column_to_constant_unless_skipped(spark, rules):
    values = [(0.0,), (0.0,), (0.0,), (0.0,), (500.0,), (None,)]
    df = create_local_dataframe(spark, values, "fines double")
    assert_same_rows(cap_at_fences(df, rules), [(0.0,)] * 5 + [(None,)])
    assert_same_rows(cap_at_fences(df, replace(rules, skip_zero_iqr=True)), values)


def test_groups_are_cleaned_independently(spread_spark, rules):
    rng = random.Random(4)
    rows = [
        {
            "group": group,
            "x": rng.choice([None, 1000.0, *(base + offset for offset in range(12))]),
            "kind": rng.choice([None, "a", "b", "c"]),
        }
        for group, base, n_rows in [
            ("hot", 0.5, 600),
            (None, 50.0, 80),
            ("rare", -7.0, 9),
        ]
        for _ in range(n_rows)
    ]
    expected = [
        row.values()
        for group in ("hot", None, "rare")
        for row in brute_force.cap_outliers(
            brute_force.distinct(
                brute_force.fill_nulls(
                    [row for row in rows if row["group"] == group], ["x", "kind"]
                )
            )
        )
    ]
    df = create_local_dataframe(
        spread_spark,
        [row.values() for row in rows],
        "group string, x double, kind string",
    )
    assert_same_rows(
        clean(df.repartition(5), replace(rules, by=["group"])).rows, expected
    )


def test_cleaning_iterates_until_capping_creates_no_duplicates(spark, rules):
    rows, expected_passes = [{"x": 2.0**power} for power in range(16)], 0
    df = create_local_dataframe(spark, [row.values() for row in rows], "x double")
    while expected_passes == 0 or len(brute_force.distinct(rows)) < len(rows):
        rows, expected_passes = (
            brute_force.cap_outliers(brute_force.distinct(rows)),
            expected_passes + 1,
        )
    converged_df, actual_passes = clean_to_fixed_point(df, rules)
    assert actual_passes == expected_passes > 3
    assert_same_rows(converged_df, [row.values() for row in rows])


def test_distinct_rows_removes_duplicates_created_by_capping(spark, rules):
    # The quartiles of x are 3 and 9, so its upper fence is 18. One row already has that value.
    rows = [(str(x), float(x), None) for x in range(10)] + [
        ("far", x, None) for x in (18.0, 50.0, 60.0)
    ]
    result = clean(
        create_local_dataframe(spark, rows, "id string, x double, empty double"), rules
    )
    assert_same_rows(result.rows, [*rows[:10], *[("far", 18.0, None)] * 3])
    assert_same_rows(result.distinct_rows, rows[:11])


def test_rows_are_scanned_once_if_capping_makes_a_column_constant(spark, rules):
    rows = [(key, 0.0, None) for key in (None, *"abcdefgh")]
    outliers = [
        (None, 500.0, None),
        (None, 500.0, None),
        ("a", -3.0, None),
        ("b", None, None),
    ]
    df = create_local_dataframe(
        spark, rows + outliers, "id string, fines double, empty double"
    )
    distinct_df = clean(
        df, replace(rules, protect=["id"]), scratch=ScratchSpace(spark)
    ).distinct_rows
    assert distinct_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    assert_same_rows(distinct_df, rows)


def test_clean_and_store_reports_counts_for_null_keys_duplicates_and_empty_input(
    spark, tmp_path
):
    schema = "ccn string, note string, x double"
    edge_case_rows = [
        (None, None, 1.0),
        (None, "a", NAN),
        (None, "a", 1.0),
        ("1", "a", 1.0),
        ("1", "a", 90.0),
    ]
    edge_case_rows += [("1", "", 1.0), ("2", None, 1.0)]
    deliveries = {"odd": edge_case_rows, "blank": [(None, None, None)] * 2, "empty": []}
    dfs = {
        name: create_local_dataframe(spark, rows, schema)
        for name, rows in deliveries.items()
    }
    report_df = clean_and_store(dfs, Store(spark, str(tmp_path)))
    assert_same_rows(
        report_df, [("odd", 7, 3, 5, 4), ("blank", 2, 2, 1, 1), ("empty", 0, 0, 0, 0)]
    )


def test_deduplicated_rows_are_counted_without_rescanning(spark, tmp_path, monkeypatch):
    read_counter = ReadCounter(spark)
    original_keep = ScratchSpace.keep
    monkeypatch.setattr(
        ScratchSpace, "keep", lambda *args: read_counter.watch(original_keep(*args))
    )
    report_df = clean_and_store(
        {"keys": spark.range(30).selectExpr("id % 20 AS owner_id")},
        Store(spark, str(tmp_path)),
    )
    assert_same_rows(report_df, [("keys", 30, 0, 20, 20)])
    assert read_counter.n_rows == 20


def test_audit_includes_fully_populated_and_all_null_columns(spark, rules):
    rows = [
        (-90, 1.0, None),
        (2, None, None),
        (3, 3.0, None),
        (4, 5.0, None),
        (101, NAN, None),
        (101, None, None),
    ]
    _, audit_df = clean_and_audit(
        create_local_dataframe(spark, rows, "complete int, gappy double, empty double"),
        rules,
    )
    metric_cols = [
        "fill_value",
        "n_filled",
        "n_rows",
        "q1",
        "q3",
        "n_raised",
        "n_lowered",
        "mean_before",
        "mean_after",
    ]
    expected = [
        ("complete", 3.5, 0, 5, 2.0, 4.0, 1, 1, 121 / 6, 3.0),
        ("gappy", 3.0, 3, 5, 3.0, 3.0, 1, 1, 3.0, 3.0),
        ("empty", None, 0, 5, None, None, 0, 0, None, None),
    ]
    assert_same_rows(audit_df.select("column_name", *metric_cols), expected)


def test_job_count_does_not_scale_with_column_count(spark):
    def count_jobs(width):
        select_exprs = [
            f"nullif(id % 7, {n}) AS n{n}, CAST(nullif(id % 5, {n % 5}) AS string) AS t{n}"
            for n in range(width)
        ]
        spark.sparkContext.setJobGroup(f"clean {width}", "")
        clean(
            spark.sql(f"SELECT {', '.join(select_exprs)} FROM range(50)")
        ).rows.collect()
        spark.sparkContext.setJobGroup("", "")
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"clean {width}")
        )

    assert count_jobs(40) <= count_jobs(2) + 1


def test_downcasts_to_integers_only_when_lossless(spark):
    columns = {
        "tinyint": (-128.0, 127.0, NAN),
        "smallint": (0.0, 128.0, None),
        "int": (-32769.0, 0.0, 0.0),
        "bigint": (-(2.0**63), 0.0, 0.0),
        "too_large": (2.0**63, 0.0, 0.0),
        "fractional": (0.5, 0.0, 0.0),
        "infinite": (INFINITY, 0.0, 0.0),
        "empty": (None, None, NAN),
    }
    rows = list(zip(*columns.values(), strict=True))
    downcast_df = downcast_integers(
        create_local_dataframe(
            spark, rows, ", ".join(f"`{name}` double" for name in columns)
        )
    )
    assert downcast_df.dtypes == [
        (name, name if name.endswith("int") else "double") for name in columns
    ]
    assert [tuple(row) for row in downcast_df.collect()] == [
        tuple(None if v != v else v for v in row) for row in rows
    ]
