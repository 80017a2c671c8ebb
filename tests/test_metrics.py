"""Test the standard metrics against hand-calculated results on a small dataset."""

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows
from wardlake.functions.facility import padded_ccn, utilization_band
from wardlake.functions.numbers import parse_percentage, round_half_away
from wardlake.metrics import occupancy, readmission, staffing, workforce
from wardlake.session import create_local_dataframe


@pytest.fixture(scope="module")
def providers(spark):
    rows = [
        ("015001", "ALPHA", "AA", "T1", 100, 90.0, 3.0, 1000.0),
        ("015002", "ALPHA", "AA", "T1", 50, 30.0, 3.5, 500.0),
        ("015003", "BETA", "AA", "T1", 0, 10.0, None, 9000.0),
        ("105001", "GAMMA", "BB", "T2", 80, 88.0, 3.5, 200.0),
        ("10A002", "ALPHA", "BB", "T2", 120, 60.0, 3.5, None),
        ("205001", "DELTA", "CC", "T1", 60, 45.0, 2.5, None),
    ]
    schema = """ccn string, provider_name string, state string, provider_type string, certified_beds bigint,
        residents_per_day double, nurse_hours double, fines_usd double"""
    return create_local_dataframe(spark, rows, schema)


@pytest.fixture(scope="module")
def performance(spark):
    rows = [
        ("15001", "ALPHA", "AA", 0.22),
        ("15002", "ALPHA", "AA", 0.18),
        ("15003", "BETA", "AA", 0.17),
        ("105001", "GAMMA", "BB", 0.19),
        ("10A002", "ALPHA", "BB", 0.21),
        ("205001", "DELTA", "CC", None),
    ]
    return create_local_dataframe(
        spark,
        rows,
        "ccn string, provider_name string, state string, readmission_rate double",
    )


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def evaluate_cases(spark, data_type, expression, cases):
    return dict(
        create_local_dataframe(spark, [(value,) for value in cases], f"x {data_type}")
        .select("x", expression)
        .collect()
    )


def test_utilization_aggregates_by_provider_name_and_state(providers):
    rates_df = occupancy.compute_utilization_by_provider(providers).select(
        "provider_name", "bed_utilization_rate"
    )
    assert collect_tuples(rates_df) == [
        ("GAMMA", 1.1),
        ("ALPHA", 0.8),
        ("DELTA", 0.75),
        ("ALPHA", 0.5),
        ("BETA", None),
    ]


def test_national_utilization_weights_states_equally(providers):
    by_state_df = occupancy.compute_utilization_by_state(providers)
    assert_same_rows(
        by_state_df,
        [
            ("AA", 43.33, 50.0, 0.867),
            ("BB", 74.0, 100.0, 0.74),
            ("CC", 45.0, 60.0, 0.75),
        ],
    )
    assert collect_tuples(occupancy.compute_national_utilization(by_state_df)) == [
        (78.6, "78.6%", 3)
    ]


def test_provider_averages_drop_null_rates_but_keep_null_hours(providers, performance):
    rates_df = readmission.compute_rate_by_provider(performance)
    assert collect_tuples(rates_df) == [
        ("BETA", "AA", 0.17),
        ("GAMMA", "BB", 0.19),
        ("ALPHA", "AA", 0.2),
        ("ALPHA", "BB", 0.21),
    ]
    expected_hours = [("ALPHA", 3.33), ("BETA", None), ("DELTA", 2.5), ("GAMMA", 3.5)]
    assert_same_rows(staffing.compute_hours_by_provider(providers), expected_hours)


def test_join_keys_missing_leading_zeros_match_only_when_padded(providers, performance):
    unpadded_df, padded_df = (
        readmission.compute_sorted_state_correlations(providers, performance, pad)
        for pad in (False, True)
    )
    assert collect_tuples(unpadded_df) == [("BB", None)]
    assert collect_tuples(padded_df) == [("AA", -1.0), ("BB", None)]
    assert collect_tuples(readmission.find_correlation_extremes(unpadded_df)) == []
    assert collect_tuples(readmission.find_correlation_extremes(padded_df)) == [
        ("lowest", "AA", -1.0),
        ("highest", "AA", -1.0),
    ]


def test_correlation_extremes_break_ties_by_state_ascending_nulls_last(spark):
    rows = [(None, -0.5), ("BB", -0.5), ("DD", 0.0), ("CC", -0.0), ("AA", None)]
    by_state_df = create_local_dataframe(
        spark, rows, "state string, correlation_staffing_readmission double"
    )
    assert collect_tuples(readmission.find_correlation_extremes(by_state_df)) == [
        ("lowest", "BB", -0.5),
        ("highest", "CC", 0.0),
    ]


def test_funding_is_proportional_to_nurse_shortfall_in_ranked_states(
    providers, performance
):
    # Daily shortfall in hours: AA = 1.1 * 90 + 0.6 * 30 = 117, BB = 0.6 * 148 = 88.8. CC has no rate, so it is unranked.
    funding_df = workforce.allocate_funding(providers, performance, budget=2058.0)
    assert_same_rows(
        funding_df, [("AA", 1, 2, 20.475, 1170.0), ("BB", 2, 2, 15.54, 888.0)]
    )


def test_staffing_risk_requires_low_hours_and_fines_and_ignores_rows_with_null_hours(
    providers,
):
    assert collect_tuples(staffing.find_understaffed_with_fines(providers)) == [
        ("AA", 3.25, 1500.0)
    ]


def test_rounds_half_away_from_zero(spark):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        0.1249999999999: 0.13,
        0.12499: 0.12,
        -0.001: 0.0,
        None: None,
    }
    assert evaluate_cases(spark, "double", round_half_away(col("x"), 2), cases) == cases


def test_ccn_is_zero_padded_but_never_truncated(spark):
    cases = {
        "15009": "015009",
        "14E247": "14E247",
        "1234567": "1234567",
        "": "000000",
        None: None,
    }
    assert evaluate_cases(spark, "string", padded_ccn("x"), cases) == cases


def test_utilization_band_bounds_are_inclusive(spark):
    cases = {
        0.8499: "below_target",
        0.85 - 1e-12: "target",
        0.9: "target",
        1 + 1e-12: "above_target",
        None: "unknown",
    }
    assert evaluate_cases(spark, "double", utilization_band(col("x")), cases) == cases


def test_parse_percentage_accepts_only_valid_values(spark):
    invalid = [
        "100.1",
        "-1",
        "5.",
        ".5",
        "1e1",
        "5 %",
        "5%%",
        "5\n",
        "٥",
        "Not Available",
        "",
        None,
    ]
    cases = {" 72.6% ": 72.6, "100": 100.0, "007": 7.0} | dict.fromkeys(invalid)
    assert evaluate_cases(spark, "string", parse_percentage(col("x")), cases) == cases
