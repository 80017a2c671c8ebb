"""Test iterative, approximate and ML jobs against exact results or held-out accuracy."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.compare import assert_same_rows, connect
from tests.numerics import (
    assert_within_rank_error,
    best_kmeans_cost,
    huber_loss,
    min_huber_loss,
)
from wardlake.plans import estimates, oversight, quality, releases
from wardlake.plans.common_sql import (
    PADDED_PAIRS,
    PERFORMANCE,
    PROVIDERS,
    NORMALIZED_STATE,
    deduplicated_facts_sql,
    padded,
    get_column_types,
)
from wardlake.sources.datasets import FACILITY_DATASETS, QUALITY_SCORES

FACTORS = ["nurse_hours", "turnover_pct", "overall_rating", "certified_beds"]
BASE_FEATURES = ["baseline_rate", "nurse_hours", "turnover_pct"]


def query(data_dir, sql) -> pd.DataFrame:
    with connect(data_dir) as conn:
        return conn.sql(sql).df()


def means(relation, columns):
    return f"(SELECT ccn, {', '.join(f'avg({name}) AS {name}' for name in columns)} FROM {relation} GROUP BY ccn)"


def facilities(data_dir) -> pd.DataFrame:
    rates_sql = means(padded(PERFORMANCE), ["baseline_rate", "readmission_rate"])
    pdf = query(
        data_dir,
        f"SELECT * FROM {means(padded(PROVIDERS), FACTORS)} JOIN {rates_sql} USING (ccn) ORDER BY ccn",
    )
    return pdf.assign(split_name=assign_splits(pdf, "readmission_rate", "unlabeled"))


def assign_splits(pdf, label_col, unlabeled_split):
    return np.where(
        pdf[label_col].isna(),
        unlabeled_split,
        np.where(pdf.ccn.str.endswith(("0", "1")), "test", "train"),
    )


def build_design_matrix(pdf):
    imputed = pdf[BASE_FEATURES].fillna(
        pdf[pdf.split_name == "train"][BASE_FEATURES].median()
    )
    return np.column_stack([np.ones(len(pdf)), imputed])


def to_pandas_by_ccn(df) -> pd.DataFrame:
    return df.toPandas().sort_values("ccn", ignore_index=True)


def test_cleaning_iterates_until_no_duplicates_remain(spark, data_dir):
    rows = [
        {
            name: float(value) if isinstance(value, int) else value
            for name, value in row.items()
            if name != "arrived_at"
        }
        for row in brute_force.read_rows(data_dir, "penalties")
    ]
    rows, n_passes = brute_force.fill_nulls(rows, set(rows[0]) - {"ccn"}), 0
    while n_passes == 0 or len(brute_force.distinct(rows)) < len(rows):
        rows, n_passes = (
            brute_force.cap_outliers(brute_force.distinct(rows)),
            n_passes + 1,
        )
    assert_same_rows(
        quality.clean_until_stable(spark, data_dir),
        [(*row.values(), n_passes) for row in rows],
    )


def test_ownership_groups_match_connected_components(spark, data_dir):
    components, first_ccn_by_owner = {}, {}
    for row in brute_force.read_rows(data_dir, "facility_owners"):
        if (ccn := row["ccn"]) is not None:
            components.setdefault(ccn, {ccn})
            if row["owner_id"] is not None:
                merged = (
                    components[ccn]
                    | components[first_ccn_by_owner.setdefault(row["owner_id"], ccn)]
                )
                components.update(dict.fromkeys(merged, merged))
    understaffed = set(
        query(data_dir, f"SELECT ccn FROM {PROVIDERS} WHERE nurse_hours < 4.1").ccn
    )
    expected = [
        (ccn, min(members), len(members), len(members & understaffed))
        for ccn, members in components.items()
    ]
    assert_same_rows(oversight.ownership_groups(spark, data_dir), expected)


def test_approx_iqr_fences_use_quartiles_within_rank_error(spark, data_dir):
    rows = quality.approx_iqr_fences(spark, data_dir).collect()
    assert len(rows) == 10
    for row in rows:
        values = brute_force.non_null_values(
            brute_force.read_rows(data_dir, row.table_name), row.column_name
        )
        assert row.n == len(values)
        assert_within_rank_error(
            values, {0.25: row.q1, 0.5: row.median, 0.75: row.q3}, 0.001
        )
        margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == (row.q1 - margin, row.q3 + margin)


def test_approx_cleaning_counts_are_exact_for_estimated_quantiles(spark, data_dir):
    report = {
        row.column_name: row
        for row in quality.approx_clean_table(spark, data_dir).collect()
    }
    raw_rows = brute_force.read_rows(data_dir, "quality_measures")
    deduped_rows = brute_force.distinct(
        [
            {"ccn": row["ccn"], "code": row["measure_code"]}
            | {
                name: report[name].fill_value if row[name] is None else row[name]
                for name in QUALITY_SCORES
            }
            for row in raw_rows
        ]
    )
    for name in QUALITY_SCORES:
        row, raw_values, deduped_values = (
            report[name],
            brute_force.non_null_values(raw_rows, name),
            brute_force.non_null_values(deduped_rows, name),
        )
        assert_within_rank_error(raw_values, {0.5: row.fill_value}, 0.001)
        assert_within_rank_error(deduped_values, {0.25: row.q1, 0.75: row.q3}, 0.001)
        margin = 1.5 * (row.q3 - row.q1)
        n_capped = sum(
            not row.q1 - margin <= value <= row.q3 + margin for value in deduped_values
        )
        assert (row.n_filled, row.n_rows, row.n_capped) == (
            len(raw_rows) - len(raw_values),
            len(deduped_rows),
            n_capped,
        )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    report = {
        row[:2]: row
        for row in quality.approx_distinct_profile(spark, data_dir).collect()
    }
    for table in FACILITY_DATASETS:
        rows = brute_force.read_rows(data_dir, table)
        for name in (
            name
            for name, data_type in get_column_types(table).items()
            if data_type == "string"
        ):
            row, values = report.pop((table, name)), brute_force.non_null_values(
                rows, name
            )
            assert row.n_values == len(values)
            assert row.approx_distinct == pytest.approx(
                len(set(values)), rel=0.05, abs=2
            )
    assert not report


def test_approx_frequent_values_match_exact_counts(spark, data_dir):
    rows = brute_force.read_rows(data_dir, "health_citations")
    expected = []
    for name in ("ccn", "state", "survey_type", "tag_code", "severity", "finding"):
        counts = Counter(brute_force.non_null_values(rows, name))
        total = counts.total()
        expected += [
            (name, value, n, total)
            for value, n in counts.most_common(100)
            if n * 100 >= total
        ]
    assert_same_rows(quality.approx_frequent_values(spark, data_dir), expected)


def test_staffing_quantiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for row in brute_force.read_rows(data_dir, "provider_releases"):
        if row["state"] is not None and row["nurse_hours"] is not None:
            for release in (row["release_date"], None):
                groups[row["state"].strip(" ").upper(), release].append(
                    row["nurse_hours"]
                )
    for row in releases.approx_staffing_quantiles(spark, data_dir).collect():
        values = groups.pop((row.state, row.release_date))
        assert row.n == len(values)
        assert_within_rank_error(
            values, {0.1: row.p10, 0.5: row.p50, 0.9: row.p90}, 0.01
        )
    assert not groups


def test_robust_regression_minimizes_huber_loss(spark, data_dir):
    pairs = query(
        data_dir,
        f"SELECT {NORMALIZED_STATE} AS state, nurse_hours AS x, readmission_rate AS y FROM {PADDED_PAIRS}",
    )
    pairs_by_state = {
        state: group
        for state, group in pairs.groupby("state")
        if len(group) >= 5 and group.x.nunique() > 1
    }
    for row in estimates.robust_staffing_slope(spark, data_dir).collect():
        group = pairs_by_state.pop(row.state)
        x, y = group.x.to_numpy(), group.y.to_numpy()
        assert row.n_pairs == len(group)
        assert row.loss == pytest.approx(
            huber_loss(y - row.intercept - row.slope * x, 0.02), rel=1e-9, abs=1e-15
        )
        assert row.loss <= min_huber_loss(x, y, 0.02) * 1.0001 + 1e-12
    assert not pairs_by_state


def test_readmission_coefficients_match_ordinary_least_squares(spark, data_dir):
    complete_cases = facilities(data_dir).dropna(subset=[*FACTORS, "readmission_rate"])
    design = np.column_stack([np.ones(len(complete_cases)), complete_cases[FACTORS]])
    coefficients, (rss,), *_ = np.linalg.lstsq(design, complete_cases.readmission_rate)
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T @ design)) * rss / (len(complete_cases) - 5)
    )
    expected = zip(
        ["intercept", *FACTORS],
        coefficients,
        std_errors,
        [len(complete_cases)] * 5,
        strict=True,
    )
    assert_same_rows(estimates.readmission_drivers(spark, data_dir), expected)


def test_every_facility_is_scored(spark, data_dir):
    observed = facilities(data_dir)
    rates = to_pandas_by_ccn(estimates.predict_readmission(spark, data_dir))
    risks = to_pandas_by_ccn(estimates.classify_high_readmission(spark, data_dir))
    for result in (rates, risks):
        assert (list(result.ccn), list(result.split_name)) == (
            list(observed.ccn),
            list(observed.split_name),
        )
    assert np.allclose(rates.actual_rate, observed.readmission_rate, equal_nan=True)
    assert list(risks.is_high) == [
        None if np.isnan(rate) else rate >= 0.22 - 1e-9
        for rate in observed.readmission_rate
    ]
    assert rates.predicted_rate.between(0, 1).all()
    assert risks.risk.between(0, 1).all()


def test_predicted_rate_holdout_error_is_comparable_to_ols_baseline(spark, large_dir):
    observed = facilities(large_dir)
    design = build_design_matrix(observed)
    is_train = observed.split_name == "train"
    is_test = observed.split_name == "test"
    baseline = (
        design
        @ np.linalg.lstsq(design[is_train], observed.readmission_rate[is_train])[0]
    )
    predicted = to_pandas_by_ccn(
        estimates.predict_readmission(spark, large_dir)
    ).predicted_rate
    model_error, baseline_error = (
        np.linalg.norm((rates - observed.readmission_rate)[is_test])
        for rates in (predicted, baseline)
    )
    assert model_error <= 1.02 * baseline_error


def test_risk_holdout_auc_is_comparable_to_logistic_baseline(spark, large_dir):
    observed = facilities(large_dir)
    design = build_design_matrix(observed)
    is_train = observed.split_name == "train"
    is_test = observed.split_name == "test"
    is_high, weights = (observed.readmission_rate >= 0.22).to_numpy(), np.zeros(
        design.shape[1]
    )
    for _ in range(25):
        probability = 1 / (1 + np.exp(-design[is_train] @ weights))
        hessian = (
            design[is_train].T * (probability * (1 - probability)) @ design[is_train]
        )
        weights += np.linalg.solve(
            hessian, design[is_train].T @ (is_high[is_train] - probability)
        )
    risk = to_pandas_by_ccn(
        estimates.classify_high_readmission(spark, large_dir)
    ).risk.to_numpy()
    model_auc, baseline_auc = (
        np.mean(score[is_test & is_high, None] > score[is_test & ~is_high])
        for score in (risk, design @ weights)
    )
    assert model_auc >= baseline_auc - 0.02
    assert risk[is_train].mean() == pytest.approx(is_high[is_train].mean(), abs=0.005)


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_imputed_hours_holdout_mae_is_no_worse_than_state_median(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    sql = f"SELECT ccn, min(state) AS state, avg(nurse_hours) AS hours FROM {PROVIDERS} WHERE ccn IS NOT NULL"
    observed = query(data_dir, f"{sql} GROUP BY ccn ORDER BY ccn")
    split = assign_splits(observed, "hours", "missing")
    result = to_pandas_by_ccn(estimates.impute_hours_learned(spark, data_dir))
    train = observed[split == "train"]
    baseline = observed.state.map(train.groupby("state").hours.median()).fillna(
        train.hours.median()
    )
    model_mae, baseline_mae = (
        (hours - observed.hours)[split == "test"].abs().mean()
        for hours in (result.predicted_hours, baseline)
    )
    assert list(result.split_name) == list(split)
    assert np.allclose(
        result.filled_hours, observed.hours.fillna(result.predicted_hours)
    )
    assert model_mae <= baseline_mae


def test_peer_group_cost_is_close_to_best_kmeans_run(spark, data_dir):
    observed = query(
        data_dir,
        f"SELECT * FROM {means(PROVIDERS, FACTORS)} WHERE ccn IS NOT NULL ORDER BY ccn",
    )
    result = to_pandas_by_ccn(estimates.facility_peer_groups(spark, data_dir))
    complete_cases = observed[FACTORS].dropna()
    points = (complete_cases - complete_cases.mean()) / complete_cases.std(ddof=0)
    groups = result.peer_group.dropna()
    assert list(result.ccn) == list(observed.ccn)
    assert (
        list(groups.index)
        == list(result.distance.dropna().index)
        == list(complete_cases.index)
    )
    assert list(groups.unique()) == list(range(6))
    distances = np.linalg.norm(
        points - points.groupby(groups).transform("mean"), axis=1
    )
    assert np.allclose(result.distance.dropna(), distances)
    assert (distances**2).sum() <= 1.15 * best_kmeans_cost(points.to_numpy(), 6)


def test_avoided_penalties_are_bounded_by_yearly_fines(spark, sample_dir):
    result = estimates.avoided_penalty_estimate(spark, sample_dir).toPandas()
    yearly_fines_sql = f"""
        SELECT sum(fine_amount) * 365.25 / (SELECT max(penalty_date) - min(penalty_date) + 1 FROM penalties) AS fines
        FROM {deduplicated_facts_sql("penalties")} WHERE ccn IN (SELECT ccn FROM {padded(PROVIDERS)} WHERE nurse_hours > 0)"""
    assert result.yearly_fines.sum() == pytest.approx(
        query(sample_dir, yearly_fines_sql).fines[0]
    )
    assert result.avoided_fines.between(0, result.yearly_fines).all()
    assert result.avoided_fines.sum() > 0
    assert (result.payment_gain_pct > 0).all()
