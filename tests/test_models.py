"""Tests for model fitting on synthetic data, covering known results and degenerate inputs."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests.compare import assert_same_rows
from tests.numerics import huber_loss, min_huber_loss
from wardlake.models.effects import estimate_avoided_penalties, fit_robust_slopes
from wardlake.models.peers import PEER_FEATURES, assign_peer_groups
from wardlake.models.prediction import (
    impute_nurse_hours,
    predicted_rates,
    readmission_risks,
)
from wardlake.operators.huber import fit_huber_regression
from wardlake.operators.pairs import build_weighted_pairs
from wardlake.operators.regression import fit_least_squares
from wardlake.session import create_local_dataframe
from wardlake.sources.datasets import read_datasets

TEST_SPLIT_CONDITION = "right(ccn, 1) IN ('0', '1')"


@pytest.fixture(scope="module")
def tables(spark, sample_dir):
    return read_datasets(spark, sample_dir, "provider_info", "facility_performance")


def test_huber_regression_minimizes_loss_when_most_points_are_outliers(spark):
    rng, groups = np.random.default_rng(8), {}
    for group_id in range(60):
        x = rng.normal(4, rng.choice([0.001, 1]), rng.choice([2, 5, 6, 40]))
        groups[group_id] = x, 0.2 - 0.01 * x + rng.standard_cauchy(len(x)) * rng.choice(
            [0, 0.01, 1]
        )
    rows = [
        (key, a, b, 2)
        for key, (x, y) in groups.items()
        for a, b in zip(x, y, strict=True)
    ]
    fits = fit_huber_regression(
        create_local_dataframe(spark, rows, "g int, x double, y double, weight bigint"),
        "g",
        0.02,
    ).collect()
    assert len(fits) == len(groups)
    for fit in fits:
        assert fit.loss <= 2 * min_huber_loss(*groups[fit.g], 0.02) * 1.0001 + 1e-12


@pytest.mark.parametrize("max_broadcast_groups", [0, 10])
def test_huber_regression_on_hot_keys_matches_materialized_pairs(
    spark, max_broadcast_groups
):
    rng = np.random.default_rng(9)
    keys = [None, 1, 1, 2, 3, 4, 5, *[0] * 40, *[6] * 9]
    xs = [(key, round(rng.normal(4 + (key or 0) / 3), 1)) for key in keys]
    ys = [
        (
            key,
            int(rng.integers(2)),
            round(rng.standard_cauchy() / 50 - (key or 0) / 20, 2),
        )
        for key in keys
    ]
    input_dfs = create_local_dataframe(
        spark, [*xs, (0, None)], "k int, x double"
    ), create_local_dataframe(spark, ys, "k int, g int, y double")
    points, grids = build_weighted_pairs(
        *input_dfs, "k", "g", max_points_per_y=3, max_grid_side=8
    )
    fits = fit_huber_regression(
        points, "g", 0.02, grids=grids, max_broadcast_groups=max_broadcast_groups
    ).collect()
    assert len(fits) == 2
    for fit in fits:
        x, y = np.array(
            [(x, y) for a, x in xs[1:] for b, g, y in ys if (a, fit.g) == (b, g)]
        ).T
        assert (fit.n, fit.loss) == (
            len(x),
            pytest.approx(huber_loss(y - fit.intercept - fit.slope * x, 0.02)),
        )
        assert fit.loss <= min_huber_loss(x, y, 0.02) * 1.0001


def test_huber_regression_handles_groups_above_broadcast_limit(spark):
    points = spark.range(330_000).selectExpr(
        "id DIV 3 g", "double(id % 3) x", "x * (g % 5) / 1e3 y", "1L weight"
    )
    assert (
        fit_huber_regression(points, "g", 0.02)
        .filter("abs(slope - (g % 5) / 1e3) < 1e-9")
        .count()
        == 110_000
    )


def test_robust_slopes_scale_to_ten_billion_distinct_pairs(spark):
    df = spark.range(100_000).selectExpr(
        "'1' AS ccn",
        "'QA' AS state",
        "3 + id / 5e4 AS nurse_hours",
        "0.1 + id / 5e5 AS readmission_rate",
    )
    (fit,) = fit_robust_slopes(df, df).collect()
    assert fit[1:4] == (
        10**10,
        pytest.approx(0.2, abs=1e-5),
        pytest.approx(0, abs=1e-6),
    )


@pytest.mark.parametrize(
    "second", ["0.1D", "3 * id + 1"], ids=["constant", "dependent"]
)
def test_rank_deficient_fit_predicts_without_standard_errors(spark, second):
    df = spark.range(30).selectExpr("id AS a", f"{second} AS b", "2D * id + 5 AS y")
    fit = fit_least_squares(df, "y", ["a", "b"])
    assert fit.std_errors is None
    assert_same_rows(df.select(fit.predict()), df.select("y").collect())


@pytest.mark.parametrize(
    ("model", "score"),
    [(predicted_rates, "predicted_rate"), (readmission_risks, "risk")],
)
def test_held_out_rates_and_target_derived_columns_do_not_leak_into_model(
    tables, model, score
):
    providers, performance = tables
    modified = performance.withColumns(
        {
            "readmission_rate": expr(
                f"if({TEST_SPLIT_CONDITION}, 0.9D, readmission_rate)"
            ),
            "performance_score": lit(0.0),
            "incentive_multiplier": lit(0.0),
        }
    )
    scores = [
        model(providers, df).select("ccn", score).collect()
        for df in (performance, modified)
    ]
    assert_same_rows(*scores)


def test_held_out_hours_do_not_leak_into_model(tables):
    modified = tables[0].withColumn(
        "nurse_hours", expr(f"if({TEST_SPLIT_CONDITION}, 99D, nurse_hours)")
    )
    assert_same_rows(
        *(
            impute_nurse_hours(df).select("ccn", "predicted_hours").collect()
            for df in (tables[0], modified)
        )
    )


def test_models_handle_empty_or_single_class_training_data(tables):
    providers, performance = tables
    test_df = providers.filter(TEST_SPLIT_CONDITION)
    assert {row.predicted_hours for row in impute_nurse_hours(test_df).collect()} == {
        None
    }
    assert {
        row.predicted_rate for row in predicted_rates(test_df, performance).collect()
    } == {0.0}
    assert {
        row.risk
        for row in readmission_risks(providers, performance, high_rate=0).collect()
    } == {1.0}


@pytest.mark.parametrize(
    "sizes",
    [[5.0] * 9, [1.0, 2.0, 1.0, 3.0], [0.0] * 300 + [1e-3, 2e-3, 1.0, 1e3, 1e6]],
    ids=["one", "three", "six"],
)
def test_up_to_k_distinct_points_each_form_a_peer_group(spark, sizes):
    rows = [(f"{i:06d}", size, 4.0, 50.0, 3.0) for i, size in enumerate([*sizes, None])]
    providers = create_local_dataframe(
        spark,
        rows,
        "ccn string, " + ", ".join(f"{name} double" for name in PEER_FEATURES),
    )
    group_ids = {size: i for i, size in enumerate(dict.fromkeys(sizes))}
    expected = [
        (ccn, group_ids.get(size), None if size is None else 0.0)
        for ccn, size, *_ in rows
    ]
    assert_same_rows(assign_peer_groups(providers), expected)


def test_k_means_converges_to_stable_assignments(spark):
    points = np.random.default_rng(3).normal(size=(1500, 4))
    rows = [(f"{i:06d}", *point) for i, point in enumerate(points.tolist())]
    providers = create_local_dataframe(
        spark,
        rows,
        "ccn string, " + ", ".join(f"{name} double" for name in PEER_FEATURES),
    )
    labels = np.array(
        [
            row.peer_group
            for row in assign_peer_groups(providers).orderBy("ccn").collect()
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).all()


def test_avoided_penalties_recover_known_effect(spark):
    facilities = spark.range(200).selectExpr(
        "CAST(id AS string) AS ccn",
        "'qa ' AS state",
        "3D + id / 100 AS nurse_hours",
        "10D AS residents_per_day",
    )
    performance = facilities.selectExpr(
        "ccn", "0.98 + 0.02 * ln(nurse_hours) AS incentive_multiplier"
    )
    penalties = facilities.selectExpr(
        "ccn",
        "DATE'2024-05-01' AS penalty_date",
        "9e4 / pow(nurse_hours, 2) AS fine_amount",
    )
    (row,) = estimate_avoided_penalties(
        facilities, performance, penalties.union(penalties)
    ).collect()
    hours = 3 + np.arange(200) / 100
    assert (row.state, row.n_facilities, row.yearly_fines) == (
        "QA",
        200,
        pytest.approx((9e4 / hours**2).sum()),
    )
    assert row.avoided_fines == pytest.approx(
        (9e4 / hours**2 - 9e4 / (1.15 * hours) ** 2).sum(), rel=1e-3
    )
    assert row.payment_gain_pct == pytest.approx(2 * np.log(1.15))
    assert row.added_nurse_hours == pytest.approx(0.15 * hours.sum() * 10 * 365.25)
