"""Tests that joins, ranks, moments and connected components stay exact and balanced under data skew."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    sort_array,
    spark_partition_id,
    struct,
)

from tests.compare import assert_same_rows
from wardlake.operators.components import connected_components
from wardlake.operators.joins import null_safe_join, salted_join, split_hot_keys
from wardlake.operators.moments import correlation, compute_pair_moments
from wardlake.operators.ranking import with_ranks
from wardlake.session import child_session, create_local_dataframe


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spread_spark, how, null_safe):
    left = spread_spark.range(300, numPartitions=7).selectExpr(
        "nullif(if(id < 150, id % 2, id % 50), 1) AS k", "id AS a"
    )
    right = spread_spark.range(90, numPartitions=5).selectExpr(
        "nullif(if(id < 50, 2 * (id % 2), id % 40), 1) AS k", "id AS b"
    )
    expected_df = (
        null_safe_join(left, right, ["k"], how)
        if null_safe
        else left.join(right, "k", how)
    )
    assert_same_rows(
        salted_join(left, right, ["k"], how, null_safe, rows_per_slice=10),
        expected_df.collect(),
    )


@pytest.mark.parametrize("n_rows", [2000, 20_000])
def test_split_isolates_hot_keys_and_bounds_remaining_partition_sizes(spark, n_rows):
    df = spark.range(n_rows).selectExpr("if(id % 5 = 0, NULL, id) AS k")
    regular_df, hot_df = split_hot_keys(
        df, ["k"], rows_per_slice=100, rows_per_task=500
    )
    assert_same_rows(regular_df.union(hot_df), df.collect())
    assert hot_df.filter("k IS NULL").count() == n_rows / 5
    assert max_partition_fraction(regular_df) * regular_df.count() < 600


def test_salted_join_distributes_identical_rows_across_partitions(spread_spark):
    left = spread_spark.range(6400, numPartitions=32).selectExpr(
        "if(id % 10 > 0, 0, id) AS k"
    )
    right = (
        spread_spark.range(6400)
        .groupBy(col("id").alias("k"))
        .agg(count("*").alias("n"))
    )
    assert max_partition_fraction(left.join(right, "k")) > 0.9
    assert (
        max_partition_fraction(
            salted_join(left, right, ["k"], "inner", rows_per_slice=100)
        )
        < 0.35
    )


@pytest.mark.parametrize("value", ["id", "0"], ids=["different", "identical"])
def test_salted_join_distributes_key_with_few_rows_but_high_fanout(spark, value):
    session = child_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = session.range(6000, numPartitions=1)
    left, right = (
        df.selectExpr("if(id < 4000, 0, id) AS k", f"{value} AS {name}")
        for name in "ab"
    )
    joined_df = salted_join(left, right, ["k"], "inner")
    assert (
        joined_df.count() == 4000**2 + 2000 and max_partition_fraction(joined_df) < 0.3
    )


@pytest.mark.parametrize("n_rows", [0, 1, 900])
def test_ranks_match_global_sort(spread_spark, n_rows):
    rng = random.Random(5)
    rows = [
        (
            i,
            rng.choice(["QA", "QA", "QB", None]),
            rng.choice([4.0, 4.0, 9.0, rng.randrange(90) / 10]),
        )
        for i in range(n_rows)
    ]
    df = create_local_dataframe(
        spread_spark, rows, "id int, state string, hours double"
    )
    ranked_df, n = with_ranks(
        df, col("hours"), "id", {"in_state": ["state"], "overall": []}
    )
    expected = [
        (
            key,
            state,
            hours,
            1 + sum(s == state and h < hours for _, s, h in rows),
            1 + sum(r[2] < hours for r in rows),
        )
        for key, state, hours in rows
    ]
    assert n == n_rows
    assert_same_rows(ranked_df, expected)
    assert n_rows < 2 or max_partition_fraction(ranked_df) < 0.4


def test_ranking_by_struct_orders_by_each_field_with_nulls_first(spread_spark):
    df = spread_spark.range(100).selectExpr("id", "nullif(id % 3, 2) AS level")
    ranked_df, _ = with_ranks(df, struct("level", "id"), "id", {"place": []})
    expected_order = sorted(range(100), key=lambda i: ((i + 1) % 3, i))
    assert_same_rows(
        ranked_df.select("place", "id"), enumerate(expected_order, start=1)
    )


def test_pair_moments_match_materialized_pairs_with_large_offset(spread_spark):
    rng = random.Random(6)
    keys = [rng.choice([0, rng.randrange(40), rng.randrange(40)]) for _ in range(400)]
    xs = [(key, 1e6 + key + rng.random()) for key in keys[:200]]
    ys = [(key, key / 10 + rng.random()) for key in keys[200:]]
    x, y = np.array([(x, y) for a, x in xs for b, y in ys if a == b]).T
    left = create_local_dataframe(
        spread_spark, [*xs, (None, 1.0), (1, None)], "k int, x double"
    )
    right = create_local_dataframe(
        spread_spark, [*ys, (None, 1.0), (1, None)], "k int, y double"
    )
    expected = (
        len(x),
        x.mean(),
        y.mean(),
        np.corrcoef(x, y)[0, 1],
        np.cov(x, y)[0, 1] / x.var(ddof=1),
    )
    assert_same_rows(compute_pair_moments(left, "x", right, "y", "k"), [expected])


def test_correlates_ten_billion_pairs_without_materializing_them(spark):
    df = spark.range(150_000).selectExpr(
        "if(id < 100000, 0, id) AS k", "CAST(if(id < 100000, 0, id) AS double) AS v"
    )
    row = compute_pair_moments(df, "v", df, "v", "k").first()
    assert (row.n_pairs, row.correlation) == (10**10 + 50_000, pytest.approx(1))


def test_correlation_is_null_for_constant_column(spark):
    df = spark.range(70, numPartitions=7).selectExpr(
        "id % 9 AS k", "if(id = 0, 5D, 0.1D) AS x", "nullif(id, 0) AS y"
    )
    assert df.agg(correlation("x", "y")).first()[0] is None
    assert compute_pair_moments(df.dropna(), "x", df, "y", "k").first()[-2:] == (
        None,
        None,
    )


@pytest.mark.parametrize("max_edges_in_task", [0, 60, 10_000])
def test_connected_components_of_path_star_triangle_and_pair(
    spread_spark, max_edges_in_task
):
    nodes = list(range(400))
    random.Random(7).shuffle(nodes)
    path = nodes[:200]
    star = nodes[200:395]
    triangle = nodes[395:398]
    pair = nodes[398:]
    edges = [
        *zip(path, path[1:], strict=False),
        *((leaf, star[0]) for leaf in star),
        pair,
        pair[::-1],
    ]
    edges += [
        *zip(triangle, triangle[1:] + triangle[:1], strict=True),
        (1000, 1000),
        (1001, None),
    ]
    labels = connected_components(
        create_local_dataframe(spread_spark, edges, "a int, b int"), max_edges_in_task
    )
    actual = (
        labels.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert_same_rows(
        actual, [(sorted(component),) for component in (path, star, triangle, pair)]
    )
