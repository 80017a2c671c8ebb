"""Test that entropy balancing meets its targets with exponentially tilted sampling rates, rounded to integer copy counts."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import collect_and_check_columns, documents, make_edge_case_rows
from wardlake.llm import mixing
from wardlake.llm.running_totals import with_exclusive_prefix_sum
from wardlake.sources.scratch import ScratchSpace


def group_by_source(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_tilted_sampling_rates_meet_targets_and_round_to_copy_counts(spark):
    plan_df = mixing.plan_mixture(documents(spark, make_edge_case_rows()), (1, 2, 3))
    rows = collect_and_check_columns(plan_df)
    assert len(rows) == len(make_edge_case_rows())
    assert all(row.size == len(brute_force.words(row.text)) for row in rows)
    rows_by_source = group_by_source(rows)
    targets = brute_force.compute_target_sizes(
        {
            source: sum(row.size for row in source_rows)
            for source, source_rows in rows_by_source.items()
        }
    )
    for source, source_rows in rows_by_source.items():
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert source_rows[0].target == pytest.approx(targets[source])
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            targets[source], rel=1e-4, abs=0.2
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if row.size and 0 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        max_group_size = max(
            size * n
            for (_, size), n in Counter(
                (row.doc_id, row.size) for row in source_rows
            ).items()
        )
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - targets[source])
            <= max_group_size / 2 + 1
        )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3 for row in rows
    )
    assert all(row.copies == 1 for row in rows if not row.size)
    assert len(collect_and_check_columns(mixing.replicate_rows(plan_df))) == sum(
        row.copies for row in rows
    )
    assert "Python" not in plan_df._jdf.queryExecution().executedPlan().toString()


def test_mixture_is_independent_of_row_order_and_join_strategy(
    spark, spread_spark, monkeypatch
):
    def collect_mixture(session, rows):
        return (
            mixing.plan_mixture(documents(session, rows), (3, 1))
            .select("doc_id", "source", "size", "copies")
            .collect()
        )

    expected = collect_mixture(spark, make_edge_case_rows())
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(
        collect_mixture(spread_spark, make_edge_case_rows()[::-1]), expected
    )


def test_named_weights_allocate_token_budget_without_upsampling(spark):
    source = lit(["hot", "hot", "small", "unnamed"])[col("id") % 4].alias("source")
    docs = spark.range(4000).select(
        col("id").alias("doc_id"), source, (col("id") % 97).alias("tokens")
    )
    plan_df = mixing.plan_mixture(
        docs, {"hot": 1, "small": 9}, col("tokens"), total=80_000, max_copies=1
    )
    rows_by_source = group_by_source(plan_df.collect())
    sampled_sizes = {
        source: sum(row.copies * row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    assert sampled_sizes["unnamed"] == 0
    assert sampled_sizes["small"] == rows_by_source["small"][0].source_size
    assert sum(sampled_sizes.values()) == pytest.approx(80_000, abs=49)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_is_unchanged(spark, rows):
    plan_df = mixing.plan_mixture(documents(spark, rows), (1, 2, 3))
    assert [(row.target, row.copies) for row in collect_and_check_columns(plan_df)] == [
        (0, 1)
    ] * len(rows)


def test_prefix_sums_carry_across_range_partitions(spread_spark):
    df = spread_spark.range(500).selectExpr("id", "if(id % 5 = 0, 'cold', NULL) AS key")
    prefix_sums_df = with_exclusive_prefix_sum(
        df, col("id"), col("id"), ScratchSpace(spread_spark), ["key"]
    ).select("id", "before")
    assert_same_rows(
        prefix_sums_df,
        [
            (n, sum(m for m in range(n) if (m % 5 == 0) == (n % 5 == 0)))
            for n in range(500)
        ],
    )
