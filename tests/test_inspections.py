"""Test that inspection history is the same with and without skew handling for large facilities."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id

from tests.compare import assert_matches_sql
from wardlake.metrics.compliance import build_inspection_history
from wardlake.plans.oversight_sql import INSPECTION_HISTORY
from wardlake.session import create_local_dataframe
from wardlake.sources.datasets import SCHEMAS, dataset_path, read_dataset


def make_citations(spark, n_rows, ccn_expr):
    return spark.range(n_rows, numPartitions=4).selectExpr(
        f"string({ccn_expr}) AS ccn",
        "id DIV 3 AS survey_id",
        "date_add(DATE '2024-01-01', int(id DIV 3 % 365)) AS survey_date",
        "string(id % 7) AS tag_code",
        "'D' AS severity",
    )


@pytest.mark.parametrize(
    "few_citations",
    [0, 500, 10_000],
    ids=["all_crowded", "one_crowded", "none_crowded"],
)
def test_history_matches_sql_with_nulls_duplicates_and_ties(
    spread_spark, tmp_path, few_citations
):
    # The citations are synthetic test data.
    choices = [
        [None, "", "01", "1", *["2"] * 6],
        [None, *range(40)],
        [None, "AA"],
        [None, None, *(date(2024, month, 1) for month in range(1, 5))],
        ["Standard"],
        [None, "", "T1", "t1", "T2"],
        [None, "d", "L", "A", "GG", "C\n"],
        [None],
        [None, "", "text", "Text", "text "],
    ]
    rng = random.Random(5)
    base_rows = [tuple(map(rng.choice, choices)) for _ in range(1000)]
    updated_rows = [(*row[:-1], rng.choice(choices[-1])) for row in base_rows[:300]]
    rows = [
        (*row, datetime(2024, 6, day))
        for day, batch in enumerate([base_rows, base_rows[::3], updated_rows], 1)
        for row in batch
    ]
    data_dir = str(tmp_path)
    dataset = "health_citations"
    create_local_dataframe(spread_spark, rows, SCHEMAS[dataset]).write.parquet(
        dataset_path(data_dir, dataset)
    )
    history_df = build_inspection_history(
        read_dataset(spread_spark, data_dir, dataset), few_citations
    )
    assert_matches_sql(history_df, INSPECTION_HISTORY, data_dir)


def test_history_is_empty_without_citations(spark):
    assert build_inspection_history(
        create_local_dataframe(spark, [], SCHEMAS["health_citations"])
    ).isEmpty()


def test_unskewed_citations_are_shuffled_once(spread_spark):
    history_df = build_inspection_history(
        make_citations(spread_spark, 3000, "id DIV 30")
    )
    assert len(history_df.collect()) == 1000
    assert (
        history_df._jdf.queryExecution()
        .executedPlan()
        .finalPhysicalPlan()
        .toString()
        .count("Exchange")
        == 1
    )


def test_skewed_facility_is_split_across_partitions(spread_spark):
    history_df = build_inspection_history(
        make_citations(spread_spark, 30_000, "if(id < 15000, 0, id DIV 30)")
    )
    partition_counts = (
        history_df.groupBy(spark_partition_id())
        .agg(count_if(col("ccn") == "0").alias("n"))
        .collect()
    )
    assert (
        sum(row.n for row in partition_counts) == 5000
        and max(row.n for row in partition_counts) < 1500
    )


def test_skewed_facility_survey_dates_are_not_broadcast(spark):
    history_df = build_inspection_history(
        make_citations(spark, 300, "0"), few_citations=0
    )
    assert len(history_df.collect()) == 100
    assert "Broadcast" not in history_df._jdf.queryExecution().executedPlan().toString()
