"""Test full-row deduplicating merges and key-based upserts."""

from itertools import permutations
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.compare import assert_same_rows
from tests.reads import ReadCounter
from wardlake.operators.merge import (
    get_latest_rows,
    merge_distinct,
    find_new_rows,
    prefilter_stored_rows,
    union_aligned,
    upsert_latest,
)
from wardlake.session import child_session, create_local_dataframe
from wardlake.sources.scratch import ScratchSpace
from wardlake.sources.store import StoredTable

OLD_ROWS = [(1, "a"), (2, None)]
NEW_ROWS = [(2, None), (1, "b"), (3, "c"), (3, "c")]


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path))


def pairs(spark, rows):
    return create_local_dataframe(spark, rows, "k bigint, v string")


def test_find_new_rows_keeps_duplicates_and_is_null_safe(spark):
    assert_same_rows(
        find_new_rows(pairs(spark, NEW_ROWS), pairs(spark, OLD_ROWS).select("v", "k")),
        [(1, "b"), (3, "c"), (3, "c")],
    )


def test_find_new_rows_distributes_duplicates_across_partitions(spread_spark):
    batch = [(3, "c")] * 1003 + OLD_ROWS * 50
    new_df = find_new_rows(
        pairs(spread_spark, batch), pairs(spread_spark, OLD_ROWS), copies_per_task=10
    )
    assert_same_rows(new_df, batch[:1003])
    assert (
        max(
            row["count"]
            for row in new_df.groupBy(spark_partition_id()).count().collect()
        )
        < 300
    )


def test_merge_appends_new_rows_once_without_rewriting_existing_files(spark, table):
    merge_distinct(table, pairs(spark, OLD_ROWS))
    initial_files = set(table.read().inputFiles())
    assert [merge_distinct(table, pairs(spark, NEW_ROWS)) for _ in range(2)] == [2, 0]
    assert_same_rows(table.read(), [(1, "a"), (1, "b"), (2, None), (3, "c")])
    assert initial_files < set(table.read().inputFiles())


@pytest.mark.parametrize("n_cells", [2, 10])
def test_prefiltered_merge_into_large_table_deduplicates_exactly(spark, table, n_cells):
    merge_distinct(
        table,
        spark.range(200).selectExpr(
            "nullif(id, 7) AS k", "CAST(nullif(id, 9) AS double) AS x"
        ),
    )
    batch = [(0, -0.0), (None, 7.0), (9, float("nan")), (7, None), (5, 6.0), (5, 6.0)]
    assert (
        merge_distinct(
            table,
            create_local_dataframe(spark, batch, "k bigint, x double"),
            max_filter_cells=n_cells,
        )
        == 2
    )
    assert table.read().count() == table.read().distinct().count() == 202


def test_batch_of_known_size_is_scanned_only_for_prefilter_and_merge(spark, table):
    merge_distinct(table, spark.range(200))
    read_counter = ReadCounter(spark)
    assert (
        merge_distinct(
            table,
            read_counter.watch(spark.range(190, 220)),
            max_filter_cells=100,
            n_batch=30,
        )
        == 20
    )
    assert read_counter.n_rows == 2 * 30


@pytest.mark.parametrize("n_batch", [0, len(NEW_ROWS), 1000])
def test_batch_size_hint_does_not_affect_merge_result(spark, table, n_batch):
    stored_rows = [*OLD_ROWS, *((None, str(i)) for i in range(20))]
    merge_distinct(table, pairs(spark, stored_rows))
    added_counts = [
        merge_distinct(table, pairs(spark, rows), max_filter_cells=100, n_batch=n_batch)
        for rows in ([], NEW_ROWS)
    ]
    assert added_counts == [0, 2]
    assert_same_rows(table.read(), {*stored_rows, *NEW_ROWS})


def test_prefilter_prunes_stored_rows_before_shuffle_for_oversized_batch(spread_spark):
    def make_wide_df(start, stop):
        return spread_spark.range(start, stop).selectExpr(
            "id", "repeat(string(id), 20) AS wide"
        )

    candidates_df = prefilter_stored_rows(
        make_wide_df(0, 100_000),
        100_000,
        make_wide_df(99_000, 160_000),
        ScratchSpace(spread_spark),
        max_filter_cells=500,
    )
    assert (
        candidates_df.filter("id >= 99000").count() == 1000
        and candidates_df.count() < 1100
    )
    plan = candidates_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "BroadcastHashJoin" in plan
        and "Exchange" not in plan[: plan.index("BroadcastExchange")]
    )


def test_prefilter_has_small_broadcast_and_low_false_positive_rate(spark):
    no_aqe_spark = child_session(spark, {"spark.sql.adaptive.enabled": "false"})
    stored_df = no_aqe_spark.range(1_000_000)
    batch_df = no_aqe_spark.range(900_000, 1_100_000)
    candidates_df = prefilter_stored_rows(
        stored_df, 1_000_000, batch_df, ScratchSpace(no_aqe_spark)
    )
    counts_df = candidates_df.selectExpr(
        "count_if(id >= 900000)", "count_if(id < 900000)"
    )
    [(n_true_positives, n_false_positives)] = counts_df.collect()
    assert n_true_positives == 100_000 and n_false_positives < 0.025 * 900_000
    node = counts_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "BroadcastExchange":
        node = node.children().last()
    n_bytes = 8 * node.output().size() * node.metrics().apply("numOutputRows").value()
    assert 0 < n_bytes < 2 * 200_000


def test_prefilter_does_not_broadcast_table_hashes_for_oversized_batch(spark):
    scratch = Mock(wraps=ScratchSpace(spark))
    prefilter_stored_rows(
        spark.range(5000), 5000, spark.range(4000, 6000), scratch, max_filter_cells=500
    )
    [shared_hashes_df] = scratch.keep_counted.call_args.args
    assert (
        "Broadcast"
        not in shared_hashes_df._jdf.queryExecution().executedPlan().toString()
    )
    assert shared_hashes_df.count() == 1000


def test_merge_widens_column_type_without_losing_existing_rows(spark, table):
    batches = [
        ([(1,), (2,)], "n int"),
        ([(2.0,), (2.5,)], "n double"),
        ([("<11",), ("2.5",)], "n string"),
    ]
    assert [
        merge_distinct(table, create_local_dataframe(spark, *batch))
        for batch in batches
    ] == [2, 1, 1]
    assert_same_rows(table.read(), [("1.0",), ("2.0",), ("2.5",), ("<11",)])


def test_deduplication_ignores_audit_columns(spark, table):
    for batch_id, rows in enumerate((OLD_ROWS, NEW_ROWS)):
        merge_distinct(table, pairs(spark, rows), stamp={"batch": lit(batch_id)})
    assert_same_rows(
        table.read(), [(1, "a", 0), (2, None, 0), (1, "b", 1), (3, "c", 1)]
    )


def test_union_aligns_names_and_types(spark):
    union_df = union_aligned(
        create_local_dataframe(spark, [(1, True)], "n int, ok boolean"),
        create_local_dataframe(spark, [(2,)], "n bigint"),
    )
    assert union_df.dtypes == [("n", "bigint"), ("ok", "boolean")]
    assert_same_rows(union_df, [(1, True), (2, None)])


def test_small_upsert_into_large_table_preserves_unmatched_rows(spark, table):
    table.replace(spark.range(200).selectExpr("nullif(id, 7) AS k", "1 AS version"))
    batch_df = create_local_dataframe(
        spark, [(None, 2), (3, 2), (4, 0), (500, 0)], "k int, version int"
    )
    initial_files = set(table.read().inputFiles())
    upsert_latest(table, batch_df, ["k"], ["version"])
    latest_df = get_latest_rows(table.read(), ["k"], ["version"])
    assert latest_df.count() == 201
    assert_same_rows(latest_df.filter("version != 1"), [(None, 2), (3, 2), (500, 0)])
    assert (
        spark.read.parquet(*set(table.read().inputFiles()) - initial_files).count() == 4
    )


def test_stale_rows_never_outnumber_current_rows(spark, table):
    for version in range(6):
        upsert_latest(
            table,
            spark.range(10).withColumn("version", lit(version)),
            ["id"],
            ["version"],
        )
        assert table.version().n_rows <= 20 and table.unused_folders() == []


def test_upsert_keeps_latest_full_row_regardless_of_batch_order(spark, tmp_path):
    batches = [
        [("a", 1, "old"), ("b", 1, "stays")],
        [("a", 3, None)],
        [("a", 2, "late")],
    ]
    for i, permutation in enumerate(permutations(batches)):
        table = StoredTable(spark, str(tmp_path / str(i)))
        for rows in permutation:
            upsert_latest(
                table,
                create_local_dataframe(spark, rows, "k string, version int, v string"),
                ["k"],
                ["version"],
            )
        assert_same_rows(
            get_latest_rows(table.read(), ["k"], ["version"]),
            [("a", 3, None), ("b", 1, "stays")],
        )
