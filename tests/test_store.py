"""Tests for atomic writes to stored tables and catalog synchronization."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.compare import assert_same_rows
from wardlake.sources import store as store_module
from wardlake.sources.catalog import crawl_store, describe_tables, private_database
from wardlake.sources.filesystem import FileSystem
from wardlake.sources.scratch import ScratchSpace, get_shared_folder
from wardlake.sources.store import Store, StoredTable, UnreadableTableError


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


def ids(df):
    return sorted(row.id for row in df.collect())


def assert_parquet_contents(spark, folder, expected):
    assert ids(spark.read.parquet(str(folder))) == expected
    assert ids(spark.read.parquet(str(folder), recursiveFileLookup=True)) == expected
    assert sorted(pq.read_table(folder)["id"].to_pylist()) == expected
    assert (
        sorted(
            row_id
            for row_id, *_ in duckdb.read_parquet(f"{folder}/**/*.parquet").fetchall()
        )
        == expected
    )


def make_failing_df(spark):
    return spark.range(8, numPartitions=4).select(
        when(col("id") < 7, col("id")).otherwise(raise_error("lost"))
    )


def test_reading_missing_table_raises_unless_schema_is_given(table):
    assert table.read("id bigint").collect() == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_writes_snappy_parquet_and_returns_row_count(spark, table, tmp_path):
    assert (
        table.append(spark.range(3)),
        table.append(spark.range(0)),
        table.append(spark.range(3, 5)),
    ) == (3, 0, 2)
    assert ids(table.read()) == [0, 1, 2, 3, 4]
    files = list((tmp_path / "table").glob("*.parquet"))
    assert table.size_bytes() == sum(file.stat().st_size for file in files)
    footers = [pq.read_metadata(file) for file in files]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"SNAPPY"}


def test_replacing_table_from_itself_keeps_previous_version_readable(spark, table):
    table.replace(spark.range(4))
    previous_version = table.version()
    assert table.replace(table.read().filter("id > 1")) == 2
    assert (ids(table.read()), ids(table.read_version(previous_version))) == (
        [2, 3],
        [0, 1, 2, 3],
    )
    assert len(table.unused_folders()) == 1


@pytest.mark.parametrize("write", [StoredTable.append, StoredTable.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    for expected in ([], [0, 1]):
        with pytest.raises(Exception, match="lost"):
            write(table, make_failing_df(spark).toDF("id"))
        assert ids(table.read("id bigint")) == expected
        table.replace(spark.range(2))


def test_external_parquet_readers_see_exactly_the_current_rows(spark, table, tmp_path):
    table.replace(spark.range(5))
    table.replace(spark.range(10, 13))
    with pytest.raises(Exception, match="lost"):
        table.append(make_failing_df(spark).toDF("id"))
    assert_parquet_contents(spark, tmp_path / "table", [10, 11, 12])
    table.append(spark.range(13, 14))
    assert (len(table.unused_folders()), table.expire()) == (2, [])
    assert_parquet_contents(spark, tmp_path / "table", [10, 11, 12, 13])
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 4
    )
    table.replace(spark.range(0))
    assert_parquet_contents(spark, tmp_path / "table", [])


@pytest.mark.parametrize("n_renames", [1, 2, 4])
def test_writer_crash_during_file_renames_loses_no_data(
    spark, table, tmp_path, monkeypatch, n_renames
):
    table.replace(spark.range(4, numPartitions=2))
    renames = iter([FileSystem.rename] * n_renames)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(FileSystem, "rename", lambda *args: next(renames)(*args))
        table.replace(spark.range(7, 9, numPartitions=2))
    assert ids(table.read()) == [7, 8]
    table.recover()
    assert_parquet_contents(spark, tmp_path / "table", [7, 8])


def test_expire_lists_but_does_not_delete_writes_from_other_processes(
    spark, table, monkeypatch
):
    table.replace(spark.range(2))
    first_version = table.version()
    monkeypatch.setattr(store_module, "_own_writes", {})
    for size in 3, 4:
        table.replace(spark.range(size))
    assert [
        folder.rpartition("/")[2] for folder in table.expire()
    ] == first_version.writes
    assert ids(table.read_version(first_version)) == [0, 1]


def test_finds_latest_version_after_each_append(spark, table):
    for step in range(1, 8):
        table.append(spark.range(1, numPartitions=1), {"step": step})
        version = table.version()
        assert (version.number, version.n_rows, version.marks) == (
            step,
            step,
            {"step": step},
        )


def test_compaction_merges_only_small_writes_and_preserves_rows_and_marks(spark, table):
    table.append(spark.range(5000), {"first": 1})
    for row_id in range(5000, 5003):
        table.append(spark.range(row_id, row_id + 1, numPartitions=1))
    large_write = table.version().writes[0]
    assert [table.compact(small_bytes=10_000) for _ in range(2)] == [3, 0]
    version = table.version()
    assert (version.writes[:-1], version.n_rows, version.marks) == (
        [large_write],
        5003,
        {"first": 1},
    )
    assert ids(table.read()) == list(range(5003))


def test_append_allows_new_columns_but_rejects_missing_columns(spark, table):
    table.append(spark.range(1))
    table.append(spark.range(1, 2).withColumn("note", lit("new")))
    assert_same_rows(table.read(), [(0, None), (1, "new")])
    assert (
        spark.read.parquet(table.path).columns
        == pq.read_table(table.path.removeprefix("file:")).column_names
    )
    assert_same_rows(spark.read.parquet(table.path), [(0, None), (1, "new")])
    with pytest.raises(ValueError, match="note"):
        table.append(spark.range(1))


@pytest.mark.parametrize("name", ["_versions/0000000001.json", "part-0.parquet"])
def test_unreadable_table_raises_and_is_not_overwritten(spark, table, tmp_path, name):
    # Simulate a corrupt file with synthetic content.
    file = tmp_path / "table" / name
    file.parent.mkdir(parents=True)
    file.write_text("garbled")
    for operation in (
        lambda: table.read("id bigint"),
        lambda: table.replace(spark.range(1)),
    ):
        with pytest.raises(UnreadableTableError):
            operation()
    assert file.read_text() == "garbled"


@pytest.mark.parametrize("prefix", ["datasets/", "a/b/clean_", ""])
def test_tables_with_unsafe_names_stay_under_store_root_and_are_queryable(
    spark, tmp_path, prefix
):
    store = Store(spark, str(tmp_path / "the store [1]"), prefix)
    names = ["../up", "rates (2) {x}_parquet"]
    for name in names:
        store.table(name).append(spark.range(1))
        store.table(name).append(spark.range(1, 2))
    store.quarantine().append(spark.range(1))
    assert store.table_names() == names
    assert [path.name for path in tmp_path.iterdir()] == ["the store [1]"]
    with private_database(spark) as database:
        assert [
            ids(spark.table(name)) for name in crawl_store(store, database).values()
        ] == [[0, 1], [0, 1]]


def test_crawl_registers_all_tables_when_catalog_names_collide(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    names = ["a b", "a-b", "a_b"]
    for i, name in enumerate(names):
        store.table(name).append(spark.range(i, i + 1))
    with private_database(spark) as database:
        assert [
            ids(spark.table(name)) for name in crawl_store(store, database).values()
        ] == [[0], [1], [2]]
        assert ids(spark.table(f"{database}.a_b")) == [2]


def test_recrawl_refreshes_data_and_schema(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.table("beds").append(spark.range(1))
    with private_database(spark) as database:
        assert crawl_store(store, database) == crawl_store(store, database)
        assert ids(spark.table(f"{database}.beds")) == [0]
        store.table("beds").append(spark.range(1, 2).withColumn("share, (%)", lit(0.5)))
        columns = describe_tables(spark, crawl_store(store, database))
        assert_same_rows(
            columns, [("beds", "id", 1, "bigint"), ("beds", "share, (%)", 2, "double")]
        )
        assert_same_rows(
            spark.sql(f"SELECT * FROM {database}.beds"), [(0, None), (1, 0.5)]
        )
    assert not spark.catalog.databaseExists(database)
    assert ids(store.table("beds").read()) == [0, 1]


def test_crawl_does_not_overwrite_managed_table_with_same_name(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.table("beds").append(spark.range(1))
    with private_database(spark) as database:
        spark.range(5, 6).write.saveAsTable(f"{database}.beds")
        with pytest.raises(ValueError, match="not an external table"):
            crawl_store(store, database)
        assert ids(spark.table(f"{database}.beds")) == [5]


def test_scratch_files_are_written_to_shared_folder_and_deleted_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        file = Path(
            scratch.keep(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert file.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
        assert file.exists()
    assert not file.exists()
