"""Partition-level overwrites for Parquet datasets partitioned by a single column."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame

from wardlake.sources.filesystem import FileSystem, join_path, unique_name


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite the partitions present in ``df``, leaving all other partitions unchanged.

    All rows are staged before any partition is replaced. Replaced partitions are retained in ``_<name>.writes``,
    a sibling directory of ``path``.
    """
    fs = FileSystem(df.sparkSession, path)
    parent, _, name = fs.qualify(path).rpartition("/")
    writes_path = join_path(parent, f"_{name}.writes")
    superseded_path = join_path(writes_path, unique_name("superseded"))
    with closing(fs.temporary_folder(writes_path, "staged")) as staging_dir:
        df.write.mode("append").partitionBy(partition_col).parquet(
            staging_dir.path, compression="snappy"
        )
        fs.make_folder(path)
        for partition_dir in fs.matches(staging_dir.path, f"{partition_col}=*"):
            if fs.exists(target_path := join_path(path, partition_dir.name)):
                fs.make_folder(superseded_path)
                fs.rename(target_path, join_path(superseded_path, partition_dir.name))
            fs.rename(partition_dir.path, target_path)
