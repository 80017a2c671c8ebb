"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wardlake.sources.filesystem import (
    FileSystem,
    OwnedFolder,
    escape_glob,
    join_path,
    unique_name,
)

# Skip the _SUCCESS marker for output that is only read after the write returns.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlake-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in shared storage for the persistent output of one job run."""
    return join_path(get_shared_folder(spark), "wardlake", unique_name(job_name))


class ScratchSpace:
    """Temporary Parquet storage for DataFrames that a job reads more than once.

    As a context manager, it deletes its files on exit. Otherwise they are deleted when the
    application ends, so a function can return a DataFrame backed by them.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: OwnedFolder | None = None
        self._lock = threading.Lock()

    def keep(
        self, df: DataFrame, write_options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize ``df`` and read it back, truncating its lineage and providing size statistics."""
        with self._lock:
            if self._folder is None:
                parent = join_path(get_shared_folder(self._spark), "wardlake")
                self._folder = FileSystem(self._spark, parent).temporary_folder(
                    parent, "scratch"
                )
        path = join_path(self._folder.path, unique_name("frame"))
        df.write.options(**NO_SUCCESS_FILE, **(write_options or {})).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))

    def keep_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialize ``df`` and return it with the row count observed during the write."""
        return self.keep_summed(df, lit(1))

    def keep_summed(
        self,
        df: DataFrame,
        value_col: Column,
        write_options: Mapping[str, str] | None = None,
    ) -> tuple[DataFrame, int]:
        """Materialize ``df`` and return it with the sum of the integer ``value_col``, observed during the write."""
        observation = Observation()
        materialized_df = self.keep(
            df.observe(observation, F.sum(value_col.cast("bigint")).alias("total")),
            write_options,
        )
        return materialized_df, observation.get["total"] or 0

    def hold(self, df: DataFrame, is_small: bool) -> DataFrame:
        """Materialize ``df`` in memory if it is known to be small, otherwise as Parquet via ``keep``."""
        return (
            df.sparkSession.createDataFrame(df.toArrow(), df.schema)
            if is_small
            else self.keep(df)
        )

    def close(self) -> None:
        """Delete the scratch files. DataFrames backed by them must not be used afterwards."""
        if self._folder is not None:
            self._folder.close()
            self._folder = None

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()
