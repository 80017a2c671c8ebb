"""SparkSession setup, with helpers for local DataFrames and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Recommended, not required: results are the same under Spark's defaults.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for each column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # Spark renders the plan description on every AQE update, even when the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    # Per-session class loaders would force every session to recompile the same generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A single load exceeds the default codegen cache of 100 classes, so every later batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

CONCURRENT_JOBS = 8


def build_session(
    app_name: str = "wardlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings; ``settings`` override them."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def child_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session configured like ``spark``, with isolated settings, temp views and current database."""
    child = spark.newSession()
    inherited_conf = child.conf.getAll
    parent_overrides = {
        key: value
        for key, value in spark.conf.getAll.items()
        if inherited_conf.get(key) != value
    }
    for key, value in {**parent_overrides, **(settings or {})}.items():
        child.conf.set(key, value)
    return child


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small metadata DataFrame with exact size statistics for the optimizer."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item in a thread pool, so that small jobs and slow listings don't leave the cluster idle.

    Results preserve the order of ``items``. The first failure is raised after all jobs have finished.
    """
    if len(items := list(items)) < 2:
        return [job(item) for item in items]
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
