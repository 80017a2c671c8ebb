"""Streaming ingestion of files and rows. The stored tables are the only state."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, substring_index
from pyspark.sql.streaming import StreamingQuery

from wardlake.ingest.load import LoadOptions, load_deliveries
from wardlake.sources.filesystem import FileSystem, escape_glob, join_path
from wardlake.sources.landing import describe_deliveries
from wardlake.sources.store import DEFAULT_PREFIX, Store
from wardlake.streaming.runner import (
    AVAILABLE_NOW,
    MAX_FILE_AGE,
    Trigger,
    append_new_rows,
    start_stream,
)

FILES_PER_BATCH = 10_000


def watch_folder(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    checkpoint: str,
    prefix: str = DEFAULT_PREFIX,
    registry: Mapping[str, str] | None = None,
    options: LoadOptions = LoadOptions(),
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Ingest deliveries as they arrive in ``landing_path``; the streaming equivalent of ``load_folder``.

    Each delivery must appear atomically and under a new name. The stream contains only file names.
    A batch replayed after a failure skips files that are already recorded in their target tables.
    """
    if not landing_path:
        raise ValueError("the landing folder is not set")
    store = Store(spark, store_path, prefix)
    fs = FileSystem(spark, landing_path)
    relative_path = substr(
        col("_metadata.file_path"), lit(len(join_path(fs.uri(landing_path), "")) + 1)
    )
    delivery_names_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=FILES_PER_BATCH,
            maxFileAge=MAX_FILE_AGE,
        )
        .load(escape_glob(landing_path))
        .select(substring_index(relative_path, "/", 1).alias("name"))
    )

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        entries = [
            fs.entry(join_path(landing_path, unquote(row.name)))
            for row in batch_df.distinct().collect()
        ]
        load_deliveries(describe_deliveries(spark, entries, registry), store, options)

    return start_stream(delivery_names_df, load_batch, checkpoint, trigger)


def merge_stream(
    df: DataFrame, table_path: str, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append streamed rows that are not already in the table at ``table_path``.

    Rows are deduplicated against the table itself, so duplicates are dropped however late they arrive,
    even if a batch job wrote the original row.
    """
    return start_stream(df, append_new_rows(table_path), checkpoint, trigger)
