"""Shared streaming utilities: the file source, session settings and idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.columns import nan_to_null
from wardlake.operators.merge import merge_distinct
from wardlake.session import child_session
from wardlake.sources.datasets import SCHEMAS
from wardlake.sources.store import StoredTable

# A trigger is a mapping of keyword arguments for ``DataStreamWriter.trigger``. ``AVAILABLE_NOW`` processes
# all available data and then stops; ``{"processingTime": "1 minute"}`` keeps running.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}

MAX_BYTES_PER_BATCH = 256 << 30
# By default, the file source skips files more than a week older than the latest file it has seen.
MAX_FILE_AGE = "36500d"

# These streams have no watermark because rows can arrive months late and must still be processed.
# State is therefore never evicted, so store it on disk in RocksDB rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def create_stateful_session(
    spark: SparkSession, state_partitions: int | None = None
) -> SparkSession:
    """Create a session for stateful streaming. A query's state partition count is fixed on its first run."""
    partition_conf = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    return child_session(spark, STATE_SETTINGS | partition_conf)


def read_feed(
    spark: SparkSession, path: str, dataset: str, max_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Read the Parquet files arriving under ``path`` as a stream, using the dataset's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[dataset]).options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes
    )
    return nan_to_null(reader.option("maxFileAge", MAX_FILE_AGE).parquet(path))


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, regardless of how late they arrive.

    Streaming ``dropDuplicates`` shuffles all copies of a row to one task, so deduplicate map-side first to limit skew.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


def start_stream(
    df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query, or resume it from ``checkpoint``. The last batch is replayed after a failure."""
    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).foreachBatch(batch_handler).start()


def append_new_rows(path: str) -> Callable[[DataFrame, int], None]:
    """Return an idempotent batch handler that appends only rows not already in the table at ``path``."""

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # The merge may read the batch more than once, so persist it to avoid re-running the streaming operators.
        try:
            merge_distinct(StoredTable(batch_df.sparkSession, path), batch_df.persist())
        finally:
            batch_df.unpersist()

    return merge_batch


def get_stream_marker_key(batch_df: DataFrame) -> str:
    """Return the table marker key for this stream's last committed batch ID. Only valid inside a batch handler."""
    return "stream:" + batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )


def append_batch_once(path: str) -> Callable[[DataFrame, int], None]:
    """Return a batch handler that appends to the table at ``path``, skipping batches that are already committed."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = StoredTable(batch_df.sparkSession, path)
        marker_key = get_stream_marker_key(batch_df)
        if batch_id > table.recover().marks.get(marker_key, -1):
            table.append(batch_df, {marker_key: batch_id})
        else:
            # Force evaluation with a no-op write, since the state store only advances if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    return append_batch
