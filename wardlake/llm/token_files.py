"""Store a corpus as a single stream of token IDs, in compressed chunks with an index.

Documents are sorted by ID, and each is followed by an end-of-document token. Each task writes one *shard* of the
stream as chunks with a fixed token count; only the last chunk of a shard may be shorter. Chunks are stored in Parquet
so that any Spark-supported file system works and task retries leave no partial files. The output directory contains:

``chunks``
    ``shard``, ``position`` within the shard, ``n_ids``, ``plane_bits``, the compressed ``planes`` (see ``planes``),
    their size ``n_bytes``, and the ``documents`` that have tokens in the chunk.
``index``
    Each chunk's ``start`` offset in the stream, size, document ID range and ``file``.
    The index is written last, so a directory without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.functions.columns import column
from wardlake.llm import arrays, planes
from wardlake.llm.rows import document_key, sanitize_text
from wardlake.llm.tokenizer_file import (
    ID_TYPE,
    TextEncoder,
    cache_per_worker,
    read_tokenizer_spec,
)
from wardlake.sources.filesystem import escape_glob, join_path

_CHUNKS_SCHEMA = """
    shard int, position bigint, n_ids int, plane_bits int, planes array<binary>, n_bytes int,
    documents array<struct<doc_id: bigint, position: bigint, n_tokens: bigint>>"""
_INDEX_SCHEMA = """
    shard int, position bigint, start bigint, n_ids int, n_bytes int, first_doc_id bigint, last_doc_id bigint,
    file string"""
_PARTS_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, part_start bigint, ids binary"
)

# Each row is a large, already compressed chunk, so disable Parquet compression and use small row groups.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}


@dataclass(frozen=True)
class ChunkLayout:
    """Chunk settings: token IDs per chunk, bits per plane (1 or 8) and Zstandard compression level."""

    chunk_ids: int = 1 << 17
    plane_bits: int = 8
    level: int = 1

    def __post_init__(self):
        if self.chunk_ids < 1 or self.plane_bits not in (1, 8):
            raise ValueError("chunk_ids must be positive, and plane_bits 1 or 8")


def write_token_files(
    docs: DataFrame,
    path: str,
    end_token_id: int,
    tokenizer_path: str | None = None,
    layout: ChunkLayout = ChunkLayout(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each row with the ``tokenizers`` library and write the token IDs to a new directory at ``path``.

    Null or empty text is stored as just the end token. Duplicate rows are kept, null document IDs sort last, and
    other columns are ignored. An empty DataFrame produces files with no documents.
    """
    spark = docs.sparkSession
    get_encoder = cache_per_worker(
        spark, read_tokenizer_spec(tokenizer_path), TextEncoder.of_library
    )
    texts = docs.select(
        column(id_column).cast("bigint").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    # Rows with the same ID and text are interchangeable, so the input partition ID can be used to split hot keys.
    range_keys = {**document_key("doc_id", "text"), "origin": spark_partition_id()}
    shards = (
        texts.withColumns(range_keys)
        .repartitionByRange(*range_keys)
        .sortWithinPartitions("id", "tie")
    )
    schema = to_arrow_schema(StructType.fromDDL(_CHUNKS_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _pack_chunks(
            _encode_documents(batches, get_encoder, end_token_id), layout
        ):
            yield pa.RecordBatch.from_pylist([chunk], schema)

    chunks = (
        shards.select("doc_id", "text")
        .mapInArrow(pack_partition, _CHUNKS_SCHEMA)
        .withColumn("shard", spark_partition_id())
    )
    chunks.write.options(**_PARQUET_OPTIONS).parquet(join_path(path, "chunks"))
    _build_index(_read_table(spark, path, "chunks", _CHUNKS_SCHEMA)).write.parquet(
        join_path(path, "index")
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index of the token files at ``path``, with one row per chunk."""
    return _read_table(spark, path, "index", _INDEX_SCHEMA)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``, including the end token.

    ``ids`` holds little-endian unsigned 32-bit integers. Only documents that span a chunk boundary are shuffled.
    """
    shard_starts = (
        read_index(spark, path)
        .where("position = 0")
        .selectExpr("shard", "start AS shard_start")
    )
    chunks = _read_table(spark, path, "chunks", _CHUNKS_SCHEMA).join(
        broadcast(shard_starts), "shard"
    )
    whole_docs, doc_parts = (
        chunks.mapInArrow(
            partial(_extract_document_parts, whole=is_whole), _PARTS_SCHEMA
        )
        for is_whole in (True, False)
    )
    sorted_parts = sort_array(collect_list(struct("part_start", "ids"))).ids
    concatenated_ids = aggregate(
        sorted_parts, lit(b""), lambda acc, part: concat(acc, part)
    ).alias("ids")
    return whole_docs.drop("part_start").unionByName(
        doc_parts.groupBy("doc_id", "start", "n_tokens").agg(concatenated_ids)
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token IDs at stream offsets ``[start, stop)`` as ``(start, ids)`` rows, from overlapping chunks only."""
    overlapping_chunks = read_index(spark, path).where(
        (col("start") < stop) & (col("start") + col("n_ids") > start)
    )
    shard_starts = overlapping_chunks.selectExpr(
        "file", "shard", "start - position AS shard_start"
    ).distinct()
    files = [
        escape_glob(join_path(path, "chunks", row.file))
        for row in shard_starts.select("file").collect()
    ]
    if not files or stop <= start:
        return spark.createDataFrame([], "start bigint, ids binary")
    chunks = (
        spark.read.schema(_CHUNKS_SCHEMA)
        .parquet(*files)
        .join(broadcast(shard_starts.drop("file").distinct()), "shard")
    )
    chunk_start = col("shard_start") + col("position")
    slice_start = greatest(chunk_start, lit(start))
    slice_stop = least(chunk_start + col("n_ids"), lit(stop))
    ids = substring(
        _unpack_chunk_ids(),
        (4 * (slice_start - chunk_start) + 1).cast("int"),
        (4 * (slice_stop - slice_start)).cast("int"),
    )
    return chunks.where(slice_start < slice_stop).select(
        slice_start.alias("start"), ids.alias("ids")
    )


def _read_table(spark: SparkSession, path: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(escape_glob(join_path(path, table)))


def _encode_documents(
    batches: Iterator[pa.RecordBatch], get_encoder, end_token_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in arrays.iter_text_slices(batch["text"]):
            ids, offsets = get_encoder()(texts)
            terminated_ids = np.insert(ids, offsets[1:], end_token_id)
            for doc_token_ids in np.split(
                terminated_ids, offsets[1:-1] + np.arange(1, len(texts))
            ):
                yield next(doc_ids), doc_token_ids


def _pack_chunks(
    documents: Iterable[tuple[int | None, np.ndarray]], layout: ChunkLayout
) -> Iterator[dict]:
    """Pack the token IDs of a shard's documents into consecutive compressed chunks."""
    buffer, position, n_ids, chunk_docs = np.empty(layout.chunk_ids, ID_TYPE), 0, 0, []

    def build_chunk() -> dict:
        compressed = planes.compress(buffer[:n_ids], layout.plane_bits, layout.level)
        metadata = {
            "position": position,
            "n_ids": n_ids,
            "n_bytes": sum(map(len, compressed)),
        }
        return {
            **metadata,
            "plane_bits": layout.plane_bits,
            "planes": compressed,
            "documents": chunk_docs,
        }

    for doc_id, ids in documents:
        doc_entry = {
            "doc_id": doc_id,
            "position": position + n_ids,
            "n_tokens": len(ids),
        }
        while len(ids):
            part_ids = ids[: len(buffer) - n_ids]
            ids = ids[len(buffer) - n_ids :]
            buffer[n_ids : n_ids + len(part_ids)] = part_ids
            n_ids += len(part_ids)
            chunk_docs.append(doc_entry)
            if n_ids == len(buffer):
                yield build_chunk()
                position, n_ids, chunk_docs = position + n_ids, 0, []
    if n_ids:
        yield build_chunk()


def _build_index(chunks: DataFrame) -> DataFrame:
    """Build the chunk index. Each shard (one per write task) is offset by the total size of the preceding shards."""
    preceding_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_sizes = chunks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    shard_starts = shard_sizes.select(
        "shard", zeroifnull(F.sum("size").over(preceding_window)).alias("shard_start")
    )
    return (
        chunks.withColumn("file", col("_metadata.file_name"))
        .join(broadcast(shard_starts), "shard")
        .selectExpr(
            "shard",
            "position",
            "shard_start + position AS start",
            "n_ids",
            "n_bytes",
            "array_min(documents.doc_id) AS first_doc_id",
            "array_max(documents.doc_id) AS last_doc_id",
            "file",
        )
    )


def _unpack_chunk_ids() -> Column:
    def unpack(*fields):
        chunks = zip(*(field.to_pylist() for field in fields), strict=True)
        return pa.array(
            [planes.decompress(*chunk).tobytes() for chunk in chunks], pa.binary()
        )

    return arrow_udf(unpack, "binary")("planes", "plane_bits", "n_ids")


def _extract_document_parts(
    batches: Iterator[pa.RecordBatch], whole: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's complete documents if ``whole`` is true, otherwise its parts of multi-chunk documents."""
    for chunk in (row for batch in batches for row in batch.to_struct_array()):
        shard_start, position, n_ids = (
            chunk[name].as_py() for name in ("shard_start", "position", "n_ids")
        )
        ids = planes.decompress(
            chunk["planes"].as_py(), chunk["plane_bits"].as_py(), n_ids
        )
        doc_ids, starts, n_tokens = chunk["documents"].values.flatten()
        offsets = np.append(np.maximum(starts.to_numpy() - position, 0), n_ids)
        parts = {
            "doc_id": doc_ids,
            "start": shard_start + starts.to_numpy(),
            "n_tokens": n_tokens,
            "part_start": position + offsets[:-1],
            "ids": arrays.to_binary_array(ids, offsets),
        }
        yield pa.record_batch(parts).filter(
            (np.diff(offsets) == n_tokens.to_numpy()) == whole
        )
