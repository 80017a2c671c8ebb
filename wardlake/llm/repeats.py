"""Deduplicate substrings across a corpus using suffix arrays and longest previous factors.

A single suffix array would take several times the corpus size to build and shuffle. However, to check whether
a suffix's longest previous factor reaches ``min_length``, it only needs to be sorted among the suffixes that
could begin with the same ``min_length`` bytes, its *window*. The suffix array is therefore partitioned:

1. Texts are split into blocks, and each block counts the anchors of its windows (see ``anchors``).
2. A suffix whose anchor occurs once in the corpus has no match. The others are shuffled to their anchor's
   partition as *fragments*: substrings that cover a run of consecutive suffixes.
3. Each partition sorts its suffixes and computes their longest previous factors (see ``previous_factors``).

To handle skew, the occurrences of a frequent anchor are split into slices. Duplicates found within a slice are
final; the remaining suffixes go through another pass with longer anchors. These distinguish the texts around a
common line, while consecutive suffixes still share a row. Only anchors that stay frequent grow to the full
window, at which point each pass leaves one suffix per window and slice. Hashes are used only for partitioning;
every match is verified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    struct,
)

from wardlake.functions.columns import column, union_all
from wardlake.llm import arrays
from wardlake.llm.anchors import AnchoredRuns, find_anchored_runs
from wardlake.llm.blocks import Columns, in_blocks, map_blocks, map_blocks_with_messages
from wardlake.llm.previous_factors import longest_previous_factors
from wardlake.llm.rows import (
    document_key,
    look_up,
    deduplicate_within_partitions,
    total_bytes,
)
from wardlake.sources.scratch import ScratchSpace

ANCHOR_LENGTH = 32
BLOCK_BYTES = 1 << 20
SLICE_OCCURRENCES = 1024
_SUFFIXES_PER_SORT = 4096
_NARROWING_FACTOR = 4
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_FRAGMENTS_SCHEMA = (
    "part int, is_sliced boolean, id bigint, tie bigint, start bigint, bytes binary"
)
_MATCH_RESULTS_SCHEMA = (
    "id bigint, tie bigint, start bigint, stop bigint, is_repeat boolean, bytes binary"
)
_DEDUP_RESULT_SCHEMA = "kept binary, removed array<struct<start: bigint, stop: bigint>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 100,
    whole_characters: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    slice_occurrences: int = SLICE_OCCURRENCES,
) -> DataFrame:
    """Add ``kept``, each text's remaining UTF-8 bytes, and ``removed``, its maximal removed ``(start, stop)`` spans.

    A byte is removed if it lies in a substring of ``min_length`` bytes that also starts earlier: in a document
    with a smaller id, or at a lower offset in the same one. Substrings may overlap, never cross documents, and are
    matched against the original input. With ``whole_characters``, a partly removed character is removed entirely,
    so ``kept`` is valid UTF-8. Rows with the same id and text are treated as one document and get the same result.
    For a null text, ``kept`` is empty.

    ``block_bytes`` and ``slice_occurrences`` limit memory use per task and don't affect the result.
    """
    if min_length < 1 or slice_occurrences < 2:
        raise ValueError(
            "min_length must be at least 1, and slice_occurrences at least 2"
        )
    key = document_key(id_column, text_column)
    content = coalesce(column(text_column).cast("binary"), lit(b""))
    texts = docs.select(
        *(value.alias(name) for name, value in key.items()), content.alias("bytes")
    )
    search = _SuffixSearch(
        min_length, min(ANCHOR_LENGTH, min_length), block_bytes, slice_occurrences
    )
    spans = _find_duplicate_spans(texts.filter(F.length("bytes") >= min_length), search)

    def build_columns(matched_row: Column) -> dict[str, Column]:
        result = arrow_udf(
            lambda values, spans: _remove_spans(values, spans, whole_characters),
            _DEDUP_RESULT_SCHEMA,
        )(content, matched_row.spans)
        return {"kept": result.kept, "removed": result.removed}

    return look_up(docs, spans, key, build_columns)


def _find_duplicate_spans(texts: DataFrame, search: _SuffixSearch) -> DataFrame:
    """Return one ``(id, tie, spans)`` row per document with a duplicate substring. The spans may overlap."""
    spark = texts.sparkSession
    n_bytes = total_bytes(texts, col("bytes"))
    last_start = F.length("bytes").cast("bigint") - search.window
    chunks = (
        deduplicate_within_partitions(texts)
        .withColumn(
            "start", explode(sequence(lit(0), last_start, lit(search.block_bytes)))
        )
        .withColumn(
            "bytes",
            expr(
                f"substring(bytes, start + 1, {search.block_bytes + search.window - 1})"
            ),
        )
    )
    duplicate_dfs = []
    with ScratchSpace(spark) as scratch, _eager_shuffle_cleanup(spark):
        while True:
            with ScratchSpace(spark) as pass_scratch:
                fragments = search.fragments(chunks, n_bytes)
                fragments, n_bytes = pass_scratch.keep_summed(
                    fragments, F.length("bytes"), {"compression": "zstd"}
                )
                match_results, n_bytes = scratch.keep_summed(
                    search.verdicts(fragments, n_bytes), F.length("bytes")
                )
            duplicate_dfs.append(match_results.filter("is_repeat"))
            if not n_bytes:
                break
            chunks = match_results.filter("NOT is_repeat").select(
                "id", "tie", "start", "bytes"
            )
            search = search.narrowed()
        spans = collect_list(struct("start", "stop")).alias("spans")
        return ScratchSpace(spark).keep(
            union_all(duplicate_dfs).groupBy("id", "tie").agg(spans)
        )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a step's shuffle files once its table is written, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@dataclass(frozen=True)
class _SuffixSearch:
    """One search pass over document chunks ``(id, tie, start, bytes)`` that contain each unresolved suffix once."""

    window: int
    anchor_length: int
    block_bytes: int
    slice_occurrences: int
    seed: int = 0

    def fragments(self, chunks: DataFrame, n_bytes: int) -> DataFrame:
        """Return the fragments whose anchor occurs more than once, each with its suffix array partition ``part``."""
        blocks = in_blocks(chunks, n_bytes / self.block_bytes, "id", "tie", "start")
        anchor_counts = map_blocks(
            blocks, self._count_anchors, "block bigint, anchor bigint, n bigint"
        )
        # Each anchor has at most one row per block, regardless of its frequency.
        running_window = (
            Window.partitionBy("anchor")
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        repeated_anchors = anchor_counts.select(
            "block",
            "anchor",
            (F.sum("n").over(running_window) - col("n")).alias("before"),
            F.sum("n").over(full_window).alias("total"),
        ).filter("total > 1")
        return map_blocks_with_messages(
            blocks, repeated_anchors, self._cut_fragments, _FRAGMENTS_SCHEMA
        )

    def verdicts(self, fragments: DataFrame, n_bytes: int) -> DataFrame:
        """Return duplicate spans and spans that a slice left unresolved. Only the latter carry their ``bytes``."""
        return map_blocks(
            in_blocks(fragments, n_bytes / self.block_bytes, "part"),
            self._judge,
            _MATCH_RESULTS_SCHEMA,
        )

    def narrowed(self) -> _SuffixSearch:
        """Return the next pass, with ``_NARROWING_FACTOR`` times fewer candidate anchors per window (minimum one)."""
        n_candidates = max(
            1, (self.window - self.anchor_length + 1) // _NARROWING_FACTOR
        )
        return replace(
            self, anchor_length=self.window - n_candidates + 1, seed=self.seed + 1
        )

    def _anchored(
        self, block: pa.Table
    ) -> tuple[pa.Table, np.ndarray, np.ndarray, AnchoredRuns]:
        chunks = arrays.distinct_rows(block, "id", "tie", "start")
        data, offsets = arrays.flatten(chunks["bytes"])
        return (
            chunks,
            data,
            offsets,
            find_anchored_runs(
                data, offsets, self.window, self.anchor_length, self.seed
            ),
        )

    def _count_anchors(self, block: pa.Table) -> Columns:
        *_, runs = self._anchored(block)
        anchors, counts = np.unique(runs.anchor, return_counts=True)
        return {
            "block": pa.repeat(block["block"][0], len(anchors)),
            "anchor": anchors,
            "n": counts,
        }

    def _cut_fragments(self, block: pa.Table, repeated_anchors: pa.Table) -> Columns:
        chunks, data, offsets, runs = self._anchored(block)
        anchor_idx = (
            pc.index_in(runs.anchor, repeated_anchors["anchor"])
            .fill_null(-1)
            .to_numpy()
        )
        chunk_idx, start, stop, anchor, anchor_idx = (
            values[anchor_idx >= 0] for values in (*runs, anchor_idx)
        )
        occurrence = repeated_anchors["before"].to_numpy()[
            anchor_idx
        ] + arrays.cumcount(anchor_idx)
        partition = anchor + occurrence // self.slice_occurrences
        # Merge adjacent runs in the same partition into one fragment. These occur in periodic text.
        cumulative_gaps = np.cumsum(start != np.roll(stop, 1))
        bounds = arrays.run_offsets(anchor_idx, partition, cumulative_gaps, chunk_idx)
        first_run = bounds[:-1]
        stop = stop[bounds[1:] - 1]
        chunk_idx = chunk_idx[first_run]
        start = start[first_run]
        return {
            "part": partition[first_run].astype(np.int32),
            "is_sliced": repeated_anchors["total"].to_numpy()[anchor_idx[first_run]]
            > self.slice_occurrences,
            "id": chunks["id"].take(chunk_idx),
            "tie": chunks["tie"].take(chunk_idx),
            "start": chunks["start"].to_numpy()[chunk_idx] + start - offsets[chunk_idx],
            "bytes": arrays.substrings(data, start, stop - start + self.window - 1),
        }

    def _judge(self, fragments: pa.Table) -> Columns:
        fragments = self._in_sorts(fragments)
        data, offsets = arrays.flatten(fragments["bytes"])
        n_suffixes = np.diff(offsets) - self.window + 1
        position, fragment_idx = arrays.concat_ranges(
            offsets[:-1], n_suffixes
        ), arrays.segment_ids(n_suffixes)
        batches = arrays.iter_runs(fragments["sort"].to_numpy()[fragment_idx])
        factors = np.concatenate(
            [
                longest_previous_factors(data, position[batch], self.window)
                for batch in batches
            ]
        )

        bounds = arrays.run_offsets(fragment_idx, factors == self.window)
        run_start = bounds[:-1]
        length = np.diff(bounds) + self.window - 1
        is_duplicate = factors[run_start] == self.window
        should_emit = (
            is_duplicate | fragments["is_sliced"].to_numpy()[fragment_idx[run_start]]
        )
        run_start = run_start[should_emit]
        length = length[should_emit]
        is_duplicate = is_duplicate[should_emit]
        position, fragment_idx = position[run_start], fragment_idx[run_start]
        start = (
            fragments["start"].to_numpy()[fragment_idx]
            + position
            - offsets[fragment_idx]
        )
        return {
            "id": fragments["id"].take(fragment_idx),
            "tie": fragments["tie"].take(fragment_idx),
            "start": start,
            "stop": start + length,
            "is_repeat": is_duplicate,
            "bytes": arrays.substrings(
                data, position, np.where(is_duplicate, 0, length)
            ),
        }

    def _in_sorts(self, fragments: pa.Table) -> pa.Table:
        """Combine small partitions into batches, identified by ``sort``, and order each batch by corpus position."""
        _, partition_idx = np.unique(fragments["part"].to_numpy(), return_inverse=True)
        partition_sizes = np.bincount(
            partition_idx,
            pc.binary_length(fragments["bytes"]).to_numpy() - self.window + 1,
        )
        batch_ids = (
            arrays.lengths_to_offsets(partition_sizes)[partition_idx]
            // _SUFFIXES_PER_SORT
        )
        sort_keys = [(name, "ascending") for name in ("sort", "id", "tie", "start")]
        return fragments.append_column("sort", pa.array(batch_ids)).sort_by(sort_keys)


def _remove_spans(
    texts: pa.Array, spans: pa.ListArray, whole_characters: bool
) -> pa.StructArray:
    """Merge each text's overlapping or adjacent spans and remove the bytes they cover."""
    data, offsets = arrays.flatten(texts)
    text_idx = arrays.segment_ids(spans.value_lengths().fill_null(0).to_numpy())
    start, stop = (
        offsets[text_idx] + endpoints.to_numpy()
        for endpoints in spans.flatten().flatten()
    )
    if whole_characters:
        is_continuation = np.append(data >> 6 == 0b10, False)
        is_continuation[offsets] = False
        for _ in range(3):
            start = start - is_continuation[start]
            stop = stop + is_continuation[stop]
    order = np.argsort(start)
    text_idx, start, stop = (
        text_idx[order],
        start[order],
        np.maximum.accumulate(stop[order]),
    )
    bounds = arrays.run_offsets(text_idx, np.cumsum(start > np.roll(stop, 1)))
    text_idx, start, stop = (
        text_idx[bounds[:-1]],
        start[bounds[:-1]],
        stop[bounds[1:] - 1],
    )

    segments = arrays.to_binary_array(
        data, np.concatenate([[0], np.column_stack([start, stop]).ravel(), [len(data)]])
    )
    retained_bytes, _ = arrays.flatten(segments.take(np.arange(0, len(segments), 2)))
    span_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
    removed_spans = arrays.to_struct_array(
        start=start - offsets[text_idx], stop=stop - offsets[text_idx]
    )
    return arrays.to_struct_array(
        kept=arrays.to_binary_array(
            retained_bytes,
            offsets - arrays.lengths_to_offsets(stop - start)[span_offsets],
        ),
        removed=pa.ListArray.from_arrays(span_offsets, removed_spans),
    )
