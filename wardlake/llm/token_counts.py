"""Compute exact token counts, tokenizing large documents in chunks.

A long document is split into overlapping chunks that can be encoded independently. Tokens near a chunk boundary
are unreliable, since a split can fall inside a word, a special token or a combining sequence. However, the
tokenizer finds words from left to right and encodes each separately. So if two adjacent chunks both start a word at
the same stable character, the left chunk is correct up to it and the right chunk from it onward. A word start is
stable if normalisation never merges it with the preceding text, another such start follows, and both are far
enough from the chunk's end to be unaffected by a truncated special token. If an overlap has no such *sync point*
with the same tokens in both chunks, the document is retried with larger overlaps, ultimately as a single chunk.
"""

from __future__ import annotations

import bisect
import itertools
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    expr,
    isnull,
    lag,
    map_keys,
    octet_length,
    sha2,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Encoding

from wardlake.functions.columns import union_all
from wardlake.llm import arrays
from wardlake.llm.rows import look_up, sanitize_text
from wardlake.llm.tokenizer_file import (
    TextEncoder,
    build_tokenizer,
    cache_per_worker,
    read_tokenizer_spec,
)
from wardlake.operators.joins import lookup_join
from wardlake.sources.scratch import ScratchSpace

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256
OVERLAP_GROWTH_FACTOR = 8
_MAX_BROADCAST_COUNTS = 100_000
_HANGUL_VOWELS_AND_FINALS = range(0x1160, 0x1200)

_CHUNKS_SCHEMA = "digest string, start bigint, is_last boolean, text string"
_ENCODED_SCHEMA = "digest string, start bigint, n_tokens bigint, head map<bigint, bigint>, tail map<bigint, bigint>"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens``: the ``tokenizers`` library's token count for each full text, without adding special tokens.

    A null or empty text has 0 tokens, and a special token in the text counts as one. A text of at most
    ``chunk_chars`` bytes is counted as one chunk, without a shuffle. Identical long texts are counted only once.
    """
    if chunk_chars < 1 or overlap_chars < 1:
        raise ValueError("chunk_chars and overlap_chars must be positive")
    get_counter = cache_per_worker(
        docs.sparkSession, read_tokenizer_spec(tokenizer_path), _TokenCounter
    )
    text = sanitize_text(text_column)
    is_long = octet_length(text) > chunk_chars
    digest = sha2(text, 256)

    long_texts = docs.where(is_long).select(digest.alias("digest"), text.alias("text"))
    counts, n_counts = _count_tokens_in_chunks(
        long_texts, get_counter, chunk_chars, overlap_chars
    )
    single_chunk_count = arrays.map_text_batches(
        lambda texts: get_counter().count(texts), "bigint", text
    )
    join = partial(lookup_join, is_small=n_counts <= _MAX_BROADCAST_COUNTS)
    long_docs_with_counts = look_up(
        docs.where(is_long), counts, {"digest": digest}, join=join
    )
    return (
        docs.where(~is_long)
        .withColumn("n_tokens", single_chunk_count)
        .union(long_docs_with_counts)
    )


def _count_tokens_in_chunks(
    texts: DataFrame,
    get_counter: Callable[[], _TokenCounter],
    stride: int,
    overlap: int,
) -> tuple[DataFrame, int]:
    """Return one ``(digest, n_tokens)`` row per distinct text, along with the row count."""
    count_dfs = []
    with ScratchSpace(texts.sparkSession) as scratch:
        pending = texts
        while True:
            chunks = pending.mapInArrow(
                partial(
                    _split_into_chunks, stride=max(stride, overlap), overlap=overlap
                ),
                _CHUNKS_SCHEMA,
            )
            encoded = _encode_chunks(
                chunks.dropDuplicates(["digest", "start"]), get_counter, overlap
            )
            counts, n_failed = scratch.keep_summed(
                _merge_chunk_counts(encoded), isnull("n_tokens")
            )
            count_dfs.append(counts.dropna())
            if not n_failed:
                return ScratchSpace(texts.sparkSession).keep_counted(
                    union_all(count_dfs)
                )
            pending = texts.join(
                counts.where("n_tokens IS NULL"), "digest", "left_semi"
            )
            overlap *= OVERLAP_GROWTH_FACTOR


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], stride: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for digest, value in zip(batch["digest"], batch["text"], strict=True):
            text = value.as_py()
            starts = np.arange(0, max(1, len(text) - overlap), stride)
            chunks = [text[start : start + stride + overlap] for start in starts]
            columns = [
                pa.repeat(digest, len(starts)),
                starts,
                starts == starts[-1],
                chunks,
            ]
            yield pa.record_batch(columns, ["digest", "start", "is_last", "text"])


def _encode_chunks(
    chunks: DataFrame, get_counter: Callable[[], _TokenCounter], overlap: int
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_ENCODED_SCHEMA))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                get_counter().measure(overlap, **chunk.as_py())
                for chunk in batch.to_struct_array()
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return chunks.mapInArrow(encode, _ENCODED_SCHEMA)


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Sum each text's chunk counts minus the overlapping tokens; the total is null if an overlap has no sync point."""
    previous_tail = lag("tail").over(Window.partitionBy("digest").orderBy("start"))
    sync_point = array_min(array_intersect(map_keys("previous_tail"), map_keys("head")))
    overcount = when(col("start") == 0, 0).otherwise(
        col("previous_tail")[sync_point] + col("head")[sync_point]
    )
    return (
        encoded.withColumn("previous_tail", previous_tail)
        .withColumn("surplus", overcount)
        .groupBy("digest")
        .agg(
            expr(
                "if(every(surplus IS NOT NULL), sum(n_tokens - surplus), NULL) AS n_tokens"
            )
        )
    )


class _TokenCounter:
    """Per-worker tokenizer wrapper for counting tokens."""

    def __init__(self, spec: dict):
        self._tokenizer = build_tokenizer(spec)
        self._encoder = TextEncoder.of_library(spec, self._tokenizer)
        self._margin = max(
            (len(token["content"]) for token in spec["added_tokens"]), default=0
        )

    def count(self, texts: pa.Array) -> pa.Array:
        _, offsets = self._encoder(texts)
        return pa.array(np.diff(offsets))

    def measure(
        self, overlap: int, digest: str, start: int, is_last: bool, text: str
    ) -> dict:
        """Count a chunk's tokens: in total, before each ``head`` sync point, and from each ``tail`` sync point on."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        head = self._landmarks(encoding, text, 0, overlap) if start else {}
        tail = (
            {}
            if is_last
            else self._landmarks(encoding, text, len(text) - overlap, len(text))
        )
        tail_counts = {
            sync_point: len(encoding) - token_idx
            for sync_point, token_idx in tail.items()
        }
        return {
            "digest": digest,
            "start": start,
            "n_tokens": len(encoding),
            "head": head,
            "tail": tail_counts,
        }

    def _landmarks(
        self, encoding: Encoding, text: str, low: int, high: int
    ) -> dict[int, int]:
        """Return the token index of each stable word start in an overlap, keyed by a hash of its span and token ids."""
        tokens = range(len(encoding))
        char_span = encoding.token_to_chars
        ids = encoding.ids
        first, stop = (
            bisect.bisect(tokens, offset, key=lambda i: char_span(i)[0])
            for offset in (low, high - self._margin)
        )
        word_starts = [
            token_idx
            for token_idx in tokens[first:stop]
            if _starts_word(encoding, token_idx, text)
        ]
        return {
            xxhash.xxh64_intdigest(
                repr(
                    (char_span(start)[0] - low, char_span(end)[0] - low, ids[start:end])
                )
            )
            >> 1: start
            for start, end in itertools.pairwise(word_starts)
        }


def _starts_word(encoding: Encoding, token_idx: int, text: str) -> bool:
    """Return whether a token starts a word at a non-combining character not shared with the previous token."""
    offset, _ = encoding.token_to_chars(token_idx)
    if token_idx and encoding.token_to_word(token_idx - 1) == encoding.token_to_word(
        token_idx
    ):
        return False
    if token_idx and encoding.token_to_chars(token_idx - 1)[1] > offset:
        return False
    return (
        not unicodedata.category(text[offset]).startswith("M")
        and ord(text[offset]) not in _HANGUL_VOWELS_AND_FINALS
    )
