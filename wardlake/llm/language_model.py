"""Train an n-gram language model backed by log-frequency Bloom filters, and score texts with it.

A text is tokenised into ASCII-lowercased words followed by one end token; end tokens also pad the context
before the first word. Words and n-grams are keyed by 64-bit hashes, whose leading bits select a *shard* of the
model. Each shard stores exact word counts and a filter of higher-order n-grams (see ``frequency_filter``).
Nothing is pruned, so the number of shards grows with the training data.

The unigram probability is ``(c + 1) / (N + V + 1)``, for N tokens and a vocabulary of size V. Each higher
order refines it to ``(c(context, word) + prior * lower_order) / (c(context) + prior)``, the Dirichlet smoothing
of MacKay and Peto. An n-gram's count is capped at the counts of its prefix and suffix.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wardlake.llm import arrays
from wardlake.llm.blocks import Columns, in_blocks, map_blocks, map_blocks_with_messages
from wardlake.llm.frequency_filter import FrequencyFilter
from wardlake.llm.rows import (
    document_key,
    look_up,
    sanitize_text,
    deduplicate_within_partitions,
    total_bytes,
    with_struct_fields,
)
from wardlake.sources.scratch import ScratchSpace

ORDER = 2
SMOOTHING_PRIOR = 2000.0
SHARD_TEXT_BYTES = 4 << 20
MAX_BROADCAST_BYTES = 160 << 20
_KEYS_PER_BATCH = 6_000_000

# The lowest bit of a key is 1 for a word and 0 for a higher-order n-gram.
_END_MARKER = np.uint64(1)
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
_COUNTS_SCHEMA = "block bigint, keys binary, counts binary"
_SHARDS_SCHEMA = (
    "block bigint, n_tokens bigint, words binary, counts binary, cells binary"
)

CountLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Scorer:
    """The model parameters and totals that tasks need for scoring, excluding the n-gram counts."""

    order: int
    prior: float
    filters: FrequencyFilter
    n_shards: int
    n_tokens: int
    n_words: int

    def score(self, texts: pa.Array, get_counts: CountLookup) -> Columns:
        """Score ``texts``. ``get_counts`` is called once, with their distinct keys in ascending order."""
        keys, offsets = _ngram_keys(texts, self.order)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        word_counts, *ngram_counts = get_counts(unique_keys)[inverse].reshape(
            keys.shape
        )
        unigram_probs = (word_counts + 1) / (self.n_tokens + self.n_words + 1)
        probs = unigram_probs
        capped_counts = word_counts
        starts = offsets[:-1]
        for counts in ngram_counts:
            context_counts = np.roll(capped_counts, 1)
            context_counts[starts] = word_counts[-1]
            capped_counts = np.minimum(
                counts, np.minimum(capped_counts, context_counts)
            )
            probs = (capped_counts + self.prior * probs) / (context_counts + self.prior)
        return {
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(word_counts > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(unigram_probs), starts),
            "score": np.add.reduceat(np.log10(probs), starts),
        }


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: a DataFrame with one row per shard, its size in bytes, and its totals and parameters."""

    shards: DataFrame
    n_bytes: int
    scorer: Scorer


def train(
    docs: DataFrame,
    order: int = ORDER,
    prior: float = SMOOTHING_PRIOR,
    filters: FrequencyFilter = FrequencyFilter(),
    text_column: str = "text",
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> LanguageModel:
    """Train a model by counting every n-gram of up to ``order`` tokens. Rows are not deduplicated.

    A null or empty text counts as one end token. Empty input yields an empty vocabulary and probability 1 for
    every token. Counts are pre-aggregated on the map side, so frequent n-grams do not skew the shuffle.
    """
    if order < 1 or prior <= 0:
        raise ValueError("order and prior must be positive")
    texts = docs.select(sanitize_text(text_column).alias("text"))
    n_shards = max(
        1,
        math.ceil(
            total_bytes(texts, col("text")) * max(1, order - 1) / shard_text_bytes
        ),
    )
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, order=order, n_shards=n_shards), _COUNTS_SCHEMA
    )
    shards = ScratchSpace(docs.sparkSession).keep(
        map_blocks(
            partial_counts, partial(_build_shard, filters=filters), _SHARDS_SCHEMA
        )
    )
    stat_exprs = (
        "n_tokens",
        "length(words) DIV 8",
        "length(words) + length(counts) + length(cells)",
    )
    n_tokens, n_words, n_bytes = shards.selectExpr(
        *(f"zeroifnull(sum({expr}))" for expr in stat_exprs)
    ).first()
    return LanguageModel(
        shards, n_bytes, Scorer(order, prior, filters, n_shards, n_tokens, n_words)
    )


def score(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``base_score`` and ``score`` to each document.

    ``base_score`` is the unigram log10 probability, and ``score`` is the log10 probability under the full model.
    A null or empty text counts as one end token, and identical texts get identical scores.

    A model of at most ``max_broadcast_bytes`` is broadcast to avoid a shuffle. For a larger model, each block of
    texts sends its distinct keys to the matching shards. Both paths produce the same scores.
    """
    scorer = model.scorer
    text = sanitize_text(text_column)
    if model.n_bytes > max_broadcast_bytes:
        return _score_with_shuffle(
            docs, model, document_key(id_column, text_column), text
        )
    rows = model.shards.toLocalIterator()
    shards = docs.sparkSession.sparkContext.broadcast(
        {row.block: (row.words, row.counts, row.cells) for row in rows}
    )

    def get_counts(keys: np.ndarray) -> np.ndarray:
        shard_ids, offsets = _split_by_shard(keys, scorer.n_shards)
        parts = zip(
            map(shards.value.get, shard_ids.tolist()),
            np.split(keys, offsets[1:-1]),
            strict=True,
        )
        return np.concatenate(
            [
                _lookup_counts(shard, shard_keys, scorer.filters)
                for shard, shard_keys in parts
            ]
        )

    def score_texts(texts: pa.Array) -> pa.Array:
        return arrays.to_struct_array(**scorer.score(texts, get_counts))

    return with_struct_fields(
        docs, arrays.map_text_batches(score_texts, _SCORES_SCHEMA, text)
    )


def _ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram keys and per-text token offsets. Row ``n - 1`` holds the key of the n-gram ending at each token."""
    words, word_offsets = arrays.split_words(pc.ascii_lower(texts))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )
    keys = [np.insert(hashes | _END_MARKER, word_offsets[1:], _END_MARKER)]
    offsets = word_offsets + np.arange(len(word_offsets))
    start_context = np.array([_END_MARKER])
    for _ in range(order - 1):
        context = np.roll(keys[-1], 1)
        context[offsets[:-1]] = start_context
        keys.append(_extend_ngram_key(context, keys[0]))
        start_context = _extend_ngram_key(start_context, _END_MARKER)
    return np.stack(keys), offsets


def _extend_ngram_key(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return arrays.mix64(arrays.mix64(context) + word) & ~_END_MARKER


def _get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(n_shards) >> 32).view(np.int64)


def _split_by_shard(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids and each shard's offsets into ``keys``, which must be in ascending order."""
    shard_ids = _get_shard_ids(keys, n_shards)
    offsets = arrays.run_offsets(shard_ids)
    return shard_ids[offsets[:-1]], offsets


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a few million keys at a time, emitting one row of keys and counts per shard."""
    buffered_keys = []

    def flush_counts() -> pa.RecordBatch:
        keys = np.concatenate(buffered_keys)
        buffered_keys.clear()
        keys.sort()
        runs = arrays.run_offsets(keys)
        keys = keys[runs[:-1]]
        counts = np.diff(runs).astype(np.uint32)
        shard_ids, offsets = _split_by_shard(keys, n_shards)
        columns = [
            shard_ids,
            arrays.to_binary_array(keys, offsets),
            arrays.to_binary_array(counts, offsets),
        ]
        return pa.record_batch(columns, ["block", "keys", "counts"])

    for texts in (
        part for batch in batches for part in arrays.iter_text_slices(batch["text"])
    ):
        buffered_keys.append(_ngram_keys(texts, order)[0].ravel())
        if sum(map(len, buffered_keys)) >= _KEYS_PER_BATCH:
            yield flush_counts()
    if buffered_keys:
        yield flush_counts()


def _build_shard(tallies: pa.Table, filters: FrequencyFilter) -> Columns:
    (keys, _), (counts, _) = arrays.flatten(tallies["keys"], "<u8"), arrays.flatten(
        tallies["counts"], "<u4"
    )
    sort_order = np.argsort(keys)
    starts = arrays.run_starts(keys[sort_order])
    keys = keys[sort_order[starts]]
    counts = np.add.reduceat(counts[sort_order], starts, dtype=np.int64)
    is_word = keys & _END_MARKER > 0
    return {
        "block": tallies["block"][:1],
        "n_tokens": [counts[is_word].sum()],
        "words": [keys[is_word].tobytes()],
        "counts": [counts[is_word].tobytes()],
        "cells": [filters.build(keys[~is_word], counts[~is_word]).tobytes()],
    }


def _lookup_counts(
    shard: tuple[bytes, bytes, bytes] | None, keys: np.ndarray, filters: FrequencyFilter
) -> np.ndarray:
    """Look up counts in a shard's ``(words, counts, cells)``: exact for words, Bloom filter estimates for n-grams."""
    counts = np.zeros(len(keys))
    if shard is None:
        return counts
    words, word_counts, cells = (np.frombuffer(part, "<u8") for part in shard)
    is_word = keys & _END_MARKER > 0
    counts[~is_word] = filters.counts(cells, keys[~is_word])
    if len(words):
        indices = np.searchsorted(words, keys[is_word], "right") - 1
        counts[is_word] = np.where(
            words[indices] == keys[is_word], word_counts[indices], 0
        )
    return counts


def _score_with_shuffle(
    docs: DataFrame, model: LanguageModel, join_keys: dict[str, Column], text: Column
) -> DataFrame:
    scorer = model.scorer
    texts = docs.select(
        *(value.alias(name) for name, value in join_keys.items()), text.alias("text")
    )
    blocks = in_blocks(
        deduplicate_within_partitions(texts),
        total_bytes(docs, text) / SHARD_TEXT_BYTES,
        "id",
        "tie",
    )

    def build_count_requests(block: pa.Table) -> Columns:
        keys = np.sort(_ngram_keys(block["text"], scorer.order)[0], axis=None)
        keys = keys[arrays.run_starts(keys)]
        shard_ids, offsets = _split_by_shard(keys, scorer.n_shards)
        senders = pa.repeat(block["block"][0], len(shard_ids))
        return {
            "block": shard_ids,
            "sender": senders,
            "keys": arrays.to_binary_array(keys, offsets),
        }

    def score_block(block: pa.Table, responses: pa.Table) -> Columns:
        block = arrays.distinct_rows(block, "id", "tie")
        counts, _ = arrays.flatten(responses.sort_by("shard")["counts"], "<f8")
        return {
            "id": block["id"],
            "tie": block["tie"],
            **scorer.score(block["text"], lambda _: counts),
        }

    requests = map_blocks(
        blocks, build_count_requests, "block bigint, sender bigint, keys binary"
    )
    # A shard's data row has a null sender, so it sorts immediately before the requests for that shard.
    shards_and_requests = model.shards.unionByName(
        requests, allowMissingColumns=True
    ).repartition("block")
    responses = shards_and_requests.sortWithinPartitions("block", "sender").mapInArrow(
        partial(_answer_count_requests, filters=scorer.filters),
        "block bigint, shard bigint, counts binary",
    )
    scores = map_blocks_with_messages(
        blocks, responses, score_block, f"id bigint, tie bigint, {_SCORES_SCHEMA}"
    )
    return look_up(docs, ScratchSpace(docs.sparkSession).keep(scores), join_keys)


def _answer_count_requests(
    batches: Iterator[pa.RecordBatch], filters: FrequencyFilter
) -> Iterator[pa.RecordBatch]:
    shard_cache = {}
    for rows in (
        batch[run]
        for batch in batches
        for run in arrays.iter_runs(batch["block"].to_numpy())
    ):
        (first,) = rows[:1].to_pylist()
        if first["sender"] is None:
            shard_cache = {
                first["block"]: (first["words"], first["counts"], first["cells"])
            }
            rows = rows[1:]
        keys, offsets = arrays.flatten(rows["keys"], "<u8")
        counts = arrays.to_binary_array(
            _lookup_counts(shard_cache.get(first["block"]), keys, filters), offsets
        )
        yield pa.record_batch(
            [rows["sender"], rows["block"], counts], ["block", "shard", "counts"]
        )
