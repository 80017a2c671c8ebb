"""Naive reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import xxhash


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def remove_repeated_spans(
    texts: Iterable[str | None], length: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Return the retained bytes and removed spans for each text. ``texts`` must be in corpus order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(window)
        retained = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (retained, [run.span() for run in re.finditer(b"\1+", duplicate_mask)])
        )
    return results


def simhash(text: str | None, length: int = 3) -> int:
    tokens = words(text)
    shingles = [
        tokens[start : start + length] for start in range(len(tokens) - length + 1)
    ] or [tokens][: len(tokens)]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def min_reachable_ids(
    ids: Sequence[int | None], adjacency: np.ndarray
) -> list[int | None]:
    min_ids = np.array(
        [math.inf if node_id is None else node_id for node_id in ids], float
    )
    while (
        (
            updated_ids := np.minimum(
                min_ids, np.where(adjacency, min_ids, math.inf).min(axis=1)
            )
        )
        < min_ids
    ).any():
        min_ids = updated_ids
    return [None if math.isinf(node_id) else int(node_id) for node_id in min_ids]


def hamming_adjacency(fingerprints: Sequence[int], radius: int) -> np.ndarray:
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= radius


def cosine_adjacency(
    vectors: np.ndarray, labels: np.ndarray, min_similarity: float = 0.98
) -> np.ndarray:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (normalized @ normalized.T >= min_similarity)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )


def compute_target_sizes(
    sizes: Mapping[str | None, int], weights: Sequence[float] = (1, 2, 3)
) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: weights[index % len(weights)]
        for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped_targets.values())
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3.0 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | shares
        capped_targets |= newly_capped
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in newly_capped
        }


class NgramModel:
    """Reference n-gram model, equivalent to the Bloom filter model without false positives."""

    def __init__(self, texts: Iterable[str | None], order: int, prior: float):
        self.order, self.prior = order, prior
        self.counts = Counter(
            ngram[-n:]
            for text in texts
            for ngram in self._grams(text)
            for n in range(1, order + 1)
        )
        self.unigrams = {
            ngram: count for ngram, count in self.counts.items() if len(ngram) == 1
        }
        self.n_tokens = sum(self.unigrams.values())

    def _grams(self, text: str | None) -> list[tuple]:
        tokens = (*[None] * (self.order - 1), *words(text), None)
        return [
            tokens[start : start + self.order]
            for start in range(len(tokens) - self.order + 1)
        ]

    def _believed(self, ngram: tuple) -> float:
        if len(ngram) == 1 or not self.counts[ngram]:
            return self.counts[ngram]
        bucket_min = 1 << self.counts[ngram].bit_length() - 1
        return min(
            (3 * bucket_min - 1) / 2,
            self._believed(ngram[1:]),
            self._context(ngram[:-1]),
        )

    def _context(self, ngram: tuple) -> float:
        return self._believed(ngram if any(ngram) else (None,))

    def scores(self, text: str | None) -> tuple[int, int, float, float]:
        ngrams = self._grams(text)
        base_score = 0.0
        score = 0.0
        for ngram in ngrams:
            probability = (self.counts[ngram[-1:]] + 1) / (
                self.n_tokens + len(self.unigrams) + 1
            )
            base_score += math.log10(probability)
            for n in range(2, self.order + 1):
                ngram_count = self._believed(ngram[-n:])
                context_count = self._context(ngram[-n:-1])
                probability = (ngram_count + self.prior * probability) / (
                    context_count + self.prior
                )
            score += math.log10(probability)
        return (
            len(ngrams),
            sum(ngram[-1:] in self.unigrams for ngram in ngrams),
            base_score,
            score,
        )
