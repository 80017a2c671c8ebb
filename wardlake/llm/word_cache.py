"""Cache token IDs per word in flat arrays, which use a third of the memory of a dict."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordCache:
    """Cache of ``compute`` results per word, with binary keys and values. Cleared once it exceeds ``max_bytes``.

    A lookup binary-searches for the word's hash, then compares the stored word to confirm the hit.
    """

    def __init__(
        self, compute: Callable[[pa.Array], Iterable[pa.Array]], max_bytes: int
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        # A sentinel entry (the empty word with the maximum hash) keeps every search result in bounds.
        self._words = self._values = pa.array([b""])
        self._hashes, self._entries = np.array([np.iinfo(np.int64).max]), np.zeros(
            1, np.int32
        )

    def values_of(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing and caching any misses. ``words`` must be distinct."""
        if (
            sum(
                array.nbytes
                for array in (self._words, self._values, self._hashes, self._entries)
            )
            > self._max_bytes
        ):
            self._forget()
        hashes = np.fromiter(
            map(hash, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
        )
        sort_order = np.argsort(hashes)
        words = words.take(sort_order)
        hashes = hashes[sort_order]
        positions = np.searchsorted(self._hashes, hashes)
        entries = self._entries[positions]
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(entries), words)
        ).to_numpy()
        if len(misses):
            entries[misses] = len(self._words) + np.arange(len(misses))
            # Use the system memory pool, since Arrow's default pool would retain the memory of each replaced array.
            self._values = pa.concat_arrays(
                [self._values, *self._compute(words.take(misses))],
                pa.system_memory_pool(),
            )
            self._words = pa.concat_arrays(
                [self._words, words.take(misses)], pa.system_memory_pool()
            )
            self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
            self._entries = np.insert(self._entries, positions[misses], entries[misses])
        return self._values.take(entries[np.argsort(sort_order)])
