"""Vectorised byte pair encoding (BPE) merges over a batch of words stored in one flat symbol array."""

from __future__ import annotations

import numpy as np

from wardlake.llm import arrays

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """A vocabulary's BPE merge rules. Row ``rank`` of ``merges`` holds the token ids ``(left, right, merged)``."""

    def __init__(self, merges: np.ndarray):
        left, right, self._merged = merges.reshape(-1, 3).astype(np.int64).T
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        # Prepend a sentinel key that matches no pair, so binary search always yields a valid index.
        self._keys = np.insert(keys[order], 0, -1)
        self._ranks = np.insert(order, 0, _NO_MERGE).astype(np.int32)
        creation_rank = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(creation_rank, self._merged, np.arange(len(keys)))
        self._ranks_only_rise = bool(
            (
                np.maximum(creation_rank[left], creation_rank[right])
                < np.arange(len(keys))
            ).all()
        )

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges and return the flattened tokens and per-word offsets. Word ``lengths`` must be positive.

        Each round merges the lowest-ranked pair in every word. Words with no merges left skip later rounds.
        """
        tokens = np.empty(len(symbols), np.uint32)
        is_token = np.zeros(len(symbols), bool)
        word_offsets = arrays.lengths_to_offsets(lengths)
        symbols, positions = symbols.astype(np.int32), np.arange(
            len(symbols), dtype=np.int32
        )
        is_last = np.zeros(len(symbols), bool)
        is_last[word_offsets[1:] - 1] = True
        ranks = self._pair_ranks(symbols, is_last, positions)
        while len(symbols):
            ends = np.flatnonzero(is_last) + 1
            lengths = np.diff(ends, prepend=0)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - lengths), lengths)
            is_active = min_ranks != _NO_MERGE
            finished = np.flatnonzero(~is_active)
            tokens[positions[finished]], is_token[positions[finished]] = (
                symbols[finished],
                True,
            )

            selected = self._disjoint(
                np.flatnonzero((ranks == min_ranks) & is_active), ends
            )
            symbols[selected], is_last[selected], is_active[selected + 1] = (
                self._merged[ranks[selected]],
                is_last[selected + 1],
                False,
            )
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            positions = positions[active]
            is_last = is_last[active]
            ranks = ranks[active]
            merged = np.searchsorted(active, selected)
            changed = np.concatenate([merged, merged - 1])
            ranks[changed] = self._pair_ranks(symbols, is_last, changed)
        return tokens[is_token], arrays.lengths_to_offsets(is_token)[word_offsets]

    def _pair_ranks(
        self, symbols: np.ndarray, is_last: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position, by binary search over the sorted pair keys."""
        keys = symbols[positions].astype(np.int64) << 32 | symbols.take(
            positions + 1, mode="wrap"
        )
        indices = np.searchsorted(self._keys, keys, "right") - 1
        return np.where(
            (self._keys[indices] == keys) & ~is_last[positions],
            self._ranks[indices],
            _NO_MERGE,
        )

    def _disjoint(self, pairs: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs to merge, taking every other pair from the left in a run such as ``aaaa``.

        If a merge could create a lower-ranked pair, only the first pair in each word is selected.
        """
        if not self._ranks_only_rise:
            return pairs[arrays.run_starts(np.searchsorted(word_ends, pairs, "right"))]
        run_lengths = np.diff(arrays.run_offsets(pairs - np.arange(len(pairs))))
        return pairs[
            arrays.concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0
        ]
