"""A log-frequency Bloom filter that stores approximate counts of 64-bit keys in a few bits each.

A key whose count is between ``base**(q-1)`` and ``base**q`` is inserted once for each level ``1..q``, and its count
is estimated by probing successive levels until the first miss (Talbot and Osborne, "Smoothed Bloom filter language
models", EMNLP 2007). Levels are never underestimated; false positives overestimate them by one for about 2% of keys.
All bits of an entry are stored in one 64-bit cell, so each probe is a single memory access.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from wardlake.llm.arrays import GOLDEN_RATIO, mix64

_BITS_SET_PER_ENTRY = 5


@dataclass(frozen=True)
class FrequencyFilter:
    """Parameters of a log-frequency Bloom filter. The filter data is a separate array of unsigned 64-bit cells."""

    base: int = 2
    bits_per_entry: int = 10

    def __post_init__(self):
        if self.base < 2 or self.bits_per_entry < 1:
            raise ValueError("base must be at least 2, and bits_per_entry positive")

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build the cell array for distinct ``keys`` with positive ``counts``, sized to the number of entries."""
        levels = []
        while len(keys):
            levels.append(keys := keys + GOLDEN_RATIO)
            has_next_level = counts >= self.base ** len(levels)
            keys = keys[has_next_level]
            counts = counts[has_next_level]
        cells = np.zeros(
            max(1, math.ceil(sum(map(len, levels)) * self.bits_per_entry / 64)),
            np.uint64,
        )
        for entries in levels:
            np.bitwise_or.at(cells, *_cells_and_masks(entries, len(cells)))
        return cells

    def counts(self, cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count as the midpoint of its highest level, or 0. Later rounds probe more levels at once."""
        levels = np.zeros(len(keys))
        active_indices = np.arange(len(keys))
        probe_levels = range(1, 2)
        while len(active_indices) and self.base ** (probe_levels.start - 1) < 2**63:
            entries = (
                keys[active_indices]
                + np.array(probe_levels, np.uint64)[:, None] * GOLDEN_RATIO
            )
            cell_indices, masks = _cells_and_masks(entries, len(cells))
            hits = np.logical_and.accumulate(cells[cell_indices] & masks == masks)
            levels[active_indices] += hits.sum(axis=0)
            active_indices = active_indices[hits[-1]]
            probe_levels = range(
                probe_levels.stop, probe_levels.stop + 3 * len(probe_levels)
            )
        lower_bound = self.base ** (levels - 1)
        return np.where(levels > 0, (lower_bound + lower_bound * self.base - 1) / 2, 0)


def _cells_and_masks(
    entries: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(entries)
    masks = np.zeros_like(hashes)
    for bit in range(_BITS_SET_PER_ENTRY):
        masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
    return ((hashes >> 32) * np.uint64(n_cells) >> 32).view(np.int64), masks
