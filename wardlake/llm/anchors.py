"""Assign an anchor to each fixed-length text window, so identical windows can be shuffled to the same task.

A window's anchor is its minimizer, a substring selected by content alone (Roberts et al.,
Bioinformatics 20, 2004). Identical windows have the same anchor, and adjacent windows usually share one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wardlake.llm.arrays import GOLDEN_RATIO, mix64, sliding_byte_view, run_starts

_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class AnchoredRuns(NamedTuple):
    """Runs of windows that share an anchor. A run's windows start at ``first..stop-1`` and belong to text index ``text``."""

    text: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


def find_anchored_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    anchor_length: int,
    seed: int,
) -> AnchoredRuns:
    """Group the windows of the texts in ``data`` into runs, each with a 64-bit hash of its anchor.

    Every text must be at least ``window_size`` bytes long. Each window is in exactly one run, and none spans two texts.
    """
    uint64_view = sliding_byte_view(data, "<u8")
    n_windows = len(data) - window_size + 1
    changes, positions = _find_minimisers(
        uint64_view,
        n_windows,
        window_size - anchor_length + 1,
        _byte_mask(anchor_length),
    )
    starts = np.union1d(changes, offsets[:-1])
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], n_windows), offsets[text_ids + 1] - window_size + 1
    )
    text_ids, starts, stops = (
        values[stops > starts] for values in (text_ids, starts, stops)
    )

    anchor_starts = positions[np.searchsorted(changes, starts, "right") - 1]
    hashes = np.full(len(starts), seed, np.uint64)
    for byte_offset in range(0, anchor_length, 8):
        hashes = mix64(
            hashes
            + (
                uint64_view[anchor_starts + byte_offset]
                & _byte_mask(anchor_length - byte_offset)
            )
        )
    return AnchoredRuns(text_ids, starts, stops, hashes.view(np.int64))


def _byte_mask(n_bytes: int) -> np.uint64:
    return np.uint64(256 ** min(n_bytes, 8) - 1)


def _find_minimisers(
    values: np.ndarray, n_windows: int, n_candidates: int, mask: np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices where the minimizer (leftmost minimum hash) changes, and its new positions."""
    changes, positions = [], []
    for low in range(0, n_windows, _WINDOWS_PER_BATCH):
        high = min(low + _WINDOWS_PER_BATCH, n_windows) + n_candidates - 1
        rolling_min = (
            values[low:high] & mask
        ) * GOLDEN_RATIO & ~_POSITION_MASK | np.arange(low, high, dtype=np.uint64)
        span = 1
        while step := min(span, n_candidates - span):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span += step
        starts = run_starts(rolling_min)
        changes.append(low + starts)
        positions.append((rolling_min[starts] & _POSITION_MASK).astype(np.int64))
    changes = np.concatenate(changes)
    positions = np.concatenate(positions)
    distinct_indices = run_starts(positions)
    return changes[distinct_indices], positions[distinct_indices]
