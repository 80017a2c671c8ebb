"""Compute longest previous factor (LPF) arrays from a suffix array.

See Crochemore and Ilie, "Computing longest previous factor in linear time and applications", IPL 106, 2008.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def longest_previous_factors(
    data: np.ndarray, positions: np.ndarray, max_length: int
) -> np.ndarray:
    """For each of the ascending ``positions``, return the length of the longest match starting at an earlier one.

    Lengths are capped at ``max_length``, and that many bytes must be available from each position. A suffix's
    best match is the nearest earlier-starting suffix on either side of it in the suffix array.
    """
    prefixes = sliding_window_view(data, max_length)[positions]
    suffix_array = np.argsort(
        prefixes.view(f"S{max_length}").ravel(), kind="stable"
    ).astype(np.int32)
    padded = np.append(suffix_array, -1)
    next_smaller = len(positions) - 1 - previous_smaller(suffix_array[::-1])[::-1]
    factors = np.zeros(len(positions), np.int64)
    candidates = np.empty(len(positions), np.int64)
    for neighbour in previous_smaller(suffix_array), next_smaller:
        candidates[suffix_array] = padded[neighbour]
        match_lengths = _common_prefix_lengths(
            prefixes, prefixes.take(candidates, axis=0)
        )
        np.maximum(factors, np.where(candidates >= 0, match_lengths, 0), out=factors)
    return factors


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's nearest previous smaller value, or -1. Values must be distinct and >= 0."""
    minima = [np.insert(values, 0, -1)]
    while (step := 1 << (len(minima) - 1)) < len(values):
        prev_level = minima[-1]
        minima.append(
            np.concatenate(
                [prev_level[:step], np.minimum(prev_level[step:], prev_level[:-step])]
            )
        )
    # Sparse table: minima[k] is the minimum of the 2**k values ending at each index. Skip ranges of larger values.
    index = np.arange(len(values))
    for level in reversed(range(len(minima))):
        index -= (minima[level].take(index) > values) << level
    return index - 1


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatches = left != right
    first_mismatch = mismatches.argmax(axis=1)
    return np.where(
        (first_mismatch > 0) | mismatches[:, 0], first_mismatch, left.shape[1]
    )
