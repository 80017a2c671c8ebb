"""Flat NumPy views of Arrow batches for vectorized text processing in Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20

# The multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to a few megabytes of text at a time, regardless of Spark's batch size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_slices(texts))

    return arrow_udf(apply, return_type)(text)


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts`` of about ``SLICE_BYTES`` each, without splitting any text."""
    _, offsets = flatten(texts)
    return (texts[run] for run in iter_runs(offsets[:-1] // SLICE_BYTES))


def flatten(
    values: pa.Array | pa.ChunkedArray, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten n string or binary values into a single array of ``dtype`` and their n + 1 offsets."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    items = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return items, (offsets - offsets[0]) // items.itemsize


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat items and offsets. This is the inverse of ``flatten``."""
    buffers = [
        None,
        pa.array(offsets * items.itemsize, pa.int32()).buffers()[1],
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each position, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start..start+length-1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Extract possibly overlapping ranges of ``data`` as a binary array."""
    return to_binary_array(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return ``run_starts`` followed by the end offset of the last run."""
    return np.append(run_starts(*columns), len(columns[0]))


def iter_runs(*columns: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive rows that are equal in all ``columns``."""
    offsets = run_offsets(*columns).tolist()
    return map(slice, offsets, offsets[1:])


def cumcount(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each value."""
    order = np.argsort(values, kind="stable")
    lengths = np.diff(run_offsets(values[order]))
    counts = np.empty(len(values), np.int64)
    counts[order] = concat_ranges(np.zeros_like(lengths), lengths)
    return counts


def distinct_rows(table: pa.Table, *keys: str) -> pa.Table:
    """Sort and deduplicate ``table`` by the numeric columns ``keys``."""
    table = table.sort_by([(key, "ascending") for key in keys])
    return table.take(run_starts(*(table[key].to_numpy() for key in keys)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective uint64 hash in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` value starting at each byte offset of ``data``, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=1)


def split_words(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray] | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Split n texts into a flat binary array of words and the n + 1 offsets delimiting each text's words.

    A word is a run of bytes other than ASCII whitespace. ``find_boundaries`` returns additional byte
    positions within those runs at which a new word starts.
    """
    data, offsets = flatten(texts)
    is_word_byte = np.append((data != 32) & (data - 9 > 4), False)
    is_boundary = np.diff(is_word_byte, prepend=False)
    is_boundary[offsets] = True
    if find_boundaries:
        is_boundary[find_boundaries(data)] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(is_word_byte[boundaries])
    return to_binary_array(data, boundaries).take(word_indices), np.searchsorted(
        boundaries[word_indices], offsets
    )
