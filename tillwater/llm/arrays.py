"""NumPy utilities for run-length encoding, ragged arrays and rolling hashes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Fibonacci hashing constant (2^64 / golden ratio): an odd multiplier that spreads its input over the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of rows that are equal in all ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices. A slice may exceed ``limit``, but by less than its last item's size."""
    starts, _ = find_equal_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixer to unsigned 64-bit values, so that each output bit depends on every input bit."""
    values = (values ^ (values >> 32)) * HASH_MULTIPLIER
    values = (values ^ (values >> 29)) * HASH_MULTIPLIER
    return values ^ (values >> 32)


def hash_ngrams(symbols: np.ndarray, size: int) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram of ``size`` symbols by repeatedly doubling the window."""
    hashes = symbols.astype(np.uint64)
    for step in _doubling_steps(size):
        left = hashes[:-step] * HASH_MULTIPLIER
        hashes = (left ^ (left >> 31)) + hashes[step:]
    return mix64(hashes)


def sliding_window_min(values: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``size`` values."""
    for step in _doubling_steps(size):
        values = np.minimum(values[:-step], values[step:])
    return values


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated binary ``texts`` and their offsets. A space follows each so no word spans two texts."""
    byte_strings = texts.to_pylist()
    return b" ".join([*byte_strings, b""]), lengths_to_offsets(
        np.array([len(text) + 1 for text in byte_strings])
    )


def _doubling_steps(size: int) -> Iterator[int]:
    """Yield increments that grow a window from 1 to ``size``, at most doubling its width each time."""
    width = 1
    while width < size:
        step = min(width, size - width)
        yield step
        width += step
