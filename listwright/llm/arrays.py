"""Helpers for ragged arrays, stored as a flat NumPy array of values plus the start offset of each row."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: an odd multiplier that spreads consecutive integers far apart.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size exceeds `limit` by at most one row."""
    slice_ids = lengths_to_offsets(sizes)[:-1] // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, along with its offsets."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds the raw bytes of one row's values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    block_counts = np.maximum((lengths + 7) // 8, 1)
    block_offsets = 8 * concat_ranges(np.zeros_like(block_counts), block_counts)
    remaining_bytes = (np.repeat(lengths, block_counts) - block_offsets).astype(
        np.uint64
    )
    blocks = sliding_words[np.repeat(starts, block_counts) + block_offsets] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    return np.add.reduceat(
        mix64(mix64(blocks + np.uint64(seed)) + remaining_bytes * GOLDEN_GAMMA),
        lengths_to_offsets(block_counts)[:-1],
    )


def hash_strings(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    data, offsets = byte_view(values)
    return hash_spans(data, offsets[:-1], np.diff(offsets), seed)


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the high-order bits of each hash as an index into a table of 2**bits entries."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (first, second) pairs and their counts. Values must be below 2**31."""
    keys, counts = np.unique(
        first.astype(np.int64, copy=False) << 32 | second, return_counts=True
    )
    return keys >> 32, keys & 0xFFFFFFFF, counts
