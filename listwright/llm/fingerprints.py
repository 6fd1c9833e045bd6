"""Similarity digests built from a text's statistically improbable byte windows.

Each window is assigned an entropy class, and classes are ranked by rarity in the corpus. A window is selected
as a feature if it is the rarest in enough runs of consecutive windows. Selection depends only on nearby bytes,
so an edit does not affect features elsewhere. Features are inserted in order into a chain of small Bloom
filters, and two digests are compared by how far their bit overlap exceeds that expected by chance. The scheme
follows Roussev, "Data Fingerprinting with Similarity Digests" (2010), with shorter windows for prose.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from listwright.llm.arrays import (
    byte_view,
    hash_spans,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_binary_array,
    concat_ranges,
    slice_by_size,
)
from listwright.llm.batches import (
    Columns,
    with_arrow_columns,
    sum_vectors,
    sanitize_text,
)

WINDOW_BYTES = 32
ENTROPY_CLASSES = 1001
# Windows below 20% of the maximum entropy, such as separator lines and padding, are rare but not discriminative.
MIN_ENTROPY_CLASS = 200
# A feature is the rarest window in at least `MIN_POPULARITY` runs of `POPULARITY_WINDOW` consecutive windows.
POPULARITY_WINDOW = 32
MIN_POPULARITY = 8
FILTER_BITS = 2048
FEATURES_PER_FILTER = 128
BITS_PER_FEATURE = 5
# An overlap is significant if it exceeds the expected random overlap by this many standard deviations.
SIGNIFICANCE_THRESHOLD = 4.5

_FILTER_BYTES = FILTER_BITS // 8
# Block sizes for windows and filter pairs, small enough to fit in the CPU cache.
_BLOCK = 1 << 16
_FILTER_PAIRS = 1 << 11
_NO_WINDOW = ENTROPY_CLASSES
# n log n in fixed point, so the rolling sum does not accumulate rounding error.
_N_LOG_N = np.array(
    [round(4096 * n * math.log2(max(n, 1))) for n in range(WINDOW_BYTES + 1)], np.int32
)


def compute_rarity_ranks(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Rank the entropy classes by frequency over all windows in the corpus, rarest first.

    Digests are only comparable if built with the same ranks, so store the ranks alongside them.
    Ties, as with an empty table, are broken by ascending entropy.
    """

    def accumulate(counts: np.ndarray, texts: pa.Array) -> None:
        counts += np.bincount(
            compute_entropy_classes(*byte_view(texts)), minlength=len(counts)
        )[: len(counts)]

    counts = sum_vectors(
        docs.select(sanitize_text(text_col)), accumulate, ENTROPY_CLASSES
    )
    return np.argsort(
        np.lexsort([counts, np.arange(ENTROPY_CLASSES) < MIN_ENTROPY_CLASS])
    )


def add_fingerprints(
    docs: DataFrame, ranks: np.ndarray, text_cols: Mapping[str, str] | None = None
) -> DataFrame:
    """Add full-text digests as binary columns. `text_cols` maps output column names to input text columns.

    By default, `fingerprint` is computed from `text`. Identical texts have identical digests. Null or empty
    text gives an empty digest, text shorter than a window gives one feature, and a long text's digest is
    about 8% of its size. Existing columns with the same names are overwritten.
    """
    text_cols = {"fingerprint": "text"} if text_cols is None else text_cols

    def digest_batch(*columns: pa.Array) -> Columns:
        encoded = pa.concat_arrays(columns).dictionary_encode()
        digests = compute_digests(encoded.dictionary, ranks)
        return [
            digests.take(indices)
            for indices in encoded.indices.to_numpy().reshape(len(columns), -1)
        ]

    schema = ", ".join(f"`{name}` binary" for name in text_cols)
    return with_arrow_columns(
        docs,
        [sanitize_text(column) for column in text_cols.values()],
        digest_batch,
        schema,
    )


def add_similarity(
    rows: DataFrame, fingerprint: str, other_cols: Mapping[str, str]
) -> DataFrame:
    """Add the `digest_similarity` between the `fingerprint` column and other digest columns.

    `other_cols` maps output column names to the digest columns to compare. Null digests are treated as empty.
    """

    def compare(reference: pa.Array, *columns: pa.Array) -> Columns:
        return [digest_similarities(reference, column) for column in columns]

    inputs = [
        coalesce(column, lit(b"")) for column in (fingerprint, *other_cols.values())
    ]
    return with_arrow_columns(
        rows, inputs, compare, ", ".join(f"`{name}` double" for name in other_cols)
    )


def digest_similarity(one: bytes, other: bytes) -> float:
    """Return the fraction of both digests' set bits that are matched by the other digest, from 0 to 1.

    Identical digests score 1, even if empty, and unrelated texts score 0. A filter may match several
    filters in the other chain, because an insertion shifts the filter boundaries.
    """
    return float(digest_similarities(pa.array([one]), pa.array([other]))[0])


def digest_similarities(left_digests: pa.Array, right_digests: pa.Array) -> np.ndarray:
    """Compute `digest_similarity` row-wise. Filters are compared in blocks to bound memory use on long chains."""
    left = _FilterChains.of(left_digests)
    right = _FilterChains.of(right_digests)
    left_coverage = np.zeros(len(left.rows))
    right_coverage = np.zeros(len(right.rows))
    pair_counts = np.diff(right.offsets)[left.rows]
    for block in slice_by_size(pair_counts, _FILTER_PAIRS):
        i = np.repeat(np.arange(block.start, block.stop), pair_counts[block])
        j = concat_ranges(right.offsets[left.rows[block]], pair_counts[block])
        left_bits = left.bits[i]
        right_bits = right.bits[j]
        expected = left_bits * right_bits / FILTER_BITS
        variance = (
            expected * (1 - left_bits / FILTER_BITS) * (1 - right_bits / FILTER_BITS)
        )
        excess = (
            _count_set_bits(
                left.filters.take(i, axis=0) & right.filters.take(j, axis=0)
            )
            - expected
        )
        significant = np.flatnonzero(
            excess > SIGNIFICANCE_THRESHOLD * np.sqrt(variance) + BITS_PER_FEATURE / 2
        )
        np.add.at(
            left_coverage,
            i[significant],
            excess[significant] / (left_bits - expected)[significant],
        )
        np.add.at(
            right_coverage,
            j[significant],
            excess[significant] / (right_bits - expected)[significant],
        )

    rows = np.append(left.rows, right.rows)
    bits = np.append(left.bits, right.bits)
    matched_bits = np.bincount(
        rows,
        bits * np.minimum(np.append(left_coverage, right_coverage), 1),
        len(left_digests),
    )
    similarities = matched_bits / np.maximum(
        np.bincount(rows, bits, len(left_digests)), 1
    )
    return np.where(
        pc.equal(left_digests, right_digests).to_numpy(zero_copy_only=False),
        1.0,
        similarities,
    )


def compute_digests(texts: pa.Array, ranks: np.ndarray) -> pa.Array:
    """Build each text's digest as a chain of Bloom filters."""
    data, offsets = byte_view(texts)
    starts = select_features(data, offsets, ranks)
    rows = np.searchsorted(offsets, starts, "right") - 1
    hashes = hash_spans(
        data, starts, np.minimum(offsets[rows + 1] - starts, WINDOW_BYTES)
    )
    # Deduplicate features within each text, since repeats would only waste filter capacity.
    first_indices = np.sort(
        np.unique(hashes + rows.astype(np.uint64), return_index=True)[1]
    )
    rows = rows[first_indices]
    hashes = hashes[first_indices]

    n_features = np.bincount(rows, minlength=len(texts))
    chain_offsets = lengths_to_offsets(-(-n_features // FEATURES_PER_FILTER))
    filter_indices = (
        chain_offsets[rows]
        + concat_ranges(np.zeros_like(n_features), n_features) // FEATURES_PER_FILTER
    )
    bits = np.zeros((chain_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, np.uint64(FILTER_BITS))
        bits[filter_indices, bit_indices] = True
    return to_binary_array(np.packbits(bits), chain_offsets * _FILTER_BYTES)


def select_features(
    data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return sorted feature start offsets. A non-empty text with no popular window falls back to its start."""
    window_ranks = np.append(ranks, _NO_WINDOW).astype(np.int16)[
        compute_entropy_classes(data, offsets)
    ]
    within_text = _span_fits_in_text(offsets, WINDOW_BYTES + POPULARITY_WINDOW - 1)
    popularity = np.zeros(len(data), np.uint8)
    for start in range(0, len(data), _BLOCK):
        block = window_ranks[start : start + _BLOCK + POPULARITY_WINDOW - 1]
        # Pack the position into the low bits to break rank ties in favor of the leftmost window.
        min_keys = block.astype(np.int32) * (2 * _BLOCK) + np.arange(
            len(block), dtype=np.int32
        )
        for level in range(POPULARITY_WINDOW.bit_length() - 1):
            min_keys = np.minimum(min_keys[: -(1 << level)], min_keys[1 << level :])
        min_positions = min_keys[within_text[start : start + len(min_keys)]] & (
            2 * _BLOCK - 1
        )
        popularity[start : start + len(block)] += np.bincount(
            min_positions, minlength=len(block)
        ).astype(np.uint8)
    popular_starts = np.flatnonzero(popularity >= MIN_POPULARITY)
    needs_fallback = (np.diff(np.searchsorted(popular_starts, offsets)) == 0) & (
        np.diff(offsets) > 0
    )
    return np.sort(np.concatenate([popular_starts, offsets[:-1][needs_fallback]]))


def compute_entropy_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the entropy of the window at each byte, scaled to 0-1000, or `_NO_WINDOW` if it overruns its text."""
    classes = np.full(len(data), _NO_WINDOW, np.int16)
    for start in range(0, len(data) - WINDOW_BYTES + 1, _BLOCK):
        sums = _rolling_n_log_n(data[start : start + _BLOCK + WINDOW_BYTES - 1])
        classes[start : start + len(sums)] = (
            (_N_LOG_N[-1] - sums) * (ENTROPY_CLASSES - 1) // _N_LOG_N[-1]
        )
    classes[~_span_fits_in_text(offsets, WINDOW_BYTES)] = _NO_WINDOW
    return classes


def _rolling_n_log_n(data: np.ndarray) -> np.ndarray:
    """Sum n log n over each sliding window's byte counts, updating incrementally as bytes enter and leave."""
    equal_ahead, equal_behind = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, WINDOW_BYTES):
        is_equal = (data[lag:] == data[:-lag]).view(np.uint8)
        equal_ahead[:-lag] += is_equal
        equal_behind[lag:] += is_equal
    increments = np.diff(_N_LOG_N)
    deltas = increments.take(equal_behind[WINDOW_BYTES - 1 :])
    deltas[1:] -= increments.take(equal_ahead[:-WINDOW_BYTES])
    deltas[0] = _N_LOG_N[np.bincount(data[:WINDOW_BYTES])].sum()
    return np.cumsum(deltas, dtype=np.int32)


def _span_fits_in_text(offsets: np.ndarray, span: int) -> np.ndarray:
    """Return a mask of the positions where the next `span` bytes lie within a single text."""
    mask = np.ones(offsets[-1], bool)
    tail_lengths = np.minimum(np.diff(offsets), span - 1)
    mask[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return mask


class _FilterChains(NamedTuple):
    """Concatenated Bloom filters of many digests, with per-filter set-bit counts and rows, and per-digest offsets."""

    filters: np.ndarray
    bits: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, digests: pa.Array) -> _FilterChains:
        data, byte_offsets = byte_view(digests)
        offsets, remainders = np.divmod(byte_offsets, _FILTER_BYTES)
        if remainders.any():
            raise ValueError(
                f"a digest consists of whole filters of {_FILTER_BYTES} bytes"
            )
        filters = data.view(np.uint64).reshape(-1, FILTER_BITS // 64)
        return cls(
            filters,
            _count_set_bits(filters),
            offsets_to_parent_indices(offsets),
            offsets,
        )


def _count_set_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=1, dtype=np.int32)
