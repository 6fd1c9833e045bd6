"""Word shingle sets, their bottom-k sketches, and pairwise comparison within a bounded batch.

A set is a sorted array of 64-bit shingle hashes, so its sketch is simply its first k values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from listwright.llm.arrays import (
    GOLDEN_GAMMA,
    byte_view,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_by_size,
)
from listwright.llm.batches import SLICE_BYTES
from listwright.llm.words import TokenizedTexts

LISTS_PER_PRODUCT = 2048
_MAX_SENTINEL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings.

    Two texts are linked when their `shingle_words`-word shingle sets have a Jaccard similarity of at least
    `percent`. Every link is verified on the full sets. Each of the two sketch prefilters has a false negative
    rate of at most `miss_rate` for a pair exactly at the threshold, and a much lower one for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 128
    miss_rate: float = 1e-8

    def __post_init__(self):
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.sketch_size) < 1:
            raise ValueError(
                f"need a percentage from 1 to 100 and positive sizes, got {self}"
            )

    def tolerated(self, sample_size: int) -> int:
        """Return the number of mismatches allowed among the `sample_size` smallest values in two linked sets' union."""
        return _binomial_bound(sample_size, 1 - self.percent / 100, self.miss_rate)

    def links(
        self,
        overlap: np.ndarray | int,
        size: np.ndarray | int,
        other_size: np.ndarray | int,
    ) -> np.ndarray:
        """Return whether sets with these sizes and overlap meet the Jaccard threshold. Empty sets never do."""
        return (overlap > 0) & (
            100 * overlap >= self.percent * (size + other_size - overlap)
        )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's shingle set after ASCII lowercasing. A text with too few words becomes a single shingle."""
    sets = []
    for row_slice in slice_by_size(np.diff(byte_view(texts)[1]), SLICE_BYTES):
        words = TokenizedTexts.split(texts[row_slice])
        shingles = words.word_grams(shingle_words)[1]
        offsets = lengths_to_offsets(np.maximum(words.per_text - shingle_words + 1, 0))
        for row, n_words in enumerate(words.per_text):
            if 0 < n_words < shingle_words:
                word_hashes = words.hashes[
                    words.ids[words.offsets[row] : words.offsets[row + 1]]
                ]
                values = mix64(
                    word_hashes + GOLDEN_GAMMA * np.arange(n_words, dtype=np.uint64)
                ).sum(keepdims=True)
            else:
                values = shingles[offsets[row] : offsets[row + 1]]
            values = np.sort(values.view(np.int64))
            duplicate_indices = np.flatnonzero(values[1:] == values[:-1])
            sets.append(
                np.delete(values, duplicate_indices)
                if len(duplicate_indices)
                else values
            )
    return sets


def count_pairwise_overlaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of every pair of different sets using an inverted index."""
    set_ids = offsets_to_parent_indices(
        lengths_to_offsets([len(values) for values in sets])
    )
    values = np.concatenate(sets)
    order = np.argsort(values)
    list_lengths = np.unique(values[order], return_counts=True)[1]
    postings = set_ids[order][np.repeat(list_lengths > 1, list_lengths)]
    offsets = lengths_to_offsets(list_lengths[list_lengths > 1])
    counts = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(offsets) - 1, LISTS_PER_PRODUCT):
        batch_offsets = offsets[start : start + LISTS_PER_PRODUCT + 1]
        incidence = np.zeros((len(sets), len(batch_offsets) - 1), np.float32)
        incidence[
            postings[batch_offsets[0] : batch_offsets[-1]],
            offsets_to_parent_indices(batch_offsets),
        ] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts


def count_union_mismatches(
    sketch: np.ndarray, others: np.ndarray, size: int
) -> np.ndarray:
    """For each row of `others`, count the mismatches among the `size` smallest values of its union with `sketch`.

    A mismatch is a value in only one of the two. The smallest values are a uniform sample of the union of the
    full sets, so the mismatch rate estimates the Jaccard distance. Short rows must be padded with `_MAX_SENTINEL`.
    """
    rank_in_sketch = np.searchsorted(sketch, others)
    is_shared = sketch[np.minimum(rank_in_sketch, len(sketch) - 1)] == others
    rank_in_union = (
        np.arange(others.shape[1])
        + rank_in_sketch
        - (np.cumsum(is_shared, axis=1) - is_shared)
    )
    union_size = (
        len(sketch) + (others != _MAX_SENTINEL).sum(axis=1) - is_shared.sum(axis=1)
    )
    return np.minimum(union_size, size) - (is_shared & (rank_in_union < size)).sum(
        axis=1
    )


def is_linked(
    left: np.ndarray, right: np.ndarray, similarity: SimilarityConfig
) -> bool:
    """Return whether two non-empty sets are linked, prefiltering on their sketches before verifying on the full sets."""
    sketch_size = similarity.sketch_size
    if count_union_mismatches(
        left[:sketch_size], right[None, :sketch_size], sketch_size
    )[0] > similarity.tolerated(sketch_size):
        return False
    return bool(
        similarity.links(
            len(np.intersect1d(left, right, assume_unique=True)), len(left), len(right)
        )
    )


def label_components(
    sets: Sequence[np.ndarray], pair_mask: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Label each non-empty set with the lowest index in its connected component, comparing only pairs in `pair_mask`."""
    sketch_size = similarity.sketch_size
    max_mismatches = similarity.tolerated(similarity.sketch_size)
    sizes = np.array([len(values) for values in sets])
    sketches = [values[:sketch_size] for values in sets]
    min_overlap = np.maximum(np.minimum(sizes, sketch_size) - max_mismatches, 1)
    candidates = pair_mask & (
        count_pairwise_overlaps(sketches) >= np.maximum.outer(min_overlap, min_overlap)
    )
    candidates &= similarity.links(
        np.minimum.outer(sizes, sizes), sizes[:, None], sizes
    )

    padded = np.full((len(sets), sketch_size), _MAX_SENTINEL)
    padded[np.arange(sketch_size) < sizes[:, None]] = np.concatenate(sketches)
    for row in np.flatnonzero(candidates.any(axis=1)):
        neighbours = np.flatnonzero(candidates[row])
        candidates[row, neighbours] = (
            count_union_mismatches(sketches[row], padded[neighbours], sketch_size)
            <= max_mismatches
        )

    has_candidates = candidates.any(axis=0) | candidates.any(axis=1)
    overlaps = count_pairwise_overlaps(
        [
            values if needs_set else values[:0]
            for values, needs_set in zip(sets, has_candidates)
        ]
    )
    adjacency = candidates & similarity.links(overlaps, sizes[:, None], sizes)

    labels = np.arange(len(sets))
    for row in np.flatnonzero(adjacency.any(axis=1)):
        labels_to_merge = np.append(labels[adjacency[row]], labels[row])
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


@cache
def _binomial_bound(trials: int, chance: float, risk: float) -> int:
    """Return the smallest k such that P(X > k) <= `risk`, where X ~ Binomial(`trials`, `chance`)."""
    tail_probability = 0.0
    for successes in range(trials, 0, -1):
        tail_probability += (
            math.comb(trials, successes)
            * chance**successes
            * (1 - chance) ** (trials - successes)
        )
        if tail_probability > risk:
            return successes
    return 0
