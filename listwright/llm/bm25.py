"""BM25 retrieval within one corpus shard, using corpus-wide term statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from listwright.llm.arrays import (
    count_pairs,
    lengths_to_offsets,
    concat_ranges,
    top_bits,
)
from listwright.llm.words import TokenizedTexts

# Terms are hashed so the statistics have a fixed size regardless of vocabulary size.
TERM_BITS = 20
BM25_K1 = 1.2
BM25_B = 0.75
MAX_QUERY_TERMS = 32


def count_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of document index, hashed term and term frequency, sorted by document."""
    entries = count_pairs(words.rows, top_bits(words.hashes, TERM_BITS)[words.ids])
    return tuple(values.astype(np.int32) for values in entries)


@dataclass(frozen=True)
class CorpusStatistics:
    """Inverse document frequency per term and mean document length in words."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(
        cls, n_docs: int, n_words: int, document_frequencies: np.ndarray
    ) -> CorpusStatistics:
        """Compute the statistics from corpus-wide counts."""
        idf = np.log1p(
            (n_docs - document_frequencies + 0.5) / (document_frequencies + 0.5)
        )
        return cls(idf.astype(np.float32), max(n_words / max(n_docs, 1), 1.0))


class Bm25Index:
    """An inverted index over `size` documents, built from the output of `count_terms`."""

    def __init__(
        self,
        size: int,
        docs: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
        stats: CorpusStatistics,
    ):
        relative_lengths = (np.bincount(docs, counts, size) / stats.mean_length).astype(
            np.float32
        )
        length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_lengths)
        # Drop terms that occur in only one document, since they cannot match any other.
        is_shared = (np.bincount(terms) > 1)[terms]
        docs = docs[is_shared]
        terms = terms[is_shared]
        counts = counts[is_shared].astype(np.float32)

        self._size = size
        self._weights = (
            stats.idf[terms] * counts * (BM25_K1 + 1) / (counts + length_norm[docs])
        )
        self._doc_offsets = lengths_to_offsets(np.bincount(docs, minlength=size))

        term_order = np.argsort(terms)
        is_list_start = np.diff(terms[term_order], prepend=np.int32(-1)) != 0
        self._posted_docs, self._posted_weights = (
            docs[term_order],
            self._weights[term_order],
        )
        self._list_starts = np.flatnonzero(is_list_start)
        self._list_lengths = np.diff(self._list_starts, append=len(terms))
        self._lists = np.empty_like(terms)
        self._lists[term_order] = np.cumsum(is_list_start, dtype=np.int32) - 1

    def scores(self, seed_doc: int) -> np.ndarray:
        """Return every document's BM25 score, using the seed document's highest-weighted terms as the query."""
        seed_slice = slice(*self._doc_offsets[seed_doc : seed_doc + 2])
        query = self._lists[seed_slice]
        if len(query) > MAX_QUERY_TERMS:
            query = query[
                np.argsort(self._weights[seed_slice], kind="stable")[-MAX_QUERY_TERMS:]
            ]
        postings = concat_ranges(self._list_starts[query], self._list_lengths[query])
        return np.bincount(
            self._posted_docs[postings], self._posted_weights[postings], self._size
        )
