"""Marginal word probabilities under a unigram subword model, summed over all segmentations.

A word's segmentation lattice has a node at each byte boundary and an edge for every piece that matches the
bytes between two nodes. The forward algorithm sums over all paths in log space.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from listwright.llm.arrays import byte_view

# Indices of the last two entries of `PieceModel.log_probs`: end of text, and the sentinel for a missing edge.
END, NO_PIECE = -2, -1
# Words are padded with a byte that never occurs in UTF-8. It has one edge, whose piece ID equals the byte value.
_FILLER_BYTE = 0xFF


@dataclass(frozen=True)
class PieceModel:
    """A trie of subword pieces with their natural log probabilities.

    `branches` holds `256 * parent + byte` for each non-root node, in ascending order; node n is at index n - 1.
    `node_pieces` holds the ID of the piece that ends at each of those nodes.
    """

    branches: np.ndarray
    node_pieces: np.ndarray
    log_probs: np.ndarray

    @classmethod
    def of(cls, scores: Mapping[bytes, float]) -> PieceModel:
        """Build a model by normalizing per-piece log weights. A space in a piece marks the start of a word.

        Missing single bytes and the end-of-text token get the minimum weight, so every text has nonzero probability.
        """
        min_score = min(scores.values(), default=0.0)
        scores = {bytes([byte]): min_score for byte in range(256)} | dict(scores)
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(scores)}
        prefixes = {piece[:end] for piece in scores for end in range(len(piece) + 1)}
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        weights = np.array([*scores.values(), min_score, -np.inf])
        return cls(
            np.array(
                [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in nodes if prefix]
            ),
            np.array(
                [piece_ids.get(prefix, NO_PIECE) for prefix in nodes if prefix],
                np.int32,
            ),
            weights - np.logaddexp.reduce(weights),
        )

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load pieces and scores from a SentencePiece model file.

        Unigram scores are log probabilities. BPE scores are negated integer ranks, which are converted to
        probabilities using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = [
            i
            for i in range(processor.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([processor.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        pieces = (
            processor.id_to_piece(i).replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
            for i in ids
        )
        return cls.of(dict(zip(pieces, scores)))

    def log_marginals(self, words: pa.Array) -> np.ndarray:
        """Return the marginal log probability of each word, including its leading space."""
        result = np.zeros(len(words))
        for indices, edges in self._lattices(words):
            pad_lengths = np.count_nonzero(edges[0] == _FILLER_BYTE, axis=0)
            result[indices] = (
                self._forward(edges)[-1] - pad_lengths * self.log_probs[_FILLER_BYTE]
            )
        return result

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts from word counts, weighting each segmentation by its probability (E-step)."""
        expected = np.zeros(len(self.log_probs))
        for indices, edges in self._lattices(words):
            forward = self._forward(edges)
            backward = self._backward(edges)
            for length, pieces in enumerate(edges, 1):
                end, word = np.nonzero(pieces != NO_PIECE)
                piece = pieces[end, word]
                log_joint = (
                    forward[end + 1 - length, word]
                    + self.log_probs[piece]
                    + backward[end + 1, word]
                )
                np.add.at(
                    expected,
                    piece,
                    counts[indices[word]] * np.exp(log_joint - forward[-1, word]),
                )
        expected[_FILLER_BYTE] = 0
        return expected

    def updated(self, counts: np.ndarray) -> PieceModel:
        """Return a model re-estimated from `counts`, using this one as a prior worth one pseudocount per piece."""
        smoothed = (counts + len(counts) * np.exp(self.log_probs))[:NO_PIECE]
        return replace(
            self, log_probs=np.append(np.log(smoothed / smoothed.sum()), -np.inf)
        )

    def _lattices(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Bucket words by length for vectorized processing, and yield each bucket's word indices and lattice edges.

        Lengths are rounded up to four significant bits so that long words, as in scripts without spaces, share buckets.
        """
        data, offsets = byte_view(
            pc.binary_join_element_wise(" ", words.cast(pa.string()), "")
        )
        lengths = np.diff(offsets)
        steps = 1 << np.maximum(np.log2(lengths).astype(np.int64) - 3, 0)
        padded_lengths = -(-lengths // steps) * steps
        for length in np.unique(padded_lengths):
            indices = np.flatnonzero(padded_lengths == length)
            byte_positions = np.arange(length)[:, None]
            word_bytes = data.take(offsets[indices] + byte_positions, mode="clip")
            word_bytes[byte_positions >= lengths[indices]] = _FILLER_BYTE
            yield indices, self._edges(word_bytes)

    def _edges(self, word_bytes: np.ndarray) -> np.ndarray:
        """Build the lattice edges: `edges[n - 1, t, w]` is the ID of the n-byte piece ending at `word_bytes[t, w]`."""
        data = word_bytes.ravel()
        n_words = word_bytes.shape[1]
        cursors = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        layers = []
        while len(cursors):
            branch_keys = 256 * nodes + data[cursors]
            branch_indices = np.minimum(
                np.searchsorted(self.branches, branch_keys), len(self.branches) - 1
            )
            exists = self.branches[branch_indices] == branch_keys
            cursors = cursors[exists]
            branch_indices = branch_indices[exists]
            layers.append(np.full(len(data), NO_PIECE, np.int32))
            layers[-1][cursors] = self.node_pieces[branch_indices]
            has_next = cursors + n_words < len(data)
            cursors = cursors[has_next] + n_words
            nodes = branch_indices[has_next] + 1
        return np.reshape(layers, (len(layers), *word_bytes.shape))

    def _forward(self, edges: np.ndarray) -> np.ndarray:
        """Compute the log of the total probability of all paths from the start to each node."""
        max_piece_length, length, n_words = edges.shape
        alpha = np.zeros((length + 1, n_words))
        for end in range(length):
            lookback = min(max_piece_length, end + 1)
            alpha[end + 1] = np.logaddexp.reduce(
                alpha[end::-1][:lookback] + self.log_probs[edges[:lookback, end]]
            )
        return alpha

    def _backward(self, edges: np.ndarray) -> np.ndarray:
        """Compute each node's backward log probability by running the forward pass on the reversed lattice."""
        reversed_edges = np.full_like(edges, NO_PIECE)
        for offset, pieces in enumerate(edges):
            reversed_edges[offset, offset:] = pieces[offset:][::-1]
        return self._forward(reversed_edges)[::-1]
