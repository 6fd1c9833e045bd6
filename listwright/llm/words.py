"""Batch tokenization. Tokens are dictionary-encoded, so each distinct token is stored and processed once."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from listwright.llm.arrays import (
    GOLDEN_GAMMA,
    byte_view,
    hash_strings,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_binary_array,
)

# Byte translation tables applied before splitting a text on ASCII whitespace.
IDENTITY_TABLE = bytes(range(256))
LOWER_CASE_TABLE = IDENTITY_TABLE.lower()
LOWER_CASE_NO_PUNCTUATION_TABLE = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_lowercase + string.digits
        else ord(" ")
    )
    for byte in LOWER_CASE_TABLE
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch: `ids` is a flat array of indices into the vocabulary `distinct`; `offsets` delimits texts."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, translation_table: bytes = LOWER_CASE_TABLE
    ) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace (space and tab through carriage return). Texts must not be null."""
        data, offsets = byte_view(texts)
        normalized = to_binary_array(
            np.frombuffer(data.tobytes().translate(translation_table), np.uint8),
            offsets,
        )
        trimmed = pc.ascii_trim_whitespace(normalized.view(pa.string()))
        # An empty text would yield one empty token, so replace it with null, which yields none.
        token_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = token_lists.flatten().dictionary_encode()
        lengths = token_lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.int64),
            lengths_to_offsets(lengths),
        )

    @property
    def per_text(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The text index of each entry in `ids`."""
        return offsets_to_parent_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct token."""
        return hash_strings(self.distinct)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, one per distinct token, over the token occurrences in each text."""
        return np.bincount(self.rows, values[self.ids], len(self.per_text)).astype(
            np.float64
        )

    def word_grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every word n-gram of length `size` within a text."""
        return _hash_ngrams(self.hashes[self.ids], self.rows, size)

    def subwords(self, sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ID and hash of each distinct token and each of its character n-grams.

        Tokens are padded with a space on each side to distinguish boundary n-grams from interior ones.
        """
        padded = pc.binary_join_element_wise(" ", self.distinct, " ", "")
        code_points = np.frombuffer(
            byte_view(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        parent_indices = offsets_to_parent_indices(
            lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        )
        ngrams = [
            _hash_ngrams(code_points.astype(np.uint64), parent_indices, size)
            for size in sizes
        ]
        token_ids, hashes = zip((np.arange(len(padded)), self.hashes), *ngrams)
        return np.concatenate(token_ids), np.concatenate(hashes)


def _hash_ngrams(
    values: np.ndarray, parent_indices: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    count = max(len(values) - size + 1, 0)
    hashes = np.full(count, size, np.uint64)
    for offset in range(size):
        hashes *= GOLDEN_GAMMA
        hashes += values[offset : offset + count]
    same_parent = parent_indices[:count] == parent_indices[size - 1 : size - 1 + count]
    return parent_indices[:count][same_parent], mix64(hashes[same_parent])
