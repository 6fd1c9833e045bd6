"""Byte-level BPE: encode texts to token ids with character spans, and decode ids to bytes and text.

A byte-level vocabulary maps each of the 256 byte values to a printable character. The tokenizers library
applies the merges; decoding inverts the byte mapping. A token may start or end inside a multi-byte
character, so token bytes are concatenated before being decoded as UTF-8.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length, lit, substring
from tokenizers import Tokenizer, models, pre_tokenizers

from listwright.llm.arrays import (
    byte_view,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    to_binary_array,
    top_bits,
)
from listwright.llm.batches import Columns, with_arrow_columns, sanitize_text

TOKEN_ID_DTYPE = np.dtype("<u4")
# Size limit of the per-worker chunk cache. There is no eviction: the first chunks seen include the frequent ones.
CACHE_BYTES = 24 << 20
CACHE_SLOT_BITS = 22
CHUNKS_PER_CALL = 64
ENCODED_SCHEMA = (
    "token_ids binary, n_tokens bigint, char_starts array<int>, char_ends array<int>"
)


def bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to a substitute from U+0100 upward."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitutes)
        for byte in range(256)
    ]


class _BytesCache:
    """A size-bounded cache with vectorized reads and writes. Keys and values are non-empty byte strings."""

    def __init__(self):
        self._entries = np.zeros(1 << CACHE_SLOT_BITS, np.int32)
        self._keys = self._values = pa.array([b""])

    def values_of(
        self, keys: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the value for each key, calling `compute` for cache misses. Keys must be distinct."""
        slots = top_bits(hash_strings(keys), CACHE_SLOT_BITS)
        entries = self._entries[slots]
        is_miss = pc.not_equal(self._keys.take(entries), keys).to_numpy(
            zero_copy_only=False
        )
        new_keys = keys.filter(is_miss)
        new_values = compute(new_keys)
        values = pc.replace_with_mask(self._values.take(entries), is_miss, new_values)
        if (
            sum(
                array.nbytes
                for array in (self._keys, self._values, new_keys, new_values)
            )
            <= CACHE_BYTES
        ):
            is_free_slot = entries[is_miss] == 0
            self._entries[slots[is_miss][is_free_slot]] = len(self._keys) + np.arange(
                is_free_slot.sum()
            )
            self._keys = pa.concat_arrays([self._keys, new_keys.filter(is_free_slot)])
            self._values = pa.concat_arrays(
                [self._values, new_values.filter(is_free_slot)]
            )
        return values


class ByteBpe:
    """A broadcastable BPE vocabulary. Each worker lazily builds its own tokenizer from it."""

    def __init__(self, definition: str):
        self.definition = definition
        self._memo = _BytesCache()

    @classmethod
    def load(cls, path: str) -> ByteBpe:
        """Load a vocabulary from a tokenizers `.json` file or a `.tiktoken` ranks file."""
        tokenizer = (
            _load_tokenizer_from_ranks(path)
            if path.endswith(".tiktoken")
            else Tokenizer.from_file(path)
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if (
            not is_byte_level
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer is not None
        ):
            raise ValueError(
                f"{path} is not a byte-level BPE vocabulary that leaves its input as it is"
            )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(tokenizer.to_str())

    def __reduce__(self):
        return type(self), (self.definition,)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Special tokens are encoded as plain text.

        Tokens never cross chunk boundaries, so each distinct chunk is tokenized only once.
        """
        data, offsets = byte_view(texts)
        splits = _find_chunk_boundaries(data, offsets)
        chunks = to_binary_array(data, splits).dictionary_encode()
        packed, bounds = byte_view(
            self._memo.values_of(chunks.dictionary, self._tokenize).take(chunks.indices)
        )
        return (
            packed.view(TOKEN_ID_DTYPE),
            bounds[np.searchsorted(splits, offsets)] // TOKEN_ID_DTYPE.itemsize,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to bytes. Out-of-vocabulary ids decode to U+FFFD."""
        data, bounds = byte_view(
            self._token_bytes.take(np.minimum(ids, len(self._token_bytes) - 1))
        )
        return to_binary_array(data, bounds[offsets])

    def spans(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end in its text, in code points. Tokens that share a character overlap."""
        char_counts, starts_mid_char = (table[ids] for table in self._character_counts)
        char_offsets = lengths_to_offsets(char_counts)
        ends = (
            char_offsets[1:] - np.repeat(char_offsets[offsets[:-1]], np.diff(offsets))
        ).astype(np.int32)
        return ends - char_counts - starts_mid_char, ends

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to bytes, with the replacement character as the last entry."""
        to_latin_1 = {
            ord(character): byte for byte, character in enumerate(bytes_to_unicode())
        }
        added = {
            token_id: token.content
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        tokens = [
            (
                added[token_id].encode()
                if token_id in added
                else token.translate(to_latin_1).encode("latin-1")
            )
            for token_id, token in enumerate(
                map(
                    self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
                )
            )
        ]
        return pa.array([*tokens, "\N{REPLACEMENT CHARACTER}".encode()], pa.binary())

    @cached_property
    def _character_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Per token id, the number of characters that start in the token and whether it starts mid-character."""
        data, offsets = byte_view(self._token_bytes)
        is_char_start = data & 0xC0 != 0x80
        return (
            np.add.reduceat(is_char_start, offsets[:-1], dtype=np.int32),
            ~is_char_start[offsets[:-1]],
        )

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        """Return packed ids per chunk, concatenating chunks that the pre-tokenizer is guaranteed to split again."""
        data, bounds = byte_view(chunks)
        can_concat = (
            _is_space_or_newline(data[bounds[:-1]])
            & _cannot_end_whitespace(data)[bounds[1:] - 1]
        )
        order = np.argsort(~can_concat, kind="stable")
        data, bounds = byte_view(chunks.take(order))
        input_bounds = np.concatenate(
            [bounds[: can_concat.sum() : CHUNKS_PER_CALL], bounds[can_concat.sum() :]]
        )
        inputs = to_binary_array(data, input_bounds).view(pa.string()).to_pylist()
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(inputs, 16)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )
        token_bounds = lengths_to_offsets(np.diff(byte_view(self._token_bytes)[1])[ids])
        return to_binary_array(ids, np.searchsorted(token_bounds, bounds)).take(
            np.argsort(order)
        )


def encode_texts(
    docs: DataFrame, vocabulary: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Add `token_ids` (little-endian unsigned 32-bit integers), `n_tokens`, `char_starts` and `char_ends`.

    Rows are encoded independently, with no truncation or shuffle. Null or empty text produces no tokens.
    Existing columns with the same names are overwritten.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array) -> Columns:
        return _build_encoded_columns(vocab_bc.value, *vocab_bc.value.encode(texts))

    return with_arrow_columns(docs, [sanitize_text(text_col)], encode, ENCODED_SCHEMA)


def encode_and_decode(
    docs: DataFrame, vocabulary: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Add the `encode_texts` columns, plus `decoded_bytes` for verifying that the round trip is lossless.

    Both steps share one Python worker per task; chaining `encode_texts` and `decode_tokens` would need two.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip(texts: pa.Array) -> Columns:
        ids, offsets = vocab_bc.value.encode(texts)
        return *_build_encoded_columns(
            vocab_bc.value, ids, offsets
        ), vocab_bc.value.decode(ids, offsets)

    return with_arrow_columns(
        docs,
        [sanitize_text(text_col)],
        round_trip,
        f"{ENCODED_SCHEMA}, decoded_bytes binary",
    )


def decode_tokens(
    df: DataFrame, vocabulary: ByteBpe, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add `decoded_bytes` and `decoded_text` for a column of token ids in the `encode_texts` format.

    If a sequence was truncated mid-character, the bytes stay exact and the text contains U+FFFD. Null input
    decodes as empty, and trailing bytes after the last complete id are ignored. Existing columns with the
    same names are overwritten.
    """
    vocab_bc = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(sequences: pa.Array) -> Columns:
        packed, offsets = byte_view(sequences)
        return [
            vocab_bc.value.decode(
                packed.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
            )
        ]

    ids = coalesce(token_ids_col, lit(b""))
    complete_ids = substring(
        ids, 1, length(ids) - length(ids) % TOKEN_ID_DTYPE.itemsize
    )
    decoded = with_arrow_columns(df, [complete_ids], decode, "decoded_bytes binary")
    return decoded.withColumn("decoded_text", sanitize_text("decoded_bytes"))


def _build_encoded_columns(
    vocabulary: ByteBpe, ids: np.ndarray, offsets: np.ndarray
) -> Columns:
    starts, ends = vocabulary.spans(ids, offsets)
    return (
        to_binary_array(ids, offsets),
        np.diff(offsets),
        to_list_array(starts, offsets),
        to_list_array(ends, offsets),
    )


def _load_tokenizer_from_ranks(path: str) -> Tokenizer:
    """Build a tokenizer that merges any adjacent pair forming a vocabulary token, lowest rank first."""
    byte_to_char = dict(enumerate(bytes_to_unicode()))
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
        for token, rank in lines
    }
    candidates = (
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
    )
    merges = [
        (left, right) for left, right in candidates if left in ranks and right in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the pre-tokenizer regex always splits, regardless of context.

    Boundaries fall between texts, before a space or newline not preceded by whitespace, and before a comma
    or period preceded by a-z. Missing a possible boundary is safe; it only makes a chunk longer.
    """
    before, after = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _cannot_end_whitespace(before) & _is_space_or_newline(after)
    is_boundary[1:-1] |= (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((after == ord(",")) | (after == ord(".")))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _cannot_end_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are guaranteed not to be the last byte of a whitespace character."""
    mask = data > ord(" ")
    # Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
    for byte in (0x80, 0x81, 0x9A, 0xC2):
        mask[1:] &= data[:-1] != byte
    return mask
