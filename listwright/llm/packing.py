"""Sequence packing that groups topically related documents into the same training sequence.

The corpus is partitioned into equal-sized shards, with documents that share vocabulary routed together. Each
shard has its own BM25 index. A seed document starts a sequence, and its unused nearest neighbours fill the
rest in descending score order. The document that overflows is split and seeds the next sequence, so only
the last sequence of a shard needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from listwright.llm.arrays import (
    byte_view,
    hash_spans,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_binary_array,
    slice_by_size,
    top_bits,
)
from listwright.llm.batches import (
    SLICE_BYTES,
    Columns,
    with_arrow_columns,
    map_groups,
    sum_vectors,
    sanitize_text,
)
from listwright.llm.bm25 import TERM_BITS, Bm25Index, CorpusStatistics, count_terms
from listwright.llm.byte_bpe import TOKEN_ID_DTYPE, ByteBpe
from listwright.llm.words import LOWER_CASE_NO_PUNCTUATION_TABLE, TokenizedTexts

ROUTING_KEY_BITS = 18
# Shorter words are mostly stop words, which carry little information about the topic.
ROUTING_WORD_BYTES = 8
# Per-row overhead on top of the text size; this bounds the number of empty documents in a shard.
ROW_BYTES = 256
PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def pack_sequences(
    docs: DataFrame,
    tokenizer: ByteBpe,
    *,
    window: int = 2048,
    end_id: int = 1,
    shard_bytes: int = 6 << 20,
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces that fill sequences of `window` tokens.

    Returns one row per piece: `doc_id`, `start` within the document, `length`, `token_ids` (little-endian
    unsigned 32-bit integers), `doc_tokens`, `sequence_id` and `offset` within the sequence. Sequence ids
    are unique but not consecutive. The texts are shuffled once, and the result does not depend on how the
    input is partitioned or ordered.

    A null or empty text produces only the end token. Every row is packed, including duplicates and rows with
    a null `doc_id`. Ties between neighbours are broken by ascending `doc_id`. Other columns are ignored,
    and an empty input produces no pieces.
    """
    if window < 1:
        raise ValueError(f"a sequence must hold at least one token, got {window}")
    texts_df = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text(text).alias("text")
    )
    sc = docs.sparkSession.sparkContext
    stats_bc, routing_table_bc = map(
        sc.broadcast, _compute_corpus_statistics(texts_df, shard_bytes)
    )
    tokenizer_bc = sc.broadcast(tokenizer)

    def assign_shards(batch: pa.Array, salts: pa.Array) -> Columns:
        return [routing_table_bc.value.shards(batch, salts.to_numpy())]

    def pack(shard: pa.RecordBatch) -> Columns:
        return _pack_shard(shard, tokenizer_bc.value, stats_bc.value, window, end_id)

    sharded_df = with_arrow_columns(
        texts_df,
        [col("text"), xxhash64("doc_id", "text")],
        assign_shards,
        "shard bigint",
    )
    return map_groups(sharded_df, "shard", pack, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, *, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one training row per sequence: `sequence_id`, `length`, the `offsets` of its pieces, and `token_ids`.

    Token ids are padded to `window`, unless the length is a power of two and can be batched without padding.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "token_ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(
        ids,
        lit(window * TOKEN_ID_DTYPE.itemsize),
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    token_ids = (
        when(bit_count("length") == 1, ids).otherwise(padded_ids).alias("token_ids")
    )
    return sequences_df.select(
        "sequence_id", "length", col("pieces.offset").alias("offsets"), token_ids
    )


@dataclass(frozen=True)
class _RoutingTable:
    """Cumulative corpus size by routing key: key r covers the byte range `offsets[r]` to `offsets[r + 1]`."""

    offsets: np.ndarray
    shard_bytes: int

    def shards(self, texts: pa.Array, salts: np.ndarray) -> np.ndarray:
        """Return each text's shard id. Small keys share a shard; skewed keys are salted across as many as they fill."""
        routing_keys = _compute_routing_keys(texts)
        start = self.offsets[routing_keys]
        end = self.offsets[routing_keys + 1]
        return (start + salts % np.maximum(end - start, 1)) // self.shard_bytes


def _split_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.split(texts, LOWER_CASE_NO_PUNCTUATION_TABLE)


def _compute_routing_keys(texts: pa.Array) -> np.ndarray:
    """MinHash each text's long-word prefixes. Two texts share a key with probability equal to their Jaccard similarity."""
    data, offsets = byte_view(texts)
    is_word_start = np.append(True, data <= ord(" "))
    is_word_start[offsets] = True
    bounds = np.flatnonzero(is_word_start)
    starts = bounds[:-1][np.diff(bounds) > ROUTING_WORD_BYTES]
    hashes = hash_spans(data, starts, np.full(len(starts), ROUTING_WORD_BYTES))
    min_hashes = np.full(len(texts), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(
        min_hashes, offsets_to_parent_indices(np.searchsorted(starts, offsets)), hashes
    )
    # Use the low 32 bits, because the high bits of a minimum are mostly zero.
    return top_bits(min_hashes << np.uint64(32), ROUTING_KEY_BITS)


def _compute_corpus_statistics(
    texts_df: DataFrame, shard_bytes: int
) -> tuple[CorpusStatistics, _RoutingTable]:
    """Compute corpus totals, document frequencies and bytes per routing key in a single pass."""
    bounds = np.cumsum([2, 1 << TERM_BITS, 1 << ROUTING_KEY_BITS])

    def accumulate(acc: np.ndarray, batch: pa.Array) -> None:
        totals, doc_frequencies, bytes_per_key = np.split(acc, bounds[:-1])
        words = _split_words(batch)
        totals += len(batch), len(words.ids)
        np.add.at(doc_frequencies, count_terms(words)[1], 1)
        np.add.at(
            bytes_per_key,
            _compute_routing_keys(batch),
            np.diff(byte_view(batch)[1]) + ROW_BYTES,
        )

    totals, doc_frequencies, bytes_per_key = np.split(
        sum_vectors(texts_df.select("text"), accumulate, bounds[-1]), bounds[:-1]
    )
    return CorpusStatistics.of(*totals, doc_frequencies), _RoutingTable(
        lengths_to_offsets(bytes_per_key), shard_bytes
    )


def _pack_shard(
    shard: pa.RecordBatch,
    tokenizer: ByteBpe,
    stats: CorpusStatistics,
    window: int,
    end_id: int,
) -> Columns:
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    # Use smaller slices than elsewhere, because the shard and its index are also held in memory.
    slices = list(slice_by_size(np.diff(byte_view(shard["text"])[1]), SLICE_BYTES // 2))
    index = _build_bm25_index(shard["text"], slices, stats)
    token_ids = [
        ids
        for row_slice in slices
        for ids in _tokenize(shard["text"][row_slice], tokenizer, end_id)
    ]
    doc_lengths = np.array([len(ids) for ids in token_ids])
    order = np.fromiter(_retrieval_order(index, doc_lengths, window), np.int64)

    # Concatenate the documents in retrieval order and start a new piece at every document or sequence boundary.
    doc_starts = lengths_to_offsets(doc_lengths[order])
    piece_offsets = np.union1d(doc_starts, np.arange(0, doc_starts[-1], window))
    doc_positions = np.searchsorted(doc_starts, piece_offsets[:-1], "right") - 1
    return (
        shard["doc_id"].take(order[doc_positions]),
        piece_offsets[:-1] - doc_starts[doc_positions],
        np.diff(piece_offsets),
        to_binary_array(
            np.concatenate([token_ids[doc] for doc in order]), piece_offsets
        ),
        doc_lengths[order[doc_positions]],
        shard["shard"][0].as_py() << 32 | piece_offsets[:-1] // window,
        piece_offsets[:-1] % window,
    )


def _tokenize(texts: pa.Array, tokenizer: ByteBpe, end_id: int) -> list[np.ndarray]:
    """Return the token ids of each text, with the end token appended."""
    ids, offsets = tokenizer.encode(texts)
    return np.split(
        np.insert(ids, offsets[1:], end_id),
        lengths_to_offsets(np.diff(offsets) + 1)[1:-1],
    )


def _build_bm25_index(
    texts: pa.Array, slices: list[slice], stats: CorpusStatistics
) -> Bm25Index:
    def build_postings(row_slice: slice) -> tuple[np.ndarray, ...]:
        rows, terms, counts = count_terms(_split_words(texts[row_slice]))
        return rows + row_slice.start, terms, counts

    return Bm25Index(
        len(texts), *map(np.concatenate, zip(*map(build_postings, slices))), stats
    )


def _retrieval_order(
    index: Bm25Index, doc_lengths: np.ndarray, window: int
) -> Iterator[int]:
    """Yield each document index once, in packing order.

    A seed is followed by its top-scoring unused neighbours until the sequence is full. The last of them
    becomes the next seed.
    """
    unused = np.ones(len(doc_lengths), bool)
    scores = np.zeros(len(doc_lengths))
    sequence_length = 0
    for _ in range(len(doc_lengths)):
        top_doc = scores.argmax()
        is_neighbour = scores[top_doc] > 0
        next_doc = top_doc if is_neighbour else unused.argmax()
        yield next_doc
        unused[next_doc], scores[next_doc] = False, 0
        sequence_length += doc_lengths[next_doc]
        if sequence_length >= window or not is_neighbour:
            scores = index.scores(next_doc) * unused
            sequence_length = sequence_length % window
