"""Test that sequence packing uses each token exactly once, fills sequences, and groups related documents."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from listwright.llm import bm25, jobs
from listwright.llm.byte_bpe import ByteBpe
from listwright.llm.corpus import load, resolve_vocabulary_path
from listwright.llm.packing import assemble_sequences, pack_sequences
from listwright.llm.words import TokenizedTexts
from tests.comparison import rows
from tests.llm.texts import generate_text, generate_vocabulary


@pytest.fixture(scope="module")
def codec():
    return ByteBpe.load(resolve_vocabulary_path("byte_bpe_50k.json"))


def sequence_lengths(chunks):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return lengths


def test_chunks_cover_each_token_once_and_fill_sequences(
    spark, sample_dir, corpus_dir, odd_texts
):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for data_dir in (sample_dir, corpus_dir(documents=enumerate(odd_texts))):
        texts = dict(rows(load(spark, data_dir, "documents").select("doc_id", "text")))
        ids = {
            n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            for n, text in texts.items()
        }
        chunks = sorted(jobs.packed_sequences(spark, data_dir).collect())
        packed_counts = Counter()
        for chunk in chunks:
            assert (chunk.start, chunk.doc_tokens) == (
                packed_counts[chunk.doc_id],
                len(ids[chunk.doc_id]),
            )
            packed_counts[chunk.doc_id] += chunk.length
            assert chunk.ids_crc32 == zlib.crc32(
                np.array(
                    ids[chunk.doc_id][chunk.start : packed_counts[chunk.doc_id]], "<u4"
                )
            )
        assert packed_counts == {
            doc_id: len(token_ids) for doc_id, token_ids in ids.items()
        }
        assert set(sorted(sequence_lengths(chunks).values())[1:]) == {2048}


def test_packing_groups_documents_by_topic_regardless_of_input_order(documents, codec):
    rng = random.Random(2)
    topic_words = [generate_vocabulary(seed, 40) for seed in range(1, 11)]
    docs = documents(
        [
            f"{generate_text(rng, 20)} {generate_text(rng, 30, topic_words[n % 10])}"
            for n in range(400)
        ]
    )
    chunks = pack_sequences(docs, codec, window=512)
    topics_by_sequence = defaultdict(set)
    for chunk in chunks.collect():
        topics_by_sequence[chunk.sequence_id].add(chunk.doc_id % 10)
    assert sum(len(topics) == 1 for topics in topics_by_sequence.values()) > 0.75 * len(
        topics_by_sequence
    )
    assert rows(pack_sequences(docs.repartition(5), codec, window=512)) == rows(chunks)


def test_large_duplicate_group_is_balanced_across_shards(documents, codec):
    docs = documents(
        ["the very same wording again"] * 3000, "shard", "length", "offset"
    )
    chunks = (
        pack_sequences(docs, codec, window=64, shard_bytes=60_000)
        .filter("start = 0")
        .collect()
    )
    docs_per_shard = Counter(chunk.sequence_id >> 32 for chunk in chunks)
    assert (
        len(chunks) == 3000
        and len(docs_per_shard) > 10
        and max(docs_per_shard.values()) < 300
    )


def test_packs_duplicate_rows_and_null_ids(table, codec):
    docs = table("doc_id bigint, text string", (1, "a b"), (1, "a b"), (None, None))
    chunks = pack_sequences(docs, codec, window=4).collect()
    assert sorted(sequence_lengths(chunks).values()) == [3, 4]
    assert [chunk.token_ids for chunk in chunks if chunk.doc_id is None] == [
        b"\x01\0\0\0"
    ]


@pytest.mark.parametrize(
    ("window", "last"), [(5, [64, 1, 64, 1]), (6, [1, 64, 1, 9, 9, 9])]
)
def test_pads_only_non_power_of_two_lengths(documents, codec, window, last):
    chunks = pack_sequences(documents(["", "a", "a", "a", "a"]), codec, window=window)
    full, partial = rows(assemble_sequences(chunks, window=window, pad_id=9))
    assert full[1:3] == (window, [0, *range(1, window, 2)])
    assert np.frombuffer(partial[3], "<u4").tolist() == last


def test_index_scores_match_bm25_formula():
    rng = random.Random(3)
    texts = [generate_text(rng, rng.randint(0, 25)) for _ in range(40)]
    bags = [Counter(text.split()) for text in texts]
    words = TokenizedTexts.split(pa.array(texts))
    postings = bm25.count_terms(words)
    doc_freqs = np.bincount(postings[1], minlength=1 << bm25.TERM_BITS)
    index = bm25.Bm25Index(
        40, *postings, bm25.CorpusStatistics.of(40, len(words.ids), doc_freqs)
    )

    def score_term(word, bag):
        doc_freq = sum(word in other for other in bags)
        length_norm = 1.2 * (0.25 + 0.75 * bag.total() * 40 / len(words.ids))
        return (
            math.log(1 + (40 - doc_freq + 0.5) / (doc_freq + 0.5))
            * bag[word]
            * 2.2
            / (bag[word] + length_norm)
        )

    for query_doc in range(40):
        expected = [
            sum(score_term(word, bag) for word in bags[query_doc]) for bag in bags
        ]
        assert np.delete(index.scores(query_doc), query_doc) == pytest.approx(
            np.delete(expected, query_doc), rel=1e-5
        )
