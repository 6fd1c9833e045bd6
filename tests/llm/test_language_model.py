"""Test the lattice against brute-force segmentation, and token counts against a reference implementation."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from listwright.llm import jobs
from listwright.llm.corpus import load, resolve_vocabulary_path
from listwright.llm.language_model import score_documents
from listwright.llm.lattice import END, PieceModel
from tests.comparison import rows
from tests.llm.texts import lower, split_words

SCORES = {
    b" ": -1.0,
    b"a": -2.0,
    b"b": -2.5,
    b" a": -1.5,
    b"ab": -3.0,
    b"aba": -3.5,
    b"bab": -2.0,
    "é".encode(): -4.0,
}
PIECES = [
    *(bytes([byte]) for byte in range(256)),
    *(piece for piece in SCORES if len(piece) > 1),
]
WORDS = [
    "a",
    "ab",
    "ba",
    "ababab",
    "éa",
    "xyz",
    "abéab",
    "x" * 29 + "aba",
    "x" * 30 + "abab",
]


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


def test_marginals_and_expected_counts_match_brute_force():
    model = PieceModel.of(SCORES)
    counts = np.arange(1, len(WORDS) + 1)
    marginals = []
    expected = np.zeros(len(model.log_probs))
    for word, count in zip(WORDS, counts):
        paths = list(enumerate_segmentations(f" {word}".encode()))
        path_probs = np.array([math.exp(model.log_probs[path].sum()) for path in paths])
        marginals.append(math.log(path_probs.sum()))
        for path, posterior in zip(paths, path_probs / path_probs.sum()):
            np.add.at(expected, path, count * posterior)
    assert model.log_marginals(pa.array(WORDS)) == pytest.approx(marginals)
    assert model.expected_counts(pa.array(WORDS), counts) == pytest.approx(expected)
    assert (
        counts @ model.updated(expected).log_marginals(pa.array(WORDS))
        > counts @ marginals
    )


def test_loaded_vocabulary_is_normalized_and_scores_real_words_higher():
    model = PieceModel.load(resolve_vocabulary_path("piece_bpe_32k.model"))
    real, scrambled, oversized = model.log_marginals(
        pa.array(["language", "gnlaeuag", "\x01😀" * 2000])
    )
    assert np.exp(model.log_probs).sum() == pytest.approx(1)
    assert real > scrambled > oversized > -math.inf


@pytest.mark.parametrize("common_words", [0, 50, 100_000])
def test_scores_match_reference_regardless_of_broadcast_size(
    documents, odd_texts, common_words
):
    model = PieceModel.of(SCORES)
    tokens = [[*split_words(lower(text)), None] for text in odd_texts]
    counts = Counter(
        token
        for n, doc_tokens in enumerate(tokens)
        if n % 3
        for token in doc_tokens * 2
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    docs = documents(odd_texts, "score", "row", "training", "rare")
    is_training = col("doc_id") % 3 > 0
    result = rows(
        score_documents(
            docs.union(docs),
            model,
            is_training,
            adaptation_steps=0,
            common_words=common_words,
        )
    )
    assert len(result) == 2 * len(tokens)
    for doc_id, *actual in result:
        doc_tokens = tokens[doc_id]
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens
        )
        marginal = (
            model.log_marginals(pa.array(doc_tokens[:-1], pa.string())).sum()
            + model.log_probs[END]
        )
        known_count = sum(token in counts for token in doc_tokens)
        assert actual == pytest.approx(
            [
                len(doc_tokens),
                known_count,
                counts.total(),
                base_score,
                marginal / math.log(10),
            ],
            rel=1e-9,
        )


def test_all_tokens_are_unknown_without_training_rows(table):
    docs = table("doc_id bigint, text string", (None, "a b"))
    [row] = score_documents(docs, PieceModel.of(SCORES), col("doc_id") > 0).collect()
    assert row[:5] == (None, 3, 0, 0, 0.0) and -math.inf < row.score < 0


def test_corpus_adaptation_improves_held_out_likelihood(spark, sample_dir):
    adapted = jobs.language_model_scores(spark, sample_dir).filter("held_out").collect()
    assert [row.doc_id for row in sorted(adapted)] == [
        n for n in range(1000) if zlib.crc32(b"%d" % n) % 10 == 0
    ]
    model = PieceModel.load(resolve_vocabulary_path("piece_bpe_32k.model"))
    docs = load(spark, sample_dir, "documents").filter(
        col("doc_id").isin([row.doc_id for row in adapted])
    )
    baseline = score_documents(docs, model, lit(False), adaptation_steps=0).collect()
    assert (
        0 > sum(row.score for row in adapted) > 0.8 * sum(row.score for row in baseline)
    )
