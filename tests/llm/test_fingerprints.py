"""Test feature selection against a reference implementation, and digest similarity against text overlap."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from listwright.llm import fingerprints
from listwright.llm.arrays import byte_view
from listwright.llm.fingerprints import (
    add_fingerprints,
    add_similarity,
    compute_digests,
    digest_similarity,
    compute_rarity_ranks,
)
from tests.comparison import rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text

RANKS = np.random.default_rng(0).permutation(fingerprints.ENTROPY_CLASSES)


def test_entropy_and_features_match_reference_across_blocks(monkeypatch):
    monkeypatch.setattr(fingerprints, "_BLOCK", 256)
    rng = random.Random(8)
    texts = [
        generate_text(rng, length).encode() for length in (300, 0, 3, 9, 12, 150)
    ] + [b"-" * 200]
    data, offsets = byte_view(pa.array(texts))
    classes = fingerprints.compute_entropy_classes(data, offsets)
    expected = []
    for text, offset in zip(texts, offsets):
        windows = [text[start : start + 32] for start in range(len(text) - 31)]
        entropies = [
            -sum(n / 32 * math.log2(n / 32) for n in Counter(window).values())
            for window in windows
        ]
        text_classes = classes[offset : offset + len(windows)]
        assert text_classes == pytest.approx(
            [200 * entropy - 0.5 for entropy in entropies], abs=0.51
        )
        votes = Counter(
            start + RANKS[text_classes[start : start + 32]].argmin()
            for start in range(len(windows) - 31)
        )
        feature_starts = sorted(start for start, count in votes.items() if count >= 8)
        expected += [offset + start for start in feature_starts or [0] if text]
    assert fingerprints.select_features(data, offsets, RANKS).tolist() == expected


@pytest.mark.parametrize("length", [400, 4_000, 40_000])
def test_similarity_reflects_text_overlap(length):
    rng = random.Random(length)
    text = generate_text(rng, length)
    other = generate_text(rng, length)
    half = len(text) // 2
    original, *variants = compute_digests(
        pa.array([text, other[:100] + text, text[:half] + other[half:], other]), RANKS
    ).to_pylist()
    shifted, half_overlap, unrelated = (
        digest_similarity(original, digest) for digest in variants
    )
    assert shifted > 0.85 and 0.35 < half_overlap < 0.65 and unrelated < 0.02
    assert digest_similarity(variants[1], original) == pytest.approx(half_overlap)


def reference_similarity(left, right):
    filter_chains = [
        [
            int.from_bytes(digest[start : start + 256])
            for start in range(0, len(digest), 256)
        ]
        for digest in (left, right)
    ]

    def containment(bloom, other):
        expected_overlap = bloom.bit_count() * other.bit_count() / 2048
        stddev = math.sqrt(
            expected_overlap
            * (1 - bloom.bit_count() / 2048)
            * (1 - other.bit_count() / 2048)
        )
        excess = (bloom & other).bit_count() - expected_overlap
        return (
            excess / (bloom.bit_count() - expected_overlap)
            if excess > 4.5 * stddev + 2.5
            else 0
        )

    weighted = [
        (
            bloom.bit_count(),
            min(sum(containment(bloom, other) for other in other_chain), 1),
        )
        for chain, other_chain in (filter_chains, filter_chains[::-1])
        for bloom in chain
    ]
    return (
        1.0
        if left == right
        else sum(bits * score for bits, score in weighted)
        / sum(bits for bits, _ in weighted)
    )


def test_blockwise_similarity_matches_reference(monkeypatch):
    monkeypatch.setattr(fingerprints, "_FILTER_PAIRS", 7)
    text = generate_text(random.Random(11), 5_000)
    digests = compute_digests(
        pa.array(
            [
                "",
                "short",
                text,
                text[:900],
                text[700:9_000],
                text[9_000:] + text[:9_000],
            ]
        ),
        RANKS,
    )
    pairs = [
        (left, right) for left in digests.to_pylist() for right in digests.to_pylist()
    ]
    actual = fingerprints.digest_similarities(*map(pa.array, zip(*pairs)))
    assert actual == pytest.approx([reference_similarity(*pair) for pair in pairs])


def test_rejects_truncated_digest():
    with pytest.raises(ValueError, match="whole filters"):
        digest_similarity(bytes(256), bytes(100))


def test_rare_entropies_rank_first_and_padding_last(documents):
    texts = [generate_text(random.Random(9), 5000), "=" * 40]
    ranks = compute_rarity_ranks(documents(texts))
    counts = np.bincount(
        fingerprints.compute_entropy_classes(*byte_view(pa.array(texts)))
    )[:-1]
    assert sorted(ranks) == list(range(len(counts)))
    assert (
        np.diff(counts[np.argsort(ranks)][: -fingerprints.MIN_ENTROPY_CLASS]) >= 0
    ).all()
    assert ranks[0] == len(counts) - 1
    assert sorted(compute_rarity_ranks(documents([]))) == sorted(ranks)


def test_digest_depends_only_on_text(documents, odd_texts):
    docs = documents(odd_texts, "fingerprint")
    actual = rows(
        add_fingerprints(docs.union(docs).repartition(3), RANKS).select(
            "doc_id", "fingerprint"
        )
    )
    expected = [
        (n, compute_digests(pa.array([text or ""]), RANKS)[0].as_py())
        for n, text in enumerate(odd_texts)
    ]
    assert actual[::2] == actual[1::2] == expected
    assert [len(digest) for _, digest in expected[:4]] == [0, 0, 256, 256]
    assert add_fingerprints(documents([]), RANKS).collect() == []


def test_similarity_of_edge_case_texts(table):
    texts = table(
        "a string, b string, alike int",
        *[(a, b, 0) for a in EDGE_CASE_TEXTS for b in EDGE_CASE_TEXTS],
    )
    result = add_similarity(
        add_fingerprints(texts, RANKS, {"one": "a", "other": "b"}),
        "one",
        {"alike": "other"},
    )
    assert all(
        row.alike == ((row.a or "") == (row.b or "")) for row in result.collect()
    )
    assert rows(
        add_similarity(table("a binary, b binary", (None, b"")), "a", {"alike": "b"})
    ) == [(None, b"", 1.0)]
