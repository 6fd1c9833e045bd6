"""Test near-duplicate groups against a brute-force pairwise comparison of full shingle sets."""

import itertools
import random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listwright.llm import corpus, jobs, near_duplicates, reference_sql, shingles
from listwright.llm.shingles import SimilarityConfig
from tests.comparison import assert_matches_sql, rows
from tests.llm.texts import WORDS, lower, split_words


def brute_force_near_duplicates(texts, threshold_percent):
    shingle_sets = []
    for words in (split_words(lower(text)) for text in texts):
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
                if words
            }
        )
    groups = {doc_id: {doc_id} for doc_id in range(len(texts))}
    for a, b in itertools.combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and 100 * overlap
            >= threshold_percent
            * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and b not in groups[a]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingle_sets[n]), min(groups[n]), n == min(groups[n]), 1)
        for n in range(len(texts))
    ]


def generate_edge_cases(rng):
    """Yield variants on both sides of the threshold, a transitive chain, texts sharing a passage, and exact duplicates."""

    def replace_random_words(words, num_edits):
        words = list(words)
        for position in rng.sample(range(len(words)), num_edits):
            words[position] = rng.choice(WORDS)
        return words

    for length, max_edits in ((30, 1), (150, 4), (900, 25)):
        base = rng.choices(WORDS, k=length)
        for _ in range(40):
            variant = replace_random_words(base, rng.randint(1, max_edits))
            yield from [variant, replace_random_words(variant, 1)][: rng.randint(1, 2)]
    long_text = rng.choices(WORDS, k=900)
    yield from (long_text[start : start + 200] for start in range(0, 700, 12))
    passage = rng.choices(WORDS, k=80)
    yield from (passage + rng.choices(WORDS, k=rng.randint(3, 40)) for _ in range(120))
    yield from [passage[:20]] * 200


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_brute_force_with_small_tiles(
    documents, odd_texts, as_if_large, monkeypatch, percent
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 15)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", 0)
    rng = random.Random(percent)
    texts = [
        *map(" ".join, generate_edge_cases(rng)),
        *odd_texts,
        odd_texts[-1][9_000:],
        None,
        "one",
    ]
    rng.shuffle(texts)
    docs = documents(texts, "digest", "sketch", "kept", "pivot")
    assert rows(
        near_duplicates.near_duplicate_groups(docs, SimilarityConfig(percent))
    ) == brute_force_near_duplicates(texts, percent)


def test_templated_and_edited_texts_below_threshold_are_pruned_before_tiling(
    documents, monkeypatch
):
    rng = random.Random(11)
    tiled_counts = []
    original_in_blocks = near_duplicates._in_blocks
    monkeypatch.setattr(
        near_duplicates,
        "_in_blocks",
        lambda members: tiled_counts.append(members.count())
        or original_in_blocks(members),
    )
    template = rng.choices(WORDS, k=84)
    text = rng.choices(WORDS, k=104)
    templated = [
        [*template, *(f"own{n}_{position}" for position in range(11))]
        for n in range(1000)
    ]
    edited = [
        [
            f"own{n}" if position % 30 == 10 else word
            for position, word in enumerate(text)
        ]
        for n in range(1000)
    ]
    groups = near_duplicates.near_duplicate_groups(
        documents(map(" ".join, templated + edited))
    )
    assert groups.filter("kept").count() == 2000 and tiled_counts == [0]


def test_threshold_is_inclusive_and_exact():
    hashes = np.arange(100)
    assert shingles.is_linked(hashes, hashes[:85], SimilarityConfig(85))
    assert not shingles.is_linked(hashes, hashes[:84], SimilarityConfig(85))


@settings(deadline=None)
@given(*[st.sets(st.integers(-15, 15), min_size=1)] * 2, st.integers(1, 12))
def test_mismatch_count_uses_bottom_k_of_union(left, right, size):
    expected = sum(
        (value in left) != (value in right) for value in sorted(left | right)[:size]
    )
    left_sketch, right_sketch = (
        np.array(sorted(values)[:size]) for values in (left, right)
    )
    assert shingles.count_union_mismatches(left_sketch, right_sketch[None], size) == [
        expected
    ]


def test_deduplication_keeps_one_full_row_per_group(table):
    text = " ".join(WORDS[:60])
    expected = [
        (None, text, 0),
        (1, text, 1),
        (3, None, 3),
        (4, "", 4),
        (5, "something else", 5),
    ]
    docs = table(
        "doc_id bigint, text string, kept int",
        *expected,
        expected[1],
        expected[4],
        (2, f"{text.title()} more", 2),
    )
    result = near_duplicates.drop_near_duplicates(docs)
    assert result.columns == docs.columns and rows(result) == expected


def test_job_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create("documents")
    assert_matches_sql(
        jobs.near_duplicates(spark, sample_dir),
        connection,
        reference_sql.NEAR_DUPLICATES_SQL,
    )
