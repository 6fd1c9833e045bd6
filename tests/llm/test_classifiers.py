"""Tests that the quality and toxicity classifiers generalize to held-out documents. The insults are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg

from listwright.llm import jobs, toxicity
from listwright.llm.corpus import bounded_sample, in_fold, load, with_deduplicated_text
from listwright.llm.quality_classifier import score_quality, train_quality_model
from tests.comparison import rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text

INSULTS = [
    stem + suffix for stem in ("zyxq", "wuhj") for suffix in ("a", "el", "ost", "ing")
]


def positive_rates(scores_df, labels_df, label_column):
    """Return the true positive rate and false positive rate on held-out documents."""
    rates_df = (
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy(label_column)
        .agg(avg("predicted"))
    )
    return [rate for _, rate in sorted(rows(rates_df), reverse=True)]


def test_quality_on_held_out_documents(spark, large_dir):
    tpr, fpr = positive_rates(
        jobs.quality_scores(spark, large_dir),
        load(spark, large_dir, "labels"),
        "quality",
    )
    assert tpr > 0.99 and fpr < 0.05


def test_toxicity_on_held_out_documents(spark, large_dir):
    high_quality_labels_df = load(spark, large_dir, "labels").filter("quality = 1")
    tpr, fpr = positive_rates(
        jobs.toxicity_scores(spark, large_dir), high_quality_labels_df, "toxic"
    )
    assert tpr > 0.92 and fpr < 0.01


@pytest.mark.parametrize(
    ("job", "fold", "folds"),
    [(jobs.quality_scores, 0, 5), (jobs.toxicity_scores, 1, 3)],
)
def test_scores_ignore_held_out_labels_other_columns_and_row_order(
    spark, sample_dir, corpus_dir, job, fold, folds
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    docs = rows(load(spark, sample_dir, "documents").select("doc_id", "text"))
    labels = [
        (n, q ^ is_held_out(n), t ^ is_held_out(n))
        for n, q, t in rows(load(spark, sample_dir, "labels"))
    ]
    scores = rows(job(spark, sample_dir))
    assert scores == rows(job(spark, corpus_dir(documents=docs[::-1], labels=labels)))
    assert all(
        held_out == is_held_out(doc_id) and 0 <= score <= 1
        for doc_id, held_out, score, _ in scores
    )


def test_quality_model_respects_training_limits_and_scores_edge_cases(
    documents, table, odd_texts
):
    rng = random.Random(4)
    texts = [
        generate_text(rng, 40) if n % 2 else f"{generate_text(rng, 1)} " * 40
        for n in range(200)
    ]
    docs_df = documents([*texts, *odd_texts], "score", "label", "bytes")
    is_prose = [0, 1] * 100 + [int(text not in EDGE_CASE_TEXTS) for text in odd_texts]
    labels_df = table(
        "doc_id bigint, quality int",
        *enumerate(is_prose),
        (999, 0),
        (None, 1),
        (1, None),
        (3, 1),
    )
    model = train_quality_model(docs_df, labels_df, max_examples=150, max_bytes=100_000)
    scores = rows(
        score_quality(docs_df.union(docs_df), model).select("doc_id", "score")
    )
    assert scores[::2] == scores[1::2] and all(0 <= score <= 1 for _, score in scores)
    assert all((score > 0.5) == n % 2 for n, score in scores[:400])
    untrained_model = train_quality_model(docs_df, labels_df, max_bytes=0)
    assert rows(score_quality(docs_df, untrained_model).select("score").distinct()) == [
        (0.5,)
    ]


def test_sample_deduplicates_hot_id_without_displacing_other_ids(table):
    duplicates = [
        (doc_id, f"version {n:03}") for doc_id in (7, None) for n in range(30)
    ]
    docs_df = table(
        "doc_id bigint, text string", *[(n, None) for n in range(40)], *duplicates
    )
    sample_df = with_deduplicated_text(
        bounded_sample(docs_df.select("doc_id"), 40), docs_df
    )
    assert rows(sample_df) == [(n, "version 029" if n == 7 else "") for n in range(40)]


def test_null_id_is_excluded_from_folds(table):
    assert rows(table("doc_id bigint", None).select(in_fold(0, 1))) == [(False,)]


def test_conflicting_labels_produce_low_confidence_scores(documents, table):
    docs_df = documents(["a", "a", "b b b", "b b b"] * 100)
    model = train_quality_model(
        docs_df, table("doc_id bigint, quality int", *[(n, n % 2) for n in range(400)])
    )
    assert all(0.2 < row.score < 0.8 for row in score_quality(docs_df, model).collect())


def test_detects_unlabelled_toxic_documents(documents, table, odd_texts):
    rng = random.Random(5)
    texts = [
        f"{generate_text(rng, 60)} {' '.join(rng.sample(INSULTS, 2)) if n % 8 == 0 else ''}"
        for n in range(1600)
    ]
    positives_df = table("doc_id bigint", *range(0, 1600, 16), 0, None)
    model = toxicity.train_toxicity_model(
        documents(texts, "toxic"), positives_df, prior=1 / 8
    )
    eval_texts = [*texts, *odd_texts, f"{odd_texts[-1]} ZYXQEL! wuhjing"]
    flagged_df = toxicity.score_toxicity(documents(eval_texts, "score"), model).filter(
        "score >= 0.7"
    )
    assert [doc_id for (doc_id,) in rows(flagged_df.select("doc_id"))] == [
        *range(0, 1600, 8),
        len(eval_texts) - 1,
    ]


def test_toxicity_scores_are_low_without_positive_labels(documents, table, odd_texts):
    docs_df = documents(odd_texts[:12])
    model = toxicity.train_toxicity_model(
        docs_df.union(docs_df), table("doc_id bigint"), prior=0.1
    )
    [(score,)] = rows(
        toxicity.score_toxicity(docs_df, model).select("score").distinct()
    )
    assert score < 0.1


def test_overfitting_does_not_drive_negative_class_risk_below_zero():
    # Each example has a unique feature, so an unconstrained risk estimator would converge to -prior.
    is_positive = np.arange(200) < 100
    indices = np.arange(200)
    weights, bias = toxicity.minimize_risk(
        indices, indices, is_positive, size=200, prior=0.4, steps=400, penalty=0
    )
    scores = 1 / (1 + np.exp(-weights - bias))
    assert scores[~is_positive].mean() - 0.4 * scores[is_positive].mean() > -0.05
