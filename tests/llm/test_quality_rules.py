"""Test that quality metrics match a reference and the likelihood ratio separates prose from junk without Python UDFs."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from listwright.llm import jobs
from listwright.llm.corpus import load
from listwright.llm.quality_rules import apply_quality_rules, fit_log_ratios
from tests.comparison import rows
from tests.llm.texts import WORDS, generate_text, split_words


def measured(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return *counts, len(repeated), len(words) < 50 or 2 * len(repeated) > len(words)


def test_metrics_match_reference(spark, corpus_dir, odd_texts):
    unique_words = list(dict.fromkeys(WORDS))
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:15],
    ]
    texts = [*odd_texts, *map(" ".join, boundary_cases)]
    result = rows(
        jobs.quality_rule_verdicts(spark, corpus_dir(documents=enumerate(texts)))
    )
    assert [row[1:7] for row in result] == list(map(measured, texts))
    assert [row[6] for row in result[-4:]] == [True, False, False, True]
    # Without trusted documents, the verdict depends only on the base rules.
    assert all(
        kept != failed and log_ratio == 0 for *_, failed, kept, log_ratio in result
    )


def test_log_ratio_matches_unhashed_multinomials(documents, table):
    texts = ["a b a", "a b c c", "c c c c"]
    ngrams = [[*words, *zip(words, words[1:])] for words in map(str.split, texts)]
    raw_counts = Counter(sum(ngrams, []))
    trusted_counts = Counter(ngrams[0] + ngrams[1])

    def log_ratio(ngram):
        return math.log(trusted_counts[ngram] / trusted_counts.total()) - math.log(
            raw_counts[ngram] / raw_counts.total()
        )

    ratios = fit_log_ratios(
        documents(texts), table("doc_id bigint", 0, 1, 1, None), smoothing=1e-9
    )
    actual = [
        ratio
        for _, ratio in rows(
            apply_quality_rules(documents(texts), ratios).select("doc_id", "log_ratio")
        )
    ]
    assert actual == pytest.approx(
        [sum(map(log_ratio, doc_ngrams)) / len(doc_ngrams) for doc_ngrams in ngrams],
        abs=1e-5,
    )


def test_rejects_junk_passing_base_rules_and_keeps_unlabelled_prose(documents, table):
    rng = random.Random(6)
    texts = [
        (
            generate_text(rng, 200)
            if n % 5
            else generate_text(rng, 200).upper().replace(" ", "!! ")
        )
        for n in range(1000)
    ]
    docs = documents(texts, "kept", "n_words", "trusted", "hash")
    ratios = fit_log_ratios(
        docs, table("doc_id bigint", *(n for n in range(500) if n % 5))
    )
    verdicts = rows(
        apply_quality_rules(docs.union(docs), ratios).select(
            "doc_id", "base_failed", "kept"
        )
    )
    assert verdicts == [(n, False, n % 5 > 0) for n in range(1000) for _ in range(2)]


def test_job_keeps_high_quality_documents_without_python_udfs_or_shuffles(
    spark, sample_dir
):
    verdicts = jobs.quality_rule_verdicts(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        verdicts._jdf.queryExecution().executedPlan().toString(),
    )
    joined = verdicts.where("NOT base_failed").join(
        load(spark, sample_dir, "labels"), "doc_id", "left"
    )
    keep_rates = dict(rows(joined.groupBy("quality").agg(avg(col("kept").cast("int")))))
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.15 and keep_rates[None] > 0.85
