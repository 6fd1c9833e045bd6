"""Score documents by marginal probability under a subword unigram model, with a word unigram baseline.

Subword pieces never cross word boundaries, so a document's lattice is the concatenation of its word lattices.
Each distinct word in the corpus is therefore scored once. Scores for the most frequent words are broadcast,
and only rare words are joined back to their documents, which avoids skew from hot join keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    inline,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from listwright.functions.columns import null_as_false, total
from listwright.llm.arrays import count_pairs, to_list_array, lengths_to_offsets
from listwright.llm.batches import (
    Columns,
    Slices,
    with_arrow_columns,
    map_slices,
    sum_vectors,
    sanitize_text,
)
from listwright.llm.lattice import END, PieceModel
from listwright.llm.words import TokenizedTexts
from listwright.sources.workspace import stage

# Longer words are never broadcast, which bounds the broadcast size in bytes as well as rows.
MAX_COMMON_WORD_BYTES = 48
# Per-word columns that are summed over all word occurrences in a document.
_SUMMED_COLUMNS = ("n_known", "base_score", "score")


def score_documents(
    docs: DataFrame,
    model: PieceModel,
    training: Column,
    *,
    adaptation_steps: int = 1,
    smoothing: float = 0.1,
    common_words: int = 200_000,
    text_col: str = "text",
) -> DataFrame:
    """Score the full text of every document, training on the rows where `training` is true.

    Each text is tokenized into words, with A-Z lowercased, plus one end token. The result has one row
    per input row, including duplicates, with `doc_id` and:

    - `n_tokens`, the token count, and `n_known`, how many of those tokens occur in the training set;
    - `train_tokens`, the number of tokens in the training set;
    - `base_score`, the log10 probability under a word unigram model with additive `smoothing`;
    - `score`, the log10 probability under `model`, marginalized over all segmentations.

    The piece vocabulary is fixed. Its probabilities are first fitted to the training words with
    `adaptation_steps` iterations of expectation maximization; with 0 steps or no training rows they are
    used as given. At most `common_words` words are broadcast, which does not affect the result. Text that
    is null or has no words is scored as just the end token. Other columns are ignored, and empty input
    returns an empty result.
    """
    texts = docs.select(
        "doc_id",
        sanitize_text(text_col).alias("text"),
        null_as_false(training).alias("training"),
    )
    word_counts = stage(_count_words(texts), "word-counts")
    n_end_tokens = texts.filter("training").count()
    n_words, n_distinct = word_counts.agg(
        total("trained"), count_if(col("trained") > 0)
    ).first()
    train_tokens = n_words + n_end_tokens
    smoothed_total = train_tokens + smoothing * (n_distinct + (n_end_tokens > 0) + 1)

    for _ in range(adaptation_steps):
        model = _adapt_piece_model(model, word_counts, n_end_tokens)
    baseline_cols = {
        "n_known": (col("trained") > 0).cast("bigint"),
        "base_score": log10((col("trained") + smoothing) / smoothed_total),
    }
    word_scores = stage(
        _with_lattice_score(word_counts, model).withColumns(baseline_cols),
        "word-scores",
    )

    return _sum_word_scores(texts, word_scores, common_words).select(
        "doc_id",
        (col("n_words") + 1).alias("n_tokens"),
        (col("n_known") + int(n_end_tokens > 0)).alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            col("base_score") + math.log10((n_end_tokens + smoothing) / smoothed_total)
        ).alias("base_score"),
        (col("score") + float(model.log_probs[END]) / math.log(10)).alias("score"),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Count each `word` across all texts (`occurrences`) and across training texts (`trained`)."""

    def count(slices: Slices) -> Iterator[Columns]:
        for batch, is_training in slices:
            words = TokenizedTexts.split(batch)
            train_ids = words.ids[
                is_training.to_numpy(zero_copy_only=False)[words.rows]
            ]
            yield words.distinct, *(
                np.bincount(ids, minlength=len(words.distinct))
                for ids in (words.ids, train_ids)
            )

    partial = map_slices(
        texts.select("text", "training"),
        count,
        "word string, occurrences bigint, trained bigint",
    )
    return partial.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("occurrences", "trained"))
    )


def _adapt_piece_model(
    model: PieceModel, words: DataFrame, n_end_tokens: int
) -> PieceModel:
    model_bc = words.sparkSession.sparkContext.broadcast(model)

    def accumulate(expected: np.ndarray, batch: pa.Array, counts: pa.Array) -> None:
        expected += model_bc.value.expected_counts(batch, counts.to_numpy())

    expected = sum_vectors(
        words.filter("trained > 0").select("word", "trained"),
        accumulate,
        len(model.log_probs),
        np.float64,
    )
    expected[END] = n_end_tokens
    return model.updated(expected)


def _with_lattice_score(words: DataFrame, model: PieceModel) -> DataFrame:
    model_bc = words.sparkSession.sparkContext.broadcast(model)
    return with_arrow_columns(
        words,
        [col("word")],
        lambda batch: [model_bc.value.log_marginals(batch) / math.log(10)],
        "score double",
    )


def _is_common(word_scores: DataFrame, limit: int) -> Column:
    """Return a predicate that matches at most `limit` of the most frequent short words."""
    is_short = octet_length("word") <= MAX_COMMON_WORD_BYTES
    frequency_bucket = floor(4 * log2("occurrences"))
    histogram = sorted(
        word_scores.filter(is_short).groupBy(frequency_bucket).count().collect(),
        reverse=True,
    )
    n_buckets = np.count_nonzero(np.cumsum([count for _, count in histogram]) <= limit)
    return (
        is_short & (frequency_bucket >= histogram[n_buckets - 1][0])
        if n_buckets
        else lit(False)
    )


def _sum_word_scores(
    texts: DataFrame, word_scores: DataFrame, common_words: int
) -> DataFrame:
    """Return `doc_id`, `n_words` and the summed word scores for each row of `texts`."""
    is_common = _is_common(word_scores, common_words)
    common_bc = texts.sparkSession.sparkContext.broadcast(
        word_scores.filter(is_common).toArrow().combine_chunks()
    )

    def sum_common(batch: pa.Array) -> Columns:
        words = TokenizedTexts.split(batch)
        matched = common_bc.value.take(
            pc.index_in(words.distinct, common_bc.value["word"].cast(pa.string()))
        )
        sums = [
            words.sum_per_text(matched[name].fill_null(0).to_numpy())
            for name in _SUMMED_COLUMNS
        ]
        is_rare = matched["word"].is_null().to_numpy()[words.ids]
        rows, ids, counts = count_pairs(words.rows[is_rare], words.ids[is_rare])
        rare_words = pa.StructArray.from_arrays(
            [words.distinct.take(ids), counts], ["word", "times"]
        )
        return (
            words.per_text,
            *sums,
            to_list_array(
                rare_words, lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
            ),
        )

    schema = "n_words bigint, n_known bigint, base_score double, score double"
    schema += ", rare array<struct<word string, times int>>"
    common_sums = with_arrow_columns(texts, [col("text")], sum_common, schema).drop(
        "text", "training"
    )
    common_sums = stage(
        common_sums.withColumn("row", monotonically_increasing_id()), "common-sums"
    )

    rare_words = common_sums.select("row", inline("rare")).join(
        word_scores.filter(~is_common), "word"
    )
    rare_scores = rare_words.select(
        "row", *((col(name) * col("times")).alias(name) for name in _SUMMED_COLUMNS)
    )
    grouped = (
        common_sums.drop("rare")
        .unionByName(rare_scores, allowMissingColumns=True)
        .groupBy("row")
    )
    return grouped.agg(
        F.max("doc_id").alias("doc_id"),
        *(F.sum(name).alias(name) for name in ("n_words", *_SUMMED_COLUMNS)),
    )
