"""A toxicity classifier trained on confirmed toxic documents and unlabelled text, without negative examples.

Unlabelled text is a mixture with a known fraction of toxic documents, the class prior. The risk on clean
documents is therefore the risk on the unlabelled ones minus the prior times the risk on the toxic ones. A
flexible model can push this estimate below zero by overfitting, so training switches to gradient ascent
whenever it does (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The features are lexical cues: words and subwords that are significantly more common in the toxic sample.
Features are binary, so that a few insults are not diluted by a long surrounding text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, greatest, lit, log

from listwright.functions.columns import total
from listwright.llm.arrays import (
    count_pairs,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from listwright.llm.batches import (
    Columns,
    with_arrow_columns,
    map_slices,
    sanitize_text,
)
from listwright.llm.corpus import bounded_sample, with_deduplicated_text
from listwright.llm.words import LOWER_CASE_NO_PUNCTUATION_TABLE, TokenizedTexts

SUBWORD_SIZES = (5,)
# Minimum log-likelihood ratio for a cue, against the null hypothesis that it is equally common in both samples.
MIN_CUE_EVIDENCE = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """Cue hashes, the log-odds weight of each cue, and the bias (the log-odds of a text with no cues)."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    *,
    text: str = "text",
    max_toxic: int = 4_000,
    max_unlabelled: int = 16_000,
    max_cues: int = 4_000,
    steps: int = 400,
    penalty: float = 2e-6,
) -> ToxicityModel:
    """Train with the documents whose `doc_id` is in `toxic_ids` as positives and all of `docs` as unlabelled text.

    `prior` is the fraction of toxic documents in `docs`. Training reads the full text of uniform samples of
    at most `max_toxic` and `max_unlabelled` documents, and collects only their cues. `penalty` is the L1
    regularization strength. Rows are deduplicated by `doc_id`, and rows with a null `doc_id` are not sampled.
    With no toxic examples there are no cues, and every text gets the same low score.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior is a share from 0 to 1, got {prior}")
    toxic_df = bounded_sample(
        toxic_ids.select("doc_id").distinct(), max_toxic
    ).withColumn("toxic", lit(True))
    unlabelled_df = bounded_sample(docs.select("doc_id"), max_unlabelled).withColumn(
        "toxic", lit(False)
    )
    sample_df = with_deduplicated_text(toxic_df.union(unlabelled_df), docs, text)

    cues = _select_cues(sample_df, prior, max_cues)

    def extract_cues(texts: pa.Array) -> Columns:
        rows, cue_ids = _find_cues(texts, cues)
        return [
            to_list_array(
                cue_ids, lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
            )
        ]

    features_df = with_arrow_columns(
        sample_df, [col("text")], extract_cues, "cues array<int>"
    ).select("doc_id", "toxic", "cues")
    examples = features_df.toArrow().sort_by(
        [("doc_id", "ascending"), ("toxic", "ascending")]
    )
    cue_lists = examples["cues"].combine_chunks()
    rows = cue_lists.value_parent_indices().to_numpy()
    cue_ids = cue_lists.flatten().to_numpy()
    weights, bias = minimize_risk(
        rows, cue_ids, examples["toxic"].to_numpy(), len(cues), prior, steps, penalty
    )
    return ToxicityModel(cues[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text", output: str = "score"
) -> DataFrame:
    """Add or replace the `output` column with a score from 0 to 1 for the full text; higher means more likely toxic.

    A null text or one with no words has no cues and gets the lowest score. Identical texts get identical scores.
    """

    def score_batch(texts: pa.Array) -> Columns:
        rows, cue_ids = _find_cues(texts, model.cues)
        return [
            _sigmoid(np.bincount(rows, model.weights[cue_ids], len(texts)) + model.bias)
        ]

    return with_arrow_columns(
        docs, [sanitize_text(text)], score_batch, f"`{output}` double"
    )


def minimize_risk(
    rows: np.ndarray,
    features: np.ndarray,
    is_positive: np.ndarray,
    size: int,
    prior: float,
    steps: int,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias with Adam, minimizing the non-negative risk under the sigmoid loss.

    Example `rows[i]` has feature `features[i]`; `is_positive` is true for confirmed examples, false for unlabelled ones.
    """
    pos_weights = prior * is_positive / max(is_positive.sum(), 1)
    neg_weights = ~is_positive / max((~is_positive).sum(), 1) - pos_weights
    parameters = np.append(np.zeros(size), -2.0)
    first_moment = np.zeros(size + 1)
    second_moment = np.zeros(size + 1)
    for step in range(1, steps + 1):
        scores = _sigmoid(
            np.bincount(rows, parameters[features], len(is_positive)) + parameters[-1]
        )
        # The risk is `pos_weights @ (1 - scores) + max(neg_weights @ scores, 0)`.
        score_gradient = (
            neg_weights - pos_weights if neg_weights @ scores >= 0 else -neg_weights
        )
        logit_gradient = score_gradient * scores * (1 - scores)
        gradient = np.append(
            np.bincount(features, logit_gradient[rows], size) + penalty,
            logit_gradient.sum(),
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        parameters -= (
            0.1
            * (first_moment / (1 - 0.9**step))
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _distinct_text_features(
    words: TokenizedTexts, word_ids: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text, feature) pairs, given that word `word_ids[i]` has feature `features[i]`."""
    feature_counts = np.bincount(word_ids, minlength=len(words.distinct))
    has_features = feature_counts[words.ids] > 0
    rows, ids, _ = count_pairs(words.rows[has_features], words.ids[has_features])
    features_by_word = features[np.argsort(word_ids, kind="stable")]
    return count_pairs(
        np.repeat(rows, feature_counts[ids]),
        features_by_word[
            concat_ranges(lengths_to_offsets(feature_counts)[ids], feature_counts[ids])
        ],
    )[:2]


def _find_cues(texts: pa.Array, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.split(texts, LOWER_CASE_NO_PUNCTUATION_TABLE)
    word_ids, hashes = words.subwords(SUBWORD_SIZES)
    cue_ids = (
        pc.index_in(hashes.view(np.int64), pa.array(cues)).fill_null(-1).to_numpy()
    )
    return _distinct_text_features(words, word_ids[cue_ids >= 0], cue_ids[cue_ids >= 0])


def _count_features(texts: pa.Array, toxic: pa.Array) -> Columns:
    """Return each feature in a slice with its document frequency in the toxic and the unlabelled texts."""
    words = TokenizedTexts.split(texts, LOWER_CASE_NO_PUNCTUATION_TABLE)
    word_ids, hashes = words.subwords(SUBWORD_SIZES)
    unique_hashes, feature_ids = np.unique(hashes.view(np.int64), return_inverse=True)
    rows, features = _distinct_text_features(words, word_ids, feature_ids)
    is_toxic = toxic.to_numpy(zero_copy_only=False)[rows]
    return unique_hashes, *(
        np.bincount(features[mask], minlength=len(unique_hashes))
        for mask in (is_toxic, ~is_toxic)
    )


def _select_cues(sample_df: DataFrame, prior: float, max_cues: int) -> np.ndarray:
    """Return the hashes of the features strongly overrepresented in the toxic sample, most significant first."""
    n_toxic, n_unlabelled = sample_df.agg(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    if not n_toxic or not n_unlabelled:
        return np.zeros(0, np.int64)
    partial_counts_df = map_slices(
        sample_df.select("text", "toxic"),
        lambda slices: (_count_features(*arrays) for arrays in slices),
        "feature bigint, toxic bigint, unlabelled bigint",
    )
    counts_df = partial_counts_df.groupBy("feature").agg(
        total("toxic").alias("toxic"), total("unlabelled").alias("unlabelled")
    )
    toxic = col("toxic")
    unlabelled = col("unlabelled")

    def log_likelihood_term(observed: Column, sample_size: int) -> Column:
        expected = (toxic + unlabelled) * sample_size / (n_toxic + n_unlabelled)
        return observed * log(greatest(observed, lit(1)) / expected)

    log_likelihood_ratio = log_likelihood_term(toxic, n_toxic) + log_likelihood_term(
        unlabelled, n_unlabelled
    )
    # Require the posterior P(toxic | cue), by Bayes' rule, to be at least a third of the way from the prior to 1.
    is_predictive = (
        prior * toxic / n_toxic >= (prior + (1 - prior) / 3) * unlabelled / n_unlabelled
    )
    top_features_df = (
        counts_df.filter(is_predictive & (log_likelihood_ratio >= MIN_CUE_EVIDENCE))
        .orderBy(log_likelihood_ratio.desc(), "feature")
        .limit(max_cues)
    )
    return np.array([row.feature for row in top_features_df.collect()], np.int64)
