"""A supervised quality classifier over hashed subword embeddings.

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A document is represented
by its mean embedding, and a softmax layer on that mean gives the probability of each label. Training
uses stochastic gradient descent on a bounded sample; scoring runs on every row without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from listwright.llm.arrays import (
    byte_view,
    count_pairs,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
    top_bits,
)
from listwright.llm.batches import (
    SLICE_BYTES,
    Columns,
    with_arrow_columns,
    release_memory,
    sanitize_text,
)
from listwright.llm.corpus import (
    bounded_sample,
    sample_sort_key,
    with_deduplicated_text,
)
from listwright.llm.words import IDENTITY_TABLE, TokenizedTexts

BUCKET_BITS = 19
SUBWORD_SIZES = (3, 4)
# Replaces a word that repeats the previous one, so that repetition yields the same features for any word.
REPEATED_WORD_TOKEN = "the same word"
MAX_EPOCHS = 40
# Every example updates the whole output layer, so its learning rate is much lower than that of the embeddings.
OUTPUT_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, plus the weights and biases of a softmax over the labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    text: str = "text",
    max_examples: int = 6_000,
    max_bytes: int = 24 << 20,
    dimensions: int = 8,
    steps: int = 24_000,
    learning_rate: float = 60.0,
    seed: int = 0,
) -> QualityModel:
    """Train on the full text of a uniform sample of the documents labelled 0 or 1 in `labels`.

    The sample is capped at `max_examples` documents and `max_bytes` of text, and does not depend on
    partitioning. Null labels are ignored, and conflicting labels resolve to the lower one. Rows are
    deduplicated by `doc_id`. With no training examples, the model scores everything 0.5.
    """
    valid_labels_df = (
        labels.filter(col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"))
    )
    sample_df = with_deduplicated_text(
        bounded_sample(valid_labels_df, max_examples), docs, text
    )
    examples = _collect_examples(_limit_by_bytes(sample_df, max_bytes).toArrow())
    model = _fit_sgd(
        *examples, dimensions, steps, learning_rate, np.random.default_rng(seed)
    )
    release_memory()
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text", output: str = "score"
) -> DataFrame:
    """Add or replace the `output` column with the probability of label 1, based only on the full text.

    A null text or one with no words has a zero embedding, so its score depends only on the biases.
    Identical texts get identical scores.
    """
    # With two labels the softmax depends only on the logit difference, which is linear in the embeddings.
    contrast = np.array([-1.0, 1.0])
    bucket_weights_bc = docs.sparkSession.sparkContext.broadcast(
        model.embeddings @ (model.output @ contrast)
    )
    bias = model.bias @ contrast

    def score_batch(texts: pa.Array) -> Columns:
        return [
            0.5
            + 0.5
            * np.tanh(
                (_Features.of(texts).mean_per_text(bucket_weights_bc.value) + bias) / 2
            )
        ]

    return with_arrow_columns(
        docs, [sanitize_text(text)], score_batch, f"`{output}` double"
    )


@dataclass(frozen=True)
class _Features:
    """Hash buckets for each distinct word and its subwords, and for the word bigrams in each text."""

    words: TokenizedTexts
    subword_owners: np.ndarray
    subword_buckets: np.ndarray
    pair_rows: np.ndarray
    pair_buckets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Features:
        words = TokenizedTexts.split(texts, IDENTITY_TABLE)
        is_repeat = (np.diff(words.ids, prepend=-1) == 0) & (
            np.diff(words.rows, prepend=-1) == 0
        )
        vocabulary = pa.concat_arrays([words.distinct, pa.array([REPEATED_WORD_TOKEN])])
        words = TokenizedTexts(
            vocabulary,
            np.where(is_repeat, len(words.distinct), words.ids),
            words.offsets,
        )
        word_ids, subword_hashes = words.subwords(SUBWORD_SIZES)
        rows, bigram_hashes = words.word_grams(2)
        return cls(
            words,
            word_ids,
            top_bits(subword_hashes, BUCKET_BITS),
            rows,
            top_bits(bigram_hashes, BUCKET_BITS),
        )

    def mean_per_text(self, values: np.ndarray) -> np.ndarray:
        """Average the per-bucket `values` over each text's features. A text with no features gets 0."""
        n_texts = len(self.words.per_text)
        vocab_size = len(self.words.distinct)
        sums = self.words.sum_per_text(
            np.bincount(self.subword_owners, values[self.subword_buckets], vocab_size)
        )
        counts = self.words.sum_per_text(
            np.bincount(self.subword_owners, minlength=vocab_size)
        )
        sums += np.bincount(self.pair_rows, values[self.pair_buckets], n_texts)
        counts += np.bincount(self.pair_rows, minlength=n_texts)
        return sums / np.maximum(counts, 1)

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and bucket of every feature occurrence."""
        subword_counts = np.bincount(self.subword_owners)
        buckets_by_word = self.subword_buckets[
            np.argsort(self.subword_owners, kind="stable")
        ]
        buckets = buckets_by_word[
            concat_ranges(
                lengths_to_offsets(subword_counts)[self.words.ids],
                subword_counts[self.words.ids],
            )
        ]
        rows = np.repeat(self.words.rows, subword_counts[self.words.ids])
        return np.concatenate([rows, self.pair_rows]), np.concatenate(
            [buckets, self.pair_buckets]
        )


def _limit_by_bytes(sample_df: DataFrame, max_bytes: int) -> DataFrame:
    """Keep examples, in deterministic order, while the running total `bytes` fits `max_bytes`. Only sizes are sorted."""
    sizes_df = sample_df.select(
        "doc_id", (octet_length("text") + 1).alias("size")
    ).filter(col("size") <= max_bytes)
    totals_df = sizes_df.select(
        "doc_id",
        F.sum("size").over(Window.orderBy(sample_sort_key(), "doc_id")).alias("bytes"),
    )
    return sample_df.join(
        broadcast(totals_df.filter(col("bytes") <= max_bytes)), "doc_id"
    )


def _collect_examples(
    sample: pa.Table,
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Return the feature bags and labels of a sample in deterministic order."""
    bags = [
        bag for texts in sample["text"].chunks for bag in _build_feature_bags(texts)
    ]
    order = np.argsort(sample["bytes"].to_numpy())
    return [bags[idx] for idx in order], sample["label"].to_numpy()[order]


def _build_feature_bags(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct buckets and their relative frequencies."""
    bags = []
    for row_slice in slice_by_size(np.diff(byte_view(texts)[1]), SLICE_BYTES // 4):
        rows, buckets, counts = count_pairs(
            *_Features.of(texts[row_slice]).occurrences()
        )
        frequencies = (counts / np.bincount(rows, counts)[rows]).astype(np.float32)
        split_indices = np.searchsorted(
            rows, np.arange(1, row_slice.stop - row_slice.start)
        )
        bags += zip(
            np.split(buckets.astype(np.int32), split_indices),
            np.split(frequencies, split_indices),
        )
    return bags


def _fit_sgd(
    bags: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    dimensions: int,
    steps: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> QualityModel:
    """Minimize cross-entropy with per-example SGD over shuffled epochs, decaying the learning rate linearly to zero."""
    # Initialize embeddings to zero so that features unseen in training carry no signal.
    embeddings = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
    row_view = embeddings.view(np.dtype((np.void, embeddings.strides[0])))
    output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    epochs = min(steps // max(len(bags), 1) + 1, MAX_EPOCHS)
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])[:steps]
    for idx, decay in zip(
        order, np.linspace(1, 0, len(order), endpoint=False, dtype=np.float32)
    ):
        buckets, frequencies = bags[idx]
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        logits = hidden @ output + bias
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[labels[idx]] -= 1
        # Each layer's step size shrinks as the other layer's norm grows, so that noisy labels cannot make both diverge.
        update = (
            decay * learning_rate / (1 + np.vdot(output, output)) * (output @ error)
        )
        vectors -= np.dot(frequencies[:, None], update[None])
        row_view.put(buckets, vectors.view(row_view.dtype))
        output -= (
            decay
            * OUTPUT_LEARNING_RATE
            / (1 + hidden @ hidden)
            * np.outer(hidden, error)
        )
        bias -= decay * OUTPUT_LEARNING_RATE * error
    return QualityModel(embeddings, output, bias)
