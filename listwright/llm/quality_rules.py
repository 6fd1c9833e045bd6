"""Rule-based quality filtering using only Spark's built-in functions.

Two multinomials over hashed unigrams and bigrams are fitted, one on trusted documents and one on the
whole raw corpus. A document's log-likelihood ratio between them, normalized by its n-gram count, measures
whether it is closer to the trusted text or to the raw corpus. Case and punctuation are preserved,
since all-caps text and symbol runs are among the patterns to detect.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    zip_with,
)

from listwright.functions.columns import collection_literal, evaluate_once
from listwright.llm.batches import sanitize_text, with_struct_fields
from listwright.llm.corpus import broadcast_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


class _WordColumns(NamedTuple):
    """Array columns holding a text's words, unigram hashes and bigram hashes."""

    spelled: Column
    singles: Column
    pairs: Column

    def ngrams(self) -> Column:
        return concat(self.singles, self.pairs)


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    *,
    buckets: int = 1 << 14,
    smoothing: float = 2.0,
    text: str = "text",
) -> list[float]:
    """Return the log ratio of each bucket's probability in the trusted documents to its probability in all of `docs`.

    Both are counted in a single pass over every word, and `buckets` rows are collected. Each trusted count is
    shrunk by up to `smoothing` standard deviations towards its expected value in a random sample of the corpus.
    Otherwise a small trusted set would reject good text merely for being unseen. With no trusted text, every
    log ratio is 0. Null texts have no n-grams, and trusted ids are deduplicated.
    """
    if smoothing <= 0:
        raise ValueError(
            f"smoothing must be positive so that no probability is zero, got {smoothing}"
        )
    trusted_df = broadcast_if_small(
        trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct()
    )
    flagged_df = docs.select("doc_id", sanitize_text(text).alias("text")).join(
        trusted_df, "doc_id", "left"
    )
    ngrams_df = flagged_df.select(
        "trusted", explode(_with_words(col("text"), _WordColumns.ngrams)).alias("hash")
    )
    by_bucket = ngrams_df.groupBy(pmod("hash", lit(buckets)).alias("bucket"))
    counts_df = by_bucket.agg(
        F.count("*").alias("raw"), F.count("trusted").alias("trusted")
    )
    log_ratios = dict(_compute_log_ratios(counts_df, smoothing).collect())
    return [log_ratios.get(bucket, 0.0) for bucket in range(buckets)]


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: Sequence[float],
    *,
    min_log_ratio: float = -0.05,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text: str = "text",
) -> DataFrame:
    """Add quality metrics and a `kept` flag, computed per row from the full text without a shuffle.

    - `n_words` and `word_chars`: the number of words and of code points in them;
    - `n_symbols`: the number of `#*$%&|<>` characters;
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: the number of words in any trigram that occurs more than once;
    - `base_failed`: true for fewer than `min_words` words or more than `max_repeat_percent` repeated words;
    - `log_ratio`: the mean of `log_ratios` over the text's n-grams.

    A document is kept if it passes the base rules and reaches `min_log_ratio`. The default is slightly below 0
    because log ratios scatter around 0 in a clean corpus. A null text or one with no words gets 0 for every
    metric and fails. Identical texts get identical results, and existing columns with these names are replaced.
    """
    text_col = sanitize_text(text)
    ratio_lookup = collection_literal(list(log_ratios), "array<double>")

    def add_ratio(acc: Column, ngram: Column) -> Column:
        return acc + ratio_lookup[pmod(ngram, lit(len(log_ratios)))]

    def compute_metrics(words: _WordColumns) -> Column:
        lines = F.filter(split(text_col, "\n"), lambda line: line.rlike(WORD_PATTERN))
        log_ratio = aggregate(words.ngrams(), lit(0.0), add_ratio)
        counts = {
            "n_words": size(words.spelled),
            "word_chars": length(concat_ws("", words.spelled)),
            "n_symbols": regexp_count(text_col, lit(SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(
                lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _find_repeated_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            (
                log_ratio / greatest(size(words.singles) + size(words.pairs), lit(1))
            ).alias("log_ratio"),
        )

    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    flags = struct(
        failed.alias("base_failed"),
        (~failed & (col("log_ratio") >= min_log_ratio)).alias("kept"),
    )
    return with_struct_fields(
        with_struct_fields(docs, _with_words(text_col, compute_metrics)), flags
    )


def _compute_log_ratios(counts_df: DataFrame, smoothing: float) -> DataFrame:
    """Compute the log ratio of each `bucket` from one row of `raw` and `trusted` counts per bucket."""
    raw = col("raw")
    trusted = col("trusted")
    smoothed = col("smoothed")

    def global_sum(count: Column) -> Column:
        return F.sum(count).over(Window.partitionBy())

    trusted_fraction = global_sum(trusted) / global_sum(raw)
    margin = smoothing * sqrt(raw * trusted_fraction * (1 - trusted_fraction))
    smoothed_df = counts_df.withColumn(
        "smoothed",
        least(greatest(raw * trusted_fraction, trusted - margin), trusted + margin),
    )
    log_ratio = log(try_divide(smoothed, global_sum(smoothed))) - log(
        raw / global_sum(raw)
    )
    return smoothed_df.select("bucket", F.round(coalesce(log_ratio, lit(0.0)), 6))


def _with_words(text: Column, func: Callable[[_WordColumns], Column]) -> Column:
    """Apply `func` to the text's word columns, tokenizing and hashing the text only once."""

    def with_unigrams(words: Column) -> Column:
        def with_bigrams(unigrams: Column) -> Column:
            return evaluate_once(
                _hash_adjacent_pairs(unigrams),
                lambda bigrams: func(_WordColumns(words, unigrams, bigrams)),
            )

        return evaluate_once(transform(words, lambda word: F.hash(word)), with_bigrams)

    return evaluate_once(regexp_extract_all(text, lit(WORD_PATTERN), 0), with_unigrams)


def _hash_adjacent_pairs(values: Column) -> Column:
    n_pairs = greatest(size(values) - 1, lit(0))
    return zip_with(
        F.slice(values, 1, n_pairs),
        F.slice(values, 2, n_pairs),
        lambda left, right: F.hash(left, right),
    )


def _find_repeated_values(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. The values must sort by that key first."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, idx: Column) -> Column:
            return (key(value) == key(get(sorted_values, idx - 1))) | (
                key(value) == key(get(sorted_values, idx + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return evaluate_once(sort_array(values), keep_duplicates)


def _find_repeated_words(words: _WordColumns) -> Column:
    """Count the words that belong to a repeated trigram.

    Trigrams are first sorted as bigints, with the hash in the high bits and the position in the low bits.
    Only those with matching hashes are compared as strings.
    """
    trigram_hashes = _hash_adjacent_pairs(words.pairs)
    packed_keys = transform(
        trigram_hashes,
        lambda hash_value, idx: shiftleft(hash_value.cast("bigint"), 32) + idx,
    )

    def decode_trigram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(0xFFFFFFFF).cast("int")
        trigram = concat_ws(
            " ", *(words.spelled[start + offset] for offset in range(3))
        )
        return struct(trigram.alias("words"), start.alias("start"))

    candidates = transform(
        _find_repeated_values(
            packed_keys, lambda packed_key: shiftright(packed_key, 32)
        ),
        decode_trigram,
    )
    starts = _find_repeated_values(candidates, lambda trigram: trigram.words).start
    return size(
        array_distinct(
            flatten(transform(starts, lambda start: array(start, start + 1, start + 2)))
        )
    )
