"""Corpus table schemas and helpers for selecting documents without shuffling their text."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from listwright.llm.batches import sanitize_text
from listwright.sources.workspace import stage

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
# About 100 MB as a hash table of ids.
MAX_BROADCAST_IDS = 2_000_000


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of `name` in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`.

    The split is reproducible in other tools. Rows with a null `doc_id` belong to no fold.
    """
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and hint a broadcast join if it is small, otherwise a sort-merge join."""
    return ids.hint("broadcast" if ids.count() <= MAX_BROADCAST_IDS else "merge")


def sample_sort_key() -> Column:
    """Hash `doc_id` to a deterministic key between 0 and 1. Sampling selects the lowest keys."""
    return xxhash64(col("doc_id").cast("string")) / 2.0**64 + 0.5


def bounded_sample(ids: DataFrame, size: int) -> DataFrame:
    """Return a deterministic uniform sample of at most `size` distinct rows with a non-null `doc_id`."""
    # Pre-filter so that each task does not send its own `size` rows to the final sort.
    candidates = ids.dropna(subset="doc_id").filter(
        sample_sort_key() <= (2 * size + 100) / max(ids.count(), 1)
    )
    return candidates.distinct().orderBy(sample_sort_key(), "doc_id").limit(size)


def with_deduplicated_text(
    sample: DataFrame, docs: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Join the full `text` onto the rows of a `bounded_sample` and stage the result.

    For a duplicate `doc_id` the maximum text is kept, so the result has no more rows than the sample.
    """
    texts = docs.select("doc_id", sanitize_text(text_col).alias("text")).join(
        broadcast(sample), "doc_id"
    )
    return stage(
        texts.groupBy(*sample.columns).agg(F.max("text").alias("text")), "sample"
    )
