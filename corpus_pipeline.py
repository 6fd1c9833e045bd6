"""Turn raw documents into training sequences: filter by quality and toxicity, deduplicate, then pack.

Each stage takes the Spark session, the previous stage's output, and the directory that contains the
`labels` table. Every stage except the last filters rows without changing the schema. Null text is
treated as an empty string, and empty input produces empty output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from listwright.llm import jobs
from listwright.llm.corpus import load
from listwright.llm.near_duplicates import drop_near_duplicates
from listwright.llm.quality_classifier import score_quality
from listwright.llm.toxicity import score_toxicity
from listwright.sources.workspace import stage

# Randomized to avoid colliding with an input column.
_SCORE_COLUMN = f"_{uuid.uuid4().hex}"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold."""
    scored_df = score_quality(
        docs,
        jobs.fit_quality_classifier(docs, load(spark, sf_dir, "labels")),
        output=_SCORE_COLUMN,
    )
    return scored_df.filter(col(_SCORE_COLUMN) >= jobs.QUALITY_THRESHOLD).drop(
        _SCORE_COLUMN
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above the toxicity threshold."""
    scored_df = score_toxicity(
        docs,
        jobs.fit_toxicity_classifier(docs, load(spark, sf_dir, "labels")),
        output=_SCORE_COLUMN,
    )
    return scored_df.filter(col(_SCORE_COLUMN) < jobs.TOXICITY_THRESHOLD).drop(
        _SCORE_COLUMN
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` per near-duplicate cluster, linked transitively by 80% five-word shingle overlap."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks packed into 2,048-token sequences, keeping related documents adjacent."""
    return jobs.pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), stage_name)
    return docs
