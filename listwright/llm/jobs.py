"""One job per text operator. Each reads the full corpus in `data_dir` and returns results per document or page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    avg,
    col,
    concat,
    crc32,
    sha2,
    size,
    sort_array,
    try_element_at,
)

from listwright.functions.columns import collection_literal
from listwright.llm.byte_bpe import ByteBpe, encode_and_decode
from listwright.llm.corpus import in_fold, load, resolve_vocabulary_path
from listwright.llm.fingerprints import add_fingerprints, compute_rarity_ranks
from listwright.llm.language_model import score_documents
from listwright.llm.lattice import PieceModel
from listwright.llm.licenses import scan_licenses
from listwright.llm.near_duplicates import near_duplicate_groups
from listwright.llm.packing import pack_sequences
from listwright.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from listwright.llm.quality_rules import apply_quality_rules, fit_log_ratios
from listwright.llm.shingles import SimilarityConfig
from listwright.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from listwright.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULE_SCHEMA,
    apply_url_rules,
    build_host_block_list,
)
from listwright.sources.tables import literal_table

# Minimum scores (inclusive) for classifying a document as high quality or toxic.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
# (fold, number of folds) held out from each model's training data for evaluation.
QUALITY_HOLDOUT = (0, 5)
TOXICITY_HOLDOUT = (1, 3)
LANGUAGE_MODEL_HOLDOUT = (0, 10)
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
# These mentions are reported even when a more specific signature takes precedence.
BASE_LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def near_duplicates(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Group documents that share at least `percent`% of their five-word shingles, and keep one per group."""
    return near_duplicate_groups(
        load(spark, data_dir, "documents"), SimilarityConfig(percent)
    ).drop("n_rows")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained on 80% of the labels."""
    docs = load(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality_classifier(docs, load(spark, data_dir, "labels"))
    )
    return _predictions(scored, in_fold(*QUALITY_HOLDOUT), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity classifier trained on two thirds of the positive labels."""
    docs = load(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity_classifier(docs, load(spark, data_dir, "labels"))
    )
    return _predictions(scored, in_fold(*TOXICITY_HOLDOUT), TOXICITY_THRESHOLD)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document on length, repetition and similarity to the documents labelled high quality."""
    docs = load(spark, data_dir, "documents")
    evaluated = apply_quality_rules(
        docs,
        fit_log_ratios(docs, load(spark, data_dir, "labels").filter("quality = 1")),
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select("doc_id", *metric_cols, "base_failed", "kept", "log_ratio")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document segment's position in the packed 2,048-token sequences, with a token id checksum."""
    return pack_with_checksums(load(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document and the positions of its MIT, Apache or GPL mentions."""
    phrases = collection_literal(BASE_LICENSE_PHRASES, "map<string, string>")
    mentions = F.filter(
        "detections",
        lambda detection: try_element_at(phrases, detection.phrase) == detection.label,
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(mentions).cast("bigint").alias("n_base"),
        array_min(mentions.first_word).alias("first_word"),
        array_max(mentions.first_word).alias("last_word"),
        format_labels(mentions.label).alias("base_labels"),
        format_labels(concat(mentions.label, "licenses")).alias("labels"),
        col("confidence").alias("score"),
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: str | None = None,
    block_list: str | None = None,
) -> DataFrame:
    """Allow or block each page using URL rules, falling back to a host block list when no rule matches.

    `rules` and `block_list` are optional paths to Parquet tables with columns (verdict, host, path) and
    (host). They default to `URL_RULES` and a block list inferred from the crawled hostnames.
    """
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    rule_table = (
        spark.read.parquet(rules)
        if rules
        else literal_table(spark, URL_RULES, RULE_SCHEMA)
    )
    blocked_hosts = (
        spark.read.parquet(block_list) if block_list else build_host_block_list(pages)
    )
    return apply_url_rules(pages, rule_table, blocked_hosts).drop("url")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a similarity digest for every document, so that edited copies can be detected later."""
    docs = load(spark, data_dir, "documents")
    return add_fingerprints(docs, compute_rarity_ranks(docs)).select(
        "doc_id", "fingerprint"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute every document's log10 probability under language models trained on 90% of the corpus."""
    model = PieceModel.load(
        resolve_vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    )
    held_out = in_fold(*LANGUAGE_MODEL_HOLDOUT)
    scored = score_documents(
        load(spark, data_dir, "documents"), model, training=~held_out
    )
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning SHA-256 checksums for verifying the token ids and decoded text."""
    vocabulary = ByteBpe.load(
        resolve_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return encode_and_decode(load(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, excluding its holdout fold."""
    return train_quality_model(docs, labels.filter(~in_fold(*QUALITY_HOLDOUT)))


def fit_toxicity_classifier(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity classifier, excluding its holdout fold. Negative labels only inform the class prior."""
    docs = docs.filter(~in_fold(*TOXICITY_HOLDOUT))
    labels = labels.filter(col("toxic").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    return train_toxicity_model(
        docs,
        labels.filter("toxic = 1"),
        prior=labels.agg(avg("toxic")).first()[0] or 0.0,
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run `pack_sequences` and add a CRC-32 checksum of each segment's token ids."""
    segments = pack_sequences(
        docs, ByteBpe.load(resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir))
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _predictions(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
