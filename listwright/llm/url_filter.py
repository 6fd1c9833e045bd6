"""URL filtering by host and path rules, using Bloom filter cascade lookups instead of a join."""

from __future__ import annotations

import math
import string
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    instr,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from listwright.functions.columns import collection_literal
from listwright.functions.hashing import hash_bucket
from listwright.llm.batches import sanitize_text, with_struct_fields
from listwright.llm.bloom_cascade import BloomCascade
from listwright.sources.workspace import stage

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"
# Hostname keywords that indicate adult content, gambling, piracy, fraud or spam.
UNWANTED_HOST_WORDS = (
    "adult",
    "betting",
    "casino",
    "escort",
    "malware",
    "phishing",
    "pills",
    "poker",
    "porn",
    "scam",
    "spam",
    "torrent",
    "warez",
    "xxx",
)
# Key prefix for block list entries. Rule keys are prefixed with their verdict instead.
_LISTED = "listed"


def extract_host(url: Column) -> Column:
    """Extract the host between the first `://` and `/`, `?`, `#` or the end, ASCII-lowercased; empty if absent."""
    return _lower_case(regexp_extract(url, "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path between the host and `?`, `#` or the end of the URL."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def build_host_block_list(
    pages: DataFrame, words: Sequence[str] = UNWANTED_HOST_WORDS, url_col: str = "url"
) -> DataFrame:
    """Build a block list from a crawl: each `host` containing one of `words`, starting at its last matching label.

    Labels are tokenized on non-letters, so `www.spam-farm.example` yields `spam-farm.example` and
    `scampi.example` does not match. Null URLs are ignored and hosts are deduplicated.
    """
    labels = col("labels")
    hosts = pages.select(
        split(extract_host(sanitize_text(url_col)), r"\.").alias("labels")
    )

    def match_position(label: Column, index: Column) -> Column:
        is_unwanted = arrays_overlap(
            split(label, "[^a-z]+"), collection_literal(list(words), "array<string>")
        )
        return when(is_unwanted, index + 1)

    # The shortest matching domain is enough, since an entry covers its subdomains.
    start = array_max(transform(labels, match_position))
    return (
        hosts.select(
            array_join(F.slice(labels, start, size(labels)), ".").alias("host")
        )
        .distinct()
        .dropna()
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    block_list: DataFrame | None = None,
    *,
    url_col: str = "url",
    unlisted: str = ALLOW,
    rules_per_pass: int = 10_000_000,
) -> DataFrame:
    """Add `host`, `path`, the winning `rule` (its host and path, or null) and the `verdict` to every page.

    A rule is a row of `verdict` (allow or block), `host` and `path`. It matches its host and all subdomains
    if its path is a prefix of the page's path; an empty or null path matches any path. The longest rule wins,
    and block wins ties. A page with no matching rule is blocked if `block_list` contains its `host` or a
    parent domain, and otherwise gets the default verdict `unlisted`. Rules therefore override the block list.

    The cascade's universe is the candidate keys of all pages, so lookups have no false positives. Each cascade
    holds up to about `rules_per_pass` rules and hosts, at under ten bytes each; larger inputs take more passes.

    A URL that is null or lacks `://` has an empty host and path and matches nothing. Entries with no host, an
    invalid verdict, or a non-empty path that does not start with `/` are ignored. Pages are not deduplicated,
    and existing columns with the same names as the output columns are overwritten.
    """
    rules = _entries(rules, block_list)
    rule_keys = rules.select(
        _rule_key(col("verdict"), col("host"), col("path")).alias("key")
    )
    num_passes = max(math.ceil(rule_keys.count() / rules_per_pass), 1)
    parsed_col, *match_cols = (f"_{uuid.uuid4().hex}" for _ in range(num_passes + 1))
    host = extract_host(sanitize_text(url_col)).alias("host")
    path = extract_path(sanitize_text(url_col)).alias("path")
    annotated_df = parsed_df = pages.withColumn(
        parsed_col, struct(host, path, *_host_and_path_lengths(host, path))
    )
    candidate_keys = _candidate_keys(rules, col(parsed_col))

    for bucket, match_col in enumerate(match_cols):
        bucket_keys = F.filter(
            candidate_keys, lambda key: hash_bucket(num_passes, key) == bucket
        )
        universe = parsed_df.select(explode(bucket_keys).alias("key"))
        cascade = BloomCascade.build(
            rule_keys.filter(hash_bucket(num_passes, "key") == bucket), universe
        )
        annotated_df = cascade.add_listed(
            stage(annotated_df, "pages") if bucket else annotated_df,
            bucket_keys,
            match_col,
        )

    matches = concat(*match_cols)
    rule_matches = F.filter(matches, lambda key: ~key.startswith(_LISTED))
    best_match = array_max(
        transform(rule_matches, lambda key: struct(length(key), key.alias("key")))
    ).key
    verdict = coalesce(
        substring_index(best_match, " ", 1),
        when(size(matches) > 0, BLOCK).otherwise(unlisted),
    )
    rule = substr(best_match, instr(best_match, " ") + 1)
    results = struct(
        f"{parsed_col}.host",
        f"{parsed_col}.path",
        rule.alias("rule"),
        verdict.alias("verdict"),
    )
    return with_struct_fields(annotated_df, results).drop(parsed_col, *match_cols)


def _entries(rules: DataFrame, block_list: DataFrame | None) -> DataFrame:
    """Union the valid rules and block list hosts into one table of `verdict`, `host` and `path`."""
    host = _lower_case(sanitize_text("host")).alias("host")
    entries = rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        "verdict", host, sanitize_text("path").alias("path")
    )
    if block_list is not None:
        entries = entries.union(
            stage(block_list.select(host), "block-list").select(
                lit(_LISTED), "host", lit("")
            )
        )
    return entries.filter((col("host") != "") & col("path").rlike(r"\A(/|\z)"))


def _lower_case(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _rule_key(verdict: Column, host: Column, path: Column) -> Column:
    return concat(verdict, lit(" "), host, path)


def _candidate_keys(rules: DataFrame, parsed_url: Column) -> Column:
    """Build a page's lookup keys from the host suffixes and path prefixes whose lengths occur in the rules.

    Only the distinct lengths are collected to the driver, a few thousand rows for the largest block lists.
    """
    lengths_df = rules.select(
        "verdict", *_host_and_path_lengths(col("host"), col("path"))
    ).distinct()
    key_specs = collection_literal(
        [row.asDict() for row in sorted(lengths_df.collect())],
        f"array<{lengths_df.schema.simpleString()}>",
    )

    def build_key(spec: Column) -> Column:
        domain = call_function(
            "substring_index", parsed_url.host, lit("."), -spec.labels
        )
        return _rule_key(spec.verdict, domain, left(parsed_url.path, spec.characters))

    applicable_specs = F.filter(
        key_specs,
        lambda spec: (spec.labels <= parsed_url.labels)
        & (spec.characters <= parsed_url.characters),
    )
    return transform(applicable_specs, build_key)


def _host_and_path_lengths(host: Column, path: Column) -> list[Column]:
    return [size(split(host, r"\.")).alias("labels"), length(path).alias("characters")]
