"""Fuzzy matching of identities whose names have an edit distance of 1."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    explode,
    inline,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    when,
    xxhash64,
)

from listwright.operators.identity import FIRST_NAME, LAST_NAME, ZIP, filter_matchable
from listwright.operators.joins import (
    KeyDistribution,
    skew_join,
    fits_broadcast,
    two_sided_skew_join,
)
from listwright.operators.overlap import count_rows_per_key
from listwright.operators.shape import explode_rows
from listwright.sources.workspace import stage

# Names are compared within a block, defined by the fields that must match exactly and which name may differ.
BLOCKING_KEY = ("other_name", ZIP, "is_first_name")
# Blocks with more profile rows are oversized and matched by wildcard pattern, which shuffles two rows per name character.
MAX_COMPARISONS = 100


def near_name_matches(
    contacts: DataFrame, profiles: DataFrame, contact_id: str, profile_id: str
) -> DataFrame:
    """Return every profile at edit distance 1 from each contact that has no exact match.

    The ZIP and one name are equal, and the other name, the `differing_part`, has one character
    inserted, deleted or replaced. No match is missed, and the cost scales with the number of matches
    rather than quadratically with the number of people who share a ZIP and a name.
    """
    contact_names = _explode_name_blocks(contacts, contact_id, "contact")
    profile_names = _explode_name_blocks(profiles, profile_id, "profile")
    contact_dist = KeyDistribution(contact_names, BLOCKING_KEY)
    profile_dist = KeyDistribution(profile_names, BLOCKING_KEY)
    oversized_blocks = _find_oversized_blocks(profile_names)
    small_block_profiles = skew_join(
        profile_names,
        oversized_blocks,
        BLOCKING_KEY,
        "left_anti",
        keys_like=profile_dist,
    )
    oversized_block_names = [
        stage(
            skew_join(
                names, oversized_blocks, BLOCKING_KEY, "left_semi", keys_like=key_dist
            ).distinct(),
            "crowded-names",
        )
        for names, key_dist in (
            (contact_names, contact_dist),
            (profile_names, profile_dist),
        )
    ]
    pairs = _match_pairwise(
        contact_names, small_block_profiles, contact_dist
    ).unionByName(_match_by_pattern(*oversized_block_names))
    differing_part = when(col("is_first_name"), "first_name").otherwise("last_name")
    return (
        pairs.distinct()
        .select("contact", "profile", differing_part)
        .toDF(contact_id, profile_id, "differing_part")
    )


def _explode_name_blocks(people: DataFrame, id_col: str, id_alias: str) -> DataFrame:
    """Explode each matchable person into a first-name row and a last-name row, each with its blocking key."""
    name_rows = [
        {"is_first_name": lit(True), "name": FIRST_NAME, "other_name": LAST_NAME},
        {"is_first_name": lit(False), "name": LAST_NAME, "other_name": FIRST_NAME},
    ]
    return filter_matchable(people).select(
        col(id_col).alias(id_alias), ZIP, explode_rows(name_rows)
    )


def _find_oversized_blocks(profile_names: DataFrame) -> DataFrame:
    """Return the blocks with too many profiles for pairwise comparison."""
    oversized = stage(
        profile_names.groupBy(*BLOCKING_KEY)
        .count()
        .filter(col("count") > MAX_COMPARISONS)
        .select(*BLOCKING_KEY),
        "crowded",
    )
    # Each task has far fewer oversized blocks than names, so a shuffle hash join uses less memory than sorting the names.
    return oversized if fits_broadcast(oversized) else oversized.hint("shuffle_hash")


def _match_pairwise(
    contact_names: DataFrame, profile_names: DataFrame, contact_dist: KeyDistribution
) -> DataFrame:
    """Compare each contact with every profile in its small block, skipping contacts that have an exact match."""
    blocks = profile_names.groupBy(*BLOCKING_KEY).agg(
        collect_list(struct(col("name").alias("known"), "profile")).alias("few")
    )
    # Spark underestimates the size of the contact names, so the merge hint prevents broadcasting them.
    return (
        skew_join(
            contact_names.hint("merge"),
            blocks,
            BLOCKING_KEY,
            "inner",
            keys_like=contact_dist,
        )
        .filter(~array_contains("few.known", col("name")))
        .select("contact", "is_first_name", "name", inline("few"))
        .filter(levenshtein("name", "known", 1) == 1)
        .select("contact", "profile", "is_first_name")
    )


def _match_by_pattern(contact_names: DataFrame, profile_names: DataFrame) -> DataFrame:
    """Match the distinct names in blocks of any size, then join back the contact and profile IDs."""
    names = count_rows_per_key(contact_names, profile_names, *BLOCKING_KEY, "name")
    names = stage(
        names.select(*BLOCKING_KEY, "name", (col("other_rows") > 0).alias("profiled")),
        "identities",
    )
    pairs = stage(_one_typo_apart(_filter_candidate_names(names)), "near-identities")
    for name_col, ids_df in (("typed", contact_names), ("known", profile_names)):
        pairs = two_sided_skew_join(
            pairs, ids_df.withColumnRenamed("name", name_col), [*BLOCKING_KEY, name_col]
        )
    return pairs.select("contact", "profile", "is_first_name")


def _filter_candidate_names(names: DataFrame) -> DataFrame:
    """Keep the names in blocks that contain both a profile and a contact with no exact match."""
    blocks = names.groupBy(*BLOCKING_KEY).agg(
        (F.min("profiled") != F.max("profiled")).alias("shared")
    )
    return skew_join(
        names, blocks.filter("shared").select(*BLOCKING_KEY), BLOCKING_KEY, "left_semi"
    )


def _one_typo_apart(names: DataFrame) -> DataFrame:
    """Pair names within a block by joining on patterns with a wildcard substituted or inserted at each position.

    'ann' and 'anne' both produce 'ann?', and 'jon' and 'jan' both produce 'j?n'. Two different names share
    a pattern if and only if their edit distance is 1, and a pattern has at most one name per
    character of the alphabet, so there are no hot join keys.
    """
    patterns = (
        names.withColumn("at", explode(sequence(lit(1), length("name") + 1)))
        .withColumn("covers", explode(lit([0, 1])))
        .filter(col("at") + col("covers") <= length("name") + 1)
        .withColumn(
            "pattern", xxhash64("at", overlay("name", lit("?"), "at", "covers"))
        )
    )
    join_keys = ["pattern", *BLOCKING_KEY]
    contact_patterns = patterns.filter("NOT profiled").select(
        *join_keys, col("name").alias("typed")
    )
    profile_patterns = patterns.filter("profiled").select(
        *join_keys, col("name").alias("known")
    )
    # Spark's size estimate ignores the rows added by exploding names into patterns, so prevent a broadcast.
    return (
        contact_patterns.join(profile_patterns.hint("merge"), join_keys)
        .filter(levenshtein("typed", "known", 1) == 1)
        .drop("pattern")
    )
