"""Group near-duplicate documents using bottom-k MinHash sketches, verifying matches on full shingle sets.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Prefilter documents with too many unique sketch values, since linked documents share most of their sketch.
3. Build an inverted index on each candidate's rarest sketch values (prefix filtering). The prefix is long enough
   for every linked pair to share a posting list, while keeping boilerplate from producing long lists.
4. Compare each posting list with its most typical member, the pivot. A group of near copies, however
   large, needs no further comparisons.
5. Members not linked to the pivot may still link to other members. Prune those whose unique shingles rule
   this out, and compare the rest with the other members in bounded-size tiles that emit only spanning
   edges. Posting lists are never truncated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from listwright.functions.columns import quoted, total
from listwright.llm.arrays import to_list_array, lengths_to_offsets
from listwright.llm.batches import (
    Columns,
    with_arrow_columns,
    map_groups,
    sanitize_text,
)
from listwright.llm.corpus import broadcast_if_small
from listwright.llm.shingles import (
    SimilarityConfig,
    is_linked,
    label_components,
    build_shingle_sets,
)
from listwright.operators.components import connected_components
from listwright.operators.joins import skew_join, apply_join_hint
from listwright.sources.workspace import stage

# A sketch prefix of this length is enough to filter out most documents that have no near duplicate.
PREFILTER_SKETCH_SIZE = 32
# A tile compares two blocks. These set the target shingle count and the document limit per block.
BLOCK_SHINGLES = 400_000
BLOCK_DOCUMENTS = 400


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id`, `kept` and `n_rows`.

    `component_id` is the lowest `doc_id` in the connected component, and `kept` flags that document.
    A null or wordless text has no shingles and is never linked. Rows sharing a `doc_id` are treated as one
    document, counted in `n_rows` and represented by the text with the most shingles. Rows with a null `doc_id`
    are dropped, other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text(text).alias("text")
    ).dropna()
    prefilter_size = min(PREFILTER_SKETCH_SIZE, similarity.sketch_size)
    by_id = _with_sketches(texts, similarity, prefilter_size).groupBy("doc_id")
    deduped = by_id.agg(
        F.max(struct("n_shingles", "digest", "sketch")).alias("set"),
        count("*").alias("n_rows"),
    )
    sets = stage(deduped.select("doc_id", "n_rows", "set.*"), "sketches")

    by_set = sets.filter(col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "sketch"
    )
    distinct_sets = _flag_candidates(
        by_set.agg(F.min("doc_id").alias("doc_id")), similarity, prefilter_size
    )
    candidates = _with_texts_and_sketches(
        distinct_sets.filter("may_link").drop("may_link"), texts, similarity
    )
    members = stage(
        _compare_with_pivots(
            _assign_pivot_members(candidates, similarity), candidates, similarity
        ),
        "members",
    )
    edges = members.filter("linked").select(
        col("pivot").alias("a"), col("doc_id").alias("b")
    )
    edges = edges.union(
        _find_member_edges(
            _prune_unlinkable_members(members, candidates, similarity),
            candidates,
            similarity,
        )
    )

    components = connected_components(
        distinct_sets.select(col("doc_id").alias("node"), "digest"), edges
    )
    labeled = skew_join(
        sets.drop("sketch"), components.select("digest", "component"), "digest"
    )
    component = coalesce("component", "doc_id")
    return labeled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
) -> DataFrame:
    """Keep the document with the lowest `doc_id` in each near-duplicate group, preserving all columns.

    Rows sharing a `doc_id` are deduplicated. Rows with a null `doc_id` or no words belong to no group and are kept.
    """
    groups = near_duplicate_groups(docs, similarity, text)
    affected = stage(
        groups.filter(~col("kept") | (col("n_rows") > 1)).select("doc_id", "kept"),
        "duplicates",
    )
    unaffected = docs.join(
        broadcast_if_small(affected.select("doc_id")), "doc_id", "left_anti"
    )
    duplicates = docs.join(
        broadcast_if_small(affected.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    deduped = (
        duplicates.groupBy("doc_id")
        .agg(max_by(struct("*"), sanitize_text(text)).alias("row"))
        .select("row.*")
    )
    return deduped.unionByName(unaffected).selectExpr(*map(quoted, docs.columns))


def _with_sketches(
    texts: DataFrame, similarity: SimilarityConfig, size: int | None
) -> DataFrame:
    """Add each text's shingle count, 128-bit shingle set digest, and `size` smallest hashes (all if None)."""

    def compute_sketches(batch: pa.Array) -> Columns:
        sets = build_shingle_sets(batch, similarity.shingle_words)
        bottom_k = [values[:size] for values in sets]
        sketches = to_list_array(
            np.concatenate(bottom_k), lengths_to_offsets(list(map(len, bottom_k)))
        )
        return list(map(len, sets)), list(map(xxhash.xxh3_128_digest, sets)), sketches

    return with_arrow_columns(
        texts,
        [col("text")],
        compute_sketches,
        "n_shingles bigint, digest binary, sketch array<bigint>",
    )


def _max_sketch_mismatches(similarity: SimilarityConfig, size: int) -> Column:
    """Return the maximum number of a document's sketch values that can be missing from a linked document's sketch."""
    set_size_bound = expr(
        f"n_shingles * {100 - similarity.percent} div {similarity.percent}"
    )
    return least(set_size_bound, lit(similarity.tolerated(size))).cast("int")


def _with_unique_value_count(
    rows: DataFrame, sketches: DataFrame, *within: str
) -> DataFrame:
    """Add `own_values`: the number of sketch values unique to the document within its group."""
    by_value = sketches.select(
        *within, "doc_id", explode("sketch").alias("value")
    ).groupBy(*within, "value")
    unique_values = by_value.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    ).filter("holders = 1")
    counts = unique_values.groupBy(*within, "doc_id").agg(
        count("*").alias("own_values")
    )
    return rows.join(counts, [*within, "doc_id"], "left").fillna({"own_values": 0})


def _flag_candidates(
    sets: DataFrame, similarity: SimilarityConfig, size: int
) -> DataFrame:
    """Return each shingle set's `doc_id` and `digest`, with `may_link` flagging near-duplicate candidates."""
    may_link = col("own_values") <= _max_sketch_mismatches(similarity, size)
    return stage(
        _with_unique_value_count(sets, sets).select(
            "doc_id", "digest", may_link.alias("may_link")
        ),
        "distinct-sets",
    )


def _with_texts_and_sketches(
    ids: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize each candidate's text and full sketch so that later joins do not rescan the corpus."""
    candidate_texts = texts.join(
        broadcast_if_small(ids.withColumnRenamed("digest", "wanted")), "doc_id"
    )
    sketches = _with_sketches(
        candidate_texts, similarity, similarity.sketch_size
    ).filter(col("digest") == col("wanted"))
    return stage(
        sketches.select("doc_id", "n_shingles", "sketch", "text").dropDuplicates(
            ["doc_id"]
        ),
        "suspects",
    )


def _assign_pivot_members(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (`pivot`, `doc_id`) pairs such that any two linked documents are pivot and member or share a pivot.

    Per-value aggregates are materialized before being joined back, so that adaptive query execution (AQE) can
    split the posting list of a skewed value across tasks.
    """
    values = candidates.select("doc_id", "n_shingles", explode("sketch").alias("value"))
    doc_freqs = stage(
        values.groupBy("value").agg(count("*").alias("holders")).filter("holders > 1"),
        "shared-values",
    )
    by_frequency = sort_array(collect_list(struct("holders", "value")))
    rarest = F.slice(
        by_frequency, 1, _max_sketch_mismatches(similarity, similarity.sketch_size) + 1
    )
    by_doc = (
        values.join(apply_join_hint(doc_freqs), "value", "left")
        .fillna({"holders": 1})
        .groupBy("doc_id", "n_shingles")
    )
    prefixes = by_doc.agg(
        F.filter(rarest, lambda entry: entry.holders > 1)["value"].alias("values"),
        avg("holders").alias("typicality"),
    )
    postings = stage(
        prefixes.select("doc_id", "typicality", explode("values").alias("value")),
        "postings",
    )
    pivots = postings.groupBy("value").agg(
        F.max(struct("typicality", "doc_id"))["doc_id"].alias("pivot")
    )
    members = postings.join(apply_join_hint(stage(pivots, "pivots")), "value")
    return (
        members.filter(col("pivot") != col("doc_id"))
        .select("pivot", "doc_id")
        .distinct()
    )


def _compare_with_pivots(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each member's `n_shingles` and a `linked` flag indicating whether it matches its pivot.

    Texts are read from a materialized table, so AQE can split the members of a skewed pivot across tasks.
    """

    def compare_pairs(texts: pa.Array, pivot_texts: pa.Array) -> Columns:
        encoded = pa.concat_arrays([texts, pivot_texts]).dictionary_encode()
        sets = build_shingle_sets(encoded.dictionary, similarity.shingle_words)
        pairs = encoded.indices.to_numpy().reshape(2, -1).T
        return [
            [
                is_linked(sets[member], sets[pivot], similarity)
                for member, pivot in pairs
            ]
        ]

    member_texts = members.join(candidates.drop("sketch").hint("merge"), "doc_id")
    pivot_texts = candidates.select(
        col("doc_id").alias("pivot"), col("text").alias("pivot_text")
    )
    pairs = member_texts.join(pivot_texts.hint("merge"), "pivot")
    compared = with_arrow_columns(
        pairs, [col("text"), col("pivot_text")], compare_pairs, "linked boolean"
    )
    return compared.select("pivot", "doc_id", "n_shingles", "linked")


def _prune_unlinkable_members(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members of oversized pivot groups whose Jaccard upper bound rules out a link to any other member.

    The intersection excludes a member's unique shingles, and the group's minimum set size and minimum unique
    shingle count give a lower bound on the union. This avoids pairwise comparisons among the many documents
    generated from one template that are too different to link.
    """
    is_oversized = (count("*") > BLOCK_DOCUMENTS) & ~bool_and("linked")
    hot_pivots = stage(
        members.groupBy("pivot").agg(is_oversized.alias("crowded")).filter("crowded"),
        "crowded-pivots",
    )
    if hot_pivots.isEmpty():
        return members
    hot_members = members.join(apply_join_hint(hot_pivots), "pivot").join(
        candidates.select("doc_id", "text").hint("merge"), "doc_id"
    )
    member_stats = stage(
        _with_unique_value_count(
            members, _with_sketches(hot_members, similarity, None), "pivot"
        ),
        "own-shingles",
    )
    lower_bounds = member_stats.groupBy("pivot").agg(
        F.min("own_values").alias("least_own"), F.min("n_shingles").alias("smallest")
    )
    max_intersection = col("n_shingles") - col("own_values")
    min_union = col("n_shingles") + greatest(
        "least_own", col("smallest") - max_intersection
    )
    may_link = 100 * max_intersection >= similarity.percent * min_union
    return (
        skew_join(member_stats, lower_bounds, "pivot", "inner")
        .filter(may_link)
        .select(*members.columns)
    )


def _find_member_edges(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return spanning edges (`a`, `b`) for links among a pivot's members, skipping pairs where both link to it."""

    def compare_tile(tile: pa.RecordBatch) -> Columns:
        ids, blocks, opposite_blocks = (
            tile[name].to_numpy() for name in ("doc_id", "block", "opposite")
        )
        pair_mask = np.triu(blocks[:, None] == opposite_blocks, 1)
        labels = label_components(
            build_shingle_sets(tile["text"], similarity.shingle_words),
            pair_mask,
            similarity,
        )
        is_non_root = labels != np.arange(len(ids))
        return ids[labels[is_non_root]], ids[is_non_root]

    blocked = _in_blocks(members).join(
        candidates.select("doc_id", "text").hint("merge"), "doc_id"
    )
    replicated = blocked.withColumn(
        "opposite", explode(sequence(lit(0), col("blocks_to_meet") - 1))
    )
    tile = xxhash64(
        "pivot", least("block", "opposite"), greatest("block", "opposite")
    ).alias("tile")
    return map_groups(
        replicated.select(tile, "doc_id", "block", "opposite", "text"),
        "tile",
        compare_tile,
        "a bigint, b bigint",
    )


def _in_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each pivot's members into blocks.

    Blocks of unlinked members come first and are compared with all blocks; the rest only with unlinked blocks.
    """
    weight = greatest("n_shingles", lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS))

    def count_blocks(condition: Column) -> Column:
        return least(
            ceil(total(weight, condition) / BLOCK_SHINGLES), count_if(condition)
        )

    linked = col("linked")
    block_counts = members.groupBy("pivot").agg(
        count_blocks(~linked).alias("loose"),
        count_blocks(linked).alias("settled"),
        count("*").alias("size"),
    )
    members_to_compare = skew_join(
        members, block_counts.filter("loose > 0 AND size > 1"), "pivot", "inner"
    )
    n_unlinked_blocks = col("loose")
    n_linked_blocks = col("settled")
    doc_hash = xxhash64("doc_id")
    return members_to_compare.select(
        "pivot",
        "doc_id",
        when(linked, n_unlinked_blocks + pmod(doc_hash, n_linked_blocks))
        .otherwise(pmod(doc_hash, n_unlinked_blocks))
        .alias("block"),
        when(linked, n_unlinked_blocks)
        .otherwise(n_unlinked_blocks + n_linked_blocks)
        .alias("blocks_to_meet"),
    )
