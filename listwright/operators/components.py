"""Connected components for entity resolution: grouping records that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from listwright.operators.joins import KeyDistribution, skew_join, apply_join_hint
from listwright.operators.shape import explode_rows
from listwright.sources.workspace import stage


def link_by_shared_values(node_values: DataFrame) -> DataFrame:
    """Convert (`node`, `value`) rows into edges (`a`, `b`) connecting all nodes that share a value.

    Each node is linked only to the value's minimum node, so n nodes sharing a value yield n - 1 edges,
    not counting the self-loop.
    """
    node_values = node_values.dropna()
    node_ranges = node_values.groupBy("value").agg(
        F.min("node").alias("b"), F.max("node").alias("highest")
    )
    shared_values = node_ranges.filter(col("b") != col("highest")).drop("highest")
    return skew_join(node_values, shared_values, "value", "inner").select(
        col("node").alias("a"), "b"
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component` (the minimum connected node) and `component_size` to `nodes`, which must be unique by `node`.

    The graph is contracted until no edges remain. Each iteration merges every node into the
    minimum-rank node within two hops. Ranks are hashes reseeded on every iteration, so even a path
    graph shrinks to about a third each time: the iteration count is logarithmic in its length, and each
    iteration processes fewer edges than the last. Every iteration is materialized to a staging table.
    """
    leader_mappings = []
    edges = stage(_deduplicate_edges(edges), "edges")
    while not edges.isEmpty():
        degrees = KeyDistribution(
            edges.select(explode(array("a", "b")).alias("node")), "node"
        )
        leaders = stage(
            _select_leaders(edges, degrees, seed=len(leader_mappings)), "leaders"
        )
        leader_mappings.append(leaders)
        edges = stage(
            _deduplicate_edges(_relabel_edges(edges, leaders, degrees)), "edges"
        )

    roots = leader_mappings.pop() if leader_mappings else edges.toDF("node", "leader")
    for mapping in reversed(leader_mappings):
        resolved = skew_join(mapping, roots.toDF("leader", "root"), "leader")
        roots = stage(
            resolved.select("node", coalesce("root", "leader").alias("leader")), "roots"
        )

    summary = roots.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    node_components = skew_join(roots, summary, "leader", "inner").drop("leader")
    singleton_defaults = {
        "component": coalesce("component", "node"),
        "component_size": coalesce("component_size", lit(1)),
    }
    return nodes.join(apply_join_hint(node_components), "node", "left").withColumns(
        singleton_defaults
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _select_leaders(edges: DataFrame, degrees: KeyDistribution, seed: int) -> DataFrame:
    """Map each `node` to its `leader`, the minimum-rank node within two hops."""

    def hash_rank(node: str) -> Column:
        return xxhash64(lit(seed), node)

    adjacency = edges.select(
        explode_rows([{"node": "a", "neighbour": "b"}, {"node": "b", "neighbour": "a"}])
    )
    min_endpoint = when(
        hash_rank("node") < hash_rank("neighbour"), col("node")
    ).otherwise(col("neighbour"))
    one_hop = (
        adjacency.withColumn("end", min_endpoint)
        .groupBy("neighbour")
        .agg(min_by("end", hash_rank("end")).alias("near"))
    )
    two_hop = skew_join(
        adjacency, one_hop, "neighbour", "inner", keys_like=degrees
    ).groupBy("node")
    return two_hop.agg(min_by("near", hash_rank("near")).alias("leader"))


def _relabel_edges(
    edges: DataFrame, leaders: DataFrame, degrees: KeyDistribution
) -> DataFrame:
    relabelled = skew_join(
        edges, leaders.toDF("a", "leader_a"), "a", "inner", keys_like=degrees
    )
    relabelled = skew_join(
        relabelled, leaders.toDF("b", "leader_b"), "b", "inner", keys_like=degrees
    )
    return relabelled.select(col("leader_a").alias("a"), col("leader_b").alias("b"))
