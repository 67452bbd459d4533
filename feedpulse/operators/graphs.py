"""Graph algorithms as iterative joins. Each pass writes a scratch table to truncate lineage.

A graph is a DataFrame of undirected ``edges`` with the columns ``a`` and ``b``.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from feedpulse.operators.skew import join_lookup
from feedpulse.scratch import ScratchSpace, materialize

_HOPS_PER_PASS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by an arbitrary member node.

    Each pass merges every node into the node with the minimum hash within two hops, then repeats
    on the contracted graph (local contraction; Lacki, Mirrokni and Wlodarczyk, 2018). Even a path
    graph takes only a logarithmic number of passes, regardless of ID order, and partial
    aggregation handles the skew from high-degree nodes.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        mappings, edges = [], scratch.store(edges)
        for seed in count():
            mappings.append(scratch.store(_min_within_two_hops(edges, seed)))
            previous_edges, edges = edges, scratch.store(
                _contract_edges(edges, mappings[-1])
            )
            scratch.release(previous_edges)
            if edges.isEmpty():
                break
        components = mappings.pop()
        while mappings:
            next_mapping = components.toDF("component", "merged_into")
            resolved = join_lookup(
                mappings.pop(), next_mapping, "component", how="left"
            )
            resolved = resolved.select(
                "node", coalesce("merged_into", "component").alias("component")
            )
            components = scratch.store(resolved) if mappings else resolved
        return materialize(components)


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``sources``, with the ``hops`` to its nearest ``source``.

    Ties go to the smallest source ID. Runs a multi-source breadth-first search that stops when a
    hop reaches no new nodes.
    """
    self_loops = sources.select("node", col("node").alias("neighbour"))
    hop_cost = (col("node") != col("neighbour")).cast("bigint")
    nearest = F.min(struct((col("hops") + hop_cost).alias("hops"), "source")).alias(
        "nearest"
    )
    reached = sources.select("node", lit(0).alias("hops"), col("node").alias("source"))
    with ScratchSpace(edges.sparkSession) as scratch:
        adjacency, checkpoints = (
            scratch.store(_build_adjacency(edges).union(self_loops).distinct()),
            [],
        )
        for depth in count(_HOPS_PER_PASS, _HOPS_PER_PASS):
            for _ in range(_HOPS_PER_PASS):
                by_neighbour = adjacency.join(reached, "node").groupBy(
                    col("neighbour").alias("node")
                )
                reached = by_neighbour.agg(nearest).select("node", "nearest.*")
            reached = scratch.store(reached)
            scratch.release(*checkpoints)
            checkpoints = [reached]
            if reached.agg(F.max("hops")).first()[0] != depth:
                return materialize(reached)


def _build_adjacency(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``neighbour`` pairs for both directions of each edge, plus self-loops."""
    endpoints = explode(array("a", "b"))
    return edges.withColumn("node", endpoints).select(
        "node", endpoints.alias("neighbour")
    )


def _min_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    def min_by_hash(column: str) -> Column:
        return min_by(column, xxhash64(lit(seed), column)).alias("component")

    adjacency = _build_adjacency(edges)
    one_hop_min = (
        adjacency.groupBy("node")
        .agg(min_by_hash("neighbour"))
        .toDF("neighbour", "nearby")
    )
    return (
        join_lookup(adjacency, one_hop_min, "neighbour")
        .groupBy("node")
        .agg(min_by_hash("nearby"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    with_new_a = join_lookup(edges, mapping.toDF("a", "new_a"), "a")
    return (
        join_lookup(with_new_a, mapping.toDF("b", "new_b"), "b")
        .where(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
