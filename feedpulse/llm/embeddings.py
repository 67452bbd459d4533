"""Near-duplicate embedding detection using a random-projection forest and connected components.

Vectors are compared exactly within each leaf, and candidate pairs are never materialized. If two
vectors share several leaves, their link is counted only in the leaf with the smallest id. Each leaf
emits a vector's link count and a single edge that preserves connectivity, so the row count stays
linear even for dense clusters.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from feedpulse.llm.clusters import with_component_min
from feedpulse.llm.forest import ForestConfig, leaves, normalize_embeddings
from feedpulse.operators.graphs import connected_components
from feedpulse.operators.skew import join_lookup, repartition_by_key
from feedpulse.scratch import ScratchSpace, materialize


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two vectors are linked if they have the same ``label``, share a leaf, and the cosine similarity
    of their ``embedding`` is at least ``threshold`` (inclusive, in double precision).
    ``component_id`` is the minimum id in the connected component, and ``kept`` flags the row with
    that id.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a
    null or non-finite value. Vectors of different dimensions are never linked. Duplicate rows are
    linked like any other exact match. ``component_id`` is null only if every id in the component is
    null. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    is_valid = (
        col("label").isNotNull()
        & forall("embedding", lambda x: F.abs(x) < float("inf"))
        & exists("embedding", lambda x: x != 0)
    )
    space = when(is_valid, struct("label", size("embedding").alias("size")))
    input_df = vectors_df.select(
        col("vec_id").cast("bigint"), space.alias("space"), "embedding"
    )
    with ScratchSpace(vectors_df.sparkSession) as scratch:
        points_df = scratch.store(
            input_df.dropna(subset="space")
            .groupBy("space", "embedding")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .withColumn("point", monotonically_increasing_id())
        )
        leaves_df = leaves(scratch, points_df, forest, threshold)
        links_df = scratch.store(
            _compare_within_leaves(
                scratch, points_df, leaves_df, threshold, 2 * forest.leaf_size
            )
        )
        components_df = connected_components(
            links_df.select("point", "root").toDF("a", "b")
        )
        degrees_df = links_df.groupBy("point").agg(F.sum("n_links").alias("n_links"))
        nodes_df = points_df.join(degrees_df, "point", "left").withColumnRenamed(
            "point", "node"
        )
        clustered_df = with_component_min(scratch, nodes_df, components_df, "first_id")

        n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("n_links", lit(0))
        component_id = coalesce("least", "vec_id")
        return materialize(
            join_lookup(
                input_df, clustered_df, "space", "embedding", how="left"
            ).select(
                "vec_id",
                n_links.alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )


def _compare_within_leaves(
    scratch: ScratchSpace,
    points_df: DataFrame,
    leaves_df: DataFrame,
    threshold: float,
    tile_size: int,
) -> DataFrame:
    """Return ``n_links`` and a local component ``root`` for each linked ``point`` in each leaf.

    Oversized leaves that could not be split are still compared exhaustively, with each pair of
    tiles processed as a separate group.
    """

    def compare_tiles(key: tuple, table: pa.Table) -> pa.Table:
        leaf, low_tile, high_tile = (part.as_py() for part in key[:3])
        unit_vectors = normalize_embeddings(table)
        tiles = table["tile"].to_numpy()
        adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
        if low_tile != high_tile:
            adjacency &= tiles[:, None] != tiles
        if adjacency.any():
            adjacency &= ~_shares_earlier_leaf(table["leaves"].combine_chunks(), leaf)
        adjacency |= adjacency.T
        linked_rows = np.flatnonzero(adjacency.any(axis=1))
        adjacency = adjacency[np.ix_(linked_rows, linked_rows)]
        point_ids = table["point"].to_numpy()[linked_rows]
        n_links = adjacency @ table["copies"].to_numpy()[linked_rows]
        return pa.table(
            {
                "point": point_ids,
                "n_links": n_links,
                "root": point_ids[_find_component_roots(adjacency)],
            }
        )

    tile_counts_df = leaves_df.groupBy("leaf").agg(
        ceil(count("*") / tile_size).alias("n_tiles")
    )
    point_leaves_df = leaves_df.groupBy("point").agg(
        collect_list("leaf").alias("leaves")
    )
    members_df = points_df.join(point_leaves_df, "point").withColumn(
        "leaf", explode("leaves")
    )
    n_tiles = coalesce("n_tiles", lit(1))
    tiled_df = (
        join_lookup(
            members_df,
            scratch.store(tile_counts_df.where("n_tiles > 1")),
            "leaf",
            how="left",
        )
        .withColumn("tile", pmod(xxhash64("point"), n_tiles))
        .withColumn("facing", explode(sequence(lit(0), n_tiles - 1)))
        .withColumns(
            {"low": least("tile", "facing"), "high": greatest("tile", "facing")}
        )
    )
    group_keys = ("leaf", "low", "high", "space")
    schema = "point bigint, n_links bigint, root bigint"
    return (
        repartition_by_key(tiled_df, *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(compare_tiles, schema)
    )


def _shares_earlier_leaf(leaves_per_row: pa.ListArray, leaf: int) -> np.ndarray:
    """Return a boolean matrix of the row pairs that share a leaf with an id smaller than ``leaf``."""
    leaf_ids = leaves_per_row.flatten().to_numpy()
    row_indices = leaves_per_row.value_parent_indices().to_numpy()
    earlier_leaves, col_indices = np.unique(
        leaf_ids[leaf_ids < leaf], return_inverse=True
    )
    membership = np.zeros((len(leaves_per_row), len(earlier_leaves)), np.float32)
    membership[row_indices[leaf_ids < leaf], col_indices] = 1
    return membership @ membership.T > 0


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each row's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(
            axis=1, initial=len(roots)
        )
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]
