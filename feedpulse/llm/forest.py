"""A forest of random-projection spill trees (based on Liu, Moore, Gray and Yang, 2004).

Each node projects its unit vectors onto a random direction and splits near the median. Vectors
close to the split point go to both children, which keeps most near neighbors together.

All trees are built in parallel, a few levels per pass. Split points are fitted on a bounded sample
of each node, then every vector is routed by the task that holds it. Projection directions are never
stored, because they can be regenerated using the node id as the seed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from feedpulse.llm.arrays import changes
from feedpulse.operators.skew import join_lookup
from feedpulse.scratch import ScratchSpace

# Each pass builds six levels. Branches use binary heap indexing, so this counts the internal
# branches plus the unused index 0.
_NUM_BRANCHES = 2**6

# Candidate split quantiles, ordered outwards to avoid splitting a dense cluster at the median.
_SPLIT_QUANTILES = (0.5, 0.35, 0.65, 0.2, 0.8, 0.1, 0.9, 0.03, 0.97)

# A split is rejected if the overlap exceeds this fraction of its smaller side.
_MAX_SPILL = 0.25


@dataclass(frozen=True)
class ForestConfig:
    """Forest parameters. More trees and more spill increase recall.

    Nodes are split until they hold about ``leaf_size`` vectors or are too dense to split.
    ``spill`` is the overlap on each side of a split, in standard deviations of the projected
    distance of a pair at the threshold. Splits are fitted on about ``sample_size`` vectors per node.
    """

    n_trees: int = 8
    leaf_size: int = 256
    spill: float = 0.25
    sample_size: int = 2048
    seed: int = 0


def leaves(
    scratch: ScratchSpace, points_df: DataFrame, config: ForestConfig, threshold: float
) -> DataFrame:
    """Return one row per (``point``, ``leaf``), building separate trees for each embedding ``space``.

    ``threshold`` is the cosine similarity used to size the spill margin.
    """
    spill_margin = config.spill * (2 - 2 * threshold) ** 0.5
    leaf_size = config.leaf_size

    def fit_node(sample: pa.Table) -> pa.Table:
        node = sample["node"][0].as_py()
        node_size = sample["count"][0].as_py()
        splits = _fit_splits(
            normalize_embeddings(sample),
            node,
            spill_margin,
            leaf_size * len(sample) / node_size,
        )
        return pa.table({"node": [node], "splits": [splits]})

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(changes(batch["node"].to_numpy()))
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                rows = batch[start:end]
                node = rows["node"][0].as_py()
                splits = rows["splits"][0].as_py()
                indices, branches = _route_to_branches(
                    normalize_embeddings(pa.table(rows)), node, spill_margin, splits
                )
                yield rows.select(["point", "node"]).take(indices).append_column(
                    "branch", branches
                )

    tree_id = explode(sequence(lit(1), lit(config.n_trees)))
    root_id = xxhash64(lit(config.seed), "space", "tree")
    frontier_df = points_df.withColumn("tree", tree_id).select(
        "point", "embedding", root_id.alias("node")
    )
    leaf_dfs = []
    while True:
        with_counts_df = join_lookup(
            frontier_df, scratch.store(frontier_df.groupBy("node").count()), "node"
        )
        sample_df = with_counts_df.where(
            pmod(xxhash64("node", "embedding"), "count") < config.sample_size
        )
        splits_df = sample_df.groupBy("node").applyInArrow(
            fit_node, "node bigint, splits array<double>"
        )
        routed_df = scratch.store(
            join_lookup(frontier_df, scratch.store(splits_df), "node")
            .sortWithinPartitions("node")
            .mapInArrow(route_batches, "point bigint, node bigint, branch bigint")
            .withColumn("node", xxhash64("node", "branch"))
        )
        is_leaf = col("branch") < _NUM_BRANCHES
        leaf_dfs.append(
            routed_df.where(is_leaf).select("point", col("node").alias("leaf"))
        )
        if routed_df.where(~is_leaf).isEmpty():
            return reduce(lambda left, right: left.union(right), leaf_dfs)
        frontier_df = (
            routed_df.where(~is_leaf)
            .join(points_df, "point")
            .select("point", "embedding", "node")
        )


def normalize_embeddings(table: pa.Table) -> np.ndarray:
    """L2-normalize the ``embedding`` column. Vectors must be finite, non-zero and of equal dimension."""
    flat_values = table["embedding"].combine_chunks().flatten().to_numpy()
    vectors = flat_values.astype(np.float64).reshape(len(table), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _project(vectors: np.ndarray, node: int, branch: int) -> np.ndarray:
    """Project vectors onto a random Gaussian direction seeded by ``node`` and ``branch``.

    The standard deviation of the difference between two projections equals the Euclidean distance
    between the vectors.
    """
    return vectors @ np.random.default_rng([node % 2**64, branch]).normal(
        size=vectors.shape[1]
    )


def _fit_splits(
    sample: np.ndarray, node: int, spill_margin: float, leaf_size: float
) -> np.ndarray:
    """Return the split point of each branch below a node, or NaN where the branch is a leaf."""
    splits = np.full(_NUM_BRANCHES, np.nan)
    stack = [(1, sample)]
    while stack:
        branch, vectors = stack.pop()
        if branch >= _NUM_BRANCHES or len(vectors) <= leaf_size:
            continue
        projections = _project(vectors, node, branch)
        for split in np.quantile(projections, _SPLIT_QUANTILES):
            left_mask = projections <= split + spill_margin
            right_mask = projections >= split - spill_margin
            if np.sum(left_mask & right_mask) <= _MAX_SPILL * min(
                left_mask.sum(), right_mask.sum()
            ):
                splits[branch] = split
                stack += [
                    (2 * branch, vectors[left_mask]),
                    (2 * branch + 1, vectors[right_mask]),
                ]
                break
    return splits


def _route_to_branches(
    vectors: np.ndarray, node: int, spill_margin: float, splits: list
) -> Iterator[np.ndarray]:
    """Return row indices and their terminal branches. Rows within the spill margin appear more than once."""
    assignments = []
    stack = [(1, np.arange(len(vectors)))]
    while stack:
        branch, indices = stack.pop()
        if branch >= _NUM_BRANCHES or np.isnan(splits[branch]) or not len(indices):
            assignments.append((indices, np.full(len(indices), branch)))
            continue
        offsets = _project(vectors[indices], node, branch) - splits[branch]
        stack += [
            (2 * branch, indices[offsets <= spill_margin]),
            (2 * branch + 1, indices[offsets >= -spill_margin]),
        ]
    return map(np.concatenate, zip(*assignments))
