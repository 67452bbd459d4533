"""An exact n-gram Jaccard self-join with grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

Documents with the same shingle set form one *node*, and nodes with the same prefix and size form
one *group*. Pairs of groups that share a prefix shingle are pruned by size and position filters,
then expanded into candidate node pairs, which are verified against their full shingle sets.

A cluster of near-duplicates has a quadratic number of links, but a spanning subset is enough to
find its component. Components are therefore computed in two passes. The first compares the groups
in each shingle's posting list against only two pivots. The second checks the remaining candidates
whose nodes are not yet connected. When the links themselves are needed, :func:`similarity_join`
verifies every pair that passes the filters.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    reverse,
    sequence,
    size,
    struct,
    xxhash64,
)

from feedpulse.llm.clusters import with_component, with_component_min
from feedpulse.llm.columns import row_key, text_or_empty
from feedpulse.llm.exchange import BLOCK_BYTES, partition_into_blocks
from feedpulse.llm.shingles import build_shingle_profiles, shingle_sets
from feedpulse.operators.graphs import connected_components
from feedpulse.operators.skew import fits_in_broadcast, join_lookup
from feedpulse.scratch import ScratchSpace, materialize

# Posting lists and the nodes of a group are joined in tiles of about this size to limit skew.
_TILE = 256


class SimilarityJoinResult(NamedTuple):
    """The result of :func:`similarity_join`."""

    members: DataFrame
    pairs: DataFrame


def cluster_similar_documents(
    docs_df: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    A document's shingle set contains its distinct n-grams of ``shingle_words`` words, with ASCII
    letters lowercased; a shorter document yields a single shingle. Two documents are linked if their
    Jaccard similarity is at least ``threshold`` (inclusive, compared as an exact fraction). Links
    are followed transitively, and ``component_id`` is the minimum id in the connected component.

    Null, empty or blank text has no shingles and no links. Text is never truncated. Duplicate rows
    are linked like any other exact match. Rows that share an id are evaluated independently, and
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input returns no rows.
    """
    return _assign_components(docs_df, shingle_words, threshold, block_bytes).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("least.doc_id").alias("component_id"),
    )


def drop_similar_documents(
    docs_df: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep the row with the minimum id in each component of :func:`cluster_similar_documents`.

    All columns are preserved. Rows with the same id and text are deduplicated.
    """
    clustered_df = _assign_components(docs_df, shingle_words, threshold, block_bytes)
    canonical_keys_df = (
        clustered_df.where(col("key") == col("least")).select("key").distinct()
    )
    keyed_df = docs_df.select(struct("*").alias("doc"), row_key().alias("key"))
    return _select_one_row_per_key(keyed_df, canonical_keys_df).select("doc.*")


def similarity_join(
    docs_df: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> SimilarityJoinResult:
    """Return all similar pairs. See :func:`cluster_similar_documents` for matching rules and edge cases.

    Documents with the same shingle set form an equivalence class whose ``class_id`` is their
    minimum id. ``members`` has ``doc_id``, ``n_shingles``, ``class_id`` and ``n_links`` (the number
    of other rows linked directly) for each input row. ``pairs`` has one row per pair of linked
    classes, smaller id first: ``class_id``, ``other_class_id``, ``n_shared`` and ``jaccard``. Exact
    duplicates therefore add no pairs, but a cluster of distinct near-duplicates yields one per link.
    """
    with ScratchSpace(docs_df.sparkSession) as scratch:
        profiles_df, nodes_df, group_join = _prepare_join(
            scratch, docs_df, shingle_words, threshold, block_bytes
        )
        links_df = scratch.store(group_join.measured(group_join.all_pairs()))
        for side in ("a", "b"):
            node_attrs_df = nodes_df.select("node", "key", "copies").toDF(
                side, f"key_{side}", f"n_{side}"
            )
            links_df = scratch.store(join_lookup(links_df, node_attrs_df, side))
        pairs_df = links_df.select(
            least("key_a", "key_b").doc_id.alias("class_id"),
            greatest("key_a", "key_b").doc_id.alias("other_class_id"),
            "n_shared",
            "jaccard",
        )

        duplicate_counts_df = nodes_df.select("node", (col("copies") - 1).alias("n"))
        link_counts_df = duplicate_counts_df.union(links_df.select("a", "n_b")).union(
            links_df.select("b", "n_a")
        )
        degrees_df = link_counts_df.groupBy("node").agg(F.sum("n").alias("n_links"))
        classes_df = nodes_df.join(degrees_df, "node").select(
            "digest", nodes_df.key.alias("least"), "n_links"
        )
        members_df = join_lookup(
            profiles_df, scratch.store(classes_df), "digest", how="left"
        ).select(
            "key.doc_id",
            col("size").alias("n_shingles"),
            coalesce("least", "key").doc_id.alias("class_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )
        return SimilarityJoinResult(materialize(members_df), materialize(pairs_df))


def _prepare_join(
    scratch: ScratchSpace,
    docs_df: DataFrame,
    shingle_words: int,
    threshold: float,
    block_bytes: int,
) -> tuple[DataFrame, DataFrame, "_GroupJoin"]:
    """Return the shingle profiles of all rows, the nodes with a non-empty prefix, and their group join."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("a shingle needs a word, and the threshold must lie in (0, 1]")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts_df = docs_df.select(row_key().alias("key"), text_or_empty().alias("text"))
    profiles_df = scratch.store(
        build_shingle_profiles(
            partition_into_blocks(texts_df, "text", block_bytes),
            shingle_words,
            min_similarity,
        )
    )
    nodes_df = scratch.store(
        profiles_df.where(size("prefix") > 0)
        .groupBy("digest", "group", "size")
        .agg(
            F.min("key").alias("key"),
            first("prefix").alias("prefix"),
            count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    sets_df = scratch.store(
        shingle_sets(
            _select_one_row_per_key(texts_df, nodes_df.select("key", "node")),
            shingle_words,
        )
    )
    return profiles_df, nodes_df, _GroupJoin(scratch, nodes_df, sets_df, min_similarity)


def _select_one_row_per_key(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join each distinct ``key`` in ``keys_df`` to one row of ``df``. No task shuffles a key twice."""
    if fits_in_broadcast(keys_df):
        return df.join(broadcast(keys_df), "key").dropDuplicates(["key"])
    return df.dropDuplicates(["key"]).join(keys_df, "key")


def _assign_components(
    docs_df: DataFrame, shingle_words: int, threshold: float, block_bytes: int
) -> DataFrame:
    """Return each row's ``key``, shingle set ``size`` and its component's minimum key as ``least``."""
    with ScratchSpace(docs_df.sparkSession) as scratch:
        profiles_df, nodes_df, group_join = _prepare_join(
            scratch, docs_df, shingle_words, threshold, block_bytes
        )
        links_df = group_join.verified(group_join.pivot_pairs())
        components_df = connected_components(links_df)
        remaining_links_df = group_join.verified(
            group_join.unconnected_pairs(components_df)
        )
        if not remaining_links_df.isEmpty():
            components_df = connected_components(
                remaining_links_df.union(components_df)
            )

        clustered_df = with_component_min(
            scratch, nodes_df.select("node", "digest", "key"), components_df, "key"
        )
        result_df = join_lookup(
            profiles_df, clustered_df.select("digest", "least"), "digest", how="left"
        )
        return materialize(
            result_df.select("key", "size", coalesce("least", "key").alias("least"))
        )


class _GroupJoin:
    """Generates and verifies candidate node pairs, as DataFrames with columns ``a`` and ``b``."""

    def __init__(
        self,
        scratch: ScratchSpace,
        nodes_df: DataFrame,
        sets_df: DataFrame,
        min_similarity: Fraction,
    ):
        self._work, self._sets = scratch, sets_df
        self._shared, self._whole = min_similarity.as_integer_ratio()
        self._members = nodes_df.select("node", "group")
        self._groups = scratch.store(
            nodes_df.groupBy("group", "size").agg(
                first("prefix").alias("prefix"),
                F.min("node").alias("head"),
                count("*").alias("n_nodes"),
            )
        )

    def pivot_pairs(self) -> DataFrame:
        """Pair each node with the head (minimum node) of its own group and of its shingles' pivot groups.

        The first pivot is the group with the smallest share of rarer shingles, which is most likely
        the original that the others derive from. The second is sampled by hash, so it likely belongs
        to any cluster that dominates the posting list.
        """
        postings_df = self._postings(self._groups, "head")
        own = col("own")
        pivots = array(
            max_by(own, struct(own.remaining / own.size, own.head)),
            min_by(own, xxhash64(own.head)),
        )
        pivots_df = postings_df.groupBy("shingle").agg(
            count("*").alias("n"), pivots.alias("pivots")
        )
        group_pairs_df = (
            join_lookup(
                postings_df, self._work.store(pivots_df.where("n > 1")), "shingle"
            )
            .withColumn("pivot", explode("pivots"))
            .where(self._may_link(own, col("pivot")))
            .select("group", "pivot.head")
            .union(self._groups.select("group", "head"))
            .distinct()
        )
        pairs_df = join_lookup(self._members, group_pairs_df, "group").where(
            "node != head"
        )
        return _deduplicate_pairs(pairs_df, "node", "head")

    def unconnected_pairs(self, components_df: DataFrame) -> DataFrame:
        """Return all candidate pairs that pass the filters and span different components.

        Cells are also split by component here. For each shingle, cells in its most frequent
        component need not be compared with each other, so only the other cells form the probe side.
        """
        own, other = col("own"), col("other")
        members_df, postings_df = self._cells(
            with_component(self._members, components_df), "component"
        )
        cross_component_df = (
            postings_df.groupBy("shingle", own.cell.component.alias("component"))
            .count()
            .groupBy("shingle")
            .agg(
                max_by("component", "count").alias("main"),
                F.sum("count").alias("n_cells"),
                (F.sum("count") - F.max("count")).alias("n_probes"),
            )
            .where("n_probes > 0")
        )
        index_df = join_lookup(
            postings_df, self._work.store(cross_component_df), "shingle"
        )
        cell_pairs_df = self._meetings(
            index_df.where(own.cell.component != col("main")), index_df
        )
        return _expand_cell_pairs(
            cell_pairs_df.where(own.cell.component != other.cell.component), members_df
        )

    def all_pairs(self) -> DataFrame:
        """Return all candidate pairs that pass the filters."""
        members_df, postings_df = self._cells(self._members)
        cell_counts_df = postings_df.groupBy("shingle").agg(count("*").alias("n_cells"))
        index_df = join_lookup(postings_df, self._work.store(cell_counts_df), "shingle")
        index_df = index_df.withColumn("n_probes", col("n_cells"))
        return _expand_cell_pairs(
            self._meetings(index_df, index_df).where("own.cell <= other.cell"),
            members_df,
        )

    def verified(self, pairs_df: DataFrame) -> DataFrame:
        """Return the pairs whose full shingle sets meet the similarity threshold."""
        return self._work.store(self.measured(pairs_df).select("a", "b"))

    def measured(self, pairs_df: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with ``n_shared`` shingles and ``jaccard`` similarity."""
        with_set_a_df = join_lookup(
            self._work.store(pairs_df), self._sets.toDF("a", "set_a"), "a"
        )
        with_sets_df = join_lookup(with_set_a_df, self._sets.toDF("b", "set_b"), "b")
        overlap = size(array_intersect("set_a", "set_b")).cast("bigint")
        total_size = size("set_a") + size("set_b")
        return with_sets_df.where(self._is_enough(overlap, total_size)).select(
            "a",
            "b",
            overlap.alias("n_shared"),
            (overlap / (total_size - overlap)).alias("jaccard"),
        )

    def _cells(
        self, nodes_df: DataFrame, *partition_cols: str
    ) -> tuple[DataFrame, DataFrame]:
        """Assign each node to a ``cell``, a tile of its group. Return the assignments and cell postings."""
        with_counts_df = join_lookup(
            nodes_df, self._groups.select("group", "n_nodes"), "group"
        )
        cell = struct(
            "group", *partition_cols, _assign_tile("node", "n_nodes").alias("tile")
        ).alias("cell")
        members_df = self._work.store(with_counts_df.select("node", cell))
        cells_df = (
            members_df.select("cell", "cell.group")
            .distinct()
            .join(self._groups, "group")
        )
        return members_df, self._postings(cells_df, "cell").drop("group")

    def _meetings(self, probe_df: DataFrame, index_df: DataFrame) -> DataFrame:
        """Join postings on shingle and tile, returning ``own`` and ``other`` pairs that pass the filters."""
        own, other = col("own"), col("other")
        tiled_probe_df = probe_df.select(
            "shingle",
            own,
            _assign_tile(own, "n_probes").alias("row"),
            _explode_tiles("n_cells").alias("column"),
        )
        tiled_index_df = index_df.select(
            "shingle",
            own.alias("other"),
            _explode_tiles("n_probes").alias("row"),
            _assign_tile(own, "n_cells").alias("column"),
        )
        return tiled_probe_df.join(tiled_index_df, ["shingle", "row", "column"]).where(
            self._may_link(own, other)
        )

    def _postings(self, groups_df: DataFrame, id_col: str) -> DataFrame:
        """Return one posting per prefix ``shingle``. ``own.remaining`` counts it and all later shingles."""
        min_overlap = expr(
            f"(size * {self._shared} + {self._whole - 1}) div {self._whole}"
        )
        reversed_prefix = posexplode(reverse("prefix")).alias("later", "shingle")
        remaining = (min_overlap + col("later")).alias("remaining")
        own = struct(id_col, "size", remaining).alias("own")
        return groups_df.select("group", id_col, "size", reversed_prefix).select(
            "group", "shingle", own
        )

    def _may_link(self, left: Column, right: Column) -> Column:
        """Apply the size and position filter: enough shingles must remain from the first common one on."""
        return self._is_enough(
            least(left.remaining, right.remaining), left.size + right.size
        )

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        overlap = overlap.cast("bigint")
        return (
            overlap * (self._whole + self._shared)
            >= total_size.cast("bigint") * self._shared
        )


def _expand_cell_pairs(cell_pairs_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Expand candidate cell pairs into distinct node pairs, excluding self-pairs."""
    return (
        _deduplicate_pairs(cell_pairs_df, "own.cell", "other.cell")
        .join(members_df.toDF("left", "a"), "a")
        .join(members_df.toDF("right", "b"), "b")
        .where((col("a") != col("b")) | (col("left") < col("right")))
        .select(col("left").alias("a"), col("right").alias("b"))
    )


def _deduplicate_pairs(
    pairs_df: DataFrame, left: Column | str, right: Column | str
) -> DataFrame:
    ordered_cols = least(left, right).alias("a"), greatest(left, right).alias("b")
    return pairs_df.select(*ordered_cols).distinct()


def _assign_tile(key: Column | str, count_col: str) -> Column:
    return pmod(xxhash64(key), ceil(col(count_col) / _TILE))


def _explode_tiles(count_col: str) -> Column:
    return explode(sequence(lit(0), ceil(col(count_col) / _TILE) - 1))
