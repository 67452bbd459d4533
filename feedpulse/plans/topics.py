"""Reports on tag co-occurrence and the topics derived from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, inline, lit, struct

from feedpulse.defaults import MASTER_TAGS
from feedpulse.functions.measures import total
from feedpulse.functions.tags import format_tag_set
from feedpulse.operators.accounts import exclude_users
from feedpulse.operators.graphs import find_nearest_sources
from feedpulse.operators.itemsets import find_frequent_itemsets
from feedpulse.operators.skew import join_lookup
from feedpulse.operators.tag_counts import (
    creator_tag_totals,
    interest_baskets,
    post_baskets,
    tag_pairs,
)
from feedpulse.scratch import cached, materialize
from feedpulse.sources.tables import Tables


def tag_cooccurrence(posts: DataFrame, bots: DataFrame) -> DataFrame:
    """Compute the count, Jaccard index and lift of each tag pair co-occurring on organic posts."""
    n_both, n_a, n_b = (col(name).cast("double") for name in ("n_both", "n_a", "n_b"))
    return tag_pairs(post_baskets(exclude_users(posts, bots))).select(
        "tag_a",
        "tag_b",
        col("n_both").alias("n_posts"),
        (n_both / (n_a + n_b - n_both)).alias("jaccard"),
        (n_both * col("n_any") / (n_a * n_b)).alias("lift"),
    )


def master_tag_assignment(
    posts: DataFrame,
    bots: DataFrame,
    tag_names: DataFrame,
    min_jaccard: float = 0.1,
    master_tags: Sequence[int] = MASTER_TAGS,
) -> DataFrame:
    """Assign each dictionary tag to the nearest master tag by hop count.

    Two tags share an edge if their Jaccard index is at least ``min_jaccard``. Ties go to the
    lowest master tag ID. Tags with no path to a master tag get nulls.
    """
    edges = tag_cooccurrence(posts, bots).where(col("jaccard") >= min_jaccard)
    source_nodes = _create_tag_df(posts.sparkSession, master_tags).toDF("node")
    nearest = find_nearest_sources(
        edges.select("tag_a", "tag_b").toDF("a", "b"), source_nodes
    )
    assignments = nearest.select("node", "source", "hops").toDF(
        "tag_id", "master_tag_id", "hops"
    )
    return tag_names.select("tag_id").join(assignments, "tag_id", "left")


def creator_topic_affinity(
    posts: DataFrame,
    bots: DataFrame,
    passes: int = 5,
    master_tags: Sequence[int] = MASTER_TAGS,
) -> DataFrame:
    """Score each organic creator's affinity for each master tag using label propagation.

    Each master tag has a fixed score of 1 for its own topic. In each pass, creators take the mean
    scores of their tags and non-master tags take the mean scores of their creators, both weighted
    by post count. A creator can therefore have an affinity for a master tag they never used.
    """
    topics = {f"topic_{tag}": tag for tag in master_tags}
    one_hot_cols = {
        name: (col("tag_id") == tag).cast("double") for name, tag in topics.items()
    }
    master_scores = _create_tag_df(posts.sparkSession, master_tags).withColumns(
        one_hot_cols
    )
    weight = col("n_posts")
    weighted_means = [
        (total(col(name) * weight) / F.sum(weight)).alias(name) for name in topics
    ]

    def score_creators(usage: DataFrame, tag_scores: DataFrame) -> DataFrame:
        return (
            join_lookup(usage, tag_scores, "tag_id", how="left")
            .groupBy("user_id")
            .agg(*weighted_means)
        )

    materialized_usage, tag_scores = (
        materialize(creator_tag_totals(posts, bots)),
        master_scores,
    )
    # Partition by creator so that each pass shuffles only the partial sums per tag.
    with cached(materialized_usage.repartition("user_id")) as usage:
        for _ in range(passes - 1):
            non_master_usage = usage.where(~col("tag_id").isin(*master_tags))
            scored_usage = non_master_usage.join(
                score_creators(usage, tag_scores), "user_id"
            )
            tag_scores = master_scores.unionByName(
                materialize(scored_usage.groupBy("tag_id").agg(*weighted_means))
            )

    affinities = [
        struct(
            lit(tag).cast("bigint").alias("master_tag_id"), col(name).alias("affinity")
        )
        for name, tag in topics.items()
    ]
    creator_scores = score_creators(materialized_usage, tag_scores)
    return creator_scores.select("user_id", inline(array(*affinities))).where(
        col("affinity") > 0
    )


def frequent_interest_sets(
    interests: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Find tag itemsets of any size that occur in at least ``min_support`` of interest lists."""
    return find_frequent_itemsets(interest_baskets(interests), min_support).select(
        format_tag_set(col("tags")).alias("tag_set"),
        array_size("tags").cast("bigint").alias("n_tags"),
        col("n_rows").alias("n_baskets"),
        "support",
    )


def _create_tag_df(spark: SparkSession, tags: Sequence[int]) -> DataFrame:
    return spark.tvf.explode(lit(list(tags)).cast("array<bigint>")).toDF("tag_id")


def tag_cooccurrence_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag pairs that co-occur on organic posts."""
    tables = Tables(spark, data_dir)
    return tag_cooccurrence(tables.posts, tables.bots)


def master_tag_assignment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest master tag for each dictionary tag."""
    tables = Tables(spark, data_dir)
    return master_tag_assignment(tables.posts, tables.bots, tables.tag_names)


def creator_topic_affinity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic affinity scores of each organic creator."""
    tables = Tables(spark, data_dir)
    return creator_topic_affinity(tables.posts, tables.bots)


def frequent_interest_sets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interest tag itemsets with at least 1% support."""
    return frequent_interest_sets(Tables(spark, data_dir).interests)
