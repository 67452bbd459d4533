"""Reports on account similarity and coordinated posting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from feedpulse.operators.accounts import flag_users
from feedpulse.operators.graphs import connected_components
from feedpulse.operators.similarity import find_similar_sets
from feedpulse.operators.skew import join_lookup
from feedpulse.operators.tag_counts import creator_tag_totals
from feedpulse.scratch import materialize
from feedpulse.sources.tables import Tables


def similar_creators(
    posts: DataFrame,
    bots: DataFrame,
    k: int = 5,
    min_jaccard: float = 0.5,
    min_tags: int = 5,
) -> DataFrame:
    """Find up to ``k`` similar creators for each organic creator, by Jaccard similarity of tags.

    Each creator is represented by their distinct tags, so set size is bounded by the number of tags
    in use rather than by post count. Creators with fewer than ``min_tags`` tags are excluded, as
    their sets are too small to compare reliably.
    """
    creator_tags = (
        creator_tag_totals(posts, bots).select("user_id", "tag_id").toDF("id", "item")
    )
    similar_pairs = find_similar_sets(creator_tags, min_jaccard, k, min_tags)
    return similar_pairs.withColumnsRenamed(
        {"id": "user_id", "other_id": "similar_user_id"}
    )


def linked_account_groups(posts: DataFrame, bots: DataFrame) -> DataFrame:
    """Find connected components of accounts that posted identical tag text in the same millisecond.

    Unflagged members of a group that contains bots are probably missing from the bot list.
    """
    members = connected_components(_build_lockstep_edges(posts)).withColumnRenamed(
        "node", "user_id"
    )
    members = flag_users(members, bots, "is_bot", per_user=True)
    group_stats = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        count("*").alias("group_size"),
        count_if("is_bot").alias("n_bots"),
    )
    return join_lookup(members, group_stats, "component").select(
        "user_id", "group_id", "group_size", "is_bot", "n_bots"
    )


def _build_lockstep_edges(posts: DataFrame) -> DataFrame:
    """Build edges between accounts that share a publish time and tag text.

    Each account is linked to the lowest user id in its group, so n accounts need only n - 1 edges.
    """
    join_keys = ["publish_ms", "tags_json"]
    valid_posts = posts.select(*join_keys, "user_id").dropna()
    shared_keys = materialize(
        valid_posts.groupBy(*join_keys)
        .agg(F.min("user_id").alias("a"), F.max("user_id").alias("greatest"))
        .where(col("a") < col("greatest"))
    )
    edges = join_lookup(valid_posts, shared_keys, *join_keys).select(
        "a", col("user_id").alias("b")
    )
    return edges.where(col("a") != col("b")).distinct()


def similar_creators_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five creators with similar tags for each organic creator."""
    tables = Tables(spark, data_dir)
    return similar_creators(tables.posts, tables.bots)


def linked_account_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of accounts linked by coordinated posting."""
    tables = Tables(spark, data_dir)
    return linked_account_groups(tables.posts, tables.bots)
