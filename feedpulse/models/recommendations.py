"""Recommend tags that creators have not used yet."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    asc,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    sequence,
    struct,
)

from feedpulse.defaults import TAG_PERIOD
from feedpulse.functions.measures import total
from feedpulse.operators.accounts import drop_null_users, exclude_users
from feedpulse.operators.frames import union_by_name
from feedpulse.operators.ranking import assign_indices, top_k_per_group
from feedpulse.operators.skew import join_lookup, repartition_by_key
from feedpulse.operators.tag_counts import creator_tag_totals, post_baskets, tag_pairs
from feedpulse.periods import midnight_ms
from feedpulse.scratch import materialize
from feedpulse.sources.tables import Tables


def recommend_creator_tags(
    posts: DataFrame,
    bots: DataFrame,
    tag_names: DataFrame,
    cutoff_date: date,
    k: int = 5,
    min_shared_posts: int = 2,
    min_confidence: float = 0.04,
) -> DataFrame:
    """Return the top ``k`` unused dictionary tags for each organic creator.

    Only posts before ``cutoff_date`` are used. Each use of a tag adds to the score of co-occurring
    tags by the association rule's confidence: the fraction of the tag's posts that have both. A
    rule needs a confidence of at least ``min_confidence`` and a support of at least
    ``min_shared_posts`` posts; with both at 0, every pair counts. Tied or unscored tags are ranked
    by their number of creators.
    """
    training_posts = drop_null_users(
        posts.where(col("publish_ms") < midnight_ms(cutoff_date))
    )
    used_tags = materialize(
        join_lookup(
            creator_tag_totals(training_posts, bots),
            tag_names,
            "tag_id",
            how="left_semi",
        )
    )
    tag_ranks = materialize(_rank_tags_by_popularity(used_tags, tag_names))
    # Pair only dictionary tags, which bounds the pairs per basket regardless of its size.
    dictionary_tags = array_intersect(
        "tags", tag_ranks.agg(collect_list("tag_id")).scalar()
    )
    baskets = post_baskets(exclude_users(training_posts, bots)).withColumn(
        "tags", dictionary_tags
    )
    rules = _mine_association_rules(baskets, min_shared_posts, min_confidence)

    # All later steps are per creator, so repartition once here to avoid shuffling the candidates.
    used_tags = repartition_by_key(used_tags, "user_id")
    rule_candidates = join_lookup(used_tags, rules, "tag_id").withColumns(
        {"tag_id": col("suggested"), "votes": col("n_posts") * col("confidence")}
    )
    # If a creator has used n tags, the n + k most popular always include the top k unused ones.
    fallback_ranks = explode(sequence(lit(0), col("count") + (k - 1))).alias("rank")
    popular_candidates = (
        used_tags.groupBy("user_id").count().select("user_id", fallback_ranks)
    )
    unused_tags = (
        union_by_name(
            [
                rule_candidates,
                join_lookup(popular_candidates, tag_ranks, "rank"),
                used_tags.withColumn("is_used", lit(True)),
            ]
        )
        .groupBy("user_id", "tag_id")
        .agg(
            total("votes").cast("float").alias("votes"),
            F.max("is_used").alias("is_used"),
        )
        .where(col("is_used").isNull())
    )
    order = [desc("votes"), asc("rank")]
    top_tags = top_k_per_group(
        join_lookup(unused_tags, tag_ranks, "tag_id"), ["user_id"], order, k
    )
    return top_tags.select("user_id", "place", "tag_id")


def _mine_association_rules(
    baskets: DataFrame, min_shared_posts: int, min_confidence: float
) -> DataFrame:
    pairs = tag_pairs(baskets).where(col("n_both") >= min_shared_posts)
    directed_rules = [
        struct(
            col(f"tag_{antecedent}").alias("tag_id"),
            col(f"tag_{consequent}").alias("suggested"),
            (col("n_both") / col(f"n_{antecedent}")).alias("confidence"),
        )
        for antecedent, consequent in (("a", "b"), ("b", "a"))
    ]
    rules = pairs.select(inline(array(*directed_rules)))
    return materialize(rules.where(col("confidence") >= min_confidence))


def _rank_tags_by_popularity(used_tags: DataFrame, tag_names: DataFrame) -> DataFrame:
    """Rank dictionary tags by descending creator count. The dictionary does not grow with data."""
    creator_counts = tag_names.join(
        used_tags.groupBy("tag_id").count(), "tag_id", "left"
    ).fillna(0)
    return assign_indices(creator_counts, "tag_id", "rank", order=[-col("count")])


def creator_tag_recommendations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new tags per creator, based on posts before the reporting week."""
    tables = Tables(spark, data_dir)
    return recommend_creator_tags(
        tables.posts, tables.bots, tables.tag_names, TAG_PERIOD.start
    )
