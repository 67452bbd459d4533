"""Approximate aggregations using mergeable sketches, whose size is bounded for any row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    map_from_arrays,
    percentile_approx,
)

from feedpulse.functions.measures import post_engagement
from feedpulse.functions.tags import parse_json_tags
from feedpulse.operators.accounts import flag_users, drop_null_users, exclude_users
from feedpulse.operators.skew import heavy_hitters
from feedpulse.operators.tag_counts import explode_tags
from feedpulse.plans.audience import union_audience_counts
from feedpulse.sources.tables import Tables

# 2 ** 14 registers give a standard error of about 0.8% in at most 16 KB.
_SKETCH_LOG_SIZE = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def creator_sketch() -> Column:
    """Return an aggregate expression that builds a HyperLogLog sketch of user ids."""
    return hll_sketch_agg("user_id", _SKETCH_LOG_SIZE)


def approx_creators_per_tag(
    posts: DataFrame, bots: DataFrame, tag_names: DataFrame
) -> DataFrame:
    """Return each dictionary tag's exact usage count and approximate distinct organic creators."""
    post_tags = explode_tags(
        exclude_users(drop_null_users(posts), bots), parse_json_tags(), "user_id"
    )
    per_tag = post_tags.groupBy("tag_id").agg(
        count("*").alias("n_posts"),
        hll_sketch_estimate(creator_sketch()).alias("approx_creators"),
    )
    return tag_names.select("tag_id").join(per_tag, "tag_id", "left").fillna(0)


def approx_audience_quantiles(
    user_followers: DataFrame,
    user_following: DataFrame,
    bots: DataFrame,
    uninstalled: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of active users' follower and following counts.

    The counts are skewed, so their means alone are misleading.
    """
    counts = union_audience_counts(user_followers, user_following).where(
        col("size").isNotNull()
    )
    per_kind = (
        exclude_users(counts, bots, uninstalled)
        .groupBy("count_kind")
        .agg(count("*").alias("n_users"), _approx_quantiles("size", percentiles))
    )
    percentile_map = map_from_arrays(
        lit(list(percentiles)).cast("array<bigint>"), "quantiles"
    )
    return per_kind.select(
        "*", explode(percentile_map).alias("pct", "approx_count")
    ).select("count_kind", "pct", "n_users", "approx_count")


def approx_engagement_quantiles_by_tag(
    posts: DataFrame,
    bots: DataFrame,
    tag_names: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate organic engagement percentiles per dictionary tag, ignoring repeated post tags."""
    scored_posts = exclude_users(posts, bots).withColumn(
        "engagement", post_engagement()
    )
    per_tag = (
        explode_tags(scored_posts, array_distinct(parse_json_tags()), "engagement")
        .groupBy("tag_id")
        .agg(count("*").alias("n_posts"), _approx_quantiles("engagement", percentiles))
    )
    pct_cols = [
        col("quantiles")[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)
    ]
    return per_tag.join(tag_names, "tag_id", "left_semi").select(
        "tag_id", "n_posts", *pct_cols
    )


def approx_heavy_posters(
    posts: DataFrame, bots: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find accounts with at least ``min_share`` of all posts, without counting every account.

    The result may include false positives, but only accounts with over half of ``min_share``.
    """
    heavy_posters = heavy_hitters(posts, col("user_id"), min_share).toDF(
        "user_id", "approx_posts"
    )
    flagged = flag_users(heavy_posters, bots, "is_bot", per_user=True)
    return flagged.select("user_id", "is_bot", "approx_posts")


def _approx_quantiles(column: str, percentiles: Sequence[int]) -> Column:
    fractions = [pct / 100 for pct in percentiles]
    return percentile_approx(column, fractions, _QUANTILE_ACCURACY).alias("quantiles")


def approx_creators_per_tag_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct organic creators per tag."""
    tables = Tables(spark, data_dir)
    return approx_creators_per_tag(tables.posts, tables.bots, tables.tag_names)


def approx_audience_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of follower and following counts."""
    tables = Tables(spark, data_dir)
    return approx_audience_quantiles(
        tables.user_followers,
        tables.user_following,
        tables.bots,
        tables.uninstalled_users,
    )


def approx_engagement_quantiles_by_tag_query(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate the p50, p90 and p99 post engagement for each tag."""
    tables = Tables(spark, data_dir)
    return approx_engagement_quantiles_by_tag(
        tables.posts, tables.bots, tables.tag_names
    )


def approx_heavy_posters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that dominate posting volume."""
    tables = Tables(spark, data_dir)
    return approx_heavy_posters(tables.posts, tables.bots)
