"""Leaderboards, distributions and profiles of organic creators.

Posts are aggregated to one row per creator before any join, so high-volume accounts do not skew
the shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    min_by,
    struct,
    trunc,
    try_divide,
)

from feedpulse.defaults import POST_BIN_EDGES, POST_PERIOD
from feedpulse.functions.measures import post_engagement
from feedpulse.functions.times import is_valid_epoch_ms, to_utc_date
from feedpulse.operators.accounts import (
    flag_users,
    max_per_user,
    drop_null_users,
    exclude_users,
)
from feedpulse.operators.days import explode_report_dates
from feedpulse.operators.distributions import (
    exact_median,
    count_by_value,
    compute_histogram,
    with_cumulative_counts,
)
from feedpulse.operators.ranking import top_k_per_group, exclude_top_rows
from feedpulse.operators.tag_counts import creator_tag_totals
from feedpulse.periods import Period
from feedpulse.sources.tables import Tables


def leaderboard_order() -> list[Column]:
    """Return the sort order: post count descending, then user id as a deterministic tiebreaker."""
    return [desc("n_posts"), asc("user_id")]


def top_creators(
    posts: DataFrame,
    bots: DataFrame,
    user_names: DataFrame,
    period: Period | None = None,
    skip: int = 1,
    k: int | None = None,
) -> DataFrame:
    """Rank organic creators by post count, within ``period`` or all time, and add their names.

    The published leaderboards start at rank 2; pass ``skip=0`` to include the top creator. ``k``
    limits the number of creators returned.
    """
    return build_leaderboard(
        _posts_per_creator(_filter_to_period(posts, period), bots), user_names, skip, k
    )


def build_leaderboard(
    post_counts: DataFrame, user_names: DataFrame, skip: int = 1, k: int | None = None
) -> DataFrame:
    """Compute :func:`top_creators` from pre-aggregated ``user_id`` and ``n_posts`` rows."""
    order = leaderboard_order()
    if k is None:
        leaderboard = exclude_top_rows(
            post_counts, post_counts.orderBy(*order).limit(skip), "user_id"
        )
    else:
        leaderboard = post_counts.orderBy(*order).offset(skip).limit(k)
        # Semi-join down to the few names needed first, to avoid shuffling the name table.
        user_names = user_names.join(leaderboard, "user_id", "left_semi")
    return leaderboard.join(user_names, "user_id", "left").orderBy(*order)


def daily_top_creators(
    posts: DataFrame,
    bots: DataFrame,
    user_names: DataFrame,
    days: Sequence[date],
    skip: int = 1,
) -> DataFrame:
    """Compute the full :func:`top_creators` list for each day in a date range, in a single scan."""
    post_counts = _posts_per_creator(
        explode_report_dates(posts, days), bots, by=["report_date"]
    )
    top_rows = top_k_per_group(post_counts, ["report_date"], leaderboard_order(), skip)
    leaderboard = exclude_top_rows(post_counts, top_rows, "report_date", "user_id")
    return leaderboard.join(user_names, "user_id", "left").select(
        "report_date", "user_id", "n_posts", "first_name", "last_name"
    )


def posts_per_user(
    posts: DataFrame, bots: DataFrame, period: Period | None = None
) -> DataFrame:
    """Count organic creators by exact post count, within ``period`` or all time."""
    return count_users_by_post_count(
        _posts_per_creator(_filter_to_period(posts, period), bots)
    )


def count_users_by_post_count(post_counts: DataFrame) -> DataFrame:
    """Compute :func:`posts_per_user` from pre-aggregated ``n_posts`` per creator."""
    return count_by_value(post_counts, "n_posts", "n_users").orderBy("n_posts")


def posts_per_user_binned(
    posts: DataFrame, bots: DataFrame, edges: Sequence[int] = POST_BIN_EDGES
) -> DataFrame:
    """Count organic creators per lifetime post count bin."""
    return compute_histogram(
        _posts_per_creator(posts, bots), "n_posts", edges, "n_users"
    )


def posting_concentration(posts: DataFrame, bots: DataFrame) -> DataFrame:
    """Measure how concentrated each week's organic posts are among creators.

    ``leader_share`` is the share of posts by the top creator, whom leaderboards skip. ``gini`` is
    the exact Gini coefficient: 0 if all creators post equally often, and near 1 if a few account
    for nearly all posts.
    """
    dated_posts = posts.where(is_valid_epoch_ms()).withColumn(
        "week_start", trunc(to_utc_date(), "week")
    )
    frequencies = (
        _posts_per_creator(dated_posts, bots, by=["week_start"])
        .groupBy("week_start", col("n_posts").alias("level"))
        .agg(count("*").alias("n"))
    )
    post_count = col("level")
    n_creators = col("n")
    gini_weight = (2 * col("n_at_most") - n_creators - col("n_all")) / col("n_all")
    return (
        with_cumulative_counts(frequencies, "level", "n", by=["week_start"])
        .groupBy("week_start")
        .agg(
            F.sum(n_creators).alias("n_creators"),
            F.sum(post_count * n_creators).alias("n_posts"),
            exact_median("level").alias("median_posts"),
            try_divide(F.max(post_count), F.sum(post_count * n_creators)).alias(
                "leader_share"
            ),
            try_divide(
                F.sum(gini_weight * post_count * n_creators),
                F.sum(post_count * n_creators),
            ).alias("gini"),
        )
    )


def top_creators_per_tag(
    posts: DataFrame,
    bots: DataFrame,
    tag_names: DataFrame,
    user_names: DataFrame,
    k: int = 5,
) -> DataFrame:
    """Return the top ``k`` organic creators by engagement for each dictionary tag."""
    tag_totals = creator_tag_totals(posts, bots, engagement=post_engagement())
    top_k = top_k_per_group(
        tag_totals, ["tag_id"], [desc("engagement"), asc("user_id")], k
    )
    return (
        top_k.join(tag_names, "tag_id")
        .join(user_names, "user_id", "left")
        .select(
            "tag_id",
            "place",
            "user_id",
            "first_name",
            "last_name",
            "n_posts",
            "engagement",
        )
    )


def creator_scorecard(
    posts: DataFrame,
    bots: DataFrame,
    user_names: DataFrame,
    user_followers: DataFrame,
    user_following: DataFrame,
    uninstalled: DataFrame,
) -> DataFrame:
    """Return each organic creator's activity, top tag, name, audience counts and uninstall flag."""
    activity = (
        drop_null_users(posts)
        .groupBy("user_id")
        .agg(
            count("video_id").alias("n_posts"),
            count_distinct(to_utc_date()).alias("active_days"),
            F.sum(post_engagement()).alias("engagement"),
        )
    )
    most_used_first = struct(-col("n_posts"), "tag_id")
    top_tags = (
        creator_tag_totals(posts, bots)
        .groupBy("user_id")
        .agg(min_by("tag_id", most_used_first).alias("top_tag_id"))
    )
    profiles = (
        exclude_users(activity, bots, per_user=True)
        .join(top_tags, "user_id", "left")
        .join(user_names, "user_id", "left")
        .join(max_per_user(user_followers, "follower_count"), "user_id", "left")
        .join(max_per_user(user_following, "following_count"), "user_id", "left")
    )
    return flag_users(profiles, uninstalled, "uninstalled", per_user=True).select(
        "user_id",
        "first_name",
        "last_name",
        "n_posts",
        "active_days",
        "engagement",
        "top_tag_id",
        "follower_count",
        "following_count",
        "uninstalled",
    )


def _filter_to_period(posts: DataFrame, period: Period | None) -> DataFrame:
    return posts if period is None else posts.where(period.closed())


def _posts_per_creator(
    posts: DataFrame, bots: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count posts per organic creator.

    A row with a null post id still makes its author a creator, but is not counted in ``n_posts``.
    """
    grouped = drop_null_users(posts).groupBy("user_id", *by)
    return exclude_users(
        grouped.agg(count("video_id").alias("n_posts")), bots, per_user=True
    )


def top_creators_all_time_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organic creators ranked 2 to 11 by all-time post count."""
    tables = Tables(spark, data_dir)
    return top_creators(tables.posts, tables.bots, tables.user_names, k=10)


def top_creators_window_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report day's full organic creator leaderboard, starting at rank 2."""
    tables = Tables(spark, data_dir)
    return top_creators(tables.posts, tables.bots, tables.user_names, POST_PERIOD)


def posts_per_user_all_time_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organic creators by exact lifetime post count."""
    tables = Tables(spark, data_dir)
    return posts_per_user(tables.posts, tables.bots)


def posts_per_user_window_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organic creators by exact post count on the report day."""
    tables = Tables(spark, data_dir)
    return posts_per_user(tables.posts, tables.bots, POST_PERIOD)


def posts_per_user_binned_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organic creators in the default post count bins, from regular to heavy posters."""
    tables = Tables(spark, data_dir)
    return posts_per_user_binned(tables.posts, tables.bots)


def posting_concentration_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly concentration of posts among organic creators."""
    tables = Tables(spark, data_dir)
    return posting_concentration(tables.posts, tables.bots)


def top_creators_per_tag_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five organic creators by engagement for each tag."""
    tables = Tables(spark, data_dir)
    return top_creators_per_tag(
        tables.posts, tables.bots, tables.tag_names, tables.user_names
    )


def creator_scorecard_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per organic creator."""
    tables = Tables(spark, data_dir)
    return creator_scorecard(
        tables.posts,
        tables.bots,
        tables.user_names,
        tables.user_followers,
        tables.user_following,
        tables.uninstalled_users,
    )
