"""Reports on follower and following counts.

Active users are organic users who have not uninstalled the app. Unless a report says otherwise,
rows with a null user id are treated as active, and users are not deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from feedpulse.defaults import DEFAULT_FOLLOWING, FOLLOWER_BIN_EDGES
from feedpulse.functions.bins import bin_label
from feedpulse.functions.measures import post_engagement, strict_mean, total
from feedpulse.operators.accounts import flag_users, max_per_user, exclude_users
from feedpulse.operators.distributions import (
    exact_median,
    count_by_value,
    compute_histogram,
    with_cumulative_counts,
)
from feedpulse.operators.frames import union_with_label
from feedpulse.operators.skew import join_lookup
from feedpulse.sources.tables import Tables


def avg_followers(
    user_followers: DataFrame, bots: DataFrame, uninstalled: DataFrame
) -> DataFrame:
    """Return one row with active users' mean follower count, or null if any count is null."""
    active_users = exclude_users(user_followers, bots, uninstalled)
    return active_users.agg(strict_mean("follower_count").alias("avg_followers"))


def avg_following(
    user_following: DataFrame, bots: DataFrame, uninstalled: DataFrame
) -> DataFrame:
    """Return one row with active users' mean following count, or null if any count is null."""
    active_users = exclude_users(user_following, bots, uninstalled)
    return active_users.agg(strict_mean("following_count").alias("avg_following"))


def avg_following_beyond_default(
    user_following: DataFrame,
    bots: DataFrame,
    uninstalled: DataFrame,
    default_following: int = DEFAULT_FOLLOWING,
) -> DataFrame:
    """Compute :func:`avg_following` for users who follow more than ``default_following`` accounts.

    The default is only a filter threshold and is not subtracted from the counts.
    """
    above_default = user_following.where(col("following_count") > default_following)
    return avg_following(above_default, bots, uninstalled)


def min_follower_group(
    user_followers: DataFrame, bots: DataFrame, uninstalled: DataFrame
) -> DataFrame:
    """Return the minimum follower count among active users and the number of users who have it.

    The result is empty if there are no follower counts.
    """
    counts = _users_per_follower_count(user_followers, bots, uninstalled)
    return counts.orderBy("n_followers").limit(1)


def follower_histogram(
    user_followers: DataFrame,
    bots: DataFrame,
    uninstalled: DataFrame,
    edges: Sequence[int] = FOLLOWER_BIN_EDGES,
) -> DataFrame:
    """Count active users per follower count bin."""
    active_users = exclude_users(user_followers, bots, uninstalled)
    return compute_histogram(active_users, "follower_count", edges, "n_users")


def follower_frequency(
    user_followers: DataFrame,
    bots: DataFrame,
    uninstalled: DataFrame,
    edges: Sequence[int] = FOLLOWER_BIN_EDGES,
) -> DataFrame:
    """Count active users per follower count, with the cumulative share and bin label."""
    counts = _users_per_follower_count(user_followers, bots, uninstalled)
    return with_cumulative_counts(counts, "n_followers", "n_users").select(
        "n_followers",
        "n_users",
        (col("n_at_most") / col("n_all")).alias("cumulative_share"),
        bin_label(col("n_followers"), edges).alias("bin_label"),
    )


def union_audience_counts(
    user_followers: DataFrame, user_following: DataFrame
) -> DataFrame:
    """Union follower and following counts into ``count_kind``, ``user_id`` and ``size`` columns."""
    counts_by_kind = {
        "followers": user_followers.select(
            "user_id", col("follower_count").alias("size")
        ),
        "following": user_following.select(
            "user_id", col("following_count").alias("size")
        ),
    }
    return union_with_label("count_kind", counts_by_kind)


def audience_by_account_kind(
    user_followers: DataFrame,
    user_following: DataFrame,
    bots: DataFrame,
    uninstalled: DataFrame,
) -> DataFrame:
    """Compute the mean, exact median and max counts for active, uninstalled and seeded accounts."""
    labeled_users = union_with_label(
        "kind", {"seeded": bots, "uninstalled": uninstalled}
    )
    # A bot that uninstalled the app is still a bot: min() picks "seeded" because it sorts first.
    account_kinds = labeled_users.groupBy("user_id").agg(
        F.min("kind").alias("account_kind")
    )
    group_cols = ["count_kind", "account_kind"]
    size_counts = (
        join_lookup(
            union_audience_counts(user_followers, user_following),
            account_kinds,
            "user_id",
            how="left",
        )
        .fillna("active", ["account_kind"])
        .groupBy(*group_cols, "size")
        .agg(count("*").alias("n"))
    )
    size = col("size")
    mean = try_divide(
        F.sum(size.cast("double") * col("n")), total("n", where=size.isNotNull())
    )
    return (
        with_cumulative_counts(size_counts, "size", "n", by=group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_rows"),
            total("n", where=size.isNull()).alias("n_null_counts"),
            mean.alias("mean_count"),
            exact_median("size").alias("median_count"),
            F.max(size).alias("max_count"),
        )
    )


def creator_outcomes_by_follower_bin(
    user_followers: DataFrame,
    posts: DataFrame,
    bots: DataFrame,
    uninstalled: DataFrame,
    edges: Sequence[int] = FOLLOWER_BIN_EDGES,
) -> DataFrame:
    """Aggregate posts, engagement and uninstall rate of distinct organic users by follower bin."""
    followers = col("follower_count")
    users = max_per_user(user_followers.where(followers.isNotNull()), "follower_count")
    organic_users = exclude_users(users, bots, per_user=True)
    post_stats = posts.groupBy("user_id").agg(
        count("*").alias("n"), F.sum(post_engagement()).alias("points")
    )
    follower_bin = (
        when(followers <= edges[0], f"<={edges[0]}")
        .when(followers > edges[-1], f">{edges[-1]}")
        .otherwise(bin_label(followers, edges))
    )
    return (
        flag_users(organic_users, uninstalled, "has_left", per_user=True)
        .join(post_stats, "user_id", "left")
        .groupBy(follower_bin.alias("bin_label"))
        .agg(
            count("*").alias("n_users"),
            count("n").alias("n_posters"),
            total("n").alias("n_posts"),
            (F.sum("points") / F.sum("n")).alias("engagement_per_post"),
            (count_if("has_left") / count("*")).alias("uninstall_rate"),
        )
    )


def _users_per_follower_count(
    user_followers: DataFrame, bots: DataFrame, uninstalled: DataFrame
) -> DataFrame:
    active_users = exclude_users(user_followers, bots, uninstalled)
    return count_by_value(active_users, "follower_count", "n_users").toDF(
        "n_followers", "n_users"
    )


def avg_followers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean follower count of active users."""
    tables = Tables(spark, data_dir)
    return avg_followers(tables.user_followers, tables.bots, tables.uninstalled_users)


def avg_following_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean following count of active users."""
    tables = Tables(spark, data_dir)
    return avg_following(tables.user_following, tables.bots, tables.uninstalled_users)


def avg_following_beyond_default_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean following count of active users who follow more than the default number."""
    tables = Tables(spark, data_dir)
    return avg_following_beyond_default(
        tables.user_following, tables.bots, tables.uninstalled_users
    )


def min_follower_group_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active users with the fewest followers."""
    tables = Tables(spark, data_dir)
    return min_follower_group(
        tables.user_followers, tables.bots, tables.uninstalled_users
    )


def follower_histogram_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users in each of the seven default follower count bins."""
    tables = Tables(spark, data_dir)
    return follower_histogram(
        tables.user_followers, tables.bots, tables.uninstalled_users
    )


def follower_frequency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency distribution of active users' follower counts."""
    tables = Tables(spark, data_dir)
    return follower_frequency(
        tables.user_followers, tables.bots, tables.uninstalled_users
    )


def audience_by_account_kind_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare follower and following counts across active, uninstalled and seeded accounts."""
    tables = Tables(spark, data_dir)
    return audience_by_account_kind(
        tables.user_followers,
        tables.user_following,
        tables.bots,
        tables.uninstalled_users,
    )


def creator_outcomes_by_follower_bin_query(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compare posting activity and uninstall rate across follower count bins."""
    tables = Tables(spark, data_dir)
    return creator_outcomes_by_follower_bin(
        tables.user_followers, tables.posts, tables.bots, tables.uninstalled_users
    )
