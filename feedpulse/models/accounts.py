"""Score accounts for bot likelihood and uninstall risk based on their behaviour.

Both models use only posting behaviour and audience size. The account id is never a feature.
"""

from math import tau

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    cos,
    count,
    count_distinct,
    floor,
    lit,
    sin,
    when,
)

from feedpulse.defaults import EARLIEST_PLAUSIBLE_MS
from feedpulse.functions.measures import coalesce_zero, post_engagement
from feedpulse.functions.tags import parse_json_tags
from feedpulse.functions.times import to_epoch_ms
from feedpulse.models.training import is_held_out, log_count, with_probability
from feedpulse.operators.accounts import (
    flag_users,
    max_per_user,
    drop_null_users,
    exclude_users,
)
from feedpulse.periods import DAY_MS
from feedpulse.scratch import materialize_with_metric
from feedpulse.sources.tables import Tables


def build_account_features(
    posts: DataFrame, user_followers: DataFrame, user_following: DataFrame
) -> DataFrame:
    """Build volume, timing, tagging, engagement and audience features for each posting account.

    A null follower or following count usually means that the user has uninstalled. It is treated
    the same as a missing row to prevent label leakage.
    """
    is_plausible = col("publish_ms").between(
        EARLIEST_PLAUSIBLE_MS, to_epoch_ms("fetched_at")
    )
    time_in_days = col("time_in_days")
    activity = (
        drop_null_users(posts)
        .withColumn("time_in_days", when(is_plausible, col("publish_ms") / DAY_MS))
        .groupBy("user_id")
        .agg(
            count("*").alias("n_posts"),
            count_distinct(floor(time_in_days)).alias("n_days"),
            F.min(time_in_days).alias("first_day"),
            F.max(time_in_days).alias("last_day"),
            avg(cos(time_in_days * tau)).alias("clock_x"),
            avg(sin(time_in_days * tau)).alias("clock_y"),
            avg(log_count(coalesce_zero(array_size(parse_json_tags())))).alias(
                "tagging"
            ),
            avg(log_count(post_engagement())).alias("reception"),
        )
    )
    followers = max_per_user(user_followers, "follower_count")
    following = max_per_user(user_following, "following_count")
    return activity.join(followers, "user_id", "left").join(
        following, "user_id", "left"
    )


def bot_account_classifier(
    posts: DataFrame,
    bots: DataFrame,
    user_followers: DataFrame,
    user_following: DataFrame,
) -> DataFrame:
    """Train a classifier on the bot list and assign a ``bot_score`` to every posting account.

    A high score on an unlisted account suggests a gap in the manually maintained list.
    """
    accounts = build_account_features(posts, user_followers, user_following)
    return _score(
        flag_users(accounts, bots, "is_bot", per_user=True), "is_bot", "bot_score"
    )


def uninstall_risk_model(
    posts: DataFrame,
    bots: DataFrame,
    uninstalled: DataFrame,
    user_followers: DataFrame,
    user_following: DataFrame,
) -> DataFrame:
    """Score each organic creator's ``risk`` with a classifier trained on past uninstalls."""
    accounts = build_account_features(posts, user_followers, user_following)
    creators = exclude_users(accounts, bots, per_user=True)
    labelled = flag_users(creators, uninstalled, "uninstalled", per_user=True)
    return _score(labelled, "uninstalled", "risk")


def _score(accounts: DataFrame, label_col: str, output_col: str) -> DataFrame:
    accounts, latest_day = materialize_with_metric(accounts, F.max("last_day"))
    days_idle = lit(latest_day) - col("last_day")
    features = {
        "volume": log_count("n_posts"),
        "regularity": log_count("n_days"),
        "days_idle": days_idle,
        "log_days_idle": log_count(days_idle),
        "days_active": col("last_day") - col("first_day"),
        "followers": log_count("follower_count"),
        "following": log_count("following_count"),
        **{name: col(name) for name in ("clock_x", "clock_y", "tagging", "reception")},
    }
    examples = accounts.withColumns({**features, "held_out": is_held_out("user_id")})
    scored = with_probability(examples, list(features), label_col, output_col)
    return scored.select("user_id", label_col, "held_out", output_col)


def bot_account_classifier_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bot score of each posting account."""
    tables = Tables(spark, data_dir)
    return bot_account_classifier(
        tables.posts, tables.bots, tables.user_followers, tables.user_following
    )


def uninstall_risk_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uninstall risk of each organic creator."""
    tables = Tables(spark, data_dir)
    return uninstall_risk_model(
        tables.posts,
        tables.bots,
        tables.uninstalled_users,
        tables.user_followers,
        tables.user_following,
    )
