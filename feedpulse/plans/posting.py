"""Post volume reports for organic users and the app's own seeded (bot) accounts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    lit,
    unix_date,
    when,
)

from feedpulse.defaults import LAST_DAY, LOOKBACK_START, POST_PERIOD
from feedpulse.functions.measures import post_engagement, total
from feedpulse.functions.times import is_valid_epoch_ms, to_utc_date, to_utc_timestamp
from feedpulse.operators.accounts import (
    flag_users,
    filter_to_users,
    drop_null_users,
    exclude_users,
)
from feedpulse.operators.days import explode_report_dates, fill_missing_days
from feedpulse.operators.ranking import top_k_per_group
from feedpulse.periods import DAY_MS, Period, days_between
from feedpulse.sources.tables import Tables


def posts_per_account(
    posts: DataFrame, bots: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Return ``n_posts``, the ``extra_aggs`` and ``is_bot`` per group and account.

    Posts with a null ``user_id`` are grouped as a single organic account.
    """
    counts = posts.groupBy("user_id", *by).agg(count("*").alias("n_posts"), *extra_aggs)
    return flag_users(counts, bots, "is_bot", per_user=True)


def totals_by_account_kind() -> list[Column]:
    """Return aggregates over :func:`posts_per_account` for total, organic and seeded posts."""
    return [
        total("n_posts").alias("total_posts"),
        total("n_posts", where=~col("is_bot")).alias("organic_posts"),
        total("n_posts", where=col("is_bot")).alias("seeded_posts"),
    ]


def post_counts(posts: DataFrame, bots: DataFrame, period: Period) -> DataFrame:
    """Return one row with the total, organic and seeded post counts for the period."""
    return posts_per_account(posts.where(period.closed()), bots).agg(
        *totals_by_account_kind()
    )


def daily_post_counts(
    posts: DataFrame, bots: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compute :func:`post_counts` for each day in a single scan."""
    account_counts = posts_per_account(
        explode_report_dates(posts, days), bots, ["report_date"]
    )
    return fill_missing_days(
        account_counts.groupBy("report_date").agg(*totals_by_account_kind()), days
    )


def daily_post_figures(
    posts: DataFrame, bots: DataFrame, lookback_start: date, end_date: date
) -> DataFrame:
    """Count posts and first-time posters for each day from ``lookback_start`` to ``end_date``.

    A creator is new on a day if their earliest post since ``lookback_start`` is strictly after
    midnight at the start of that day, so all days can be computed in a single scan.
    """
    days = days_between(lookback_start, end_date)
    account_counts = posts_per_account(
        explode_report_dates(posts, days),
        bots,
        ["report_date"],
        F.min("publish_ms").alias("first_ms"),
    )
    first_post_ms = F.min("first_ms").over(Window.partitionBy("user_id"))
    day_start_ms = unix_date("report_date").cast("bigint") * DAY_MS
    is_new = (
        col("user_id").isNotNull() & ~col("is_bot") & (first_post_ms > day_start_ms)
    )
    daily_metrics = (
        account_counts.withColumn("is_new", is_new)
        .groupBy("report_date")
        .agg(*totals_by_account_kind(), count_if("is_new").alias("first_time_posters"))
    )
    return fill_missing_days(daily_metrics, days)


def engagement_rollup(posts: DataFrame, bots: DataFrame) -> DataFrame:
    """Roll up posts, creators and engagement by day and account kind, labelling subtotals ``all``.

    Subtotals across days are computed per account first. Each account then has one row in every
    group it belongs to, which avoids a distinct count of creators.
    """
    dated_posts = posts.select(
        "user_id", to_utc_date().alias("day"), post_engagement().alias("points")
    )
    day_label = coalesce(col("day").cast("string"), lit("unknown"))
    account_totals = dated_posts.groupingSets(
        [["user_id", "day"], ["user_id"]], "user_id", "day"
    ).agg(
        when(grouping("day") == 1, "all").otherwise(day_label).alias("publish_day"),
        count("*").alias("n"),
        F.sum("points").alias("account_points"),
    )
    account_kind = when(col("is_bot"), "seeded").otherwise("organic")
    group_cols = ["publish_day", "account_kind"]
    return (
        flag_users(account_totals, bots, "is_bot", per_user=True)
        .withColumn("account_kind", account_kind)
        .groupingSets([group_cols, ["publish_day"]], *group_cols)
        .agg(
            F.sum("n").alias("n_posts"),
            count("user_id").alias("n_creators"),
            F.sum("account_points").alias("engagement"),
            (F.sum("account_points") / F.sum("n")).alias("engagement_per_post"),
        )
        .fillna("all", ["account_kind"])
    )


def top_posts_by_engagement(
    posts: DataFrame, bots: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` organic posts per day, deduplicated by keeping the highest engagement."""
    valid_posts = posts.where(col("video_id").isNotNull() & is_valid_epoch_ms())
    per_post = (
        exclude_users(valid_posts, bots)
        .groupBy(to_utc_date().alias("publish_date"), "video_id")
        .agg(F.max(post_engagement()).alias("engagement"))
    )
    top_posts = top_k_per_group(
        per_post, ["publish_date"], [desc("engagement"), asc("video_id")], k
    )
    return top_posts.select("publish_date", "place", "video_id", "engagement")


def bot_account_list(bots: DataFrame) -> DataFrame:
    """Deduplicate the accounts from ``get_bot_ids`` and count each one's account table rows."""
    per_account = drop_null_users(bots).groupBy("user_id")
    return per_account.agg(
        count_if(~col("is_fixed")).alias("n_listings"),
        F.max("is_fixed").alias("is_fixed"),
    )


def bot_post_activity(posts: DataFrame, bots: DataFrame, period: Period) -> DataFrame:
    """Summarize each seeded account's posting activity, overall and within the period."""
    activity = posts.groupBy("user_id").agg(
        count("*").alias("n_posts"),
        count_if(period.closed()).alias("n_window_posts"),
        F.sum(post_engagement()).alias("engagement"),
        F.max("publish_ms").alias("last_ms"),
    )
    bot_activity = filter_to_users(activity, bots, per_user=True)
    return bot_activity.withColumn("last_publish_ts", to_utc_timestamp("last_ms")).drop(
        "last_ms"
    )


def post_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the organic and seeded posts for the report day."""
    tables = Tables(spark, data_dir)
    return post_counts(tables.posts, tables.bots, POST_PERIOD)


def daily_post_figures_backfill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily post counts and first-time poster counts."""
    tables = Tables(spark, data_dir)
    return daily_post_figures(tables.posts, tables.bots, LOOKBACK_START, LAST_DAY)


def engagement_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare organic and seeded posting, by day and overall."""
    tables = Tables(spark, data_dir)
    return engagement_rollup(tables.posts, tables.bots)


def top_posts_by_engagement_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten organic posts per day by engagement."""
    tables = Tables(spark, data_dir)
    return top_posts_by_engagement(tables.posts, tables.bots)


def bot_account_list_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the seeded accounts, which are excluded from all user reports."""
    return bot_account_list(Tables(spark, data_dir).bots)


def bot_post_activity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post counts and engagement for each seeded account."""
    tables = Tables(spark, data_dir)
    return bot_post_activity(tables.posts, tables.bots, POST_PERIOD)
