"""The three scheduled jobs that publish reports from raw responses and exports."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, when

from feedpulse.defaults import (
    DEFAULT_FOLLOWING,
    FOLLOWER_BIN_EDGES,
    HOUSE_CHANNEL,
    LOOKBACK_START,
    MASTER_TAGS,
    POST_BIN_EDGES,
    POST_PERIOD,
    TAG_PERIOD,
    VIDEO_PERIOD,
)
from feedpulse.functions.measures import strict_mean
from feedpulse.operators.accounts import drop_null_users, exclude_users
from feedpulse.operators.distributions import count_by_value, compute_histogram
from feedpulse.operators.frames import combine_single_rows
from feedpulse.periods import Period, midnight_ms
from feedpulse.plans.creators import build_leaderboard, count_users_by_post_count
from feedpulse.plans.interests import tag_view_rates
from feedpulse.plans.posting import posts_per_account, totals_by_account_kind
from feedpulse.plans.tags import tag_performance
from feedpulse.plans.videos import video_performance
from feedpulse.scratch import ScratchSpace, new_scratch_path
from feedpulse.sinks.reports import ReportFolder
from feedpulse.sources.exports import parse_interest_lines
from feedpulse.sources.responses import (
    DAILY_VIEW_FEED,
    parse_list_records,
    video_records,
)
from feedpulse.sources.tables import Tables
from feedpulse.threads import run_concurrently


def publish_daily_video_report(
    responses: DataFrame,
    output: str,
    period: Period,
    house_channel: str = HOUSE_CHANNEL,
) -> DataFrame:
    """Publish ``video_performance`` from the five raw feeds under the period's start date."""
    # Video metadata is read only from the VIEW feed, so avoid storing it for the other feeds.
    is_view = col("metric") == "VIEW"
    metadata_columns = {
        name: when(is_view, col(name)) for name in ("title", "channel_name", "tags")
    }
    records = (
        video_records(responses)
        .drop("response_id", "record_no")
        .withColumns(metadata_columns)
    )
    folder = ReportFolder(responses.sparkSession, output, "video_performance")
    with ScratchSpace(responses.sparkSession) as scratch:
        report = video_performance(scratch.store(records), period, house_channel)
        return folder.publish(report, period.start)


def publish_weekly_tag_report(
    responses: DataFrame,
    interests: DataFrame,
    output: str,
    period: Period,
    master_tags: Sequence[int] = MASTER_TAGS,
) -> DataFrame:
    """Publish ``tag_view_rates`` from the raw daily view feed under the period's date range."""
    daily_views = video_records(responses, DAILY_VIEW_FEED)
    folder = ReportFolder(responses.sparkSession, output, "tag_view_rates")
    return folder.publish(
        tag_view_rates(daily_views, interests, period, master_tags), period.label
    )


def publish_daily_ugc_report(
    tables: Tables, output: str, period: Period, lookback_start: date
) -> dict[str, DataFrame]:
    """Publish the daily user-generated content reports under the period's start date.

    Posts and audiences come from the raw ``api_responses``. The parsed records, per-account post
    counts and active users of each audience feed are materialized once and reused. Returns the
    written reports keyed by name; ``daily_figures`` is the single-row summary.
    """
    spark = tables.spark
    bots = tables.bots
    user_names = tables.user_names

    def load_feed(endpoint: str) -> DataFrame:
        records = parse_list_records(tables.api_responses, endpoint)
        return scratch.store(records.drop("response_id", "fetched_at", "record_no"))

    def load_posts() -> tuple[DataFrame, DataFrame]:
        posts = load_feed("posts")
        return posts, scratch.store(
            _count_posts_by_account(posts, bots, period, lookback_start)
        )

    def load_active_users() -> list[DataFrame]:
        endpoints = ("followers", "following", "uninstalls")
        *feeds, uninstalled = run_concurrently(
            spark, [partial(load_feed, endpoint) for endpoint in endpoints]
        )
        active_feeds = (
            exclude_users(feed, bots, uninstalled).drop("user_id") for feed in feeds
        )
        return run_concurrently(
            spark, [partial(scratch.store, df) for df in active_feeds]
        )

    with ScratchSpace(spark) as scratch:
        (posts, accounts), (followers, following) = run_concurrently(
            spark, [load_posts, load_active_users]
        )
        creators = drop_null_users(accounts).where(~col("is_bot"))
        all_time_counts = creators.selectExpr("user_id", "n_ids_all_time AS n_posts")
        period_counts = creators.where("n_posts > 0").selectExpr(
            "user_id", "n_ids AS n_posts"
        )
        reports = {
            "daily_figures": _compute_daily_metrics(
                accounts, creators, followers, following
            ),
            "tag_performance": tag_performance(posts, bots, tables.tag_names, period),
            "top_creators_window": build_leaderboard(period_counts, user_names),
            "top_creators_all_time": build_leaderboard(
                all_time_counts, user_names, k=10
            ),
            "posts_per_user_window": count_users_by_post_count(period_counts),
            "posts_per_user_all_time": count_users_by_post_count(all_time_counts),
            "posts_per_user_binned": compute_histogram(
                all_time_counts, "n_posts", POST_BIN_EDGES, "n_users"
            ),
            "follower_histogram": compute_histogram(
                followers, "follower_count", FOLLOWER_BIN_EDGES, "n_users"
            ),
        }
        write_tasks = [
            partial(ReportFolder(spark, output, name).publish, df, period.start)
            for name, df in reports.items()
        ]
        return dict(zip(reports, run_concurrently(spark, write_tasks)))


def _count_posts_by_account(
    posts: DataFrame, bots: DataFrame, period: Period, lookback_start: date
) -> DataFrame:
    """Count each account's posts in the period, in the lookback window and over all time.

    ``n_posts`` counts all rows in the period; ``n_ids`` and ``n_ids_all_time`` skip null post ids.
    """
    in_lookback = col("publish_ms").between(
        midnight_ms(lookback_start), midnight_ms(period.start)
    )
    aggregations = (
        count_if(period.closed()).alias("n_in_period"),
        count(when(period.closed(), col("video_id"))).alias("n_ids"),
        count("video_id").alias("n_ids_all_time"),
        count_if(in_lookback).alias("n_lookback_posts"),
    )
    accounts = posts_per_account(posts, bots, (), *aggregations)
    return accounts.drop("n_posts").withColumnRenamed("n_in_period", "n_posts")


def _compute_daily_metrics(
    accounts: DataFrame, creators: DataFrame, followers: DataFrame, following: DataFrame
) -> DataFrame:
    is_first_time_poster = (col("n_posts") > 0) & (col("n_lookback_posts") == 0)
    min_followers = (
        count_by_value(followers, "follower_count", "n_users")
        .orderBy("follower_count")
        .limit(1)
    )
    following_above_default = when(
        col("following_count") > DEFAULT_FOLLOWING, col("following_count")
    )
    return combine_single_rows(
        accounts.agg(*totals_by_account_kind()),
        creators.agg(count_if(is_first_time_poster).alias("first_time_posters")),
        followers.agg(strict_mean("follower_count").alias("avg_followers")),
        min_followers.toDF("min_followers", "min_follower_users"),
        following.agg(
            strict_mean("following_count").alias("avg_following"),
            avg(following_above_default).alias("avg_following_beyond_default"),
        ),
    )


def daily_video_report_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily video job and return the published report."""
    responses = Tables(spark, data_dir).api_responses
    return publish_daily_video_report(
        responses, new_scratch_path(spark, "daily-video"), VIDEO_PERIOD
    )


def weekly_tag_report_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly master-tag job and return the published report."""
    tables = Tables(spark, data_dir)
    output = new_scratch_path(spark, "weekly-tags")
    interests = parse_interest_lines(tables.export_lines)
    return publish_weekly_tag_report(
        tables.api_responses, interests, output, TAG_PERIOD
    )


def daily_ugc_report_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily user-generated content job and return its summary metrics."""
    tables = Tables(spark, data_dir)
    output = new_scratch_path(spark, "daily-ugc")
    return publish_daily_ugc_report(tables, output, POST_PERIOD, LOOKBACK_START)[
        "daily_figures"
    ]
