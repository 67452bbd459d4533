"""Streaming tables with one row per creator, video or post version.

These tables are too large to scan on every micro-batch, so their state is kept in Spark's state
store and the cost of a batch depends only on the keys it updates.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, current_timestamp, struct

from feedpulse.defaults import LOOKBACK_START
from feedpulse.functions.times import to_utc_timestamp
from feedpulse.operators.accounts import drop_null_users, exclude_users
from feedpulse.periods import midnight_ms
from feedpulse.plans.videos import METRIC_COLUMNS, video_metrics_wide, with_engagement
from feedpulse.scratch import new_scratch_path
from feedpulse.sinks.keyed import KeyedTable
from feedpulse.sinks.tables import append_batch, read_table
from feedpulse.sources.tables import Tables
from feedpulse.streaming.runner import run_stream


def stream_first_time_posters(
    posts: DataFrame,
    bots: DataFrame,
    output: str,
    every: str | None = None,
    lookback_start: date = LOOKBACK_START,
) -> DataFrame:
    """Maintain each organic creator's first post, updating it if an earlier post arrives late."""
    table = KeyedTable(
        posts.sparkSession,
        f"{output}/first_posts",
        key="user_id bigint",
        values="first_publish_ts timestamp_ntz, first_video_id bigint, first_seen_at timestamp_ntz",
    )
    sort_key = struct("publish_ms", col("video_id").isNull().alias("no_id"), "video_id")
    first_posts = (
        drop_null_users(posts.where(col("publish_ms") >= midnight_ms(lookback_start)))
        .groupBy("user_id")
        .agg(F.min(sort_key).alias("post"), F.min("fetched_at").alias("first_seen_at"))
        .withColumn("first_publish_ts", to_utc_timestamp("post.publish_ms"))
        .withColumn("first_video_id", col("post.video_id"))
    )

    def process_batch(changed: DataFrame, number: int) -> None:
        _upsert_batch(table, exclude_users(changed, bots, per_user=True), number)

    run_stream(first_posts, output, "first_posts", process_batch, every)
    return table.read()


def stream_video_engagement(
    video_metrics: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain metric counts and engagement per viewed video, regardless of feed arrival order.

    Counts that arrive before a video's first VIEW row are held in state until that row arrives.
    """
    table = KeyedTable(
        video_metrics.sparkSession,
        f"{output}/video_engagement",
        key="video_id bigint",
        values=", ".join(
            f"{name} bigint" for name in (*METRIC_COLUMNS.values(), "engagement")
        ),
    )
    is_viewed = bool_or(col("metric") == "VIEW").alias("is_viewed")
    videos = with_engagement(
        video_metrics_wide(video_metrics, is_viewed).where("is_viewed")
    )
    run_stream(videos, output, "video_engagement", partial(_upsert_batch, table), every)
    return table.read()


def stream_post_dedup(
    posts: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Deduplicate posts and append each distinct version to ``post_versions`` exactly once.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to the same task, so this uses
    an aggregation, which combines duplicates before the shuffle. A version is new if it was first
    seen in the current micro-batch.
    """
    versions = posts.where(col("video_id").isNotNull()).drop("fetched_at")
    is_new = F.min("batch_time") == F.max("batch_time")
    new_versions = (
        versions.withColumn("batch_time", current_timestamp())
        .groupBy(*versions.columns)
        .agg(is_new.alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )

    def process_batch(batch_df: DataFrame, number: int) -> None:
        append_batch(batch_df, output, "post_versions", number)

    run_stream(new_versions, output, "post_versions", process_batch, every)
    return read_table(posts.sparkSession, output, "post_versions", versions.schema)


def _upsert_batch(table: KeyedTable, changed: DataFrame, number: int) -> None:
    if number < table.next_batch:
        # This batch is already committed, but it must be evaluated for the state store to advance.
        changed.write.format("noop").mode("append").save()
    else:
        table.upsert(changed, number)


def stream_first_time_posters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream posts and return each organic creator's first post."""
    tables = Tables(spark, data_dir)
    output = new_scratch_path(spark, "stream")
    return stream_first_time_posters(tables.stream("posts"), tables.bots, output)


def stream_video_engagement_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the five video feeds and return engagement per video."""
    video_metrics = Tables(spark, data_dir).stream("video_metrics")
    return stream_video_engagement(video_metrics, new_scratch_path(spark, "stream"))


def stream_post_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream posts and return the deduplicated post versions."""
    posts = Tables(spark, data_dir).stream("posts")
    return stream_post_dedup(posts, new_scratch_path(spark, "stream"))
