"""Streaming sessionization of each account's posts.

Spark's built-in session windows require a watermark, which would drop late posts. Instead, each
micro-batch is aggregated into time spans, which are merged with the stored sessions of the same
accounts. Sessions are split at midnight and partitioned by day, so a batch reads only the
partitions it has posts for. Sessions that cross midnight are recombined on read.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, floor, lit, when

from feedpulse.functions.times import is_valid_epoch_ms, to_utc_date, to_utc_timestamp
from feedpulse.operators.accounts import drop_null_users
from feedpulse.periods import MINUTE_MS
from feedpulse.scratch import cached, new_scratch_path
from feedpulse.sinks.keyed import KeyedTable
from feedpulse.sources.tables import Tables
from feedpulse.streaming.runner import run_stream


def stream_posting_sessions(
    posts: DataFrame, output: str, every: str | None = None, gap_minutes: int = 30
) -> DataFrame:
    """Maintain each account's sessions. A gap longer than ``gap_minutes`` starts a new session.

    A late post can extend a session or merge two sessions, no matter how late it arrives.
    """
    gap_ms = gap_minutes * MINUTE_MS
    table = KeyedTable(
        posts.sparkSession,
        f"{output}/posting_sessions",
        key="day date, user_id bigint, start_ms bigint",
        values="end_ms bigint, n_posts bigint",
        partition_by="day",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_build_activity_spans(batch_df, gap_ms)) as spans:
            table.merge(
                spans,
                batch_id,
                partial(_merge_daily_sessions, gap_ms),
                on=["day", "user_id"],
            )

    post_times = drop_null_users(posts.where(is_valid_epoch_ms())).select(
        "user_id", "publish_ms"
    )
    run_stream(post_times, output, "posting_sessions", process_batch, every)
    return (
        _with_session_start(table.read(), gap_ms, "user_id")
        .groupBy("user_id", "session_ms")
        .agg(F.max("end_ms").alias("end_ms"), F.sum("n_posts").alias("n_posts"))
        .select(
            "user_id",
            to_utc_timestamp("session_ms").alias("session_start"),
            to_utc_timestamp("end_ms").alias("session_end"),
            "n_posts",
        )
    )


def _build_activity_spans(posts: DataFrame, gap_ms: int) -> DataFrame:
    """Aggregate posts into one span per account, day and time bucket of length ``gap_ms``.

    Posts in the same bucket always share a session. Bucketing bounds an account's row count by the
    time range covered, regardless of how much it posts.
    """
    time_bucket = floor(col("publish_ms") / gap_ms).alias("slot")
    return posts.groupBy(to_utc_date().alias("day"), "user_id", time_bucket).agg(
        F.min("publish_ms").alias("start_ms"),
        F.max("publish_ms").alias("end_ms"),
        count("*").alias("n_posts"),
    )


def _with_session_start(
    spans: DataFrame, gap_ms: int, *partition_columns: str
) -> DataFrame:
    """Drop spans with no posts and add ``session_ms``, the start time of each span's session."""
    ordered_window = Window.partitionBy(*partition_columns).orderBy("start_ms")
    previous_end_ms = F.max("end_ms").over(
        ordered_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(col("start_ms") - previous_end_ms > gap_ms, lit(True))
    return (
        spans.where(col("n_posts") > 0)
        .withColumn("opening_ms", when(is_session_start, col("start_ms")))
        .withColumn("session_ms", F.max("opening_ms").over(ordered_window))
    )


def _merge_daily_sessions(gap_ms: int, spans: DataFrame) -> DataFrame:
    """Merge new spans with stored sessions (null ``slot``) and return the rows to upsert.

    A stored session that is merged into an earlier one remains as a tombstone with zero posts.
    """
    session_window = Window.partitionBy("day", "user_id", "session_ms")
    is_first_span = col("start_ms") == col("session_ms")
    is_new = col("slot").isNotNull()
    return (
        _with_session_start(spans, gap_ms, "day", "user_id")
        .withColumns(
            {
                "end_ms": F.max("end_ms").over(session_window),
                "n_posts": when(
                    is_first_span, F.sum("n_posts").over(session_window)
                ).otherwise(0),
                "has_changed": bool_or(is_new).over(session_window),
            }
        )
        .where(col("has_changed") & (is_first_span | ~is_new))
        .select("day", "user_id", "start_ms", "end_ms", "n_posts")
        .distinct()
    )


def stream_posting_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream posts and return each account's posting sessions, which help detect bulk uploads."""
    posts = Tables(spark, data_dir).stream("posts")
    return stream_posting_sessions(posts, new_scratch_path(spark, "stream"))
