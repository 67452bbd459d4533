"""Running totals per day and per tag.

These tables grow with the date range rather than the post volume, so they serve as their own
state. Each micro-batch is aggregated like a batch report, including hot key handling, and added to
the stored totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod

from feedpulse.functions.measures import post_engagement
from feedpulse.functions.times import (
    to_epoch_ms,
    is_valid_epoch_ms,
    to_utc_date,
    to_utc_timestamp,
)
from feedpulse.operators.accounts import exclude_users
from feedpulse.operators.tag_counts import post_tag_totals
from feedpulse.periods import DAY_MS, HOUR_MS
from feedpulse.plans.posting import posts_per_account, totals_by_account_kind
from feedpulse.scratch import new_scratch_path
from feedpulse.sinks.keyed import KeyedTable
from feedpulse.sources.tables import Tables
from feedpulse.streaming.runner import run_stream

_WINDOW_HOURS, _SLIDE_HOURS = 24, 6


def stream_daily_post_counts(
    posts: DataFrame, bots: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain organic, seeded and late post counts per publish date.

    A post is late if it was fetched more than a day after it was published.
    """
    table = KeyedTable(
        posts.sparkSession,
        f"{output}/daily_post_counts",
        key="publish_date date",
        values="total_posts bigint, organic_posts bigint, seeded_posts bigint, late_posts bigint",
    )
    n_late = count_if(to_epoch_ms("fetched_at") > col("publish_ms") + DAY_MS).alias(
        "late"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        account_counts = posts_per_account(batch_df, bots, ["publish_date"], n_late)
        by_date = account_counts.groupBy("publish_date")
        table.add(
            by_date.agg(*totals_by_account_kind(), F.sum("late").alias("late_posts")),
            batch_id,
        )

    dated_posts = posts.where(is_valid_epoch_ms()).withColumn(
        "publish_date", to_utc_date()
    )
    run_stream(dated_posts, output, "daily_post_counts", process_batch, every)
    return table.read()


def stream_tag_engagement(
    posts: DataFrame,
    bots: DataFrame,
    tag_names: DataFrame,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain organic post counts and engagement per tag in 24-hour windows sliding by 6 hours.

    All tags are stored, so a tag added to the dictionary later appears with its full history.
    """
    table = KeyedTable(
        posts.sparkSession,
        f"{output}/tag_engagement",
        key="window_start timestamp_ntz, tag_id bigint",
        values="n_posts bigint, engagement bigint",
    )
    window = F.window(
        to_utc_timestamp("step_ms"), f"{_WINDOW_HOURS} hours", f"{_SLIDE_HOURS} hours"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate per slide interval so only the totals are expanded into overlapping windows.
        step_totals = post_tag_totals(
            exclude_users(batch_df, bots), ["step_ms"], engagement=col("points")
        )
        window_totals = step_totals.groupBy(window, "tag_id").agg(
            F.sum("n_posts").alias("n_posts"), F.sum("engagement").alias("engagement")
        )
        table.add(
            window_totals.withColumn("window_start", col("window.start")), batch_id
        )

    step_ms = col("publish_ms") - pmod("publish_ms", lit(_SLIDE_HOURS * HOUR_MS))
    scored_posts = posts.where(is_valid_epoch_ms()).select(
        "user_id",
        "tags_json",
        step_ms.alias("step_ms"),
        post_engagement().alias("points"),
    )
    run_stream(scored_posts, output, "tag_engagement", process_batch, every)
    enriched_df = table.read().join(tag_names, "tag_id")
    return enriched_df.select(
        "window_start", "tag_id", "tag_name", "n_posts", "engagement"
    )


def stream_daily_post_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream posts and return the daily post counts."""
    tables = Tables(spark, data_dir)
    output = new_scratch_path(spark, "stream")
    return stream_daily_post_counts(tables.stream("posts"), tables.bots, output)


def stream_tag_engagement_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream posts and return engagement per tag over a 24-hour sliding window."""
    tables = Tables(spark, data_dir)
    output = new_scratch_path(spark, "stream")
    return stream_tag_engagement(
        tables.stream("posts"), tables.bots, tables.tag_names, output
    )
