"""Incremental refresh of published daily post counts to account for late-arriving posts."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    xxhash64,
)
from pyspark.sql.types import StructType

from feedpulse.defaults import FIRST_DAY, POST_PERIOD
from feedpulse.functions.times import report_dates
from feedpulse.operators.days import cross_join_days
from feedpulse.operators.frames import create_empty_df
from feedpulse.periods import days_between
from feedpulse.plans.posting import daily_post_counts
from feedpulse.scratch import materialize, materialize_with_metric, new_scratch_path
from feedpulse.sinks.keyed import KeyedTable
from feedpulse.sinks.reports import ReportFolder, with_start_date
from feedpulse.sources.tables import Tables

_METRICS_SCHEMA = "total_posts bigint, organic_posts bigint, seeded_posts bigint"


def filter_fetched_as_of(posts: DataFrame, day: date) -> DataFrame:
    """Return the post records fetched at or before the start of ``day``."""
    return posts.where(col("fetched_at") <= lit(day).cast("timestamp_ntz"))


def refresh_daily_post_counts(
    posts: DataFrame,
    bots: DataFrame,
    output: str,
    first: date,
    last: date,
    recheck: bool = False,
) -> DataFrame:
    """Write post counts only for the days whose output is missing or out of date.

    A day is recomputed only if it has received records since its ``fetched_at`` watermark. All days
    are recomputed if the bot list has changed. ``recheck`` forces a full recompute, which is
    required after records are deleted or backfilled with an old ``fetched_at``.

    Returns the published counts for every day, with ``total_before`` (the total before this run,
    or null if the day had no output) and a ``rewritten`` flag.
    """
    spark = posts.sparkSession
    days = days_between(first, last)
    folder = ReportFolder(spark, output, "post_counts")
    metrics_schema = StructType.fromDDL(_METRICS_SCHEMA)
    watermark_table = KeyedTable(
        spark,
        f"{output}/post_count_checks",
        key="report_date date",
        values="fetched_until timestamp_ntz, bots_digest bigint",
    )
    bot_ids = bots.select("user_id").distinct()
    bots_digest = bot_ids.agg(bit_xor(xxhash64("user_id"))).first()[0] or 0
    valid_watermarks = watermark_table.read().where(col("bots_digest") == bots_digest)
    published_days = [day for day in days if folder.is_finished(day)]
    watermarks = dict(
        valid_watermarks.where(col("report_date").isin(published_days))
        .drop("bots_digest")
        .collect()
    )
    stale_days, fetched_until = _find_stale_days(
        posts, days, {} if recheck else watermarks
    )

    if published_days:
        published = with_start_date(
            folder.read_periods(published_days, metrics_schema), "report_date"
        )
    else:
        published = create_empty_df(
            spark, StructType.fromDDL(f"report_date date, {_METRICS_SCHEMA}")
        )
    # Materialize the published counts before any of their files are overwritten.
    published = materialize(published)
    changed_days = []
    if stale_days:
        counts = daily_post_counts(posts, bots, stale_days).subtract(published)
        counts, changed_days = materialize_with_metric(
            counts, collect_list("report_date")
        )
        folder.write_periods(
            counts.withColumnRenamed("report_date", "period"), changed_days
        )
    if fetched_until and any(watermarks.get(day) != fetched_until for day in days):
        new_watermark = spark.range(1).select(
            _timestamp_literal(fetched_until), lit(bots_digest).cast("bigint")
        )
        watermark_table.upsert(
            cross_join_days(new_watermark.toDF("fetched_until", "bots_digest"), days),
            watermark_table.next_batch,
        )

    previous_totals = published.select(
        "report_date", col("total_posts").alias("total_before")
    )
    rewritten = col("report_date").isin(changed_days).alias("rewritten")
    return (
        with_start_date(folder.read_periods(days, metrics_schema), "report_date")
        .join(previous_totals, "report_date", "left")
        .select("report_date", "total_before", *metrics_schema.names, rewritten)
    )


def _find_stale_days(
    posts: DataFrame, days: Sequence[date], watermarks: dict[date, datetime]
) -> tuple[list[date], datetime | None]:
    """Return the days with new records or no watermark, and the latest ``fetched_at``."""
    if not watermarks:
        return list(days), posts.agg(F.max("fetched_at")).first()[0]
    # The bound is inclusive because files from the last seen fetch may still have been landing.
    recent_posts = posts.where(
        col("fetched_at") >= _timestamp_literal(min(watermarks.values()))
    )
    dated_posts = recent_posts.withColumn("report_date", explode(report_dates()))
    affected_days, fetched_until = dated_posts.agg(
        collect_set("report_date"), F.max("fetched_at")
    ).first()
    return [
        day for day in days if day not in watermarks or day in affected_days
    ], fetched_until


def _timestamp_literal(value: datetime) -> Column:
    return lit(value.isoformat()).cast("timestamp_ntz")


def late_posts_period_rerun_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish counts as of the end of the reporting day, then refresh them with late posts."""
    tables = Tables(spark, data_dir)
    output = new_scratch_path(spark, "late-posts")
    posts = tables.posts
    bots = tables.bots
    last = POST_PERIOD.start
    refresh_daily_post_counts(
        filter_fetched_as_of(posts, POST_PERIOD.end), bots, output, FIRST_DAY, last
    )
    return refresh_daily_post_counts(posts, bots, output, FIRST_DAY, last)
