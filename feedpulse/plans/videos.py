"""Reports on channel videos, built from the five interaction feeds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    struct,
    to_json,
    try_divide,
    when,
)

from feedpulse.defaults import HOUSE_CHANNEL, MASTER_TAGS, VIDEO_PERIOD, VIDEO_WEIGHTS
from feedpulse.functions.measures import coalesce_zero, video_engagement
from feedpulse.functions.tags import intersect_tags
from feedpulse.functions.times import to_utc_timestamp
from feedpulse.operators.distributions import exact_median, with_cumulative_counts
from feedpulse.operators.frames import union_with_label
from feedpulse.operators.ranking import top_k_per_group
from feedpulse.operators.tag_counts import explode_tags
from feedpulse.periods import Period, midnight_ms
from feedpulse.scratch import materialize
from feedpulse.sources.tables import Tables

# Maps each feed to the report column that holds its count.
METRIC_COLUMNS = {
    "VIEW": "views",
    "LIKE": "likes",
    "SHARE": "shares",
    "DOWNLOAD": "downloads",
    "WATCH_LATER": "watch_later",
}


def video_metrics_wide(video_metrics: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Pivot the five feeds to one row per video, using one aggregation instead of four outer joins.

    A count is null if its feed has no value for the video. ``extra_aggs`` are appended as columns.
    """
    counts = [
        F.sum(when(col("metric") == metric, col("metric_count"))).alias(name)
        for metric, name in METRIC_COLUMNS.items()
    ]
    is_valid = col("video_id").isNotNull() & col("metric").isin(*METRIC_COLUMNS)
    return video_metrics.where(is_valid).groupBy("video_id").agg(*counts, *extra_aggs)


def with_engagement(
    wide_df: DataFrame, weights: Mapping[str, int] = VIDEO_WEIGHTS
) -> DataFrame:
    """Fill null counts from :func:`video_metrics_wide` with 0 and add an ``engagement`` column."""
    filled_df = wide_df.fillna(0, list(METRIC_COLUMNS.values()))
    return filled_df.withColumn("engagement", video_engagement(weights))


def filter_view_feed(video_metrics: DataFrame) -> DataFrame:
    """Filter to the VIEW feed, the source of truth for publish time, title, channel and tags."""
    return video_metrics.where((col("metric") == "VIEW") & col("video_id").isNotNull())


def video_performance(
    video_metrics: DataFrame,
    period: Period,
    house_channel: str = HOUSE_CHANNEL,
    weights: Mapping[str, int] = VIDEO_WEIGHTS,
) -> DataFrame:
    """Return counts, engagement and format per video published in the period, most viewed first."""
    # Apply the upper bound only after deduplication: the latest row determines the publish time.
    candidates = filter_view_feed(video_metrics).where(
        col("publish_ms") >= midnight_ms(period.start)
    )
    published = _latest_video_metadata(candidates, to_json("tags").alias("tags")).where(
        period.closed()
    )
    return (
        published.join(
            with_engagement(video_metrics_wide(video_metrics), weights), "video_id"
        )
        .select(
            "video_id",
            to_utc_timestamp().alias("publish_ts"),
            "title",
            "channel_name",
            "tags",
            *METRIC_COLUMNS.values(),
            "engagement",
            _video_format(house_channel),
        )
        .orderBy(desc("views"), "video_id")
    )


def channel_performance(
    video_metrics: DataFrame, house_channel: str = HOUSE_CHANNEL
) -> DataFrame:
    """Compute video totals, mean engagement and exact median views per channel."""
    scores = with_engagement(video_metrics_wide(video_metrics))
    view_histogram = materialize(
        _latest_video_metadata(filter_view_feed(video_metrics))
        .join(scores, "video_id")
        .groupBy("channel_name", col("views").alias("video_views"))
        .agg(count("*").alias("n"), F.sum("engagement").alias("points"))
    )
    return (
        with_cumulative_counts(view_histogram, "video_views", "n", by=["channel_name"])
        .groupBy("channel_name")
        .agg(
            _video_format(house_channel),
            F.sum("n").alias("n_videos"),
            F.sum(col("video_views") * col("n")).alias("views"),
            F.sum("points").alias("engagement"),
            (F.sum("points") / F.sum("n")).alias("engagement_per_video"),
            exact_median("video_views").alias("median_views"),
        )
    )


def top_videos_per_master_tag(
    video_metrics: DataFrame,
    tag_names: DataFrame,
    k: int = 10,
    master_tags: Sequence[int] = MASTER_TAGS,
) -> DataFrame:
    """Return the top ``k`` videos by engagement per master tag, regardless of publish time."""
    tags = intersect_tags(col("tags"), master_tags)
    video_tags = explode_tags(
        filter_view_feed(video_metrics), tags, "video_id"
    ).distinct()
    scored = video_tags.join(
        with_engagement(video_metrics_wide(video_metrics)), "video_id"
    )
    top_videos = top_k_per_group(
        scored, ["tag_id"], [desc("engagement"), asc("video_id")], k
    )
    return top_videos.join(tag_names, "tag_id", "left").select(
        "tag_id", "tag_name", "place", "video_id", "views", "engagement"
    )


def video_view_momentum(daily_views: DataFrame, video_metrics: DataFrame) -> DataFrame:
    """Compare each video's daily and weekly views. A count is null if its feed lacks the video.

    A video is ``gaining`` if its daily views exceed one seventh of its weekly views, and
    ``inconsistent`` if they exceed the weekly total.
    """
    feeds = {
        "day_views": daily_views.dropna(subset="video_id"),
        "week_views": filter_view_feed(video_metrics),
    }
    view_sums = [
        F.sum(when(col("feed") == name, coalesce_zero("metric_count"))).alias(name)
        for name in feeds
    ]
    day_views, week_views = map(col, feeds)
    status = (
        when(week_views.isNull(), "daily_only")
        .when(day_views.isNull(), "weekly_only")
        .when(day_views > week_views, "inconsistent")
        .when(day_views * 7 > week_views, "gaining")
        .otherwise("not_gaining")
    )
    per_video = union_with_label("feed", feeds).groupBy("video_id").agg(*view_sums)
    return per_video.withColumns(
        {"day_share": try_divide(day_views, week_views), "status": status}
    )


def _latest_video_metadata(view_feed: DataFrame, *extra_cols: Column) -> DataFrame:
    """Deduplicate to the latest row per video, breaking ties by the greatest string values."""
    metadata = struct("publish_ms", "title", "channel_name", *extra_cols)
    latest = view_feed.groupBy("video_id").agg(F.max(metadata).alias("description"))
    return latest.select("video_id", "description.*")


def _video_format(house_channel: str) -> Column:
    is_house_channel = col("channel_name") == house_channel
    return when(is_house_channel, "image").otherwise("video").alias("format")


def video_performance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interactions, engagement and format for the videos published in the period."""
    return video_performance(Tables(spark, data_dir).video_metrics, VIDEO_PERIOD)


def video_metrics_wide_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the five feeds to one row per video, including videos missing from some feeds."""
    return video_metrics_wide(Tables(spark, data_dir).video_metrics)


def channel_performance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare channels by views and engagement."""
    return channel_performance(Tables(spark, data_dir).video_metrics)


def top_videos_per_master_tag_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten videos by engagement for each master tag."""
    tables = Tables(spark, data_dir)
    return top_videos_per_master_tag(tables.video_metrics, tables.tag_names)


def video_view_momentum_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag videos that are gaining views or are inconsistent between the daily and weekly feeds."""
    tables = Tables(spark, data_dir)
    return video_view_momentum(tables.daily_views, tables.video_metrics)
