"""Reports on late-arriving and duplicate post deliveries, and their impact on metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, struct, try_divide, when

from feedpulse.defaults import EARLIEST_PLAUSIBLE_MS, POST_PERIOD, POST_WEIGHTS
from feedpulse.functions.measures import post_engagement
from feedpulse.functions.times import to_epoch_ms, is_valid_epoch_ms, to_utc_date
from feedpulse.operators.skew import join_lookup
from feedpulse.periods import DAY_MS, HOUR_MS, Period
from feedpulse.plans.tags import tag_performance
from feedpulse.scratch import materialize
from feedpulse.sources.responses import parse_list_records
from feedpulse.sources.tables import Tables

# Deduplication keeps the delivery with the highest values in these columns, compared in order.
_DEDUP_ORDER_COLUMNS = (
    "fetched_at",
    "view_count",
    "like_count",
    "share_count",
    "comment_count",
    "user_id",
    "publish_ms",
    "tags_json",
)

# Days after the end of a publish date at which its completeness is measured.
_ARRIVAL_LAG_DAYS = (0, 1, 3, 7)


def latest_deliveries(posts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate posts to the latest delivery per id, dropping rows with a null id.

    ``extra_aggs`` are computed over all deliveries of each post.
    """
    per_post = posts.where(col("video_id").isNotNull()).groupBy("video_id")
    latest = per_post.agg(
        F.max(struct(*_DEDUP_ORDER_COLUMNS)).alias("latest"), *extra_aggs
    )
    return latest.select("*", "latest.*").drop("latest")


def delivery_completeness(posts: DataFrame) -> DataFrame:
    """Compute the share of each publish date's posts received by 0, 1, 3 and 7 days after its end.

    Use this to choose a daily report's delay or the lookback window for late-arriving posts.
    Each post is counted once, at its first delivery.
    """
    has_valid_time = (col("publish_ms") >= EARLIEST_PLAUSIBLE_MS) & is_valid_epoch_ms()
    first_arrivals = (
        posts.where(col("video_id").isNotNull() & has_valid_time)
        .groupBy("video_id")
        .agg(
            F.min("publish_ms").alias("publish_ms"),
            F.min("fetched_at").alias("fetched_at"),
        )
    )
    arrived_ms = to_epoch_ms("fetched_at")
    published_ms = col("publish_ms")
    lateness_ms = arrived_ms - (published_ms - published_ms % DAY_MS + DAY_MS)
    completeness_aggs = [
        avg((lateness_ms <= days * DAY_MS).cast("int")).alias(f"complete_after_{days}d")
        for days in _ARRIVAL_LAG_DAYS
    ]
    max_lag = (F.max(arrived_ms - published_ms).cast("double") / HOUR_MS).alias(
        "max_lag_hours"
    )
    per_date = first_arrivals.groupBy(to_utc_date().alias("publish_date"))
    return per_date.agg(count("*").alias("n_posts"), *completeness_aggs, max_lag)


def tag_report_overcount(
    posts: DataFrame, bots: DataFrame, tag_names: DataFrame, period: Period
) -> DataFrame:
    """Compare the tag report's metrics, which count every delivery, with deduplicated metrics.

    Rows with a null post id cannot be deduplicated and are counted on both sides.
    """
    # Filter by post id, because a post's latest delivery may fall outside the period.
    period_ids = materialize(posts.where(period.closed()).select("video_id").distinct())
    deliveries = _filter_deliveries(posts, period_ids)
    deduped = latest_deliveries(deliveries).unionByName(
        posts.where(col("video_id").isNull())
    )
    report_cols = ["tag_id", "n_posts", "engagement"]
    reported = tag_performance(posts, bots, tag_names, period).select(*report_cols)
    current = tag_performance(deduped, bots, tag_names, period).select(*report_cols)
    excess_engagement = col("engagement") - col("current_engagement")
    joined = reported.join(
        current.toDF("tag_id", "n_current_posts", "current_engagement"), "tag_id"
    )
    return joined.withColumn(
        "overcount", try_divide(excess_engagement, "current_engagement")
    )


def post_pull_reconciliation(posts: DataFrame, responses: DataFrame) -> DataFrame:
    """Reconcile each newly pulled post with its stored version and compute its engagement gain.

    ``finding`` is the first match among ``missing`` (never stored), ``conflict`` (different
    author or publish time), ``counter_fell``, ``changed`` and ``same``.
    """
    identity_cols = ["user_id", "publish_ms"]
    counter_cols = list(POST_WEIGHTS)

    def get_latest_versions(deliveries: DataFrame, alias: str) -> DataFrame:
        version = struct(
            *identity_cols,
            *counter_cols,
            "tags_json",
            post_engagement().alias("points"),
        )
        return latest_deliveries(deliveries).select("video_id", version.alias(alias))

    finding = (
        when(col("old").isNull(), "missing")
        .when(
            ~expr(" AND ".join(f"new.{name} <=> old.{name}" for name in identity_cols)),
            "conflict",
        )
        .when(
            expr(" OR ".join(f"new.{name} < old.{name}" for name in counter_cols)),
            "counter_fell",
        )
        .when(col("new") != col("old"), "changed")
        .otherwise("same")
    )
    engagement_gain = col("new.points") - col("old.points")
    incoming = materialize(
        get_latest_versions(parse_list_records(responses, "posts"), "new")
    )
    stored = get_latest_versions(_filter_deliveries(posts, incoming), "old")
    return incoming.join(stored, "video_id", "left").select(
        "video_id", finding.alias("finding"), engagement_gain.alias("engagement_gain")
    )


def _filter_deliveries(posts: DataFrame, post_ids: DataFrame) -> DataFrame:
    return join_lookup(posts, post_ids.select("video_id"), "video_id", how="left_semi")


def delivery_completeness_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery completeness and maximum arrival lag for each publish date."""
    return delivery_completeness(Tables(spark, data_dir).posts)


def tag_report_overcount_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate deliveries inflate the daily tag report."""
    tables = Tables(spark, data_dir)
    return tag_report_overcount(
        tables.posts, tables.bots, tables.tag_names, POST_PERIOD
    )


def post_pull_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest API pull with the stored posts."""
    tables = Tables(spark, data_dir)
    return post_pull_reconciliation(tables.posts, tables.api_responses)
