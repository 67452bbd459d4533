"""Reports on post tag usage and engagement."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, trunc, try_divide, unix_date

from feedpulse.defaults import POST_PERIOD, POST_WEIGHTS
from feedpulse.functions.measures import coalesce_zero, post_engagement
from feedpulse.functions.tags import parse_json_tags
from feedpulse.functions.times import to_utc_date
from feedpulse.operators.accounts import exclude_users
from feedpulse.operators.days import explode_report_dates, cross_join_days
from feedpulse.operators.skew import join_lookup
from feedpulse.operators.tag_counts import explode_tags, post_tag_totals
from feedpulse.periods import Period
from feedpulse.sources.tables import Tables

# Maps each report column to the post counter column it sums.
_COUNTER_COLUMNS = {
    "views": "view_count",
    "likes": "like_count",
    "shares": "share_count",
    "comments": "comment_count",
}


def tag_performance(
    posts: DataFrame,
    bots: DataFrame,
    tag_names: DataFrame,
    period: Period,
    weights: Mapping[str, int] = POST_WEIGHTS,
) -> DataFrame:
    """Aggregate the period's organic posts, counters and engagement per tag, ordered by tag ID.

    Unused dictionary tags get zeros. Tags missing from the dictionary are excluded.
    """
    organic_posts = exclude_users(posts.where(period.closed()), bots)
    return _compute_tag_metrics(organic_posts, tag_names, weights).orderBy("tag_id")


def daily_tag_performance(
    posts: DataFrame, bots: DataFrame, tag_names: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compute :func:`tag_performance` for each day in a single scan of the posts."""
    organic_posts = exclude_users(explode_report_dates(posts, days), bots)
    return _compute_tag_metrics(
        organic_posts,
        cross_join_days(tag_names, days),
        POST_WEIGHTS,
        by=["report_date"],
    )


def tag_post_fanout(
    posts: DataFrame, bots: DataFrame, tag_names: DataFrame, period: Period
) -> DataFrame:
    """Return the detail rows for :func:`tag_performance`, with one null-post row per unused tag."""
    post_cols = ["video_id", "user_id", *_COUNTER_COLUMNS.values()]
    organic_posts = exclude_users(posts.where(period.closed()), bots)
    # An outer join cannot broadcast its preserved side and would shuffle every post by tag.
    matched = join_lookup(
        explode_tags(organic_posts, parse_json_tags(), *post_cols), tag_names, "tag_id"
    )
    unused_tags = tag_names.join(post_tag_totals(organic_posts), "tag_id", "left_anti")
    return matched.select(
        "tag_id", "tag_name", lit(True).alias("has_post"), *post_cols
    ).unionByName(
        unused_tags.withColumn("has_post", lit(False)), allowMissingColumns=True
    )


def post_tag_positions(posts: DataFrame) -> DataFrame:
    """Explode post tags with their array positions. Unparseable elements leave position gaps."""
    exploded_tags = posexplode(parse_json_tags()).alias("tag_pos", "tag_id")
    tags = posts.select("video_id", "user_id", exploded_tags).where(
        col("tag_id").isNotNull()
    )
    return tags.withColumn("tag_pos", col("tag_pos").cast("bigint"))


def tag_week_over_week(
    posts: DataFrame, bots: DataFrame, tag_names: DataFrame
) -> DataFrame:
    """Compare each dictionary tag's weekly organic engagement with the previous calendar week."""
    dated_posts = posts.withColumn("week_start", trunc(to_utc_date(), "week"))
    organic_posts = exclude_users(
        dated_posts.where(col("week_start").isNotNull()), bots
    )
    weekly_totals = post_tag_totals(
        organic_posts, ["week_start"], engagement=post_engagement()
    )
    tag_window = Window.partitionBy("tag_id").orderBy(unix_date("week_start"))
    prev_week_window = tag_window.rangeBetween(-7, -7)
    prev_engagement = col("previous_engagement")
    return (
        weekly_totals.join(tag_names, "tag_id", "left_semi")
        .withColumn(
            "previous_engagement",
            coalesce_zero(F.sum("engagement").over(prev_week_window)),
        )
        .withColumn(
            "growth", try_divide(col("engagement") - prev_engagement, prev_engagement)
        )
    )


def _compute_tag_metrics(
    posts: DataFrame,
    report_tags: DataFrame,
    weights: Mapping[str, int],
    by: Sequence[str] = (),
) -> DataFrame:
    counters = {name: col(counter) for name, counter in _COUNTER_COLUMNS.items()}
    totals = post_tag_totals(posts, by, **counters, engagement=post_engagement(weights))
    return report_tags.join(totals, [*by, "tag_id"], "left").fillna(0)


def tag_performance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report day's organic post count and engagement for each dictionary tag."""
    tables = Tables(spark, data_dir)
    return tag_performance(tables.posts, tables.bots, tables.tag_names, POST_PERIOD)


def tag_post_fanout_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each dictionary tag to the report day's organic posts that use it."""
    tables = Tables(spark, data_dir)
    return tag_post_fanout(tables.posts, tables.bots, tables.tag_names, POST_PERIOD)


def post_tag_positions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags of all posts, one per row."""
    return post_tag_positions(Tables(spark, data_dir).posts)


def tag_week_over_week_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week engagement growth per tag."""
    tables = Tables(spark, data_dir)
    return tag_week_over_week(tables.posts, tables.bots, tables.tag_names)
