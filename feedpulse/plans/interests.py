"""Reports comparing users' selected interests with the content that is published and viewed."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, datediff, lit, try_divide, when

from feedpulse.defaults import MASTER_TAGS, TAG_DAYS, TAG_PERIOD
from feedpulse.functions.measures import coalesce_zero, total
from feedpulse.functions.times import to_utc_date
from feedpulse.operators.accounts import exclude_users
from feedpulse.operators.frames import union_by_name
from feedpulse.operators.tag_counts import (
    explode_interest_tags,
    post_tag_totals,
    video_tag_totals,
)
from feedpulse.periods import Period, days_between
from feedpulse.sources.tables import Tables

_AUDIENCES = ("login", "anonymous")


def interest_counts_aligned(interests: DataFrame) -> DataFrame:
    """Count how often logged-in and anonymous users selected each tag.

    A count is null if that audience never selected the tag. The null propagates to ``n_users``,
    while ``n_users_filled`` treats it as 0.
    """
    audience = col("audience")
    interest_tags = explode_interest_tags(
        interests.where(audience.isin(*_AUDIENCES)), by=["audience"]
    )
    audience_counts = [
        F.sum(when(audience == name, col("n_choices"))).alias(f"{name}_count")
        for name in _AUDIENCES
    ]
    total_cols = {
        "n_users": col("login_count") + col("anonymous_count"),
        "n_users_filled": coalesce_zero("login_count")
        + coalesce_zero("anonymous_count"),
    }
    return interest_tags.groupBy("tag_id").agg(*audience_counts).withColumns(total_cols)


def tag_view_rates(
    daily_views: DataFrame,
    interests: DataFrame,
    period: Period,
    master_tags: Sequence[int] = MASTER_TAGS,
    missing_as_zero: bool = False,
) -> DataFrame:
    """Compute views per video for each master tag, normalized by the number of interested users.

    The period end is exclusive. A tag selected by only one audience has a null ``n_users`` and
    per-user rate, unless ``missing_as_zero`` is set. Tags that no user selected are dropped.
    """
    tag_views = video_tag_totals(daily_views.where(period.half_open()))
    return _compute_view_rates(
        tag_views, interests, master_tags, missing_as_zero
    ).orderBy("tag_id")


def weekly_periods(start_date: date, end_date: date) -> list[Period]:
    """Return the weekly report periods for a date range. Each period excludes its seventh day."""
    duration = timedelta(TAG_DAYS)
    return [
        Period(start, start + duration)
        for start in days_between(start_date, end_date, step=7)
    ]


def weekly_tag_view_rates(
    daily_views: DataFrame,
    interests: DataFrame,
    start_date: date,
    end_date: date,
    master_tags: Sequence[int] = MASTER_TAGS,
) -> DataFrame:
    """Compute :func:`tag_view_rates` by ``period_start`` for all weekly periods in one scan."""
    full_period = Period(start_date, weekly_periods(start_date, end_date)[-1].end)
    day_of_period = datediff(to_utc_date(), lit(start_date)) % 7
    filtered_views = daily_views.where(
        full_period.half_open() & (day_of_period < TAG_DAYS)
    )
    period_views = filtered_views.withColumn(
        "period_start", date_sub(to_utc_date(), day_of_period)
    )
    tag_views = video_tag_totals(period_views, by=["period_start"])
    return _compute_view_rates(tag_views, interests, master_tags, missing_as_zero=False)


def tag_supply_and_demand(
    tag_names: DataFrame,
    interests: DataFrame,
    posts: DataFrame,
    daily_views: DataFrame,
    bots: DataFrame,
) -> DataFrame:
    """Compare user interest in each dictionary tag with its supply of organic posts and videos."""
    sources = [
        explode_interest_tags(interests).withColumnRenamed("n_choices", "n_interested"),
        post_tag_totals(exclude_users(posts, bots)),
        video_tag_totals(daily_views),
    ]
    metric_cols = ["n_interested", "n_posts", "n_videos", "views"]
    per_tag = (
        union_by_name(sources)
        .groupBy("tag_id")
        .agg(*(total(name).alias(name) for name in metric_cols))
    )
    n_items = col("n_posts") + col("n_videos")
    return (
        tag_names.join(per_tag, "tag_id", "left")
        .fillna(0)
        .withColumn("interest_per_item", try_divide("n_interested", n_items))
    )


def _compute_view_rates(
    tag_views: DataFrame,
    interests: DataFrame,
    master_tags: Sequence[int],
    missing_as_zero: bool,
) -> DataFrame:
    n_users = col("n_users_filled" if missing_as_zero else "n_users")
    views_per_video = col("views") / col("n_videos")
    return (
        tag_views.where(col("tag_id").isin(*master_tags))
        .join(interest_counts_aligned(interests), "tag_id")
        .select(
            *tag_views.columns,
            n_users.alias("n_users"),
            views_per_video.alias("views_per_video"),
            (views_per_video / n_users).alias("views_per_video_per_user"),
        )
    )


def tag_view_rates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each master tag's views per video and per interested user for the report week."""
    tables = Tables(spark, data_dir)
    return tag_view_rates(tables.daily_views, tables.interests, TAG_PERIOD)


def interest_counts_aligned_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tag selection counts for logged-in and anonymous users in separate columns."""
    return interest_counts_aligned(Tables(spark, data_dir).interests)


def tag_supply_and_demand_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare user interest with content supply to identify underserved tags."""
    tables = Tables(spark, data_dir)
    return tag_supply_and_demand(
        tables.tag_names,
        tables.interests,
        tables.posts,
        tables.daily_views,
        tables.bots,
    )
