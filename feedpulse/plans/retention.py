"""Reports on creator acquisition, retention and churn."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
    trunc,
    try_divide,
    when,
)

from feedpulse.defaults import (
    EARLIEST_PLAUSIBLE_MS,
    FIRST_DAY,
    LAST_DAY,
    LOOKBACK_START,
    POST_PERIOD,
)
from feedpulse.functions.measures import total
from feedpulse.functions.times import is_valid_epoch_ms, to_utc_date
from feedpulse.operators.accounts import drop_null_users, exclude_users
from feedpulse.operators.days import fill_missing_days
from feedpulse.periods import Period, days_between, midnight_ms
from feedpulse.sources.tables import Tables

# Rolling window sizes, in days, for the active creator counts.
_ROLLING_WINDOW_DAYS = (1, 7, 30)


def poster_turnover(
    posts: DataFrame, bots: DataFrame, period: Period, lookback_start: date
) -> DataFrame:
    """Classify each organic creator as ``new``, ``returning`` or ``lapsed`` for the period.

    The lookback window includes the period's start timestamp, so a post at exactly that time
    counts in both. Posts before ``lookback_start`` are ignored.
    """
    scan_period = Period(min(lookback_start, period.start), period.end)
    in_lookback = col("publish_ms").between(
        midnight_ms(lookback_start), midnight_ms(period.start)
    )
    counts = (
        drop_null_users(posts.where(scan_period.closed()))
        .groupBy("user_id")
        .agg(
            count_if(period.closed()).alias("n_window_posts"),
            count_if(in_lookback).alias("n_lookback_posts"),
        )
    )
    status = (
        when(col("n_lookback_posts") == 0, "new")
        .when(col("n_window_posts") == 0, "lapsed")
        .otherwise("returning")
    )
    return exclude_users(counts, bots, per_user=True).select(
        "user_id", status.alias("status"), "n_window_posts", "n_lookback_posts"
    )


def first_time_posters(
    posts: DataFrame, bots: DataFrame, period: Period, lookback_start: date
) -> DataFrame:
    """Count the organic users who posted in the period but not in the lookback window."""
    turnover = poster_turnover(posts, bots, period, lookback_start)
    return turnover.agg(count_if(col("status") == "new").alias("n_users"))


def creator_retention_cohorts(posts: DataFrame, bots: DataFrame) -> DataFrame:
    """Compute weekly retention for creator cohorts, defined by the week of their first post."""
    valid_posts = posts.where(
        (col("publish_ms") >= EARLIEST_PLAUSIBLE_MS) & is_valid_epoch_ms()
    )
    user_weeks = drop_null_users(valid_posts).select(
        "user_id", trunc(to_utc_date(), "week").alias("week")
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("bigint")
    return (
        exclude_users(user_weeks.distinct(), bots, per_user=True)
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("n_creators"))
        # Every member posted in the cohort's first week, so the max count is the cohort size.
        .withColumn(
            "cohort_size", F.max("n_creators").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("n_creators") / col("cohort_size"))
    )


def rolling_active_creators(
    posts: DataFrame, bots: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute exact daily, weekly and monthly active organic creator counts for each day.

    Each active day starts an interval that ends before the creator's next active day, so a
    creator is counted at most once per date. Creators are aggregated per interval before the
    intervals are exploded into dates, which avoids a 30x fan-out of creator rows.
    """
    max_window_days = max(_ROLLING_WINDOW_DAYS)
    recent_posts = posts.where(
        Period.of_days(
            start_date - timedelta(max_window_days - 1), end_date
        ).half_open()
    )
    active_days = (
        drop_null_users(recent_posts)
        .select("user_id", to_utc_date().alias("day"))
        .distinct()
    )
    next_active_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    interval_counts = (
        exclude_users(active_days, bots, per_user=True)
        .withColumn(
            "n_days", least(datediff(next_active_day, "day"), lit(max_window_days))
        )
        .groupBy("day", "n_days")
        .agg(count("*").alias("n"))
    )
    age = col("age")
    counts = (
        interval_counts.withColumn("age", explode(sequence(lit(0), col("n_days") - 1)))
        .groupBy(date_add("day", age).alias("report_date"))
        .agg(
            *(
                total("n", where=age < days).alias(f"creators_{days}d")
                for days in _ROLLING_WINDOW_DAYS
            )
        )
    )
    daily_counts = fill_missing_days(counts, days_between(start_date, end_date))
    return daily_counts.withColumn(
        "stickiness", try_divide("creators_1d", "creators_30d")
    )


def creator_posting_streaks(
    posts: DataFrame, bots: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each organic creator's longest daily posting streak and streak as of ``end_date``."""
    period_posts = drop_null_users(
        posts.where(Period.of_days(start_date, end_date).half_open())
    )
    active_days = period_posts.select("user_id", to_utc_date().alias("day")).distinct()
    # Gaps and islands: the date minus its row number is constant within a streak.
    row_num = row_number().over(Window.partitionBy("user_id").orderBy("day"))
    return (
        exclude_users(active_days, bots, per_user=True)
        .withColumn("run", date_sub("day", row_num))
        .groupBy("user_id", "run")
        .agg(count("*").alias("length"), F.max("day").alias("last_day"))
        .groupBy("user_id")
        .agg(
            F.sum("length").alias("active_days"),
            F.max("length").alias("longest_streak"),
            total("length", where=col("last_day") == end_date).alias("current_streak"),
            F.max("last_day").alias("last_active_date"),
        )
    )


def first_time_posters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new organic creators for the report day."""
    tables = Tables(spark, data_dir)
    return first_time_posters(tables.posts, tables.bots, POST_PERIOD, LOOKBACK_START)


def poster_turnover_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify creators as new, returning or lapsed for the report day."""
    tables = Tables(spark, data_dir)
    return poster_turnover(tables.posts, tables.bots, POST_PERIOD, LOOKBACK_START)


def creator_retention_cohorts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new creators."""
    tables = Tables(spark, data_dir)
    return creator_retention_cohorts(tables.posts, tables.bots)


def rolling_active_creators_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of daily, weekly and monthly active creator counts."""
    tables = Tables(spark, data_dir)
    return rolling_active_creators(tables.posts, tables.bots, FIRST_DAY, LAST_DAY)


def creator_posting_streaks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creator's longest and current daily posting streaks."""
    tables = Tables(spark, data_dir)
    return creator_posting_streaks(tables.posts, tables.bots, FIRST_DAY, LAST_DAY)
