"""Operators for reports that produce one row, or one output, per day of a date range."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, split

from feedpulse.functions.times import report_dates
from feedpulse.periods import Period


def explode_report_dates(posts: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return one row per post and ``report_date``, for each of ``days`` that covers the post.

    Each run of consecutive days becomes one range filter, which is pushed down to the file scan.
    """
    day_set, one_day = set(days), timedelta(1)
    run_starts = sorted(day for day in day_set if day - one_day not in day_set)
    run_ends = sorted(day for day in day_set if day + one_day not in day_set)
    range_filter = reduce(
        or_, (Period.of_days(*run).closed() for run in zip(run_starts, run_ends))
    )
    dated_posts = posts.where(range_filter).withColumn(
        "report_date", explode(report_dates())
    )
    return dated_posts.where(col("report_date").isin(*days))


def cross_join_days(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Repeat every row once per day, adding ``report_date`` as the first column."""
    date_array = split(lit(",".join(map(str, days))), ",").cast("array<date>")
    return df.select(explode(date_array).alias("report_date"), "*")


def fill_missing_days(daily_metrics: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return exactly one row per day, zero-filling dates missing from ``daily_metrics``."""
    date_spine = cross_join_days(
        daily_metrics.sparkSession.range(1, numPartitions=1), days
    ).drop("id")
    return date_spine.join(daily_metrics, "report_date", "left").fillna(0)
