"""Backfill jobs that rebuild a report's history in a single scan instead of one run per period.

Output names and schemas match those of the scheduled jobs, so both can share a directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, get, lit

from feedpulse.defaults import FIRST_DAY, FIRST_WEEK, LAST_DAY, LAST_WEEK
from feedpulse.periods import days_between
from feedpulse.plans.creators import daily_top_creators, leaderboard_order
from feedpulse.plans.interests import weekly_periods, weekly_tag_view_rates
from feedpulse.plans.tags import daily_tag_performance
from feedpulse.scratch import new_scratch_path
from feedpulse.sinks.reports import ReportFolder, with_start_date
from feedpulse.sources.tables import Tables


def backfill_tag_performance(
    tables: Tables, output: str, first: date, last: date, resume: bool = True
) -> DataFrame:
    """Publish the daily tag report for every day from ``first`` to ``last``.

    Completed days are skipped, so an interrupted run can simply be restarted.
    Pass ``resume=False`` to rebuild them too.
    """
    folder = ReportFolder(tables.spark, output, "tag_performance")
    days = days_between(first, last)
    pending_days = folder.unfinished(days) if resume else days
    report_df = daily_tag_performance(
        tables.posts, tables.bots, tables.tag_names, pending_days or days
    )
    report_df = report_df.withColumnRenamed("report_date", "period")
    folder.write_periods(report_df, pending_days, order=["tag_id"])
    return with_start_date(folder.read_periods(days, report_df.schema), "report_date")


def backfill_top_creators(
    tables: Tables, output: str, first: date, last: date, resume: bool = False
) -> DataFrame:
    """Publish the daily leaderboard for every day from ``first`` to ``last``.

    Every day is overwritten, even if it is now empty. Pass ``resume=True`` to skip completed days.
    """
    folder = ReportFolder(tables.spark, output, "top_creators_window")
    days = days_between(first, last)
    pending_days = folder.unfinished(days) if resume else days
    report_df = daily_top_creators(
        tables.posts, tables.bots, tables.user_names, pending_days or days
    )
    report_df = report_df.withColumnRenamed("report_date", "period")
    folder.write_periods(report_df, pending_days, order=leaderboard_order())
    return with_start_date(folder.read_periods(days, report_df.schema), "report_date")


def backfill_tag_view_rates(
    tables: Tables, output: str, first: date, last: date, resume: bool = False
) -> DataFrame:
    """Publish the master-tag report for every week starting between ``first`` and ``last``.

    Every week is overwritten. Pass ``resume=True`` to skip completed weeks.
    """
    folder = ReportFolder(tables.spark, output, "tag_view_rates")
    labels = [period.label for period in weekly_periods(first, last)]
    week_index = (datediff("period_start", lit(first)) / 7).cast("int")
    report_df = weekly_tag_view_rates(tables.daily_views, tables.interests, first, last)
    report_df = report_df.withColumn("period", get(lit(labels), week_index)).drop(
        "period_start"
    )
    folder.write_periods(
        report_df, folder.unfinished(labels) if resume else labels, order=["tag_id"]
    )
    return with_start_date(
        folder.read_periods(labels, report_df.schema), "period_start"
    )


def tag_performance_backfill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily tag report over the default date range."""
    output = new_scratch_path(spark, "backfill")
    return backfill_tag_performance(
        Tables(spark, data_dir), output, FIRST_DAY, LAST_DAY
    )


def top_creators_backfill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily creator leaderboard over the default date range."""
    output = new_scratch_path(spark, "backfill")
    return backfill_top_creators(Tables(spark, data_dir), output, FIRST_DAY, LAST_DAY)


def tag_view_rates_backfill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the weekly master-tag report over the default date range."""
    output = new_scratch_path(spark, "backfill")
    return backfill_tag_view_rates(
        Tables(spark, data_dir), output, FIRST_WEEK, LAST_WEEK
    )
