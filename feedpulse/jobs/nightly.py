"""Resumable nightly job that publishes all four reports from the typed tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from feedpulse.defaults import (
    HOUSE_CHANNEL,
    MASTER_TAGS,
    POST_DAYS,
    REPORTS_END,
    TAG_DAYS,
    VIDEO_DAYS,
)
from feedpulse.functions.measures import total
from feedpulse.operators.frames import union_by_name
from feedpulse.periods import Period
from feedpulse.plans.creators import top_creators
from feedpulse.plans.interests import tag_view_rates
from feedpulse.plans.tags import tag_performance
from feedpulse.plans.videos import video_performance
from feedpulse.scratch import new_scratch_path
from feedpulse.sinks.reports import PeriodLabel, ReportFolder
from feedpulse.sources.tables import Tables
from feedpulse.threads import run_concurrently


class NightlyReport(NamedTuple):
    """A scheduled report and the column that is summed for its control total."""

    name: str
    period: Period
    label: PeriodLabel
    control_column: str
    rows: DataFrame

    def folder(self, output: str) -> ReportFolder:
        """Return the report's output folder."""
        return ReportFolder(self.rows.sparkSession, output, self.name)


def build_nightly_reports(
    tables: Tables,
    end: date,
    house_channel: str = HOUSE_CHANNEL,
    master_tags: Sequence[int] = MASTER_TAGS,
) -> list[NightlyReport]:
    """Build the four reports for periods ending at the start of ``end``, without writing them."""
    video_period, tag_period, post_period = (
        Period.ending(end, n) for n in (VIDEO_DAYS, TAG_DAYS, POST_DAYS)
    )
    by_video = video_performance(tables.video_metrics, video_period, house_channel)
    by_master_tag = tag_view_rates(
        tables.daily_views, tables.interests, tag_period, master_tags
    )
    by_tag = tag_performance(tables.posts, tables.bots, tables.tag_names, post_period)
    by_creator = top_creators(tables.posts, tables.bots, tables.user_names, post_period)
    return [
        NightlyReport(
            "video_performance",
            video_period,
            video_period.start,
            "engagement",
            by_video,
        ),
        NightlyReport(
            "tag_view_rates", tag_period, tag_period.label, "views", by_master_tag
        ),
        NightlyReport(
            "tag_performance", post_period, post_period.start, "engagement", by_tag
        ),
        NightlyReport(
            "top_creators_window", post_period, post_period.start, "n_posts", by_creator
        ),
    ]


def run_nightly(
    spark: SparkSession,
    reports: Sequence[NightlyReport],
    output: str,
    stop_after: int | None = None,
) -> list[str]:
    """Write the reports that have no complete output yet, and return their names.

    ``stop_after`` limits the run to that many reports. The next run writes the rest, exactly as it
    would after a crash. Partially written output has no success marker and is rewritten.
    """
    pending = [
        report
        for report in reports
        if not report.folder(output).is_finished(report.label)
    ][:stop_after]
    run_concurrently(
        spark,
        [
            partial(report.folder(output).write, report.rows, report.label)
            for report in pending
        ],
    )
    return [report.name for report in pending]


def compute_control_totals(reports: Sequence[NightlyReport], output: str) -> DataFrame:
    """Return each report's row count and control total, computed from its written files."""
    return union_by_name(
        report.folder(output)
        .read(report.label, report.rows.schema)
        .agg(
            lit(report.name).alias("report"),
            lit(report.period.start).alias("period_start"),
            count("*").alias("n_rows"),
            total(report.control_column).alias("total"),
        )
        for report in reports
    )


def nightly_reports_resume_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the nightly run after two reports, resume it, and return its control totals."""
    output = new_scratch_path(spark, "nightly")
    reports = build_nightly_reports(Tables(spark, data_dir), REPORTS_END)
    run_nightly(spark, reports, output, stop_after=2)
    run_nightly(spark, reports, output)
    return compute_control_totals(reports, output)
