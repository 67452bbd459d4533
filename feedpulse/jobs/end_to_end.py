"""End-to-end job that ingests raw API responses and exports into tables and publishes reports."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

from feedpulse.defaults import HOUSE_CHANNEL, MASTER_TAGS, POST_DAYS, REPORTS_END
from feedpulse.jobs import ingest, merges
from feedpulse.jobs.nightly import build_nightly_reports
from feedpulse.operators.frames import union_with_label
from feedpulse.periods import Period
from feedpulse.plans.audience import follower_histogram
from feedpulse.scratch import materialize, new_scratch_path
from feedpulse.sinks.reports import ReportFolder
from feedpulse.sources.responses import flag_large_pages
from feedpulse.sources.tables import Tables
from feedpulse.threads import run_concurrently

# Per-report SQL expressions for the overview columns: item_id, label, amount and total.
_OVERVIEW_COLUMNS = {
    "video_performance": ("video_id", "format", "views", "engagement"),
    "tag_view_rates": ("tag_id", "string(NULL)", "n_users", "views"),
    "tag_performance": ("tag_id", "tag_name", "n_posts", "engagement"),
    "top_creators_window": ("user_id", "first_name", "n_posts", "bigint(NULL)"),
    "follower_histogram": ("bin_lo", "bin_label", "n_users", "bigint(NULL)"),
}


def ingest_and_merge_all(inputs: Tables, tables_dir: str) -> Tables:
    """Ingest all responses and export lines into the tables under ``tables_dir`` and return them.

    New data is merged with the posts, names, follower counts, uninstalls and tags in ``inputs``.
    Invalid records go to quarantine tables. Every step is idempotent, so an interrupted job can
    simply be restarted.
    """
    responses, export_lines = inputs.api_responses, inputs.export_lines
    responses = flag_large_pages(responses)

    def ingest_and_merge_posts() -> None:
        ingested_posts = ingest.ingest_post_feed(responses, tables_dir).join(
            responses, "response_id", "left_semi"
        )
        merges.merge_posts(
            inputs.posts.union(ingested_posts.select(*inputs.posts.columns)), tables_dir
        )

    steps = [
        ingest_and_merge_posts,
        partial(ingest.ingest_video_feeds, responses, tables_dir),
        partial(ingest.ingest_daily_views, responses, tables_dir),
        partial(merges.merge_user_names, inputs.user_names, export_lines, tables_dir),
        partial(merges.merge_tag_names, inputs.tag_names, export_lines, tables_dir),
        partial(
            merges.merge_follower_counts, inputs.user_followers, responses, tables_dir
        ),
        partial(ingest.quarantine_failed_responses, responses, tables_dir),
        partial(
            merges.merge_uninstalls, inputs.uninstalled_users, responses, tables_dir
        ),
        partial(ingest.ingest_interests, export_lines, tables_dir),
    ]
    run_concurrently(inputs.spark, steps)
    return Tables(
        inputs.spark, tables_dir, inputs.seeded_ids, bot_accounts=inputs.bot_accounts
    )


def files_to_reports(
    inputs: Tables,
    output: str,
    end: date,
    house_channel: str = HOUSE_CHANNEL,
    master_tags: Sequence[int] = MASTER_TAGS,
) -> DataFrame:
    """Update the tables in ``<output>/tables``, then publish the reports ending at ``end``.

    Publishes the four nightly reports and the follower histogram. Returns an overview with one row
    per written record.
    """
    tables_dir = f"{output}/tables"
    post_period = Period.ending(end, POST_DAYS)
    stored_tables = ingest_and_merge_all(inputs, tables_dir)
    # Both post reports cover this period, so materialize it to scan the post history only once.
    posts = materialize(stored_tables.posts.where(post_period.closed()))
    report_tables = Tables(
        inputs.spark,
        tables_dir,
        stored_tables.seeded_ids,
        bot_accounts=stored_tables.bot_accounts,
        posts=posts,
    )
    nightly_reports = build_nightly_reports(
        report_tables, end, house_channel, master_tags
    )
    reports = {report.name: (report.rows, report.label) for report in nightly_reports}
    reports["follower_histogram"] = (
        follower_histogram(
            stored_tables.user_followers,
            stored_tables.bots,
            stored_tables.uninstalled_users,
        ),
        post_period.start,
    )

    def publish_report(name: str) -> DataFrame:
        report_df = ReportFolder(inputs.spark, output, name).publish(*reports[name])
        return report_df.selectExpr(*_OVERVIEW_COLUMNS[name]).toDF(
            "item_id", "label", "amount", "total"
        )

    published_dfs = run_concurrently(
        inputs.spark, [partial(publish_report, name) for name in reports]
    )
    overview_df = union_with_label("report", dict(zip(reports, published_dfs)))
    return overview_df.withColumn("label", nullif("label", lit("")))


def files_to_reports_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and merge all raw inputs, publish five reports and return their records."""
    return files_to_reports(
        Tables(spark, data_dir), new_scratch_path(spark, "reports"), REPORTS_END
    )
