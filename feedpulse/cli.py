"""Command-line interface with one subcommand per job."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedpulse import defaults
from feedpulse.catalog import discover_queries
from feedpulse.jobs import (
    backfills,
    end_to_end,
    handover,
    ingest,
    late_posts,
    merges,
    nightly,
    reports,
    summaries,
    validation,
)
from feedpulse.operators.frames import create_empty_df
from feedpulse.periods import Period, parse_day
from feedpulse.session import build_session
from feedpulse.sinks.tables import replace_table
from feedpulse.sources import exports
from feedpulse.sources.responses import read_response_files
from feedpulse.sources.tables import FILES_PER_BATCH, MERGED_TABLES, SCHEMAS, Tables
from feedpulse.streaming import registers, responses, sessions, totals

# Jobs that take only the listed input tables, in argument order, and an output directory.
_TABLE_JOBS = {
    "ingest-videos": (ingest.ingest_video_feeds, "api_responses"),
    "ingest-views": (ingest.ingest_daily_views, "api_responses"),
    "ingest-posts": (ingest.ingest_post_feed, "api_responses"),
    "ingest-audience": (ingest.ingest_audience_feeds, "api_responses"),
    "ingest-tags": (ingest.ingest_tag_dictionary, "export_lines"),
    "ingest-interests": (ingest.ingest_interests, "export_lines"),
    "validate-responses": (validation.validate_responses, "api_responses"),
    "validate-posts": (validation.validate_posts, "posts"),
    "merge-posts": (merges.merge_posts, "posts"),
    "merge-names": (merges.merge_user_names, "user_names", "export_lines"),
    "merge-tags": (merges.merge_tag_names, "tag_names", "export_lines"),
    "merge-uninstalls": (merges.merge_uninstalls, "uninstalled_users", "api_responses"),
    "merge-followers": (
        merges.merge_follower_counts,
        "user_followers",
        "api_responses",
    ),
    "export-videos": (handover.export_video_feeds, "video_metrics"),
}

# Streaming jobs, in the same format. The first table is read as a stream.
_STREAM_JOBS = {
    "stream-responses": (responses.stream_response_ingest, "api_responses"),
    "stream-post-counts": (totals.stream_daily_post_counts, "posts", "bots"),
    "stream-tags": (totals.stream_tag_engagement, "posts", "bots", "tag_names"),
    "stream-first-posts": (registers.stream_first_time_posters, "posts", "bots"),
    "stream-post-versions": (registers.stream_post_dedup, "posts"),
    "stream-videos": (registers.stream_video_engagement, "video_metrics"),
    "stream-sessions": (sessions.stream_posting_sessions, "posts"),
}

_BACKFILLS = {
    "tag_performance": backfills.backfill_tag_performance,
    "top_creators_window": backfills.backfill_top_creators,
    "tag_view_rates": backfills.backfill_tag_view_rates,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {_get_help_text(query)}")
        return
    args.run(_build_tables(build_session(), args), args).show(truncate=40)


def _run_daily_video(tables: Tables, args: Namespace) -> DataFrame:
    """Publish the per-video report from the raw feeds."""
    period = Period(args.start, args.end)
    return reports.publish_daily_video_report(
        tables.api_responses, args.output, period, args.house_channel
    )


def _run_weekly_tags(tables: Tables, args: Namespace) -> DataFrame:
    """Publish the master-tag report from the raw view feed and the interest exports."""
    if args.interest_files:
        interests = exports.read_interests_csv(tables.spark, *args.interest_files)
    else:
        interests = exports.parse_interest_lines(tables.export_lines)
    return reports.publish_weekly_tag_report(
        tables.api_responses,
        interests,
        args.output,
        Period(args.start, args.end),
        args.master_tags,
    )


def _run_daily_ugc(tables: Tables, args: Namespace) -> DataFrame:
    """Publish the user-generated content reports from the raw feeds."""
    period = Period(args.start, args.end)
    return reports.publish_daily_ugc_report(tables, args.output, period, args.lookback)[
        "daily_figures"
    ]


def _run_nightly(tables: Tables, args: Namespace) -> DataFrame:
    """Publish the four nightly reports for an end date, skipping completed ones."""
    nightly_reports = nightly.build_nightly_reports(
        tables, args.end, args.house_channel, args.master_tags
    )
    nightly.run_nightly(tables.spark, nightly_reports, args.output)
    return nightly.compute_control_totals(nightly_reports, args.output)


def _run_files_to_reports(tables: Tables, args: Namespace) -> DataFrame:
    """Ingest and merge all raw inputs, then publish the reports from the stored tables."""
    report_args = args.end, args.house_channel, args.master_tags
    return end_to_end.files_to_reports(tables, args.output, *report_args)


def _run_summarize_creators(tables: Tables, args: Namespace) -> DataFrame:
    """Add a numbered batch of posts to the daily summaries of organic creators."""
    posts, bots = tables.posts, tables.bots
    return summaries.store_daily_summaries(
        posts, bots, args.output, args.batch, args.rebuild
    )


def _run_backfill(tables: Tables, args: Namespace) -> DataFrame:
    """Backfill a report for every period that starts within a date range."""
    resume_kwargs = {} if args.resume is None else {"resume": args.resume}
    return _BACKFILLS[args.report](
        tables, args.output, args.first, args.last, **resume_kwargs
    )


def _run_late_posts(tables: Tables, args: Namespace) -> DataFrame:
    """Publish daily post counts, rewriting only the days that have changed."""
    return late_posts.refresh_daily_post_counts(
        tables.posts, tables.bots, args.output, args.first, args.last, args.recheck
    )


def _query(tables: Tables, args: Namespace) -> DataFrame:
    """Run a named query with its default dates and optionally save it as a Parquet table."""
    result = discover_queries()[args.name](tables.spark, args.input)
    return replace_table(result, args.output, args.name) if args.output else result


def _run_table_job(tables: Tables, args: Namespace) -> DataFrame:
    job, *table_names = _TABLE_JOBS[args.command]
    return job(*(getattr(tables, name) for name in table_names), args.output)


def _run_stream_job(tables: Tables, args: Namespace) -> DataFrame:
    job, stream_table, *static_tables = _STREAM_JOBS[args.command]
    stream = tables.stream(stream_table, args.files_per_batch)
    return job(
        stream,
        *(getattr(tables, name) for name in static_tables),
        args.output,
        args.every,
    )


def _build_tables(spark: SparkSession, args: Namespace) -> Tables:
    files_per_batch = vars(args).get("files_per_batch")
    readers = {
        "api_responses": partial(read_response_files, files_per_batch=files_per_batch),
        "tag_names": exports.read_tag_names_csv,
        "user_names": exports.read_user_names_csv,
        "bot_accounts": SparkSession.table,
    }
    sources = {name: vars(args).get(name) for name in readers}
    overrides = {
        name: readers[name](spark, source) for name, source in sources.items() if source
    }
    if export_dir := vars(args).get("export_files"):
        raw_lines = exports.read_export_files(spark, export_dir)
        overrides["export_lines"] = ingest.ingest_export_files(raw_lines, args.output)
    if args.input is None and args.command.startswith(("merge-", "files-")):
        # Without an input directory of existing tables, merges start from empty tables.
        for name in (*MERGED_TABLES, "uninstalled_users", "bot_accounts"):
            overrides.setdefault(
                name, create_empty_df(spark, StructType.fromDDL(SCHEMAS[name]))
            )
    seeded_ids = vars(args).get("seeded_ids", defaults.FIXED_BOT_IDS)
    return Tables(spark, args.input, seeded_ids, **overrides)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("feedpulse", description="Engagement analytics on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_job(
        name: str,
        handler: Callable,
        *date_flags: str,
        help_from: Callable | None = None,
    ) -> ArgumentParser:
        help_text = _get_help_text(help_from or handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        _add_location_args(subparser)
        for flag in date_flags:
            subparser.add_argument(
                flag,
                type=_parse_day_arg,
                required=True,
                help="YYYY-MM-DD or DD-MM-YYYY",
            )
        return subparser

    video_parser = add_job("daily-video", _run_daily_video, "--start", "--end")
    weekly_parser = add_job("weekly-tags", _run_weekly_tags, "--start", "--end")
    weekly_parser.add_argument(
        "--interest-files", nargs=2, metavar=("LOGIN_CSV", "ANONYMOUS_CSV")
    )
    ugc_parser = add_job("daily-ugc", _run_daily_ugc, "--start", "--end")
    ugc_parser.add_argument(
        "--lookback", type=_parse_day_arg, default=defaults.LOOKBACK_START
    )
    pipeline_parsers = add_job("nightly", _run_nightly, "--end"), add_job(
        "files-to-reports", _run_files_to_reports, "--end"
    )
    for subparser in (video_parser, *pipeline_parsers):
        subparser.add_argument("--house-channel", default=defaults.HOUSE_CHANNEL)
    for subparser in (weekly_parser, *pipeline_parsers):
        subparser.add_argument(
            "--master-tags", type=int, nargs="+", default=defaults.MASTER_TAGS
        )
    backfill_parser = add_job("backfill", _run_backfill, "--first", "--last")
    backfill_parser.add_argument("report", choices=_BACKFILLS)
    backfill_parser.add_argument(
        "--resume", action=BooleanOptionalAction, help="keep finished periods"
    )
    late_posts_parser = add_job("late-posts", _run_late_posts, "--first", "--last")
    late_posts_parser.add_argument(
        "--recheck", action="store_true", help="count every day again"
    )
    summarize_parser = add_job("summarize-creators", _run_summarize_creators)
    summarize_parser.add_argument(
        "--batch", type=int, required=True, help="higher than any before it"
    )
    summarize_parser.add_argument(
        "--rebuild", action="store_true", help="replace the days of these posts"
    )
    for name, (function, *_) in _TABLE_JOBS.items():
        add_job(name, _run_table_job, help_from=function)
    for name, (function, *_) in _STREAM_JOBS.items():
        stream_parser = add_job(name, _run_stream_job, help_from=function)
        stream_parser.add_argument(
            "--files-per-batch", type=int, default=FILES_PER_BATCH
        )
        stream_parser.add_argument(
            "--every", metavar="INTERVAL", help="keep running, e.g. '5 minutes'"
        )

    subparsers.add_parser("list", help="List the named queries.")
    query_parser = subparsers.add_parser("query", help=_get_help_text(_query))
    query_parser.set_defaults(run=_query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument("--input", required=True, help="folder of input tables")
    query_parser.add_argument("--output", help="folder to store the whole result in")
    return parser


def _add_location_args(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--input", metavar="FOLDER", help="folder of input tables")
    add("--output", metavar="FOLDER", required=True, help="folder to publish under")
    add(
        "--seeded-ids",
        type=int,
        nargs="*",
        default=defaults.FIXED_BOT_IDS,
        help="unlisted bots",
    )
    add = parser.add_argument_group(
        "inputs from elsewhere than the input folder"
    ).add_argument
    add(
        "--response-files",
        dest="api_responses",
        metavar="FOLDER",
        help="<endpoint>/<name>.json",
    )
    add(
        "--export-files",
        metavar="FOLDER",
        help="CSV exports, kept as export_lines in the output",
    )
    add(
        "--tag-names-file",
        dest="tag_names",
        metavar="CSV",
        help="tag dictionary, with a header",
    )
    add(
        "--user-names-file",
        dest="user_names",
        metavar="CSV",
        help="names, without a header",
    )
    add(
        "--bot-table",
        dest="bot_accounts",
        metavar="TABLE",
        help="catalog table with a user_id",
    )


def _parse_day_arg(text: str) -> date:
    try:
        return parse_day(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from None


def _get_help_text(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
