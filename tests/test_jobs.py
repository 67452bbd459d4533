"""Tests for batch job outputs, failure recovery and idempotency.

All payloads and export lines, including the malformed ones, are synthetic.
"""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from feedpulse.defaults import (
    LOOKBACK_START,
    POST_PERIOD,
    REPORTS_END,
    TAG_PERIOD,
    VIDEO_PERIOD,
)
from feedpulse.jobs import (
    backfills,
    ingest,
    late_posts,
    merges,
    nightly,
    reports,
    validation,
)
from feedpulse.jobs.end_to_end import files_to_reports
from feedpulse.periods import Period
from feedpulse.sinks.reports import ReportFolder
from feedpulse.sources.responses import parse_list_records
from feedpulse.sources.tables import SCHEMAS, Tables
from tests.support import (
    query_duckdb,
    assert_matches_sql,
    sorted_rows,
    read_csv_records,
    with_injected_failure,
    get_file_mtimes,
    make_df,
    ms,
    post,
    make_response,
    rows,
    stopped,
    make_tables,
    write_text,
)

NOV_24, NOV_25, NOV_26 = (date(2018, 11, day) for day in (24, 25, 26))


@pytest.fixture
def t(spark, awkward_folder):
    return Tables(spark, str(awkward_folder))


def test_video_job_writes_sorted_report_and_empty_rerun_clears_it(t, out):
    report = reports.publish_daily_video_report(t.api_responses, out, VIDEO_PERIOD)
    expected = rows(report.orderBy(desc("views"), "video_id"), "video_id")
    path = f"{out}/video_performance/period=2018-11-24"
    assert len(expected) > 1
    assert [
        (int(record[0]),) for record in read_csv_records(path, report.columns)
    ] == expected
    assert (
        rows(
            reports.publish_daily_video_report(
                t.api_responses.limit(0), out, VIDEO_PERIOD
            )
        )
        == []
    )
    assert read_csv_records(path, report.columns) == []


def test_weekly_job_writes_one_partition_per_date_range(spark, out):
    record = {"videoId": 1, "publishDate": ms("2018-11-25"), "tags": [1], "count": 6}
    responses = [make_response(1, "VIEW", dailyVideoView=[record])]
    t = make_tables(spark, api_responses=responses, interests=[("login", "1")])
    for period in (TAG_PERIOD, Period(TAG_PERIOD.start, NOV_25)):
        reports.publish_weekly_tag_report(t.api_responses, t.interests, out, period)
    path_prefix = f"{out}/tag_view_rates/period=2018-11-21_to_"
    assert read_csv_records(f"{path_prefix}2018-11-27") == [
        ["1", "6", "1", "", "6.0", ""]
    ]
    assert read_csv_records(f"{path_prefix}2018-11-25") == []


def test_ugc_job_writes_all_secondary_reports(t, out, tmp_path):
    published = reports.publish_daily_ugc_report(t, out, POST_PERIOD, LOOKBACK_START)
    endpoints = {
        "posts": "posts",
        "user_followers": "followers",
        "uninstalled_users": "uninstalls",
    }
    for name in SCHEMAS:
        df = getattr(t, name)
        if name in endpoints:
            df = parse_list_records(t.api_responses, endpoints[name]).select(
                *df.columns
            )
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert len(published) == 8
    for name in published.keys() - {"daily_figures"}:
        assert Path(out, name, "period=2018-11-26", "_SUCCESS").exists()
        assert_matches_sql(published[name], name, tmp_path)


@pytest.mark.parametrize("n_finished", [0, 2, 3])
def test_nightly_run_resumes_from_first_incomplete_report(
    spark, t, awkward_folder, out, n_finished
):
    scheduled = nightly.build_nightly_reports(t, REPORTS_END)
    nightly.run_nightly(spark, scheduled, out, stop_after=n_finished)
    mtimes_before = get_file_mtimes(out)
    interrupted = scheduled[n_finished]
    write_text(
        Path(interrupted.folder(out).path(interrupted.label), "part-0.csv"), "a,b\n1,"
    )

    assert nightly.run_nightly(spark, scheduled, out) == [
        report.name for report in scheduled[n_finished:]
    ]
    assert mtimes_before.items() <= get_file_mtimes(out).items()
    assert nightly.run_nightly(spark, scheduled, out) == []
    for report in scheduled:
        written_df = report.folder(out).read(report.label, report.rows.schema)
        assert_matches_sql(written_df, report.name, awkward_folder)


def test_end_to_end_job_reports_on_stored_tables_and_is_idempotent(
    spark, t, awkward_folder, out, tmp_path
):
    first_run = sorted_rows(files_to_reports(t, out, REPORTS_END))
    assert sorted_rows(files_to_reports(t, out, REPORTS_END)) == first_run

    stored_tables = Tables(spark, f"{out}/tables")
    reference_dir = tmp_path / "plain"
    source_only = ("bot_accounts", "user_following", "api_responses", "export_lines")
    for name in SCHEMAS:
        getattr(t if name in source_only else stored_tables, name).write.parquet(
            f"{reference_dir}/{name}.parquet"
        )
    for report in nightly.build_nightly_reports(t, REPORTS_END):
        written_df = report.folder(out).read(report.label, report.rows.schema)
        assert_matches_sql(written_df, report.name, reference_dir)
        assert sum(row[0] == report.name for row in first_run) == written_df.count() > 0
    post_ids_sql = """
        SELECT video_id FROM posts
        UNION SELECT video_id FROM listed_records WHERE endpoint = 'posts'
    """
    assert [(None,), *sorted_rows(stored_tables.posts, "video_id")] == sorted_rows(
        query_duckdb(awkward_folder, post_ids_sql)
    )


def test_backfill_writes_only_missing_or_incomplete_partitions(spark, t, out, tmp_path):
    folder = ReportFolder(spark, out, "tag_performance")
    backfills.backfill_tag_performance(t, out, date(2018, 11, 21), date(2018, 11, 21))
    backfills.backfill_tag_performance(t, out, NOV_25, NOV_25)
    mtimes_before = get_file_mtimes(folder.path("2018-11-21")) | get_file_mtimes(
        folder.path(NOV_25)
    )
    write_text(Path(folder.path(NOV_26), "part-0.csv"), "tag_id\n1")

    resumed_df = backfills.backfill_tag_performance(t, out, NOV_24, NOV_26)
    uninterrupted_df = backfills.backfill_tag_performance(
        t, str(tmp_path / "unbroken"), NOV_24, NOV_26
    )
    assert sorted_rows(resumed_df) == sorted_rows(uninterrupted_df)
    assert mtimes_before.items() <= get_file_mtimes(out).items()


def test_leaderboard_backfill_is_sorted_and_clears_days_without_rows(spark, out):
    users = [5, 5, 5, 9, 8, 8, 7]
    posts = [
        post(1, user, f"{day} 10:00") for user in users for day in (NOV_24, NOV_25)
    ]
    leaderboard = backfills.backfill_top_creators(
        make_tables(spark, posts=posts), out, NOV_24, NOV_25
    )
    records = read_csv_records(
        f"{out}/top_creators_window/period={NOV_24}", leaderboard.columns[1:]
    )
    assert [record[:2] for record in records] == [["8", "2"], ["7", "1"], ["9", "1"]]
    rerun_df = backfills.backfill_top_creators(
        make_tables(spark, posts=posts[::2]), out, NOV_24, NOV_25
    )
    assert set(rows(rerun_df, "report_date")) == {(NOV_24,)}


def test_weekly_backfill_overwrites_only_requested_weeks(t, out):
    backfills.backfill_tag_view_rates(t, out, date(2018, 11, 14), date(2018, 11, 21))
    partitions = sorted(Path(out, "tag_view_rates").glob("period=*"))
    assert partitions[1].name == f"period={TAG_PERIOD.label}"
    mtimes_before = [get_file_mtimes(path) for path in partitions]
    backfills.backfill_tag_view_rates(t, out, date(2018, 11, 21), date(2018, 11, 21))
    assert [
        get_file_mtimes(path) == mtimes
        for path, mtimes in zip(partitions, mtimes_before)
    ] == [True, False]


def test_late_arriving_posts_overwrite_only_affected_partitions(spark, out):
    on_time_posts = [
        post(1, 5, f"{day} 10:00", fetched="2018-11-27") for day in (NOV_24, NOV_25)
    ]
    late_post = post(2, 78, "2018-11-26 00:00", fetched="2018-11-27 00:00:00.000001")
    t = make_tables(spark, posts=[*on_time_posts, late_post])
    snapshot_df = late_posts.filter_fetched_as_of(t.posts, REPORTS_END)
    late_posts.refresh_daily_post_counts(snapshot_df, t.bots, out, NOV_24, NOV_26)
    unaffected_mtimes = get_file_mtimes(f"{out}/post_counts/period={NOV_24}")
    assert sorted_rows(
        late_posts.refresh_daily_post_counts(t.posts, t.bots, out, NOV_24, NOV_26)
    ) == [
        (NOV_24, 1, 1, 1, 0, False),
        (NOV_25, 1, 2, 1, 1, True),
        (NOV_26, 0, 1, 0, 1, True),
    ]
    refreshed_mtimes = get_file_mtimes(out)
    assert unaffected_mtimes.items() <= refreshed_mtimes.items()
    late_posts.refresh_daily_post_counts(t.posts, t.bots, out, NOV_24, NOV_26)
    assert get_file_mtimes(out) == refreshed_mtimes


@pytest.mark.parametrize(
    "load, table",
    [
        (ingest.ingest_video_feeds, "api_responses"),
        (ingest.ingest_post_feed, "api_responses"),
        (ingest.ingest_audience_feeds, "api_responses"),
        (ingest.ingest_tag_dictionary, "export_lines"),
        (ingest.ingest_interests, "export_lines"),
    ],
)
def test_overlapping_loads_do_not_create_duplicates(t, out, tmp_path, load, table):
    raw_df = getattr(t, table)
    single_load_df = load(raw_df, str(tmp_path / "once"))
    load(raw_df.where(raw_df[0] % 2 == 0), out)
    load(raw_df, out)
    stored_df = load(raw_df, out)
    assert stored_df.count() == single_load_df.count() > 0
    assert stored_df.exceptAll(single_load_df).isEmpty()


def test_ingested_posts_are_partitioned_by_date_and_readable_as_report_input(
    spark, out
):
    records = [{"videoId": 1, "publishDate": 1_543_190_400_000}, {"videoId": 2}]
    responses = [make_response(1, "posts", list=records)]
    ingest.ingest_post_feed(make_df(spark, "api_responses", responses), out)
    partitions = sorted(
        path.name for path in Path(out, "posts.parquet").glob("publish_date=*")
    )
    assert len(partitions) == 2 and partitions[0] == "publish_date=2018-11-26"
    stored_rows = sorted_rows(
        Tables(spark, out).posts, "video_id", "publish_ms", "fetched_at"
    )
    assert stored_rows == [
        (1, 1_543_190_400_000, responses[0][2]),
        (2, None, responses[0][2]),
    ]


def test_non_blank_lines_without_id_are_quarantined(spark, t, out):
    texts = ["id,name", "1,a", "", "id,name", "NULL,b", "-2,c"]
    lines = [
        (offset + line_number, kind, "2018-11-01/a.csv", line_number, text)
        for offset, kind in [(0, "tag_names"), (10, "user_names")]
        for line_number, text in enumerate(texts, 1)
    ]
    ingest.ingest_tag_dictionary(make_df(spark, "export_lines", lines), out)
    merges.merge_user_names(t.user_names, make_df(spark, "export_lines", lines), out)
    for name, line_ids in [
        ("tag_exports", [4, 5, 6]),
        ("user_names", [11, 14, 15, 16]),
    ]:
        quarantine_df = spark.read.parquet(f"{out}/{name}_quarantine.parquet")
        assert [line_id for line_id, *_ in sorted_rows(quarantine_df)] == line_ids


def test_failed_responses_are_quarantined_with_payload(spark, t, out):
    status_df = validation.validate_responses(t.api_responses, out)
    failed_df = status_df.where("status NOT IN ('ok', 'empty')").join(
        t.api_responses, "response_id"
    )
    quarantine_df = spark.read.parquet(f"{out}/responses_quarantine.parquet")
    columns = ("response_id", "payload", "status")
    assert sorted_rows(quarantine_df, *columns) == sorted_rows(failed_df, *columns)
    assert set(rows(quarantine_df, "status")) == {
        ("no_payload",),
        ("invalid_json",),
        ("no_list",),
    }


def test_union_of_clean_and_quarantined_posts_equals_input(spark, t, out):
    quarantine_df = validation.validate_posts(t.posts, out)
    clean_df = spark.read.parquet(f"{out}/clean_posts.parquet")
    assert not clean_df.isEmpty()
    assert sorted_rows(clean_df.union(quarantine_df.drop("reasons"))) == sorted_rows(
        t.posts
    )


def test_post_upsert_handles_out_of_order_and_replayed_batches(t, awkward_folder, out):
    for batch in (2, 0, 2, 1):
        merged_df = merges.merge_posts(
            t.posts.where(F.day("fetched_at") % 3 == batch), out
        )
    assert_matches_sql(merged_df, "posts_upsert_latest", awkward_folder)


def test_history_merge_resumes_from_failed_batch(spark, t, awkward_folder, out):
    cutoffs = [date(2018, 11, 1), NOV_26]
    first_batch = sorted_rows(
        merges.merge_posts(t.posts.where("month(fetched_at) < 11"), out, batch=0)
    )
    mtimes_before = get_file_mtimes(out)
    with stopped():
        merges.merge_post_history(with_injected_failure(t.posts), out, cutoffs)
    assert (
        sorted_rows(merges.current_posts(spark, out).read().drop("id_range"))
        == first_batch
    )
    resumed_df = merges.merge_post_history(t.posts, out, cutoffs)
    assert_matches_sql(resumed_df, "posts_upsert_latest", awkward_folder)
    assert mtimes_before.items() <= get_file_mtimes(out).items()


@pytest.mark.parametrize(
    "merge, stored, newer, values",
    [
        (
            merges.merge_user_names,
            "user_names",
            "export_lines",
            ["first_name", "last_name"],
        ),
        (
            merges.merge_follower_counts,
            "user_followers",
            "api_responses",
            ["follower_count"],
        ),
    ],
)
def test_merge_is_idempotent(t, out, merge, stored, newer, values):
    first_run, second_run = (
        merge(getattr(t, stored), getattr(t, newer), out) for _ in range(2)
    )
    assert ("updated",) in rows(first_run, "action")
    assert set(rows(second_run, "action")) == {("unchanged",)}
    assert sorted_rows(second_run, "user_id", *values) == sorted_rows(
        first_run, "user_id", *values
    )
