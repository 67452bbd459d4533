"""Tests for reading raw API responses, CSV exports and tables. All data is synthetic."""

import json
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    localtimestamp,
    raise_error,
    repeat,
    spark_partition_id,
)

from feedpulse.functions import json_text
from feedpulse.functions.evaluation import evaluate_once
from feedpulse.plans.posting import bot_account_list
from feedpulse.sources import exports
from feedpulse.sources.responses import (
    DAILY_VIEW_FEED,
    flag_large_pages,
    parse_list_records,
    read_response_files,
    video_records,
    with_status,
)
from feedpulse.sources.tables import Tables
from tests.support import (
    sorted_rows,
    make_df,
    append_parquet_file,
    make_response,
    rows,
    write_text,
)


def test_malformed_field_becomes_null_without_dropping_record_or_page(spark):
    records = [
        {"videoId": 1, "title": 5, "tags": [1, "x", None, 2.5, 3], "count": "12"},
        "not a record",
        {
            "videoId": 2.5,
            "title": 'हिंदी "a"\n',
            "tags": "[1]",
            "count": 2**40,
            "extra": {},
        },
        {"videoId": 2**63, "VIDEOID": 4, "channelName": ""},
    ]
    responses_df = make_df(
        spark, "api_responses", [make_response(1, "LIKE", weeklyVideoLike=records)]
    )
    assert sorted_rows(video_records(responses_df)) == [
        (1, "LIKE", 0, 1, None, None, None, [1, None, None, None, 3], None),
        (1, "LIKE", 1, None, None, None, None, None, None),
        (1, "LIKE", 2, None, None, 'हिंदी "a"\n', None, None, 2**40),
        (1, "LIKE", 3, None, None, None, "", None, None),
    ]


def test_parsing_tolerates_duplicate_keys_and_malformed_siblings(spark):
    *metadata, _ = make_response(1, "VIEW")
    records_json = r"""
        {"videoId": 1, "x": 1, "x": 1, "title": {"a": {"b": 1, "b": 2}}, "count": 3},
        {"videoId": 0, "videoId": 2, "title": " \\\" \u0022 \\u0022 "}, "{\"videoId\": 3}"
    """
    payload = f'{{"data": {{"weeklyVideoLike": {{"a": [1]}}, "weeklyVideoView": [{records_json}]}}}}'
    responses_df = make_df(spark, "api_responses", [(*metadata, payload)])
    assert rows(with_status(responses_df), "status", "n_records") == [("ok", 3)]
    assert sorted_rows(
        video_records(responses_df), "record_no", "video_id", "title", "metric_count"
    ) == [
        (0, 1, None, 3),
        (1, 2, ' \\" " \\u0022 ', None),
        (2, None, None, None),
    ]


def test_150_mb_page_is_fully_parsed_across_multiple_partitions(spark):
    record_json = json.dumps({"videoId": 1, "tags": "x" * 1050})
    payload_parts = (
        lit('{"data": {"list": ['),
        repeat(lit(f"{record_json},"), "id"),
        lit(record_json + "]}}"),
    )
    page_df = spark.range(140_000, 140_001, numPartitions=1).select(
        col("id").alias("response_id"),
        lit("posts").alias("endpoint"),
        localtimestamp().alias("fetched_at"),
        evaluate_once(concat(*payload_parts)).alias("payload"),
    )
    assert rows(with_status(page_df), "status", "n_records") == [("ok", 140_001)]
    partition_counts = rows(
        parse_list_records(page_df, "posts")
        .groupBy(spark_partition_id())
        .sum("video_id")
    )
    assert len(partition_counts) > 1 and sum(n for _, n in partition_counts) == 140_001


@pytest.mark.parametrize("padding, n_passes", [(0, 1), (9 << 20, 2)])
def test_flagged_pages_are_scanned_twice_only_if_one_is_large(
    spark, tmp_path, padding, n_passes
):
    *metadata, _ = make_response(1, "posts")
    small_page = make_response(2, "posts", list=[{"videoId": 2}])
    padded_page = make_response(
        3, "posts", list=[{"videoId": 3, "note": "x" * padding}, None]
    )
    append_parquet_file(
        tmp_path,
        "api_responses",
        [(*metadata, None), (*metadata, ""), small_page, small_page, padded_page],
    )
    records_df = parse_list_records(
        flag_large_pages(Tables(spark, str(tmp_path)).api_responses), "posts"
    )
    assert (
        records_df._jdf.queryExecution().executedPlan().toString().count("FileScan")
        == n_passes
    )
    assert sorted_rows(records_df, "record_no", "video_id") == [
        (0, 2),
        (0, 2),
        (0, 3),
        (1, None),
    ]


def test_only_failed_responses_are_revalidated(spark, monkeypatch):
    valid_page = make_response(
        1, "VIEW", weeklyVideoView=[], dailyVideoView=[{"videoId": 1}]
    )
    *metadata, payload = make_response(2, "VIEW", dailyVideoView=[{"videoId": 2}])
    pages = [
        valid_page,
        (*metadata, payload),
        (*metadata, payload + "x"),
        (*metadata, None),
    ]
    status_df = with_status(make_df(spark, "api_responses", pages))
    assert sorted_rows(video_records(status_df, DAILY_VIEW_FEED), "video_id") == [
        (1,),
        (2,),
    ]
    monkeypatch.setattr(
        json_text, "is_json", lambda text: raise_error(text).cast("boolean")
    )
    assert sorted_rows(
        video_records(status_df.where("NOT failed"), DAILY_VIEW_FEED), "video_id"
    ) == [(1,)]


def test_daily_and_weekly_lists_are_parsed_separately(spark):
    page = make_response(
        1, "VIEW", weeklyVideoView=[{"videoId": 1}], dailyVideoView=[{"videoId": 2}]
    )
    responses_df = make_df(spark, "api_responses", [page])
    assert rows(video_records(responses_df), "video_id") == [(1,)]
    assert rows(video_records(responses_df, DAILY_VIEW_FEED), "video_id") == [(2,)]


def test_parses_unicode_escapes_in_json_keys(spark):
    *metadata, payload = make_response(1, "posts", weeklyVideoShare=[{"videoId": 1}])
    responses_df = make_df(
        spark, "api_responses", [(*metadata, payload.replace("e", "\\u0065"))]
    )
    assert rows(video_records(responses_df), "metric", "video_id") == [("SHARE", 1)]


def test_preserves_unicode_when_jvm_charset_is_ascii(awkward_folder, out):
    script = """
import sys
from feedpulse.jobs.ingest import ingest_video_feeds_query
from feedpulse.session import build_session
from tests.support import assert_matches_sql

_, folder, scratch = sys.argv
conf = {"spark.driver.extraJavaOptions": "-Dfile.encoding=ASCII", "spark.checkpoint.dir": scratch}
loaded = ingest_video_feeds_query(build_session("local[2]", conf), folder)
assert_matches_sql(loaded, "ingest_video_feeds", folder)
"""
    command = [sys.executable, "-c", script, str(awkward_folder), out]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)


def test_read_response_files(spark, tmp_path):
    page = {"data": {"list": [{"userId": 3, "followers": 4}]}}
    for subdir in ("landed", "moved"):
        write_text(
            tmp_path / subdir / "followers/a.json", json.dumps(page, indent=2) + "\n"
        )
        write_text(tmp_path / subdir / "followers/b.json", '{"data": {"list": []}}')
        write_text(tmp_path / subdir / "posts/a.json", '{"data": {"list": [{"vid')
        write_text(tmp_path / subdir / "posts/notes.txt", "not a response")
    responses_df = read_response_files(spark, str(tmp_path / "landed"))
    assert responses_df.dtypes == make_df(spark, "api_responses", []).dtypes
    assert rows(
        parse_list_records(responses_df, "followers"), "user_id", "follower_count"
    ) == [(3, 4)]
    assert sorted_rows(with_status(responses_df), "endpoint", "status") == [
        ("followers", "empty"),
        ("followers", "ok"),
        ("posts", "invalid_json"),
    ]
    response_ids = sorted_rows(responses_df, "response_id")
    assert len(set(response_ids)) == 3
    assert (
        sorted_rows(read_response_files(spark, str(tmp_path / "moved")), "response_id")
        == response_ids
    )


def test_read_tag_names_csv(spark, tmp_path):
    csv_text = 'tag_id,tag_name\n1,"खाना, पीना"\n2,\u095b\n3,\u095b\n\ntag_id,tag_name\n4\n1,a\nx,y\n'
    path = write_text(tmp_path / "tags.csv", csv_text)
    expected = [(1, "खाना, पीना"), (2, "\u095b"), (3, "\u095b"), (4, None)]
    assert sorted_rows(exports.read_tag_names_csv(spark, path)) == expected


def test_read_user_names_csv(spark, tmp_path):
    path = write_text(
        tmp_path / "names.csv", '1,"say ""hi""",NULL\r\n2, a ,b\\,extra\r\n3,,""\r\n'
    )
    expected = [(1, 'say "hi"', None), (2, " a ", "b\\"), (3, None, None)]
    assert sorted_rows(exports.read_user_names_csv(spark, path)) == expected


def test_read_interests_csv(spark, tmp_path):
    login_path = write_text(
        tmp_path / "login.csv", '"[1, 2]"\n\nNULL\n"[""3""]",extra\n'
    )
    anonymous_path = write_text(tmp_path / "anonymous.csv", "[4]\n")
    expected = [("anonymous", "[4]"), ("login", '["3"]'), ("login", "[1, 2]")]
    assert (
        sorted_rows(exports.read_interests_csv(spark, login_path, anonymous_path))
        == expected
    )


def test_bot_accounts_can_be_read_from_catalog_table(spark):
    staff_df = make_df(
        spark, "note string, user_id int", [("a", 5), ("b", 5), ("c", 78), ("d", None)]
    )
    staff_df.createOrReplaceTempView("staff")
    accounts_df = bot_account_list(
        Tables(spark, bot_accounts=spark.table("staff")).bots
    )
    assert sorted_rows(accounts_df) == [
        (1, 0, True),
        (5, 2, False),
        (78, 1, True),
        (20849, 0, True),
    ]


def test_missing_or_unknown_table_error_includes_table_name(spark):
    with pytest.raises(ValueError, match="posts"):
        Tables(spark).posts.count()
    with pytest.raises(ValueError, match="psots"):
        Tables(spark, psots=spark.range(1))
