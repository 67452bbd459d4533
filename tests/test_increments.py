"""Tests that incremental runs preserve stored data and do work proportional to the batch.

All posts, payloads and export lines are synthetic.
"""

import json
import os
from datetime import date
from pathlib import Path

from pyspark.sql.functions import raise_error

from feedpulse.jobs import ingest, late_posts, merges
from feedpulse.scratch import ScratchSpace
from feedpulse.sinks.keyed import KeyedTable
from feedpulse.sources.exports import read_export_files
from feedpulse.sources.responses import read_response_files
from feedpulse.sources.tables import Tables
from feedpulse.streaming.sessions import stream_posting_sessions
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    sorted_rows,
    configured,
    make_df,
    append_parquet_file,
    post,
    make_response,
    rows,
    stopped,
    make_tables,
    write_text,
)

NOV_24, NOV_25, NOV_26 = (date(2018, 11, day) for day in (24, 25, 26))


def corrupt_files(folder, pattern):
    """Overwrite matching files with zero bytes and return a function that restores them."""
    contents = {path: path.read_bytes() for path in Path(folder).glob(pattern)}
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    return lambda: [path.write_bytes(content) for path, content in contents.items()]


def test_ingests_same_named_files_from_different_directories(spark, tmp_path, out):
    def load(folder, name, video_ids):
        payload = json.dumps({"data": {"list": [{"videoId": n} for n in video_ids]}})
        write_text(tmp_path / folder / name, payload)
        stored_df = ingest.ingest_post_feed(
            read_response_files(spark, str(tmp_path / folder)), out
        )
        return [video_id for [video_id] in sorted_rows(stored_df, "video_id")]

    assert load("2018-11-26", "posts/page1.json", [1, 2]) == [1, 2]
    assert load("2018-11-27", "posts/page1.json", [3, 4, 5]) == [1, 2, 3, 4, 5]
    assert load("2018-11-27", "posts/2018-11-28/page1.json", [6]) == [1, 2, 3, 4, 5, 6]
    assert load("2018-11-27", "late pull/posts/page1.json", [6]) == [
        1,
        2,
        3,
        4,
        5,
        6,
        6,
    ]


def test_ingest_retry_is_idempotent_and_skips_loaded_payloads(spark, out, monkeypatch):
    def fail_on_load_log_write(records, output, name, *args):
        if name == "posts_loaded":
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original_append(records, output, name, *args)

    responses_df = make_df(
        spark, "api_responses", [make_response(1, "posts", list=[{"videoId": 1}])]
    )
    original_append = ingest.append
    with monkeypatch.context() as patch, stopped():
        patch.setattr(ingest, "append", fail_on_load_log_write)
        ingest.ingest_post_feed(responses_df, out)
    assert rows(ingest.ingest_post_feed(responses_df, out), "video_id") == [(1,)]
    unreadable_df = responses_df.repartition(2).withColumn(
        "payload", raise_error(INJECTED_FAILURE_MESSAGE).cast("string")
    )
    assert rows(ingest.ingest_post_feed(unreadable_df, out), "video_id") == [(1,)]


def test_export_lines_are_numbered_in_arrival_order_regardless_of_file_splits(
    spark, tmp_path, out
):
    def load():
        stored_df = ingest.ingest_export_files(
            read_export_files(spark, str(tmp_path / "in")), out
        )
        return [row[1:] for row in sorted_rows(stored_df)]

    texts = [f"{n},name" if n % 7 else "" for n in range(1, 300)]
    tag_rows = [
        ("tag_names", "b/tag_names.csv", n, text) for n, text in enumerate(texts, 1)
    ]
    os.utime(write_text(tmp_path / "in/b/tag_names.csv", "\r\n".join(texts)), (0, 1))
    write_text(tmp_path / "in/a/user_names_1.csv", "1,a\n")
    write_text(tmp_path / "in/a/notes.csv", "no export")
    user_row_prefix = ("user_names", "a/user_names_1.csv", 1)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert load() == [*tag_rows, (*user_row_prefix, "1,a")]
    write_text(tmp_path / "in/a/user_names_1.csv", "1,b\n")
    assert load() == [*tag_rows, (*user_row_prefix, "1,a"), (*user_row_prefix, "1,b")]


def test_older_export_line_does_not_overwrite_newer_one(spark, out):
    def merge_line(line_id, name):
        line = (line_id, "user_names", "a.csv", 1, f"7,{name}")
        tables = make_tables(spark, user_names=[(7, "New", None)], export_lines=[line])
        return rows(
            merges.merge_user_names(tables.user_names, tables.export_lines, out)
        )

    assert (
        merge_line(20, "New")
        == merge_line(10, "Old")
        == [(7, "New", None, "unchanged")]
    )
    assert merge_line(30, "Newest") == [(7, "Newest", None, "updated")]
    assert rows(Tables(spark, out).user_names) == [(7, "Newest", None)]


def test_upsert_replaces_all_rows_for_key_and_preserves_unmatched_rows(spark, out):
    unmatched_rows = [
        (None, "a", None),
        (None, "b", None),
        (1, None, None),
        (2, "c", "d"),
        (2, "c", "d"),
    ]
    duplicate_key_rows = [(user, name, None) for user in (3, 5) for name in "exy"]
    texts = {7: "3,New", 8: "4,,Last", 9: "no id", None: "5,m"}
    lines = [
        (line_id, "user_names", "a.csv", 1, text) for line_id, text in texts.items()
    ]
    tables = make_tables(
        spark, user_names=unmatched_rows + duplicate_key_rows, export_lines=lines
    )
    upserted_rows = [(3, "New", None), (4, None, "Last"), (5, "m", None)]
    for _ in range(2):
        merges.merge_user_names(tables.user_names, tables.export_lines, out)
        assert (
            sorted_rows(Tables(spark, out).user_names) == unmatched_rows + upserted_rows
        )


def test_follower_count_merge_handles_null_and_duplicate_user_ids(spark, out):
    existing = [(None, 9), (1, 4), (1, 6), (2, None), (3, 5), (4, None)]
    updates = [(None, 8), (1, 2), (1, 3), (3, None), (4, 7), (5, None)]
    response = make_response(
        1, "followers", list=[{"userId": u, "followers": n} for u, n in updates]
    )
    tables = make_tables(spark, user_followers=existing, api_responses=[response])
    assert sorted_rows(
        merges.merge_follower_counts(tables.user_followers, tables.api_responses, out)
    ) == [
        (1, 6, 3, -3, "updated"),
        (2, None, None, None, "unchanged"),
        (3, 5, 5, 0, "unchanged"),
        (4, None, 7, None, "updated"),
        (5, None, None, None, "inserted"),
    ]
    rerun_df = merges.merge_follower_counts(
        tables.user_followers, tables.api_responses, out
    )
    assert rows(rerun_df, "action") == [("unchanged",)] * 5
    assert sorted_rows(Tables(spark, out).user_followers) == [
        (1, 3),
        (2, None),
        (3, 5),
        (4, 7),
        (5, None),
    ]


def test_ingest_skips_null_response_ids_and_loads_all_responses_sharing_an_id(
    spark, out
):
    responses = [
        make_response(key, "posts", list=[{"videoId": n}])
        for n, key in enumerate([None, 1, 1])
    ]
    for _ in range(2):
        stored_df = ingest.ingest_post_feed(
            make_df(spark, "api_responses", responses), out
        )
        assert sorted_rows(stored_df, "video_id") == [(1,), (2,)]


def test_ingested_users_and_tags_are_readable_as_input_tables(spark, out):
    lines = [(n, "tag_names", "a.csv", n, f"7,name {n}") for n in (3, 2)]
    responses = [
        make_response(1, "following", list=[{"userId": 5, "following": 3}]),
        make_response(2, "uninstalls", list=[{"id": 6}]),
    ]
    ingest.ingest_tag_dictionary(make_df(spark, "export_lines", lines), out)
    ingest.ingest_audience_feeds(make_df(spark, "api_responses", responses), out)
    tables = Tables(spark, out)
    actual = list(
        map(
            rows,
            (
                tables.tag_names,
                tables.user_followers,
                tables.user_following,
                tables.uninstalled_users,
            ),
        )
    )
    assert actual == [[(7, "name 3")], [], [(5, 3)], [(6,)]]


def test_post_merge_reads_only_affected_partitions(spark, out):
    merges.merge_posts(
        make_df(spark, "posts", [post(1, 5, None), post(2**40, 5, None)]), out
    )
    restore_files = corrupt_files(out, "current_posts/*/part=0/*.parquet")
    merges.merge_posts(
        make_df(spark, "posts", [post(2**40, 6, None, fetched="2018-12-01")]), out
    )
    restore_files()
    assert sorted_rows(Tables(spark, out).posts, "video_id", "user_id") == [
        (1, 5),
        (2**40, 6),
    ]


def test_sessions_merge_across_days_without_reading_other_partitions(
    spark, tmp_path, out
):
    def stream_post(published):
        append_parquet_file(tmp_path, "posts", [post(1, 5, published)])
        return stream_posting_sessions(
            Tables(spark, str(tmp_path)).stream("posts"), out
        )

    stream_post("2018-11-01 23:50")
    restore_files = corrupt_files(out, "posting_sessions/*/part=2018-11-01/*.parquet")
    sessions_df = stream_post("2018-11-02 00:20")
    restore_files()
    assert rows(sessions_df, "n_posts") == [(2,)]


def test_compacts_only_frequently_updated_partitions(spark, out):
    table = KeyedTable(
        spark, out, "zone int, id int", "n int", compact_after=2, partition_by="zone"
    )
    for batch_id, records in enumerate(
        [[], [(1, 1, 0), (2, 1, 0)], [(2, 1, 1)], [(2, 2, 2)]]
    ):
        table.upsert(make_df(spark, "zone int, id int, n int", records), batch_id)
        assert KeyedTable.open(spark, out).read().columns == ["zone", "id", "n"]
    assert sorted_rows(KeyedTable.open(spark, out).read()) == [
        (1, 1, 0),
        (2, 1, 1),
        (2, 2, 2),
    ]
    assert [path.name for path in Path(out).glob("*-snapshot/part=*")] == ["part=2"]


def test_late_posts_recompute_only_affected_days(spark, out, monkeypatch):
    recomputed_days = []
    original_count_fn = late_posts.daily_post_counts
    monkeypatch.setattr(
        late_posts,
        "daily_post_counts",
        lambda *args: recomputed_days.append(args[2]) or original_count_fn(*args),
    )
    posts = [
        post(1, 5, f"{day} 10:00", fetched=f"{day} 11:00")
        for day in (NOV_24, NOV_25, "2018-11-27")
    ]
    late_post = post(2, 5, "2018-11-25 12:00", fetched="2018-11-29")
    for input_posts, bots in [
        (posts, []),
        ([*posts, late_post], []),
        ([*posts, late_post], [(5,)]),
    ]:
        tables = make_tables(spark, posts=input_posts, bot_accounts=bots)
        counts_df = late_posts.refresh_daily_post_counts(
            tables.posts, tables.bots, out, NOV_24, NOV_26
        )
    assert recomputed_days == [
        [NOV_24, NOV_25, NOV_26],
        [NOV_25],
        [NOV_24, NOV_25, NOV_26],
    ]
    assert sorted_rows(counts_df, "seeded_posts", "rewritten") == [
        (0, False),
        (1, True),
        (2, True),
    ]


def test_scratch_space_cleans_up_after_failure(spark):
    def exists(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    with stopped(), ScratchSpace(spark) as scratch:
        released_df = scratch.store(spark.range(3))
        retained_df = scratch.store(spark.range(4))
        scratch.release(released_df)
        assert exists(retained_df) and not exists(released_df)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)
    assert not exists(retained_df)
