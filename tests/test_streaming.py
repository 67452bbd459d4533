"""Streams reach the batch answer however their input is cut, and wherever they are stopped."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.streaming import DataStreamWriter

from feedpulse.jobs.ingest import ingest_post_feed
from feedpulse.sources.responses import (
    DAILY_VIEW_FEED,
    parse_list_records,
    video_records,
    with_status,
)
from feedpulse.sources.tables import Tables
from feedpulse.streaming import registers, responses, sessions, totals
from tests.awkward import generate_edge_case_tables
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_matches_sql,
    sorted_rows,
    append_parquet_file,
    post,
    make_response,
    rows,
    stopped,
)

# Each job, with the table that it follows and the tables that it reads as they are.
JOBS = [
    (responses.stream_response_ingest, "api_responses", []),
    (totals.stream_daily_post_counts, "posts", ["bots"]),
    (totals.stream_tag_engagement, "posts", ["bots", "tag_names"]),
    (registers.stream_first_time_posters, "posts", ["bots"]),
    (registers.stream_post_dedup, "posts", []),
    (registers.stream_video_engagement, "video_metrics", []),
    (sessions.stream_posting_sessions, "posts", []),
]


def inject_batch_failure(patch, after_writing):
    """Make a stream fail just before, or just after, it has written a batch."""
    attach = DataStreamWriter.foreachBatch

    def attach_failing(writer, handler):
        def handle(batch, number):
            if after_writing:
                handler(batch, number)
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

        return attach(writer, handle)

    patch.setattr(DataStreamWriter, "foreachBatch", attach_failing)


@pytest.mark.parametrize("job, streamed, static", JOBS)
def test_shuffled_batches_with_stops(
    spark, tmp_path, out, monkeypatch, job, streamed, static
):
    records = generate_edge_case_tables(seed=2)
    arrivals = records.pop(streamed)
    random.Random(0).shuffle(arrivals)
    for name, table in records.items():
        append_parquet_file(tmp_path, name, table)
    tables = Tables(spark, str(tmp_path))

    def run():
        stream = tables.stream(streamed, files_per_batch=1)
        return job(stream, *(getattr(tables, name) for name in static), out)

    for part in range(3):
        append_parquet_file(tmp_path, streamed, arrivals[part::3])
        if part > 0:
            with monkeypatch.context() as patch, stopped():
                inject_batch_failure(patch, after_writing=part == 1)
                run()
        run()
    assert_matches_sql(run(), job.__name__, tmp_path)


@pytest.mark.parametrize(
    "job", [registers.stream_post_dedup, sessions.stream_posting_sessions]
)
def test_a_stream_can_start_before_any_file_has_landed(spark, tmp_path, out, job):
    Path(tmp_path, "posts.parquet").mkdir()
    assert rows(job(Tables(spark, str(tmp_path)).stream("posts"), out)) == []


def test_a_running_stream_takes_in_files_as_they_land(spark, tmp_path, out):
    append_parquet_file(tmp_path, "posts", [post(1, 5, None)])
    stream = Tables(spark, str(tmp_path)).stream("posts")
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            registers.stream_post_dedup, stream, out, every="100 milliseconds"
        )
        while not spark.streams.active and not job.done():
            time.sleep(0.05)
        [running] = spark.streams.active
        try:
            running.processAllAvailable()
            append_parquet_file(tmp_path, "posts", [post(1, 5, None), post(2, 5, None)])
            # The first wait can be ended by a look at the folder that began before the file landed.
            running.processAllAvailable()
            running.processAllAvailable()
        finally:
            running.stop()
    assert sorted_rows(job.result(), "video_id") == [(1,), (2,)]


def test_a_late_post_joins_two_sessions(spark, tmp_path, out):
    def after(*times):
        append_parquet_file(
            tmp_path, "posts", [post(1, 5, f"2018-11-01 {clock}") for clock in times]
        )
        stream = Tables(spark, str(tmp_path)).stream("posts")
        found = sorted_rows(sessions.stream_posting_sessions(stream, out))
        return [(f"{start:%H:%M}", f"{end:%H:%M}", n) for _, start, end, n in found]

    last = ("11:30", "11:30", 1)
    apart = [("10:00", "10:00", 1), ("11:00", "11:00", 1), last]
    assert after("10:00", "11:00", "11:30:00.001") == apart
    assert after("10:30") == [("10:00", "11:00", 3), last]
    assert after("09:45", "10:00", "11:00") == [("09:45", "11:00", 6), last]


def test_a_late_earlier_post_corrects_the_register(spark, tmp_path, out):
    append_parquet_file(tmp_path, "bot_accounts", [])
    append_parquet_file(
        tmp_path, "posts", [post(7, 5, "2018-11-03", fetched="2018-11-04")]
    )
    late = [
        post(video, 5, "2018-11-01", fetched="2018-11-09") for video in (None, 9, 8)
    ]
    append_parquet_file(
        tmp_path, "posts", [*late, post(1, 5, "2018-10-27", fetched="2018-10-27")]
    )
    tables = Tables(spark, str(tmp_path))
    register = registers.stream_first_time_posters(
        tables.stream("posts", 1), tables.bots, out
    )
    assert rows(register) == [(5, datetime(2018, 11, 1), 8, datetime(2018, 11, 4))]


def test_loaded_records_become_input_tables_exactly_once(
    spark, awkward_folder, out, monkeypatch
):
    landed = Tables(spark, str(awkward_folder))
    # A batch load under the same output folder must not get in the way.
    ingest_post_feed(landed.api_responses, out)
    with monkeypatch.context() as patch, stopped():
        inject_batch_failure(patch, after_writing=True)
        responses.stream_response_ingest(landed.stream("api_responses", 1), out)
    responses.stream_response_ingest(landed.stream("api_responses", 1), out)

    checked = with_status(landed.api_responses)
    loaded = Tables(spark, f"{out}/streamed")
    good = checked.where("NOT failed")
    expected = {
        "posts": parse_list_records(good, "posts"),
        "user_followers": parse_list_records(good, "followers"),
        "user_following": parse_list_records(good, "following"),
        "uninstalled_users": parse_list_records(good, "uninstalls"),
        "video_metrics": video_records(good),
        "daily_views": video_records(good, DAILY_VIEW_FEED),
    }
    for name, records in expected.items():
        stored = getattr(loaded, name)
        assert stored.count() == records.count() > 0
        assert stored.exceptAll(records.select(*stored.columns)).isEmpty()
    others = (
        spark.read.parquet(f"{out}/streamed/other_records.parquet")
        .groupBy("endpoint")
        .count()
    )
    assert rows(others) == rows(
        good.where("endpoint = 'comments'").groupBy("endpoint").sum("n_records")
    )
    quarantine = spark.read.parquet(f"{out}/streamed/failed_responses.parquet")
    columns = ("response_id", "payload", "status")
    assert sorted_rows(quarantine, *columns) == sorted_rows(
        checked.where("failed"), *columns
    )


def test_each_table_takes_one_pass_over_a_batch_of_odd_pages(
    spark, tmp_path, out, monkeypatch
):
    def record(records, output, name, number):
        plan = records._jdf.queryExecution().executedPlan().toString()
        passes[name] = plan.count("InMemoryTableScan")
        append_batch(records, output, name, number)

    def stored(name):
        return spark.read.parquet(f"{out}/streamed/{name}.parquet").drop("batch")

    # These pages, the broken ones included, are made up for the test.
    twice = make_response(1, "posts", list=[{"videoId": 1}, None])
    payloads = [None, "", '{"data": {"list": []}}', '{"data": {}}', twice[3] + "x"]
    odd = [(n, *twice[1:3], payload) for n, payload in enumerate(payloads, 2)]
    others = [
        make_response(None, "posts", list=[{"videoId": 2}]),
        make_response(7, "comments", list=[3]),
    ]
    append_parquet_file(tmp_path, "api_responses", [twice, twice, *odd, *others])
    passes, append_batch = {}, responses.append_batch
    monkeypatch.setattr(responses, "append_batch", record)
    stream = Tables(spark, str(tmp_path)).stream("api_responses")
    account = responses.stream_response_ingest(stream, out).drop("window_start")

    assert sorted_rows(account) == [("comments", 1, 0, 1), ("posts", 8, 4, 5)]
    assert sorted_rows(stored("posts"), "video_id") == [
        (None,),
        (None,),
        (1,),
        (1,),
        (2,),
    ]
    assert rows(stored("other_records"), "record") == [("3",)]
    quarantine = stored("failed_responses")
    assert quarantine.columns == [*stream.columns, "status"]
    statuses = [
        (2, "no_payload"),
        (3, "no_payload"),
        (5, "no_list"),
        (6, "invalid_json"),
    ]
    assert sorted_rows(quarantine, "response_id", "status") == statuses
    assert list(passes.values()) == [1] * 8
