"""Tests for sink idempotency, failure recovery and lossless round trips."""

from datetime import date, datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, expr

from feedpulse.scratch import materialize, new_scratch_path
from feedpulse.sinks.keyed import KeyedTable
from feedpulse.sinks.reports import ReportFolder
from feedpulse.sinks.tables import append_new_rows
from feedpulse.threads import run_concurrently
from tests.support import (
    sorted_rows,
    configured,
    read_csv_records,
    with_injected_failure,
    get_file_mtimes,
    make_df,
    rows,
    stopped,
)

ID_TEXT_SCHEMA = "id bigint, text string"

# Synthetic strings that CSV writers and readers commonly corrupt.
CSV_EDGE_CASE_TEXTS = [
    "",
    None,
    " a ",
    '"',
    '""',
    "a,b",
    "a\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#",
    "NULL",
]
CSV_EDGE_CASE_TEXTS += ["\t", "\n", "\u095b", "ज\u093c", "😀", "\ufeffa", "x" * 100_000]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text('a,"\\ \r\n\0#'), min_size=50))
@example(CSV_EDGE_CASE_TEXTS)
@example(["".join(chars) for chars in product('a,"\\ \r\n\0#', repeat=4)])
def test_csv_round_trips_arbitrary_text(spark, texts):
    records = [(text, row_id, text) for row_id, text in enumerate(texts)]
    folder = ReportFolder(spark, new_scratch_path(spark, "test"), "report")
    assert sorted_rows(
        folder.publish(make_df(spark, f"a string, {ID_TEXT_SCHEMA}", records), "p")
    ) == sorted_rows(records)
    expected_csv_rows = [
        [text or "", str(row_id), text or ""] for text, row_id, _ in records
    ]
    assert sorted(read_csv_records(folder.path("p"), ["a", "id", "text"])) == sorted(
        expected_csv_rows
    )


def test_csv_round_trips_numbers_timestamps_and_arrays(spark, out):
    timestamp = datetime(2018, 11, 4, 1, 2, 3, 456_000)
    schema = "n bigint, x double, at timestamp_ntz, tags array<bigint>"
    report_df = make_df(
        spark, schema, [(2**62 + 1, 1 / 3, timestamp, [1, None]), (None,) * 4]
    )
    written_df = ReportFolder(spark, out, "report").publish(report_df, "p")
    assert sorted_rows(written_df) == [
        (None,) * 4,
        (2**62 + 1, 1 / 3, timestamp, "[1,null]"),
    ]


def test_rerun_overwrites_only_its_period_even_when_empty(spark, out):
    folder = ReportFolder(spark, out, "report")
    report_df = make_df(spark, ID_TEXT_SCHEMA, [(1, "a")])
    first_day = date(2018, 11, 1)
    second_day = date(2018, 11, 2)
    folder.write(report_df, first_day)
    folder.write(report_df, second_day)
    mtimes_before = get_file_mtimes(folder.path(first_day))
    assert rows(
        folder.publish(make_df(spark, ID_TEXT_SCHEMA, [(2, "b")]), second_day)
    ) == [(2, "b")]
    assert rows(folder.publish(report_df.where("id < 0"), second_day)) == []
    assert read_csv_records(folder.path(second_day), ["id", "text"]) == []
    assert get_file_mtimes(folder.path(first_day)) == mtimes_before


def test_write_periods_overwrites_only_listed_periods(spark, out):
    folder = ReportFolder(spark, out, "report")
    schema = "period string, id bigint"
    folder.write_periods(
        make_df(spark, schema, [("a", 1), ("b", 2), ("c", 3)]), ["a", "b", "c"]
    )
    mtimes_before = get_file_mtimes(folder.path("c"))
    rerun_df = make_df(spark, schema, [("a", 4), ("c", 5)])
    folder.write_periods(rerun_df, ["a", "b", "d"])
    assert sorted_rows(folder.read_periods(["a", "b", "c", "d"], rerun_df.schema)) == [
        (3, "c"),
        (4, "a"),
    ]
    assert get_file_mtimes(folder.path("c")) == mtimes_before


def test_write_periods_preserves_sort_order_across_part_files(spark, out):
    folder = ReportFolder(spark, out, "report")
    report_df = spark.range(3000).withColumn(
        "period", expr("if(id % 10 = 0, 'small', 'large')")
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        folder.write_periods(report_df, ["small", "large"], order=[desc("id")])
    assert len(list(Path(folder.path("large")).glob("part-*"))) > 1
    written_ids = [
        int(row_id) for [row_id] in read_csv_records(folder.path("large"), ["id"])
    ]
    assert written_ids == [row_id for row_id in reversed(range(3000)) if row_id % 10]


def test_failed_write_leaves_period_unfinished(spark, out):
    folder = ReportFolder(spark, out, "report")
    report_df = make_df(spark, ID_TEXT_SCHEMA, [(1, "a")])
    with stopped():
        folder.write(with_injected_failure(report_df), "p")
    assert folder.unfinished(["p"]) == ["p"]
    with pytest.raises(FileNotFoundError):
        folder.read("p", report_df.schema)


def test_append_completes_partial_load_without_duplicates(spark, out):
    records = [(1, "a"), (2, None), (3, "a")]
    for batch in (records[:1], records, records):
        table_df = append_new_rows(
            make_df(spark, ID_TEXT_SCHEMA, batch),
            out,
            "table",
            ["id"],
            folders_by="text",
        )
        assert sorted_rows(table_df) == batch


def test_append_does_not_commit_stale_task_files(spark, out):
    df = make_df(spark, ID_TEXT_SCHEMA, [(1, "a")])
    df.write.parquet(f"{out}/table.parquet/_temporary/0/task_20181130_0001_m_000000")
    assert rows(append_new_rows(df, out, "table", ["id"])) == [(1, "a")]


def test_upserts_across_compactions(spark, out):
    table = KeyedTable(spark, out, "id bigint", "text string", compact_after=2)
    expected = {}
    assert rows(table.read()) == []
    for batch_id in range(6):
        updates = {batch_id % 3: f"batch {batch_id}", 10 + batch_id: None}
        table.upsert(make_df(spark, ID_TEXT_SCHEMA, updates.items()), batch_id)
        expected |= updates
        assert sorted_rows(table.read()) == sorted(expected.items())
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_keyed_table_opens_from_path_only(spark, out):
    with pytest.raises(FileNotFoundError):
        KeyedTable.open(spark, out)
    table = KeyedTable(spark, out, ID_TEXT_SCHEMA, "n bigint")
    for batch_id, records in enumerate([[], [(1, "a", 1), (1, "b", 2)], [(1, "a", 3)]]):
        table.upsert(make_df(spark, f"{ID_TEXT_SCHEMA}, n bigint", records), batch_id)
    assert sorted_rows(KeyedTable.open(spark, out).read()) == [(1, "a", 3), (1, "b", 2)]


def test_add_is_idempotent_for_replayed_batches(spark, out):
    table = KeyedTable(spark, out, "id bigint", "n bigint")
    for batch_id in (0, 1, 1, 0):
        table.add(
            make_df(spark, "id bigint, n bigint", [(1, 5), (batch_id + 2, 1)]), batch_id
        )
    assert sorted_rows(table.read()) == [(1, 10), (2, 1), (3, 1)]


def test_failed_upsert_leaves_table_unchanged(spark, out):
    table = KeyedTable(spark, out, "id bigint", "text string")
    updates = [(1, "new")]
    table.upsert(make_df(spark, ID_TEXT_SCHEMA, [(1, "old")]), 0)
    with stopped():
        table.upsert(with_injected_failure(make_df(spark, ID_TEXT_SCHEMA, updates)), 1)
    assert (table.next_batch, rows(table.read())) == (1, [(1, "old")])
    table.upsert(make_df(spark, ID_TEXT_SCHEMA, updates), 1)
    assert rows(table.read()) == updates


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "test")


def test_run_concurrently_raises_after_other_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
