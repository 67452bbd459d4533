"""Tests that physical plans and task sizes are suitable for large, skewed inputs."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from feedpulse.catalog import discover_queries, load_sql_statements
from feedpulse.operators import skew
from feedpulse.operators.accounts import flag_users, filter_to_users, exclude_users
from feedpulse.operators.skew import join_lookup
from tests.support import (
    assert_matches_sql,
    sorted_rows,
    configured,
    make_df,
    rows,
    sweep_params,
)

QUERIES = discover_queries()
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Together, these queries cover every skew join helper.
JOIN_HELPER_QUERIES = (
    "follower_frequency",
    "linked_account_groups",
    "post_pull_reconciliation",
    "similar_creators",
    "validate_api_responses",
)

# Columns that identify fixed-size tables, which are safe to broadcast: the skipped top-ranked
# creators and the 512 most common tags.
FIXED_SIZE_PATTERN = re.compile(r"\b(leads|bit)#")


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def run(spark, data_root, monkeypatch):
    """Yield a function that runs a query and returns its result and all of its physical plans."""
    plans = []

    def with_plan_capture(write):
        def wrapper(writer, *args, **kwargs):
            plans.append(get_physical_plan(writer._df))
            return write(writer, *args, **kwargs)

        return wrapper

    def run_query(name):
        result_df = QUERIES[name](spark, str(data_root / "sf0.001"))
        return result_df, "\n".join([get_physical_plan(result_df), *plans])

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield run_query


@pytest.mark.parametrize("name", sweep_params(QUERIES, *JOIN_HELPER_QUERIES))
def test_queries_are_correct_and_scalable_with_auto_broadcast_disabled(
    spark, data_root, run, name
):
    with configured(spark, NO_BROADCAST_CONF):
        result_df, plans = run(name)
        if name in load_sql_statements():
            assert_matches_sql(result_df, name, data_root / "sf0.001")
    assert all(
        map(
            FIXED_SIZE_PATTERN.search,
            re.findall(r"BroadcastExchange.*\n(.*\n.*)", plans),
        )
    )
    assert not re.search(r"NestedLoop|CartesianProduct|Python|InPandas|InArrow", plans)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plans)


@pytest.mark.parametrize(
    "name",
    [
        "tag_performance",
        "post_counts",
        "first_time_posters",
        "tag_view_rates",
        "video_performance",
    ],
)
def test_period_filters_are_pushed_down_to_file_scan(run, name):
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(publish_ms", run(name)[1]
    )


def test_unused_columns_are_pruned(run):
    assert (
        "ReadSchema: struct<user_id:bigint,publish_ms:bigint>" in run("post_counts")[1]
    )


def test_leaderboard_scans_posts_once(run):
    result_df, _ = run("top_creators_window")
    result_df.collect()
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("posts.parquet") == 1


def test_feed_audit_does_not_shuffle_titles(run):
    exchanges = re.findall(r"Exchange hashpartitioning.*", run("audit_video_feeds")[1])
    assert exchanges and not any("title" in exchange for exchange in exchanges)


def test_salting_preserves_column_pruning_and_predicate_pushdown(spark, run):
    with configured(spark, NO_BROADCAST_CONF):
        _, plans = run("tag_performance")
    assert "GreaterThanOrEqual(publish_ms" in plans
    assert "fetched_at" not in plans and "video_id" not in plans


@pytest.mark.parametrize(
    "name",
    ["top_posts_by_engagement", "top_creators_per_tag", "top_videos_per_master_tag"],
)
def test_top_k_limit_is_applied_before_shuffle(run, name):
    assert re.search(r"WindowGroupLimit .*Partial", run(name)[1])


@pytest.mark.parametrize(
    "name",
    ["daily_video_report_job", "weekly_tag_report_job", "validate_api_responses"],
)
def test_payload_is_parsed_once_per_scan(run, name):
    plans = run(name)[1]
    parse_calls = re.findall(r"from_json\(StructField\( data", plans)
    assert 0 < len(parse_calls) == plans.count("api_responses.parquet")


def test_initial_load_scans_payloads_once_per_table_and_posts_and_followers_once(run):
    _, plans = run("files_to_reports_job")
    assert (
        len(re.findall(r"api_responses\.parquet.*ReadSchema: \S*payload", plans)) == 6
    )
    for table in ("current_posts", "current_followers"):
        assert len(re.findall(f"FileScan .*/{table}/", plans)) == 1


def test_ugc_job_aggregates_by_user_once_and_scans_each_feed_once_for_hot_keys(
    spark, run, monkeypatch
):
    scans, original_fn = [], skew.heavy_hitters
    monkeypatch.setattr(
        skew, "heavy_hitters", lambda *args: scans.append(1) or original_fn(*args)
    )
    with configured(spark, NO_BROADCAST_CONF):
        _, plans = run("daily_ugc_report_job")
    assert len(scans) == 3
    assert (
        len(re.findall(r"HashAggregate\(keys=\[user_id\S*, functions=\[partial", plans))
        == 1
    )


@pytest.mark.parametrize("per_user", [False, True])
def test_account_filters_with_auto_broadcast_disabled(spark, per_user):
    posts_df = make_df(spark, "user_id bigint", [(None,), (1,), (2,), *[(7,)] * 3])
    bots_df = make_df(spark, "bot_accounts", [(None,), (2,), (7,), (7,), (8,)])
    with configured(spark, NO_BROADCAST_CONF):
        assert sorted_rows(exclude_users(posts_df, bots_df, per_user=per_user)) == [
            (None,),
            (1,),
        ]
        assert sorted_rows(filter_to_users(posts_df, bots_df, per_user)) == [
            (2,),
            *[(7,)] * 3,
        ]
        flagged = sorted_rows(flag_users(posts_df, bots_df, "is_bot", per_user))
    assert flagged == [(None, False), (1, False), (2, True), *[(7, True)] * 3]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_rows_are_distributed_across_partitions(spark, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -7 WHEN 2 THEN NULL ELSE id END AS user_id"
    posts_df = spark.range(20_000, numPartitions=64).selectExpr(key_expr)
    lookup_df = spark.range(10_000).selectExpr("int(id) AS user_id", "id * 2 AS value")
    expected = sorted_rows(posts_df.join(lookup_df, "user_id", how))
    with configured(
        spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = join_lookup(posts_df, lookup_df, "user_id", how=how)
        actual = rows(joined_df.withColumn("task", spark_partition_id()))
    assert sorted_rows([row[:-1] for row in actual]) == expected
    assert max(Counter(row[-1] for row in actual).values()) < 0.22 * len(actual)
