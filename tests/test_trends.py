"""Check trend, topic and delivery reports against hand-computed rows. All posts are synthetic."""

from datetime import date

import pytest

from feedpulse.defaults import POST_PERIOD
from feedpulse.plans import (
    audits,
    creators,
    deliveries,
    posting,
    retention,
    tags,
    topics,
    videos,
)
from feedpulse.plans.drift import feed_schema_drift
from tests.support import (
    assert_same_rows,
    sorted_rows,
    make_df,
    ms,
    post,
    make_response,
    make_tables,
)

NOV_5, NOV_6, NOV_11, NOV_12, NOV_13, NOV_19 = (
    date(2018, 11, day) for day in (5, 6, 11, 12, 13, 19)
)


@pytest.fixture
def t(spark):
    """Return tables with three weeks of posts starting Monday, 5 November. User 78 is a bot."""
    posts = [
        post(1, 5, "2018-11-05 10:00", "[1]", (10, 0, 0, 0)),
        post(2, 5, "2018-11-06 10:00", "[1, 20]", (0, 2, 0, 0)),
        post(3, 5, "2018-11-06 11:00"),
        post(4, 6, "2018-11-11 23:59:59.999", "[20]", (4, None, 0, 0)),
        post(5, 6, "2018-11-12 00:00", "[1]", (0, 0, 3, 0)),
        post(6, 9, "2018-11-13 10:00"),
        post(7, 5, "2018-11-19 10:00", "[20, 99]", (7, 0, 0, 0)),
        post(8, 78, "2018-11-05 10:00", "[21]", (100, 0, 0, 0)),
        post(9, None, None, "[21]", (1, 0, 0, 0)),
    ]
    return make_tables(
        spark, posts=posts, tag_names=[(1, "a"), (20, "b"), (21, "b"), (22, "b")]
    )


def test_retention_cohorts(t):
    assert sorted_rows(retention.creator_retention_cohorts(t.posts, t.bots)) == [
        (NOV_5, 0, 2, 2, 1.0),
        (NOV_5, 1, 1, 2, 0.5),
        (NOV_5, 2, 1, 2, 0.5),
        (NOV_12, 0, 1, 1, 1.0),
    ]


def test_rolling_active_creators(t):
    actual = sorted_rows(
        retention.rolling_active_creators(t.posts, t.bots, NOV_11, NOV_13)
    )
    assert_same_rows(
        actual,
        [(NOV_11, 1, 2, 2, 0.5), (NOV_12, 1, 2, 2, 0.5), (NOV_13, 1, 2, 3, 1 / 3)],
    )


def test_posting_streaks(t):
    actual = sorted_rows(
        retention.creator_posting_streaks(t.posts, t.bots, NOV_5, NOV_12)
    )
    assert actual == [(5, 2, 2, 0, NOV_6), (6, 2, 2, 2, NOV_12)]


def test_week_over_week_compares_with_previous_calendar_week(t):
    assert sorted_rows(tags.tag_week_over_week(t.posts, t.bots, t.tag_names)) == [
        (1, NOV_5, 2, 20, 0, None),
        (1, NOV_12, 1, 30, 20, 0.5),
        (20, NOV_5, 2, 14, 0, None),
        (20, NOV_19, 1, 7, 0, None),
    ]


def test_engagement_rollup(t):
    actual = sorted_rows(
        posting.engagement_rollup(t.posts.where("video_id IN (1, 2, 3, 8, 9)"), t.bots)
    )
    assert actual == [
        ("2018-11-05", "all", 2, 2, 110, 55.0),
        ("2018-11-05", "organic", 1, 1, 10, 10.0),
        ("2018-11-05", "seeded", 1, 1, 100, 100.0),
        ("2018-11-06", "all", 2, 1, 10, 5.0),
        ("2018-11-06", "organic", 2, 1, 10, 5.0),
        ("all", "all", 5, 2, 121, 24.2),
        ("all", "organic", 4, 1, 21, 5.25),
        ("all", "seeded", 1, 1, 100, 100.0),
        ("unknown", "all", 1, 0, 1, 1.0),
        ("unknown", "organic", 1, 0, 1, 1.0),
    ]


def test_posting_concentration(t):
    assert sorted_rows(creators.posting_concentration(t.posts, t.bots)) == [
        (NOV_5, 2, 4, 2.0, 0.75, 0.25),
        (NOV_12, 2, 2, 1.0, 0.5, 0.0),
        (NOV_19, 1, 1, 1.0, 1.0, 0.0),
    ]


def test_shared_tag_names(t):
    actual = sorted_rows(audits.shared_tag_names(t.posts, t.tag_names))
    assert actual == [
        (20, "b", 3, 3, 5, 20),
        (21, "b", 2, 3, 5, 20),
        (22, "b", 0, 3, 5, 20),
    ]


def test_topic_affinity_propagates_through_shared_tag(spark):
    tables = make_tables(
        spark, posts=[post(1, 5, None, "[1, 20]"), post(2, 6, None, "[20, 20, 20]")]
    )
    # User 5 scores 1/2 in the first pass and accounts for 1/4 of tag 20's uses, so the tag gets 1/8.
    actual = sorted_rows(
        topics.creator_topic_affinity(tables.posts, tables.bots, passes=2)
    )
    assert actual == [(5, 1, (1 + 1 / 8) / 2), (6, 1, 1 / 8)]


def test_delivery_completeness(spark):
    fetches = [
        (1, "11-06"),
        (1, "11-20"),
        (2, "11-06 00:01"),
        (3, "11-09"),
        (4, "11-15 12:00"),
    ]
    posts = [
        post(video_id, 5, "2018-11-05 12:00", fetched=f"2018-{fetch_time}")
        for video_id, fetch_time in fetches
    ]
    actual = sorted_rows(
        deliveries.delivery_completeness(make_df(spark, "posts", posts))
    )
    assert actual == [(NOV_5, 4, 0.25, 0.5, 0.75, 0.75, 240.0)]


def test_overcount_handles_post_whose_latest_version_is_outside_period(spark):
    posts = [
        post(1, 5, "2018-11-26 10:00", "[1]", (2, 0, 0, 0), "2018-11-27"),
        post(1, 5, "2018-11-26 10:00", "[1]", (6, 0, 0, 0), "2018-11-28"),
        post(2, 5, "2018-11-26 10:00", "[1]", (3, 0, 0, 0), "2018-11-27"),
        post(2, 5, "2018-11-20 10:00", "[1]", (3, 0, 0, 0), "2018-11-28"),
        post(None, 5, "2018-11-26 10:00", "[1]", (4, 0, 0, 0)),
    ]
    tables = make_tables(spark, posts=posts, tag_names=[(1, "a")])
    actual = sorted_rows(
        deliveries.tag_report_overcount(
            tables.posts, tables.bots, tables.tag_names, POST_PERIOD
        )
    )
    assert actual == [(1, 4, 15, 2, 10, 0.5)]


def test_pull_reconciliation(spark):
    base_record = {
        "userId": 5,
        "publishDate": ms("2018-11-05"),
        "tags": "[]",
        "viewCount": 4,
    }
    overrides = [{}, {"viewCount": 6}, {"viewCount": 3}, {"userId": 6}, {}]
    api_records = [
        {"videoId": video_id, **base_record, **override}
        for video_id, override in enumerate(overrides)
    ]
    stored_posts = [
        post(video_id, 5, "2018-11-05", counters=(4, None, None, None))
        for video_id in (0, 1, 2, 3, 9)
    ]
    tables = make_tables(
        spark,
        posts=stored_posts,
        api_responses=[make_response(1, "posts", list=api_records)],
    )
    assert sorted_rows(
        deliveries.post_pull_reconciliation(tables.posts, tables.api_responses)
    ) == [
        (0, "same", 0),
        (1, "changed", 2),
        (2, "counter_fell", -1),
        (3, "conflict", 0),
        (4, "missing", None),
    ]


def test_view_momentum(spark):
    daily_counts = [(1, 1), (1, 1), (2, 2), (3, 5), (4, None), (None, 9)]
    weekly_counts = [
        (1, "VIEW", 8),
        (2, "VIEW", 14),
        (3, "VIEW", None),
        (4, "LIKE", 1),
        (5, "VIEW", 3),
    ]
    tables = make_tables(
        spark,
        daily_views=[(video_id, None, None, n) for video_id, n in daily_counts],
        video_metrics=[
            (video_id, metric, None, None, None, None, n)
            for video_id, metric, n in weekly_counts
        ],
    )
    assert sorted_rows(
        videos.video_view_momentum(tables.daily_views, tables.video_metrics)
    ) == [
        (1, 2, 8, 0.25, "gaining"),
        (2, 2, 14, 2 / 14, "not_gaining"),
        (3, 5, 0, None, "inconsistent"),
        (4, 0, None, None, "daily_only"),
        (5, None, 3, None, "weekly_only"),
    ]


def test_schema_drift_distinguishes_types_and_keeps_last_duplicate_key(spark):
    *metadata, _ = make_response(1, "posts")
    records_json = r'{"n": "x", "n": 1e400, "N": null}, {"n": "1", "a\"b": [{}]}, {}, {"n": 2}, "{}", 7'
    payloads = [
        f'{{"data": {{"list": [{records_json}], "note": "[{{}}]"}}}}',
        '{"data": [{"n": 1}]}',
        "{",
    ]
    drift_df = feed_schema_drift(
        make_df(spark, "api_responses", [(*metadata, payload) for payload in payloads])
    )
    assert sorted_rows(drift_df, "field_name", "json_type", "n_records", "share") == [
        ("N", "null", 1, 0.25),
        ('a"b', "array", 1, 0.25),
        ("n", "number", 2, 0.5),
        ("n", "string", 1, 0.25),
    ]


def test_feed_audit_distinguishes_null_empty_and_near_duplicate_values(spark):
    titles = [
        None,
        "",
        " ",
        "a",
        "A",
        "\u00e9",
        "e\u0301",
        "x" * 5000,
        "x" * 5000 + "y",
    ]
    records = [
        *[(None, "VIEW", 1, "a", "c")] * 2,
        (1, "VIEW", 1, "a", "c"),
        (1, "LIKE", 2, "a", None),
        *[(2, "VIEW", 1, "1", "1")] * 3,
        *[(3, "LIKE", 1, title, "VIEW") for title in titles],
        (4, None, None, None, None),
        (5, "VIEW", 0, None, ""),
        (5, "VIEW", -1, None, "c"),
        (6, "VIEW", None, None, None),
    ]
    metrics_df = make_df(
        spark, "video_metrics", [(*record, None, None) for record in records]
    )
    assert sorted_rows(audits.audit_video_feeds(metrics_df)) == [
        (2, 1, 2, True, 1, 1, 1),
        (3, 1, 8, False, 0, 8, 1),
        (4, 0, 1, None, 0, 0, 0),
        (5, 1, 1, True, 2, 0, 2),
        (6, 1, 0, True, 0, 0, 0),
    ]
    assert audits.audit_video_feeds(metrics_df.limit(0)).isEmpty()
