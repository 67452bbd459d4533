"""Tests comparing the published reports with hand-computed results, including row order."""

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedpulse.defaults import LOOKBACK_START, POST_PERIOD, TAG_PERIOD, VIDEO_PERIOD
from feedpulse.periods import Period
from feedpulse.plans import (
    audience,
    creators,
    interests,
    posting,
    retention,
    tags,
    videos,
)
from feedpulse.sources.tables import Tables
from tests.support import sorted_rows, make_df, ms, post, rows, make_tables

VIEWS = [
    (1, "2018-11-24 00:00:00", "house", [1, 11], 100),
    (2, "2018-11-27 00:00:00", "other", [1, 2], 50),
    (3, "2018-11-27 00:00:01", "other", [2], 70),
    (4, "2018-11-25 12:00:00", "other", [1, 2, 3], 50),
    (5, "2018-11-26 00:00:00", "other", [], 5),
]
OTHER_FEEDS = [
    (1, "LIKE", 10),
    (9, "LIKE", 7),
    (2, "SHARE", 3),
    (1, "DOWNLOAD", 1),
    (4, "WATCH_LATER", 2),
]
POSTS = [
    post(101, 10, "2018-11-01 09:00:00", '["1"]', (5, 0, 0, 0)),
    post(102, 10, "2018-11-26 08:00:00", '["1","2"]', (10, 1, 0, 0)),
    post(103, 10, "2018-11-26 09:00:00", '["1","81"]', (20, 0, 1, 0)),
    post(104, 11, "2018-11-26 00:00:00", "[]", (7, 0, 0, 0)),
    post(105, 12, "2018-10-01 09:00:00", '["2"]', (9, 0, 0, 0)),
    post(106, 12, "2018-11-27 00:00:00", '["2","2"]', (3, 0, 0, 1)),
    post(107, 13, "2018-11-26 10:00:00", '["1"]', (1, 0, 0, 0)),
    post(108, 50, "2018-11-26 11:00:00", '["1"]', (999, 9, 9, 9)),
    post(109, 78, "2018-11-26 12:00:00", '["3"]', (999, 9, 9, 9)),
    post(110, 14, "2018-11-27 00:00:01", '["3"]', (4, 0, 0, 0)),
]


@pytest.fixture(scope="module")
def t(spark):
    return make_tables(
        spark,
        video_metrics=[
            (v, "VIEW", ms(ts), "t", c, tag_ids, n) for v, ts, c, tag_ids, n in VIEWS
        ]
        + [
            (video, metric, None, None, None, None, n)
            for video, metric, n in OTHER_FEEDS
        ],
        daily_views=[(video, ms(ts), tag_ids, n) for video, ts, _, tag_ids, n in VIEWS],
        interests=[("login", "[1, 2]"), ("login", "[1, 1]"), ("login", None)]
        + [("anonymous", "(1, 4)")],
        posts=POSTS,
        bot_accounts=[(50,), (50,)],
        uninstalled_users=[(13,)],
        tag_names=[(3, "same"), (2, "same"), (1, "first")],
        user_names=[(10, "a", "A"), (11, "b", "B"), (12, "c", "C")],
        user_followers=[
            (10, 0),
            (11, 10),
            (12, 11),
            (13, 40),
            (14, 2001),
            (15, 0),
            (50, 500),
        ],
        user_following=[(10, 1), (11, 2), (12, 6), (13, 9), (14, 0), (15, 1), (50, 99)],
    )


def test_video_report_includes_end_bound_and_breaks_ties_by_id(t):
    report = videos.video_performance(t.video_metrics, VIDEO_PERIOD)
    assert rows(report, "video_id", "engagement", "format") == [
        (1, 160, "image"),
        (2, 80, "video"),
        (4, 70, "video"),
        (5, 5, "video"),
    ]


def test_house_channel_is_configurable(t):
    report = videos.video_performance(
        t.video_metrics, VIDEO_PERIOD, house_channel="other"
    )
    assert rows(report, "format") == [("video",), ("image",), ("image",), ("image",)]


def test_video_report_filters_on_latest_record_and_sums_all_records(spark):
    timestamps = {1: ["2018-11-01", "2018-11-25"], 2: ["2018-11-25", "2018-11-29"]}
    records = [
        (video, "VIEW", ms(ts), ts, None, None, 3)
        for video in timestamps
        for ts in timestamps[video]
    ]
    report = videos.video_performance(
        make_df(spark, "video_metrics", records), VIDEO_PERIOD
    )
    assert rows(report, "video_id", "title", "views") == [(1, "2018-11-25", 6)]


def test_view_rates_exclude_end_bound_and_require_both_audiences(t):
    assert rows(interests.tag_view_rates(t.daily_views, t.interests, TAG_PERIOD)) == [
        (1, 150, 2, 4, 75.0, 18.75),
        (2, 50, 1, None, 50.0, None),
    ]


def test_view_rates_can_treat_missing_audience_as_zero(t):
    rates = interests.tag_view_rates(t.daily_views, t.interests, TAG_PERIOD, [2], True)
    assert rows(rates) == [(2, 50, 1, 1, 50.0, 50.0)]


def test_leaderboard_skips_top_creator_by_default(t):
    assert rows(creators.top_creators(t.posts, t.bots, t.user_names, k=10)) == [
        (12, 2, "c", "C"),
        (11, 1, "b", "B"),
        (13, 1, None, None),
        (14, 1, None, None),
    ]
    daily_leaderboard = creators.top_creators(
        t.posts, t.bots, t.user_names, POST_PERIOD
    )
    assert rows(daily_leaderboard, "user_id", "n_posts") == [(11, 1), (12, 1), (13, 1)]


@pytest.mark.parametrize(
    "skip, k, users",
    [(0, None, [10, 12, 11, 13, 14]), (0, 2, [10, 12]), (3, None, [13, 14])],
)
def test_leaderboard_supports_offset_and_limit(t, skip, k, users):
    leaderboard = creators.top_creators(t.posts, t.bots, t.user_names, skip=skip, k=k)
    assert [user for user, *_ in rows(leaderboard)] == users


def test_posts_per_user(t):
    assert rows(creators.posts_per_user(t.posts, t.bots)) == [(1, 3), (2, 1), (3, 1)]
    assert rows(creators.posts_per_user(t.posts, t.bots, POST_PERIOD)) == [
        (1, 3),
        (2, 1),
    ]


def test_empty_bins_are_reported(t):
    binned = creators.posts_per_user_binned(t.posts, t.bots)
    assert rows(binned) == [(5, 10, "(5, 10]", 0), (10, 1000, "(10, 1000]", 0)]


def test_post_counts_include_both_bounds_and_hardcoded_bots(t):
    assert rows(posting.post_counts(t.posts, t.bots, POST_PERIOD)) == [(7, 5, 2)]


def test_post_at_start_bound_marks_author_as_returning(t):
    turnover = retention.poster_turnover(t.posts, t.bots, POST_PERIOD, LOOKBACK_START)
    statuses = dict(rows(turnover, "user_id", "status"))
    assert statuses == {10: "returning", 11: "returning", 12: "new", 13: "new"}
    new_posters = retention.first_time_posters(
        t.posts, t.bots, POST_PERIOD, LOOKBACK_START
    )
    assert rows(new_posters) == [(2,)]


def test_all_posters_are_new_before_lookback_start(t):
    period = Period(date(2018, 10, 1), date(2018, 10, 2))
    assert rows(
        retention.first_time_posters(t.posts, t.bots, period, LOOKBACK_START)
    ) == [(1,)]


def test_tag_report_counts_duplicate_tags_and_excludes_unknown_tags(t):
    assert rows(tags.tag_performance(t.posts, t.bots, t.tag_names, POST_PERIOD)) == [
        (1, "first", 3, 31, 1, 1, 0, 46),
        (2, "same", 3, 16, 1, 0, 2, 41),
        (3, "same", 0, 0, 0, 0, 0, 0),
    ]


def test_engagement_weights_are_configurable(t):
    by_tag = tags.tag_performance(
        t.posts, t.bots, t.tag_names, POST_PERIOD, {"comment_count": 3}
    )
    assert rows(by_tag, "engagement") == [(0,), (6,), (0,)]
    by_video = videos.video_performance(
        t.video_metrics, VIDEO_PERIOD, weights={"likes": 2}
    )
    assert rows(by_video, "engagement") == [(20,), (0,), (0,), (0,)]


def test_follower_metrics_exclude_bots_and_uninstalled_users(t):
    inputs = (t.user_followers, t.bots, t.uninstalled_users)
    assert rows(audience.avg_followers(*inputs)) == [(404.4,)]
    assert rows(audience.min_follower_group(*inputs)) == [(0, 2)]
    assert [n for *_, n in rows(audience.follower_histogram(*inputs))] == [
        1,
        1,
        0,
        0,
        0,
        0,
        0,
    ]


def test_following_averages_do_not_subtract_default_follow(t):
    inputs = (t.user_following, t.bots, t.uninstalled_users)
    assert rows(audience.avg_following(*inputs)) == [(2.0,)]
    assert rows(audience.avg_following_beyond_default(*inputs)) == [(4.0,)]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(POSTS), max_size=30), st.integers(1, 5))
def test_daily_report_totals_reconcile_for_any_partitioning(
    spark, t, records, n_partitions
):
    posts_df = make_df(spark, "posts", records).repartition(n_partitions)
    [(total, organic, seeded)] = rows(
        posting.post_counts(posts_df, t.bots, POST_PERIOD)
    )
    distribution = rows(creators.posts_per_user(posts_df, t.bots, POST_PERIOD))
    leaderboard = rows(
        creators.top_creators(posts_df, t.bots, t.user_names, POST_PERIOD, skip=0)
    )
    assert total == organic + seeded
    assert organic == sum(n_posts * n_users for n_posts, n_users in distribution)
    assert organic == sum(n_posts for _, n_posts, *_ in leaderboard)


@pytest.mark.parametrize(
    "day", [date(2018, 10, 28), date(2018, 11, 3), date(2018, 11, 26)]
)
def test_multi_day_reports_match_single_day_reports(spark, awkward_folder, day):
    t = Tables(spark, str(awkward_folder))
    period = Period.of_days(day, day)
    days = [day - timedelta(1), day, day + timedelta(1)]

    def get_rows_for_day(history_df):
        return sorted_rows(
            history_df.where(history_df.report_date == day).drop("report_date")
        )

    by_tag = tags.tag_performance(t.posts, t.bots, t.tag_names, period)
    assert get_rows_for_day(
        tags.daily_tag_performance(t.posts, t.bots, t.tag_names, days)
    ) == sorted_rows(by_tag)
    leaderboard = creators.top_creators(t.posts, t.bots, t.user_names, period)
    assert get_rows_for_day(
        creators.daily_top_creators(t.posts, t.bots, t.user_names, days)
    ) == sorted_rows(leaderboard)
    [counts] = rows(posting.post_counts(t.posts, t.bots, period))
    [new_posters] = rows(
        retention.first_time_posters(t.posts, t.bots, period, LOOKBACK_START)
    )
    daily_metrics = posting.daily_post_figures(
        t.posts, t.bots, LOOKBACK_START, days[-1]
    )
    assert get_rows_for_day(daily_metrics) == [counts + new_posters]
