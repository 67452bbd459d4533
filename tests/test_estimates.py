"""Tests that approximate aggregates stay within their stated error bounds."""

from datetime import date

import pytest
from pyspark.sql.functions import expr

from feedpulse.jobs import summaries
from feedpulse.plans import estimates
from tests.support import query_duckdb, configured, post, rows, make_tables


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward_folder):
    return str(data_root / "sf0.1" if request.param == "sample" else awkward_folder)


def assert_counts_close(approx_rows, exact_rows):
    estimates_by_key = {tuple(key): (n_posts, n) for *key, n_posts, n in approx_rows}
    assert len(approx_rows) == len(exact_rows)
    for *key, n_posts, n in exact_rows:
        assert estimates_by_key[tuple(key)] == (
            n_posts,
            pytest.approx(n, rel=0.05, abs=min(n, 2)),
        )


def assert_near_quantile(estimate, values, p):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (p + 0.005) * len(values) + 1
    assert sum(value <= estimate for value in values) >= (p - 0.005) * len(values) - 1


def test_creators_per_tag(spark, folder):
    exact_sql = """
        SELECT tag_id, count(user_id), count(DISTINCT user_id)
        FROM tag_names LEFT JOIN (FROM post_tags WHERE NOT is_bot) USING (tag_id) GROUP BY tag_id
    """
    approx_rows = rows(estimates.approx_creators_per_tag_query(spark, folder))
    assert_counts_close(approx_rows, query_duckdb(folder, exact_sql))


def test_creators_per_day_week_and_month(spark, folder):
    exact_sql = """
        SELECT grain, date_trunc(grain, published)::DATE, count(*), count(DISTINCT user_id)
        FROM (SELECT unnest(['day', 'week', 'month']) AS grain, * FROM creator_posts)
        WHERE published IS NOT NULL GROUP BY ALL
    """
    approx_rows = rows(summaries.approx_active_creators_rollup_query(spark, folder))
    assert_counts_close(approx_rows, query_duckdb(folder, exact_sql))


def test_late_posts_merge_idempotently_and_only_rebuild_overwrites_daily_summary(
    spark, out
):
    def store_and_get_weekly_counts(batch_id, day, users, rebuild=False):
        tables = make_tables(spark, posts=[post(1, user, day) for user in users])
        summaries_df = summaries.store_daily_summaries(
            tables.posts, tables.bots, out, batch_id, rebuild
        )
        [weekly_row] = rows(
            summaries.active_creators_rollup(summaries_df).where("grain = 'week'")
        )
        assert weekly_row[1] == date(2018, 11, 5)
        return weekly_row[2:]

    assert store_and_get_weekly_counts(0, "2018-11-05", [5, 6] * 25) == (50, 2)
    assert (
        store_and_get_weekly_counts(1, "2018-11-05", [9])
        == store_and_get_weekly_counts(1, "2018-11-05", [9])
        == (51, 3)
    )
    assert store_and_get_weekly_counts(2, "2018-11-06", [6, 7]) == (53, 4)
    assert store_and_get_weekly_counts(3, "2018-11-05", [7], rebuild=True) == (3, 2)


def test_audience_quantiles(spark, folder):
    exact_sql = """
        SELECT kind, list(n) FROM (
            SELECT 'followers' AS kind, follower_count AS n FROM active_followers
            UNION ALL SELECT 'following', following_count FROM active_following
        ) WHERE n IS NOT NULL GROUP BY kind
    """
    values = dict(query_duckdb(folder, exact_sql))
    approx_rows = rows(estimates.approx_audience_quantiles_query(spark, folder))
    assert {row[:2] for row in approx_rows} == {
        (k, pct) for k in values for pct in (25, 50, 75, 90, 99)
    }
    for kind, pct, n_users, estimate in approx_rows:
        assert n_users == len(values[kind])
        assert_near_quantile(estimate, values[kind], pct / 100)


def test_engagement_quantiles(spark, folder):
    exact_sql = """
        SELECT tag_id, list(points)
        FROM (SELECT unnest(list_distinct(tags)) AS tag_id, points FROM read_posts WHERE NOT is_bot)
        JOIN tag_names USING (tag_id) GROUP BY tag_id
    """
    values = dict(query_duckdb(folder, exact_sql))
    approx_rows = rows(
        estimates.approx_engagement_quantiles_by_tag_query(spark, folder)
    )
    assert sorted(row[:2] for row in approx_rows) == sorted(
        (tag, len(v)) for tag, v in values.items()
    )
    for tag, _, *quantiles in approx_rows:
        for estimate, p in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert_near_quantile(estimate, values[tag], p)


def assert_heavy_posters(approx_rows, exact_counts, total):
    estimates_by_user = {user: estimate for user, _, estimate in approx_rows}
    assert {
        user for user, n in exact_counts.items() if n >= 0.001 * total
    } <= estimates_by_user.keys()
    for user, estimate in estimates_by_user.items():
        assert (
            exact_counts[user] >= 0.0005 * total >= abs(estimate - exact_counts[user])
        )


def test_heavy_posters(spark, folder):
    exact_rows = query_duckdb(
        folder, "SELECT user_id, is_bot, count(user_id) FROM read_posts GROUP BY ALL"
    )
    exact_counts = {user: n for user, _, n in exact_rows}
    approx_rows = rows(estimates.approx_heavy_posters_query(spark, folder))
    assert_heavy_posters(approx_rows, exact_counts, sum(exact_counts.values()))
    assert {row[:2] for row in approx_rows} <= {row[:2] for row in exact_rows}


def test_heavy_posters_when_cardinality_exceeds_sketch_capacity(spark):
    # 100 accounts are exactly at the threshold, 400 just under half of it, and the rest post once.
    user_id_expr = "CASE WHEN id < 100000 THEN id % 100 WHEN id < 299600 THEN 100 + id % 400 ELSE id END"
    posts_df = (
        spark.range(1_000_000)
        .select(expr(user_id_expr).alias("user_id"))
        .repartition(5)
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        approx_rows = rows(
            estimates.approx_heavy_posters(posts_df, make_tables(spark).bots)
        )
    assert_heavy_posters(
        approx_rows, {n: 1000 if n < 100 else 499 for n in range(500)}, 1_000_000
    )
