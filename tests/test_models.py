"""Tests for model accuracy on held-out rows, data leakage and scoring coverage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from feedpulse.catalog import discover_queries
from feedpulse.defaults import MASTER_TAGS, POST_WEIGHTS
from feedpulse.models import (
    accounts,
    anomalies,
    engagement,
    recommendations,
    segments,
    titles,
)
from feedpulse.sources.tables import Tables
from tests.support import (
    query_duckdb,
    assert_same_rows,
    sorted_rows,
    make_df,
    post,
    rows,
    make_tables,
)


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def t(spark, sample):
    return Tables(spark, sample)


def held_out_auc(scored_rows):
    scores_by_label = {True: [], False: []}
    for _, label, held_out, score in scored_rows:
        if held_out:
            scores_by_label[label].append(score)
    margins = np.subtract.outer(scores_by_label[True], scores_by_label[False])
    return (np.sign(margins).mean() + 1) / 2


def last_column_by_id(df):
    return {row[0]: row[-1] for row in rows(df)}


def test_bot_classifier_meets_auc_threshold_without_label_leakage(t):
    audience_dfs = (t.user_followers, t.user_following)
    scored_df = accounts.bot_account_classifier(t.posts, t.bots, *audience_dfs)
    assert held_out_auc(rows(scored_df)) >= 0.85
    rescored_df = accounts.bot_account_classifier(
        t.posts, t.bots.where("user_id % 5 <> 0"), *audience_dfs
    )
    assert last_column_by_id(rescored_df) == pytest.approx(
        last_column_by_id(scored_df), abs=1e-6
    )


def test_uninstall_model_meets_auc_threshold_and_ignores_ids_and_null_counts(t):
    inputs = [t.posts, t.bots, t.uninstalled_users, t.user_followers, t.user_following]
    scored_df = accounts.uninstall_risk_model(*inputs)
    assert held_out_auc(rows(scored_df)) >= 0.8
    inputs[3:] = [counts_df.dropna() for counts_df in inputs[3:]]
    remapped_inputs = [df.withColumn("user_id", -col("user_id")) for df in inputs]
    expected = {-user: risk for user, risk in last_column_by_id(scored_df).items()}
    assert last_column_by_id(
        accounts.uninstall_risk_model(*remapped_inputs)
    ) == pytest.approx(expected, abs=1e-6)


def test_single_class_training_data_gives_constant_score(spark):
    t = make_tables(spark, posts=[post(1, user, None, None) for user in (3, 4, 5)])
    scored_df = accounts.bot_account_classifier(
        t.posts, t.bots, t.user_followers, t.user_following
    )
    assert last_column_by_id(scored_df) == {3: 0.0, 4: 0.0, 5: 0.0}


def test_engagement_model_beats_mean_baseline_without_target_leakage(t):
    scored_df = engagement.post_engagement_model(t.posts, t.bots, t.user_followers)
    _, held_out, actual, predicted = map(np.array, zip(*rows(scored_df)))
    error = np.linalg.norm((actual - predicted)[held_out])
    assert error <= 0.8 * np.linalg.norm(actual[held_out] - actual[~held_out].mean())

    perturbed_df = t.posts.withColumns(
        {
            name: expr(f"if(video_id % 5 = 0, 99 - {name}, {name})")
            for name in POST_WEIGHTS
        }
    )
    rescored_df = engagement.post_engagement_model(
        perturbed_df, t.bots, t.user_followers
    )
    assert last_column_by_id(rescored_df) == pytest.approx(
        last_column_by_id(scored_df), abs=1e-6
    )


def test_master_tag_classifier_meets_accuracy_threshold_without_label_leakage(t):
    scored_df = titles.video_master_tag_from_title(t.video_metrics)
    is_correct = [
        tag == predicted
        for _, tag, held_out, predicted in rows(scored_df)
        if held_out and tag
    ]
    assert np.mean(is_correct) >= 0.65
    masked_df = t.video_metrics.withColumn(
        "tags", expr("if(video_id % 5 = 0, NULL, tags)")
    )
    rescored_df = titles.video_master_tag_from_title(masked_df)
    assert last_column_by_id(rescored_df) == last_column_by_id(scored_df)


def test_tokenizer_normalizes_devanagari_spelling_variants(spark):
    title_df = make_df(spark, "title string", [("\u095bीरा, ज\u093cीरा! DAL 😀",)])
    assert rows(title_df.select(titles.tokenize_title(col("title")))) == [
        (["जीरा", "जीरा", "dal"],)
    ]


@pytest.mark.parametrize(
    "name, exact_columns, is_valid",
    [
        (
            "bot_account_classifier",
            "SELECT DISTINCT user_id, is_bot, user_id % 5 = 0 FROM read_posts",
            lambda score: 0 <= score <= 1,
        ),
        (
            "uninstall_risk_model",
            "SELECT DISTINCT user_id, user_id IN (FROM leavers), user_id % 5 = 0"
            " FROM creator_posts",
            lambda risk: 0 <= risk <= 1,
        ),
        (
            "post_engagement_model",
            "SELECT video_id, video_id % 5 = 0, ln(1 + greatest(max(points), 0))"
            " FROM read_posts WHERE NOT is_bot GROUP BY video_id",
            math.isfinite,
        ),
        (
            "video_master_tag_from_title",
            f"SELECT video_id, min(list_min(list_intersect(tags, {list(MASTER_TAGS)}))),"
            " video_id % 5 = 0 FROM video_metrics WHERE metric = 'VIEW' GROUP BY video_id",
            lambda tag: tag in MASTER_TAGS,
        ),
        (
            "interest_segments",
            f"SELECT nullif(array_to_string(list_sort(list_intersect(tags, {list(MASTER_TAGS)})),"
            " ','), ''), count(*) FROM read_interests GROUP BY ALL",
            lambda segment: segment in range(6),
        ),
    ],
    ids=lambda value: value if isinstance(value, str) and value.isidentifier() else "",
)
def test_models_score_every_edge_case_row(
    spark, awkward_folder, name, exact_columns, is_valid
):
    scored_rows = sorted_rows(discover_queries()[name](spark, str(awkward_folder)))
    expected = sorted_rows(
        [
            row
            for row in query_duckdb(awkward_folder, exact_columns)
            if row[0] is not None
        ]
    )
    assert_same_rows([row[:-1] for row in scored_rows], expected)
    assert all(is_valid(row[-1]) for row in scored_rows)


def test_segments_meet_explained_variance_threshold(t):
    tag_sets, weights, segment_ids = map(
        np.array, zip(*rows(segments.interest_segments(t.interests)))
    )
    points = np.array(
        [
            [str(tag) in tag_set.split(",") for tag in MASTER_TAGS]
            for tag_set in tag_sets
        ]
    )

    def sum_of_squares(mask):
        centroid = np.average(points[mask], axis=0, weights=weights[mask])
        return weights[mask] @ ((points[mask] - centroid) ** 2).sum(axis=1)

    assert sum(
        sum_of_squares(segment_ids == i) for i in range(6)
    ) <= 0.6 * sum_of_squares(segment_ids >= 0)


def test_segmentation_handles_fewer_tag_sets_than_segments(spark):
    t = make_tables(
        spark, interests=[("login", "[1, 99]"), ("anonymous", "1"), ("login", "[99]")]
    )
    assert rows(segments.interest_segments(t.interests)) == [("1", 2, 0)]


def get_recommended_and_used_tags(spark, data_dir):
    tag_usage_sql = """
        SELECT DISTINCT published < '2018-11-21', user_id, tag_id
        FROM post_tags JOIN tag_names USING (tag_id) WHERE user_id IS NOT NULL AND NOT is_bot
    """
    used_tags = defaultdict(lambda: defaultdict(set))
    recommended = defaultdict(list)
    for is_train, user, tag in query_duckdb(data_dir, tag_usage_sql):
        used_tags[is_train][user].add(tag)
    for user, rank, tag in sorted_rows(
        recommendations.creator_tag_recommendations_query(spark, data_dir)
    ):
        recommended[user].append(tag)
        assert rank == len(recommended[user])
    all_tags = {tag for tag, _ in query_duckdb(data_dir, "FROM tag_names")}
    assert recommended.keys() == used_tags[True].keys()
    for user, tags in recommended.items():
        unused_tags = all_tags - used_tags[True][user]
        assert (
            len(tags) == len(unused_tags.intersection(tags)) == min(5, len(unused_tags))
        )
    return recommended, used_tags[True], used_tags[False]


def test_recommendations_beat_popularity_baseline(spark, sample):
    recommended, train_tags, test_tags = get_recommended_and_used_tags(spark, sample)
    popular_tags = [
        tag
        for tag, _ in Counter(t for ts in train_tags.values() for t in ts).most_common()
    ]
    hits = sum(
        bool(test_tags[user].intersection(tags)) for user, tags in recommended.items()
    )
    baseline_hits = sum(
        bool(
            test_tags[user].intersection(
                [tag for tag in popular_tags if tag not in used_tags][:5]
            )
        )
        for user, used_tags in train_tags.items()
    )
    assert hits >= 1.5 * baseline_hits > 0


def test_recommendations_fall_back_to_remaining_unused_tags(spark):
    tags_by_user = {11: "[1,2,3,4,5,99]", 12: "[2]", 13: "[1,2,3,4,5,6,7]", 14: "[99]"}
    posts = [post(1, user, "2018-11-01", tags) for user, tags in tags_by_user.items()]
    t = make_tables(spark, posts=posts, tag_names=[(tag, None) for tag in range(1, 9)])
    result_df = recommendations.recommend_creator_tags(
        t.posts, t.bots, t.tag_names, date(2018, 11, 2)
    )
    expected = {11: [6, 7, 8], 12: [1, 3, 4, 5, 6], 13: [8]}
    assert sorted_rows(result_df) == [
        (u, rank, tag) for u in expected for rank, tag in enumerate(expected[u], 1)
    ]


def test_flags_injected_anomalies_but_not_steady_growth(spark):
    rng = random.Random(0)
    start_date = date(2018, 10, 1)
    posts = []
    injected_counts = {(1, 20): 200, (2, 25): 0}
    viral_key = (3, 15)
    for tag in (1, 2, 3):
        for day in range(40):
            baseline_count = int(rng.gauss(30 * 1.03**day, 3))
            for i in range(injected_counts.get((tag, day), baseline_count)):
                views = (
                    50_000 if (tag, day, i) == (*viral_key, 0) else rng.randint(5, 40)
                )
                published_at = f"{start_date + timedelta(day)} 12:00"
                posts.append(
                    post(len(posts), 5, published_at, f"[{tag}]", (views, None, 0, 0))
                )
    t = make_tables(spark, posts=posts, tag_names=[(tag, None) for tag in (1, 2, 3, 4)])
    scored_rows = anomalies.detect_daily_anomalies(
        t.posts, t.bots, t.tag_names, start_date, start_date + timedelta(39)
    ).collect()
    flagged = {
        (r.tag_id, (r.report_date - start_date).days): r
        for r in scored_rows
        if r.is_anomaly
    }
    assert len(scored_rows) == 4 * 40
    assert flagged.keys() == {*injected_counts, viral_key}
    assert flagged[1, 20].posts_score > 4 and flagged[2, 25].posts_score < -4
    assert abs(flagged[viral_key].posts_score) < 4 < flagged[viral_key].engagement_score
