"""Test the grouped prefix-filter join against a brute-force pairwise comparison."""

import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from feedpulse.llm import jaccard
from feedpulse.llm.jaccard import (
    drop_similar_documents,
    cluster_similar_documents,
    similarity_join,
)
from feedpulse.llm.shingles import shingle_sets
from tests.llm.corpora import (
    documents,
    replace_random_words,
    connected_component_ids,
    ascii_lower,
    random_text,
    make_skewed_df,
    with_edge_case_rows,
    split_words,
)
from tests.support import sorted_rows, configured, rows


def shingles(text, width):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_clusters(records, width, threshold):
    def is_similar(i, j):
        intersection_size = len(sets[i] & sets[j])
        union_size = len(sets[i] | sets[j])
        return (
            union_size > 0
            and intersection_size >= Fraction(str(threshold)) * union_size
        )

    ids = [doc_id for doc_id, _ in records]
    sets = [shingles(text, width) for _, text in records]
    return sorted_rows(
        list(zip(ids, map(len, sets), connected_component_ids(ids, is_similar)))
    )


@pytest.fixture
def verified_counts(monkeypatch):
    """Record the number of candidate pairs and verified matches in each pass of the join."""
    counts = []
    original_verified = jaccard._GroupJoin.verified

    def verified_spy(join, candidates_df):
        matches_df = original_verified(join, candidates_df)
        counts.append((candidates_df.count(), matches_df.count()))
        return matches_df

    monkeypatch.setattr(jaccard._GroupJoin, "verified", verified_spy)
    return counts


def test_duplicates_chains_ties_and_edge_cases_match_brute_force(spark):
    original = random_text(200, 1)
    long_text = random_text(20_000, 2)
    chain_words = split_words(random_text(400, 3))
    tie_words = [f"t{n}" for n in range(23)]
    records = with_edge_case_rows(
        [
            original,
            original.replace("a", "A"),
            original.replace("é", "É"),
            *(replace_random_words(original, n % 7, n) for n in range(20)),
            *(" ".join(chain_words[start : start + 100]) for start in range(0, 120, 6)),
            long_text,
            replace_random_words(long_text, 300, 4),
            " ".join(tie_words),
            " ".join(tie_words[:20]),
            " ".join(tie_words[4:]),
            "two words",
            "TWO\nwords",
            "words two",
        ]
    )
    result_df = cluster_similar_documents(
        documents(spark, records), 4, 0.85, block_bytes=20_000
    )
    assert sorted_rows(result_df) == brute_force_clusters(records, 4, 0.85)


def test_tiled_pass_finds_matches_missed_by_pivots(spark, monkeypatch, verified_counts):
    monkeypatch.setattr(jaccard, "_TILE", 3)
    records = [(n, random_text(9, n, vocabulary=14)) for n in range(150)]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = cluster_similar_documents(documents(spark, records), 1, 0.8)
    assert sorted_rows(result_df) == brute_force_clusters(records, 1, 0.8)
    assert verified_counts[1][1] > 0


def test_large_near_duplicate_cluster_is_deduplicated_with_linear_comparisons(
    spark, verified_counts
):
    original = random_text(300, 5)
    unrelated = random_text(50, 6)
    near_duplicates = [
        (n, replace_random_words(original, 1, n)) for n in range(10, 610)
    ]
    docs_df = documents(
        spark,
        [
            *near_duplicates,
            (None, original),
            (1, unrelated),
            (1, unrelated),
            (2, None),
            (3, ""),
        ],
    )
    deduped_df = drop_similar_documents(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted_rows(deduped_df, "doc_id", "text") == [
        (1, unrelated),
        (2, None),
        (3, ""),
        near_duplicates[0],
    ]
    assert sum(n_pairs for n_pairs, _ in verified_counts) < 10 * len(near_duplicates)


def test_duplicate_rows_are_dropped_before_shuffling_text(spark, monkeypatch):
    def shingle_sets_spy(texts_df, width):
        input_dfs.append(texts_df)
        return shingle_sets(texts_df, width)

    input_dfs, text = [], random_text(120, "hot")
    monkeypatch.setattr(jaccard, "shingle_sets", shingle_sets_spy)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_similar_documents(make_skewed_df(spark, text, 600))
        plans = [
            df._jdf.queryExecution().executedPlan().toString()
            for df in (*input_dfs, deduped_df)
        ]
        assert sorted_rows(deduped_df) == [
            (None, text),
            *((n, str(n)) for n in range(1, 600, 2)),
        ]
    for plan in plans:
        assert re.search(r"Exchange hashpartitioning\(key.*\n.*partial_first", plan)
        assert plan.count("Exchange") == 2


def test_similarity_join_returns_all_class_pairs_and_per_row_match_counts(
    spark, monkeypatch
):
    def nulls_last(doc_id):
        return doc_id is None, doc_id

    def is_similar(left, right):
        return bool(left) and 5 * len(left & right) >= 4 * len(left | right)

    monkeypatch.setattr(jaccard, "_TILE", 3)
    original = random_text(200, 7)
    texts = [original, original, *(f"{original} tail{n}" for n in range(10))]
    records = with_edge_case_rows(
        [*texts, *(random_text(9, n, vocabulary=12) for n in range(120))]
    )
    sets = [shingles(text, 1) for _, text in records]
    ids_by_set = defaultdict(list)
    for (doc_id, _), shingle_set in zip(records, sets):
        ids_by_set[shingle_set].append(doc_id)
    class_ids = {
        shingle_set: min(ids_by_set[shingle_set], key=nulls_last)
        for shingle_set in ids_by_set
        if shingle_set
    }
    sorted_sets = sorted(
        class_ids, key=lambda shingle_set: nulls_last(class_ids[shingle_set])
    )
    expected_pairs = [
        (
            class_ids[left],
            class_ids[right],
            len(left & right),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(sorted_sets, 2)
        if is_similar(left, right)
    ]
    expected_members = [
        (
            doc_id,
            len(shingle_set),
            class_ids.get(shingle_set, doc_id),
            sum(is_similar(shingle_set, s) for s in sets) - bool(shingle_set),
        )
        for (doc_id, _), shingle_set in zip(records, sets)
    ]
    result = similarity_join(documents(spark, records), 1, 0.8)
    assert sorted_rows(result.pairs) == sorted_rows(expected_pairs)
    assert sorted_rows(result.members) == sorted_rows(expected_members)


def test_empty_input_returns_no_rows(spark):
    assert rows(cluster_similar_documents(documents(spark, []))) == []
    assert list(map(rows, similarity_join(documents(spark, [])))) == [[], []]
