"""Tests comparing the shared operators with brute-force reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedpulse import scratch
from feedpulse.operators import similarity
from feedpulse.operators.distributions import exact_median, with_cumulative_counts
from feedpulse.operators.frames import combine_single_rows
from feedpulse.operators.graphs import connected_components, find_nearest_sources
from feedpulse.operators.itemsets import find_frequent_itemsets
from feedpulse.operators.similarity import find_similar_sets
from feedpulse.operators.skew import with_group_minimum
from feedpulse.plans.networks import similar_creators_query
from tests.support import query_duckdb, sorted_rows, make_df, rows

EDGES_SCHEMA = "a bigint, b bigint"
SET_ITEMS_SCHEMA = "id bigint, item bigint"

fast_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)
long_values = (
    st.integers(-3, 3) | st.integers(10**6, 10**6 + 9) | st.integers(-(2**62), 2**62)
)


@fast_settings
@given(
    st.lists(
        st.tuples(st.sampled_from([None, "a"]), st.none() | long_values), min_size=1
    )
)
def test_cumulative_counts_and_exact_median(spark, records):
    counts_df = make_df(spark, "g string, x bigint", records).groupBy("g", "x").count()
    cumulative_df = with_cumulative_counts(counts_df, "x", "count", by=["g"])
    group_values = {
        group: [x for g, x in records if g == group and x is not None]
        for group, _ in records
    }
    for group, value, _, cumulative_count, total_count in rows(
        cumulative_df.where("x IS NOT NULL")
    ):
        assert cumulative_count == sum(x <= value for x in group_values[group])
        assert total_count == len(group_values[group])
    medians = {
        g: pytest.approx(statistics.median(xs)) if xs else None
        for g, xs in group_values.items()
    }
    assert dict(rows(cumulative_df.groupBy("g").agg(exact_median("x")))) == medians


def test_group_minimum_is_applied_to_all_rows_of_skewed_group(spark):
    records = [("hot", n) for n in range(5, 3000)] + [("cold", 9), ("cold", 9)]
    result_df = with_group_minimum(
        make_df(spark, "g string, x bigint", records), ["g"], "x", "least"
    )
    assert sorted_rows(result_df) == sorted_rows(
        [(g, x, 5 if g == "hot" else 9) for g, x in records]
    )


def test_combine_single_rows_fills_empty_input_with_null(spark):
    combined_df = combine_single_rows(
        make_df(spark, "a bigint", [(1,)]), make_df(spark, "b double", [])
    )
    assert rows(combined_df) == [(1, None)]


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    shuffled = random.Random(0).sample(range(1000, 1600), 600)
    groups = [list(range(400)), shuffled, [-5, -6, -7, -5], [2**62, 2**62 + 1]]
    star = [(5000, leaf) for leaf in range(5001, 5500)]
    edges = [edge for group in groups for edge in pairwise(group)] + star + star[:9]
    nodes_by_component = defaultdict(list)
    for node, component in sorted_rows(
        connected_components(make_df(spark, EDGES_SCHEMA, edges))
    ):
        nodes_by_component[component].append(node)
    expected = [sorted(set(group)) for group in [*groups, range(5000, 5500)]]
    assert sorted(nodes_by_component.values()) == sorted(expected)


@pytest.mark.parametrize("length", [3, 4, 9])
def test_nearest_sources_along_chain(spark, length):
    chain = [2, *range(101, 100 + 2 * length), 1]
    edges_df = make_df(spark, EDGES_SCHEMA, [*pairwise(chain), (500, 501)])
    nearest_df = find_nearest_sources(
        edges_df, make_df(spark, "node bigint", [(1,), (2,), (3,)])
    )
    expected = [
        (node, *min((index, 2), (2 * length - index, 1)))
        for index, node in enumerate(chain)
    ]
    assert sorted_rows(nearest_df, "node", "hops", "source") == sorted_rows(
        [*expected, (3, 0, 3)]
    )


def test_finds_frequent_itemsets_of_any_size(spark):
    rng = random.Random(3)
    baskets = Counter(
        tuple(sorted(rng.sample(range(9), rng.randint(1, 5)))) for _ in range(200)
    )
    baskets[tuple(range(3, 10))] = 100
    support_counts = Counter()
    for basket, n in baskets.items():
        for size in range(1, len(basket) + 1):
            support_counts.update(dict.fromkeys(combinations(basket, size), n))
    df = make_df(spark, "tags array<bigint>, n_rows bigint", baskets.items())
    actual = {tuple(tags): n for tags, n, _ in rows(find_frequent_itemsets(df, 0.05))}
    assert actual == {itemset: n for itemset, n in support_counts.items() if n >= 15}


def test_min_support_threshold_is_inclusive(spark):
    # In floating point, 0.01 * 700 is slightly greater than 7.
    df = make_df(
        spark, "tags array<bigint>, n_rows bigint", [([1], 687), ([2], 7), ([3], 6)]
    )
    assert sorted_rows(find_frequent_itemsets(df, 0.01), "tags") == [([1],), ([2],)]


def assert_precision_and_recall(pairs, sets, min_recall=1.0, k=5):
    neighbors = defaultdict(dict)
    for (a, items_a), (b, items_b) in combinations(sets.items(), 2):
        n_shared, n_union = len(items_a & items_b), len(items_a | items_b)
        if 2 * n_shared >= n_union:
            neighbors[a][b] = neighbors[b][a] = (n_shared, n_shared / n_union)
    assert all(
        neighbors[a].get(b) == (n_shared, jaccard) for a, b, n_shared, jaccard in pairs
    )
    assert len(set(pairs)) == len(pairs)
    assert max(Counter(a for a, *_ in pairs).values()) <= k
    assert len(pairs) >= min_recall * sum(
        min(k, len(matches)) for matches in neighbors.values()
    )


def test_similar_sets_with_many_duplicates_and_near_duplicates(spark):
    rng = random.Random(5)
    sets = [set(range(8)) for _ in range(400)]
    sets += [{*range(20, 28), 1000 + n} for n in range(400)]
    # Common items put these sets in large buckets, but each set has exactly one true match.
    sets += [
        {40, 41, 42, *range(5000 + n // 2 * 2, 5002 + n // 2 * 2), -n}
        for n in range(400)
    ]
    sets += [set(rng.sample(range(100, 125), 6)) for _ in range(200)]
    df = make_df(
        spark,
        SET_ITEMS_SCHEMA,
        [(n, item) for n, items in enumerate(sets) for item in items],
    )
    assert_precision_and_recall(
        rows(find_similar_sets(df, 0.5, 5)), dict(enumerate(sets))
    )


def test_comparison_count_is_subquadratic_with_frequent_items(spark, monkeypatch):
    def count_comparisons(entries):
        comparisons[-1] += original_fn(entries).count()
        return original_fn(entries)

    rng = random.Random(6)
    comparisons = []
    original_fn = similarity.meetings
    monkeypatch.setattr(similarity, "meetings", count_comparisons)
    for n_sets in (5000, 20_000):
        sets = ([1, 2, 3, *rng.sample(range(4, 404), 7)] for _ in range(n_sets))
        comparisons.append(0)
        set_items = [(n, item) for n, items in enumerate(sets) for item in items]
        find_similar_sets(make_df(spark, SET_ITEMS_SCHEMA, set_items), 0.5, 5)
    assert comparisons[1] < min(2.5**2 * comparisons[0], 200 * n_sets), comparisons


def test_similarity_scratch_tables_do_not_exceed_input_row_count(spark, monkeypatch):
    def write_and_check_size(df, path):
        stored_df = original_write(df, path)
        assert stored_df.count() <= len(set_items)
        return stored_df

    rng = random.Random(7)
    original_write = scratch.written
    topics = [range(start, start + 40) for start in (0, 30, 60)]
    sets = {
        n: set(rng.sample(rng.choice(topics), rng.randint(5, 30))) for n in range(600)
    }
    set_items = [(n, item) for n, items in sets.items() for item in items]
    monkeypatch.setattr(scratch, "written", write_and_check_size)
    pairs = rows(find_similar_sets(make_df(spark, SET_ITEMS_SCHEMA, set_items), 0.5, 5))
    assert_precision_and_recall(pairs, sets, 0.95)


def test_bucket_truncation_and_splitting_keep_all_pairs_with_a_small_set(
    spark, monkeypatch
):
    limits = {"_CELL_SIZE": 8, "_FIRST_REACH": 1, "_ENTRY_COST": 2, "_LANE_SIZE": 4}
    for name, value in limits.items():
        monkeypatch.setattr(similarity, name, value)
    rng = random.Random(8)
    sets = {n: set(rng.sample(range(30), rng.randint(1, 22))) for n in range(500)}
    # These sets add more distinct items than the bitmask can represent.
    sets |= {-n: set(range(100 + 3 * n, 109 + 3 * n)) for n in range(1, 250)}
    df = make_df(
        spark,
        SET_ITEMS_SCHEMA,
        [(n, item) for n, items in sets.items() for item in items],
    )
    pairs = rows(find_similar_sets(df, 0.5, len(sets)))
    assert_precision_and_recall(pairs, sets, 0.95, k=len(sets))
    assert {(a, b) for a, b, *_ in pairs} >= {
        (a, b)
        for (a, items_a), (b, items_b) in permutations(sets.items(), 2)
        if min(len(items_a), len(items_b)) < 12
        and 2 * len(items_a & items_b) >= len(items_a | items_b)
    }


def test_similar_creators(spark, data_root, awkward_folder):
    profiles_sql = """
        SELECT user_id, list(DISTINCT tag_id) AS profile FROM post_tags
        WHERE user_id IS NOT NULL AND NOT is_bot GROUP BY user_id HAVING len(profile) >= 5
    """
    for data_dir in (data_root / "sf0.01", awkward_folder):
        sets = {user: set(tags) for user, tags in query_duckdb(data_dir, profiles_sql)}
        assert_precision_and_recall(
            rows(similar_creators_query(spark, str(data_dir))), sets, 0.95
        )
