"""Test the random-projection forest against a brute-force pairwise comparison."""

import numpy as np

from feedpulse.llm.embeddings import find_near_duplicate_vectors
from feedpulse.llm.forest import ForestConfig
from tests.llm.corpora import connected_component_ids
from tests.support import sorted_rows, make_df, rows

SCHEMA = "vec_id bigint, embedding array<double>, label int, node string, copies string"


def make_vectors_df(spark, records):
    return make_df(
        spark, SCHEMA, [(*record, "extra", None) for record in records]
    ).repartition(3)


def test_high_recall_without_false_or_duplicate_edges(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(700, 24))
    pairs = np.repeat(centroids, 2, axis=0) + rng.normal(size=(1400, 24)) * 0.13
    dense_cluster = centroids[0] + rng.normal(size=(120, 24)) * 0.02
    points = np.concatenate([pairs, dense_cluster, pairs[:30]])
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & ~np.eye(
        len(points), dtype=bool
    )

    vectors_df = make_vectors_df(
        spark, [(vec_id, point.tolist(), 0) for vec_id, point in enumerate(points)]
    )
    actual = np.array(
        sorted_rows(
            find_near_duplicate_vectors(
                vectors_df, forest=ForestConfig(leaf_size=16, sample_size=800)
            )
        )
    )
    ids, degrees, components, is_kept = actual.T
    assert np.all(degrees <= adjacency.sum(axis=1))
    assert degrees[30:1400].sum() >= 0.95 * adjacency[30:1400].sum() > 500
    assert np.all(degrees[1400:1520] >= 119)
    expected = np.array(connected_component_ids(ids.tolist(), adjacency.item))
    assert (
        np.all(expected[components] == expected)
        and np.mean(components == expected) >= 0.95
    )
    assert np.array_equal(is_kept, ids == components)


def test_invalid_vectors_are_isolated_and_clustering_is_transitive(spark):
    def unit_vector(degrees):
        return [float(np.cos(np.radians(degrees))), float(np.sin(np.radians(degrees)))]

    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 0.0]] * 2
    records = [
        *((100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)),
        *((n, unit_vector(10 * n), 1) for n in range(3)),
        (3, unit_vector(0), 2),
        (4, unit_vector(0), None),
        (5, unit_vector(0), None),
        (6, [1.0, 0.0, 0.0], 1),
        (7, [-1e300, 0.0], 1),
        (7, [-1e300, 0.0], 1),
        (None, [-1e-300, 0.0], 1),
        (None, unit_vector(90), 1),
    ]
    assert sorted_rows(
        find_near_duplicate_vectors(make_vectors_df(spark, records))
    ) == [
        (None, 0, None, True),
        (None, 2, 7, False),
        (0, 1, 0, True),
        (1, 2, 0, False),
        (2, 1, 0, False),
        *((n, 0, n, True) for n in range(3, 7)),
        *[(7, 2, 7, True)] * 2,
        *((100 + n, 0, 100 + n, True) for n in range(len(invalid_vectors))),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicate_vectors(make_vectors_df(spark, []))) == []
