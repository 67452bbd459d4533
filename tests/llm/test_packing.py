"""Test optimal length bucketing and batch packing within each bucket."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from feedpulse.llm import packing
from feedpulse.llm.packing import fill_batches, find_optimal_boundaries, plan_batches
from tests.support import sorted_rows, make_df, rows

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint, salt string, rank string"
TOKENS_SCHEMA = "doc_id bigint, piece_ids array<int>, row string"


def lengths(spark, records):
    return make_df(
        spark, LENGTHS_SCHEMA, [(*record, "extra", None) for record in records]
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 50), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    def total_padded_size(boundaries):
        return sum(
            n * min(b for b in boundaries if b >= size) for size, n in histogram.items()
        )

    *shorter_lengths, max_length = sorted(histogram)
    candidates = [
        (*subset, max_length)
        for n in range(n_buckets)
        for subset in combinations(shorter_lengths, n)
    ]
    optimal = find_optimal_boundaries(histogram, n_buckets)
    assert len(optimal) <= n_buckets and total_padded_size(optimal) == min(
        map(total_padded_size, candidates)
    )


def test_plan_assigns_each_token_once_to_full_batches_within_budget(spark):
    rng = random.Random(1)
    records = [(n, rng.choice([7, rng.randrange(1, 80)])) for n in range(400)]
    records += [
        (400, 5000),
        (401, 64),
        (401, 64),
        (None, 9),
        (402, 0),
        (403, None),
        (404, -3),
    ]
    lengths_df = lengths(spark, records)
    plan_rows = plan_batches(
        lengths_df.repartition(5), max_length=64, n_buckets=4, token_budget=256
    ).collect()

    expected_chunks = [
        (doc_id, start, min(64, size - start))
        for doc_id, size in records
        for start in range(0, size or 0, 64)
    ]
    assert sorted_rows([tuple(row)[:3] for row in plan_rows]) == sorted_rows(
        expected_chunks
    )
    boundaries = find_optimal_boundaries(
        Counter(size for _, _, size in expected_chunks), 4
    )
    batches = defaultdict(list)
    for row in plan_rows:
        assert row.padded_length == min(b for b in boundaries if b >= row.n_tokens)
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, padded_length), slots in batches.items():
        is_last = (batch_id + 1, padded_length) not in batches
        assert (
            sorted(slots)
            == list(range(256 // padded_length))[: len(slots) if is_last else None]
        )
    assert sorted_rows(plan_batches(lengths_df, 64, 4, 256)) == sorted_rows(
        list(map(tuple, plan_rows))
    )


def test_fill_batches_returns_padded_matrices(spark):
    tokens_df = make_df(
        spark,
        "doc_id bigint, piece_ids array<int>",
        [(1, [1, 2, 3, 4, 5]), (2, [6, 7, 8])],
    )
    plan_df = plan_batches(
        lengths(spark, [(1, 5), (2, 3)]), max_length=4, n_buckets=2, token_budget=8
    )
    batches = {
        batch_id: sorted(matrix)
        for batch_id, matrix in rows(fill_batches(plan_df, tokens_df, pad_id=-1))
    }
    assert batches == {0: [[5]], 1: [[1, 2, 3, 4], [6, 7, 8, -1]]}


def test_null_and_duplicate_ids_fill_one_slot_per_chunk(spark):
    records = [(None, [n, n + 1]) for n in range(10, 70, 2)]
    records += [
        (1, [1, 2, 3, 4, 5]),
        (1, [6, 7, 8, 9, 1]),
        (1, [2]),
        (2, [3]),
        (2, [3]),
    ]
    records += [(3, []), (4, None), (5, list(range(100, 5100)))]
    plan_df = plan_batches(
        lengths(spark, [(doc_id, len(ids or [])) for doc_id, ids in records]), 4, 2, 16
    )
    batches = dict(
        rows(
            fill_batches(
                plan_df, make_df(spark, TOKENS_SCHEMA, [(*r, "extra") for r in records])
            )
        )
    )

    actual_chunks = []
    for doc_id, start, n_tokens, padded_length, batch_id, slot in rows(plan_df):
        ids = list(batches[batch_id][slot])
        assert ids[n_tokens:] == [0] * (padded_length - n_tokens)
        actual_chunks.append((doc_id, start, *ids[:n_tokens]))
    expected_chunks = [
        (doc_id, start, *ids[start : start + 4])
        for doc_id, ids in records
        for start in range(0, len(ids or []), 4)
    ]
    assert Counter(actual_chunks) == Counter(expected_chunks)
    assert sum(map(len, batches.values())) == len(expected_chunks)


def test_duplicate_rows_are_salted_to_avoid_skew_when_ranking(spark, monkeypatch):
    def sliced_spy(sequences_df, n_sequences):
        salted_df = original_sliced(sequences_df, n_sequences)
        rows_per_salt.extend(
            count for _, count in rows(salted_df.groupBy("salt").count())
        )
        return salted_df

    rows_per_salt = []
    original_sliced = packing._sliced
    monkeypatch.setattr(packing, "_sliced", sliced_spy)
    monkeypatch.setattr(packing, "_COPIES_PER_RUN", 300)
    plan_df = plan_batches(
        lengths(spark, [(None, 8)] * 2500), max_length=8, token_budget=80
    )
    assert sorted_rows(plan_df, "batch_id", "slot") == [
        divmod(n, 10) for n in range(2500)
    ]
    assert max(rows_per_salt) < 100


def test_empty_input_returns_no_rows(spark):
    plan_df = plan_batches(lengths(spark, []))
    assert (
        rows(plan_df)
        == rows(fill_batches(plan_df, make_df(spark, TOKENS_SCHEMA, [])))
        == []
    )
