"""Tests for word n-gram and byte substring deduplication against a brute-force reference."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import spark_partition_id

from feedpulse.llm import exchange
from feedpulse.llm.repeated_bytes import remove_repeated_bytes
from feedpulse.llm.repeated_windows import remove_repeated_windows
from tests.llm.corpora import (
    documents,
    random_text,
    make_skewed_df,
    with_edge_case_rows,
    split_words,
)
from tests.support import sorted_rows, configured, rows


def corpus():
    passage = random_text(120, "passage")
    line = random_text(22, "line")
    return with_edge_case_rows(
        [
            passage,
            *(
                f"{random_text(40, n)} {passage}\n{random_text(30, -n)}"
                for n in range(1, 30)
            ),
            *(
                f"{random_text(90, n)} {line} {random_text(90, -n)}"
                for n in range(30, 50)
            ),
            f"{random_text(50, 'a')}  \t".join(["", "x ", "y "]),
            "echo " * 300,
            "é" * 450,
            f"{random_text(30_000, 'long')} {passage[:450]}",
            random_text(200, "clean"),
        ]
    )


def repeated_window_masks(sequences, window_size):
    """Yield a boolean mask per sequence, marking items in any window that occurs more than once."""
    windows_by_sequence = [
        [
            seq[start : start + window_size]
            for start in range(len(seq) - window_size + 1)
        ]
        for seq in sequences
    ]
    counts = Counter(window for windows in windows_by_sequence for window in windows)
    for sequence, windows in zip(sequences, windows_by_sequence):
        mask = [False] * len(sequence)
        for start, window in enumerate(windows):
            if counts[window] > 1:
                mask[start : start + window_size] = [True] * window_size
        yield mask


def expected(records, sequences, window_size):
    expected_rows = []
    for (doc_id, _), sequence, mask in zip(
        records, sequences, repeated_window_masks(sequences, window_size)
    ):
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(mask)), mask.__getitem__)
            if is_removed
        ]
        retained = [item for item, is_removed in zip(sequence, mask) if not is_removed]
        expected_rows.append(
            (doc_id, len(mask), sum(mask), [(r[0], r[-1] + 1) for r in runs], retained)
        )
    return sorted_rows(expected_rows)


@pytest.mark.parametrize(
    ("window", "most_cells"), [(35, 4096), (2, 4)], ids=["direct", "relayed"]
)
def test_word_windows_match_brute_force(spark, monkeypatch, window, most_cells):
    monkeypatch.setattr(exchange, "_MOST_CELLS", most_cells)
    records = corpus()
    result = remove_repeated_windows(
        documents(spark, records), window, block_bytes=10_000
    )
    actual = rows(result, "doc_id", "n_words", "n_removed", "removed", "text")
    sequences = [tuple(split_words(text)) for _, text in records]
    assert sorted_rows([(*row[:4], split_words(row[4])) for row in actual]) == expected(
        records, sequences, window
    )


def test_word_removal_preserves_whitespace_and_never_spans_documents(spark):
    records = [
        (1, "keep\tthis a b c\nand  this"),
        (2, "a  b\nc"),
        (3, "x y"),
        (4, "z"),
        (5, "x y z"),
    ]
    assert sorted_rows(
        remove_repeated_windows(documents(spark, records), 3), "doc_id", "text"
    ) == [
        (1, "keep\tthis and  this"),
        (2, ""),
        *records[2:],
    ]


@pytest.mark.parametrize(
    ("window", "shard_bytes"),
    [(400, 1 << 18), (400, 500), (14, 300)],
    ids=["calm", "crowded", "short"],
)
def test_byte_strings_match_brute_force(spark, window, shard_bytes):
    rng = random.Random(3)
    random_records = [(100 + n, "".join(rng.choices("ab", k=90))) for n in range(12)]
    records = (
        corpus() if window == 400 else with_edge_case_rows(["x" * 30]) + random_records
    )
    result = remove_repeated_bytes(
        documents(spark, records), window, shard_bytes, block_bytes=20_000
    )
    actual = rows(result, "doc_id", "n_bytes", "n_removed", "removed", "kept")
    sequences = [(text or "").encode() for _, text in records]
    assert sorted_rows([(*row[:4], list(row[4])) for row in actual]) == expected(
        records, sequences, window
    )


def test_splitting_multibyte_character_preserves_valid_text_and_other_columns(spark):
    records = [(1, "A shared run é1"), (2, "B shared run è2"), (3, None), (4, "other")]
    result = remove_repeated_bytes(documents(spark, records), min_length=10)
    assert sorted_rows(result, "doc_id", "text", "kept", "block") == [
        (1, "A1", b"A\xa91", "extra"),
        (2, "B2", b"B\xa82", "extra"),
        (3, None, b"", "extra"),
        (4, "other", b"other", "extra"),
    ]


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    docs = make_skewed_df(spark, random_text(120, "hot"), 4000)
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        actual = rows(
            remove_repeated_bytes(docs), "doc_id", "text", spark_partition_id()
        )
    unique_rows = [(n, str(n)) for n in range(1, 4000, 2)]
    assert sorted_rows([row[:2] for row in actual]) == [(None, "")] * 2000 + unique_rows
    assert max(Counter(row[2] for row in actual).values()) < 0.25 * len(actual)


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert rows(remove(documents(spark, []))) == []
