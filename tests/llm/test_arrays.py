"""Test the executor-side array helpers, segmentation and run-length index against their definitions."""

from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from feedpulse.llm.arrays import RollingHash, find_unique_rows
from feedpulse.llm.run_index import RunIndex
from feedpulse.llm.segments import split_into_segments

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abab" * 5]), max_size=12
).map(b"".join)
uint64_values = st.sampled_from([0, 1, 5, 2**31, 2**40, 2**63, 2**64 - 1])
thorough_settings = settings(deadline=None, max_examples=150, database=None)


@thorough_settings
@given(st.lists(st.tuples(uint64_values, uint64_values, uint64_values)))
def test_find_unique_rows_is_exact_across_uint64_range(rows):
    first_indices, ranks = find_unique_rows(np.array(rows, np.uint64).reshape(-1, 3).T)
    unique_rows = sorted(set(rows))
    assert [rows[i] for i in first_indices] == unique_rows
    assert [unique_rows[rank] for rank in ranks] == rows


def test_rolling_hash_depends_on_content_not_position():
    values = np.random.default_rng(1).integers(0, 2, 5000).astype(np.uint8)
    starts = np.arange(len(values) - 9)
    hashes = RollingHash(values).between(starts, starts + 10)
    windows = [values[start : start + 10].tobytes() for start in starts]
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


@thorough_settings
@given(st.lists(st.tuples(repetitive_bytes, st.integers(1, 2)), min_size=1, max_size=4))
def test_matching_statistics_match_brute_force(strings_with_counts):
    strings, counts = zip(*strings_with_counts)
    corpus = [text for text, n in strings_with_counts for _ in range(n)]
    suffixes = [text[start:] for text in corpus for start in range(len(text))]

    def longest_match_length(suffix):
        candidates, length = suffixes, 0
        while length < len(suffix):
            candidates = [
                other
                for other in candidates
                if other[length : length + 1] == suffix[length : length + 1]
            ]
            if len(candidates) < 2:
                break
            length += 1
        return length

    expected = [
        longest_match_length(text[start:])
        for text in strings
        for start in range(len(text) + 1)
    ]
    assert (
        RunIndex(strings, np.array(counts)).matching_statistics().tolist() == expected
    )


def test_bwt_is_run_length_encoded_with_samples_at_run_boundaries():
    index = RunIndex([b"banana"], np.array([1]))
    assert (
        "".join("$abn"[s] * n for s, n in zip(index.run_symbols, index.run_lengths))
        == "annb$aa"
    )
    assert index.first_samples.tolist() == [6, 5, 1, 0, 4]
    assert index.last_samples.tolist() == [6, 3, 1, 0, 2]
    assert RunIndex([b"banana"], np.array([9])).run_lengths.tolist() == [
        9,
        18,
        9,
        9,
        18,
    ]


def assert_equal_windows_share_anchor(texts, window, anchor_length):
    positions = []
    occurrences_by_window = defaultdict(list)
    for segment_index, segment in enumerate(
        zip(*split_into_segments(texts, window, anchor_length))
    ):
        text_index, start, end, anchor, n_anchors = map(int, segment)
        for offset in range(start, end - window + 1):
            positions.append((text_index, offset))
            occurrences_by_window[texts[text_index][offset : offset + window]].append(
                (anchor, segment_index, n_anchors)
            )
    assert positions == [
        (i, offset)
        for i, text in enumerate(texts)
        for offset in range(len(text) - window + 1)
    ]
    for occurrences in occurrences_by_window.values():
        assert len({anchor for anchor, _, _ in occurrences}) == 1
        assert (
            len(occurrences) == 1
            or sum(n_anchors for _, _, n_anchors in set(occurrences)) > 1
        )


@thorough_settings
@given(
    st.lists(repetitive_bytes, min_size=1, max_size=5),
    st.integers(3, 12),
    st.integers(1, 3),
)
def test_equal_windows_share_a_repeated_anchor(texts, window, anchor_length):
    assert_equal_windows_share_anchor(texts, window, anchor_length)


def test_segment_length_is_bounded_for_long_and_periodic_texts():
    random_bytes = np.random.default_rng(2).bytes(40_000)
    texts = [random_bytes, b"a" * 40_000, random_bytes[777:]]
    assert_equal_windows_share_anchor(texts, 100, 17)
    segments = split_into_segments(texts, 100, 17)
    assert (segments.end - segments.start).max() < 1300 and len(segments.start) < 2500
