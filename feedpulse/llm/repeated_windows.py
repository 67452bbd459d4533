"""Word-level substring deduplication: remove passages that occur more than once in the corpus.

Each fixed-size window of words gets two Rabin-Karp hashes. One selects its bucket and the other is
its key within that bucket, which keeps the per-window collision probability near 1 in 10**13
regardless of corpus size. Windows are counted across the corpus, and duplicates are merged into
maximal intervals for removal.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedpulse.llm.arrays import HASH_BASES, RollingHash, to_list_array, merge_intervals
from feedpulse.llm.columns import text_or_empty
from feedpulse.llm.exchange import (
    BLOCK_BYTES,
    count_keys_globally,
    partition_into_blocks,
)
from feedpulse.llm.words import TokenizedTexts

_RESULT_SCHEMA = """
    doc_id bigint, text string, n_words bigint, n_removed bigint,
    removed array<struct<start: bigint, end: bigint>>
"""


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a duplicated sequence of ``window`` consecutive words.

    Returns one row per input row: ``doc_id``, the remaining ``text`` with its original formatting,
    the original ``n_words``, ``n_removed``, and the ``removed`` word intervals (zero-based,
    end-exclusive). Duplicates are detected on the original input and all occurrences are removed,
    so no tie-breaking is needed. A window may repeat within a document but never crosses document
    boundaries.

    Null text is treated as empty, and text shorter than a window is unchanged. Texts are never
    truncated. A duplicate row counts as a second occurrence. Ids are only passed through, so they
    may be null or non-unique. Other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")

    def hash_windows(block: pa.Table) -> tuple:
        words = TokenizedTexts(block["text"])
        starts = words.first_positions(np.maximum(words.lengths - window + 1, 0))
        keys, bucket_hashes = (
            RollingHash(hashes[words.codes], base).between(starts, starts + window)
            for hashes, base in zip(words.distinct_hashes(), HASH_BASES)
        )
        return keys, bucket_hashes, (words.offsets, starts)

    def remove_duplicates(
        block: pa.Table, state: tuple, counts: np.ndarray
    ) -> pa.Table:
        offsets, starts = state
        doc_indices, interval_starts, interval_ends = _windows_to_intervals(
            offsets, starts[counts > 1], window
        )
        intervals = pa.StructArray.from_arrays(
            [interval_starts, interval_ends], ["start", "end"]
        )
        removed_intervals = to_list_array(
            intervals, np.bincount(doc_indices, minlength=len(block))
        )
        rows = zip(
            block["text"].cast(pa.large_binary()).to_pylist(),
            removed_intervals.to_pylist(),
        )
        cleaned_texts = pa.array(
            [_remove_word_intervals(*row) for row in rows], pa.binary()
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "text": cleaned_texts.view(pa.string()),
                "n_words": np.diff(offsets),
                "n_removed": np.bincount(
                    doc_indices, interval_ends - interval_starts, len(block)
                ).astype(np.int64),
                "removed": removed_intervals,
            }
        )

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    blocks = partition_into_blocks(texts, block_bytes=block_bytes)
    return count_keys_globally(blocks, hash_windows, remove_duplicates, _RESULT_SCHEMA)


def _windows_to_intervals(
    offsets: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Merge the windows at ``starts`` into maximal intervals, as (document index, start, end)."""
    # Pad each document by one position so that intervals in adjacent documents are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    padded_starts = starts + np.searchsorted(offsets, starts, "right") - 1
    interval_starts, interval_ends = merge_intervals(
        padded_starts, padded_starts + window
    )
    doc_indices = np.searchsorted(padded_offsets, interval_starts, "right") - 1
    return (
        doc_indices,
        interval_starts - padded_offsets[doc_indices],
        interval_ends - padded_offsets[doc_indices],
    )


def _remove_word_intervals(text: bytes, intervals: list[dict]) -> bytes:
    """Remove the given word intervals from a text, along with their trailing whitespace."""
    if not intervals:
        return text
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [
        0,
        *(word_starts[index] for interval in intervals for index in interval.values()),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
