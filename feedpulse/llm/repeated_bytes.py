"""Suffix-array deduplication: remove long byte substrings that occur more than once in the corpus.

The corpus is too large to index on one machine, so the index is sharded without losing matches:

1. Split texts into segments so that identical windows fall in segments with the same anchor.
2. Count anchors across the corpus. An anchor that occurs once cannot be part of a duplicate.
3. Shard the remaining segments by anchor, collapsing identical segments into one with a count.
4. Build a run-length index per shard and find duplicate ranges from its matching statistics.
5. Join the matches back to every occurrence of their segment and merge them.

An anchor in very common boilerplate can be skewed, with more segments than fit in a shard. For
those segments only, windows are instead counted individually across many tasks.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    first,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from feedpulse.llm.arrays import (
    HASH_BASES,
    RollingHash,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from feedpulse.llm.columns import ROW_KEY_TYPE, merge_spans, row_key, text_or_empty
from feedpulse.llm.exchange import (
    BLOCK_BYTES,
    count_keys_globally,
    partition_into_blocks,
)
from feedpulse.llm.run_index import RunIndex
from feedpulse.llm.segments import split_into_segments
from feedpulse.operators.skew import join_lookup, join_salted, repartition_by_key
from feedpulse.scratch import ScratchSpace, materialize

# An anchor is skewed if its distinct segments would fill more than this many shards.
_SKEW_THRESHOLD_SHARDS = 4

_SEGMENTS_SCHEMA = (
    f"key {ROW_KEY_TYPE}, offset bigint, anchor bigint, digest binary, data binary"
)
_MATCHES_SCHEMA = "digest binary, start bigint, end bigint"


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 400,
    shard_bytes: int = 1 << 18,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a duplicated substring of at least ``min_length`` bytes.

    Returns every input row with its original ``n_bytes``, ``n_removed``, the maximal ``removed``
    byte ranges (zero-based, end-exclusive) and the ``kept`` bytes. ``text`` is replaced by the kept
    bytes, minus any character split by a range boundary. Duplicates are detected on the original
    input and all occurrences are removed, so no tie-breaking is needed. Matches may overlap within
    a document but never cross document boundaries.

    Null text is treated as empty and stays null. Texts are never truncated. A duplicate row counts
    as a second occurrence, and ids may be null or non-unique. Other columns are passed through,
    unless replaced by a result column of the same name. Empty input returns no rows.
    """
    if min_length < 1:
        raise ValueError("a repeat needs at least one byte")
    keyed_df = docs.select(struct("*").alias("doc"), row_key().alias("key"))
    text_bytes = text_or_empty("doc.text").cast("binary")
    texts = keyed_df.select("key", text_bytes.alias("data"))
    spans = _find_repeated_spans(texts, min_length, shard_bytes, block_bytes)

    remove_spans_udf = arrow_udf(_remove_spans, "kept binary, text string")
    has_spans = col("spans").isNotNull()
    # Avoid a broadcast join: spans grow with the corpus, but compress enough to look small on disk.
    joined_df = join_salted(keyed_df, spans.hint("shuffle_hash"), "key", how="left")
    joined_df = joined_df.withColumn(
        "rest", remove_spans_udf(when(has_spans, text_bytes), "spans")
    )
    kept_bytes = coalesce("rest.kept", text_bytes)
    result_cols = {
        "text": coalesce("rest.text", "doc.text"),
        "n_bytes": length(text_bytes).cast("bigint"),
        "n_removed": (length(text_bytes) - length(kept_bytes)).cast("bigint"),
        "removed": coalesce("spans", array()),
        "kept": kept_bytes,
    }
    doc = col("doc")
    for name, value in result_cols.items():
        doc = doc.withField(name, value)
    return joined_df.select(doc.alias("doc")).select("doc.*")


def _find_repeated_spans(
    texts: DataFrame, window: int, shard_bytes: int, block_bytes: int
) -> DataFrame:
    """Return the maximal repeated ``spans`` for each ``key`` that has at least one."""
    with ScratchSpace(texts.sparkSession) as scratch:
        occurrences_df = scratch.store(
            _find_shared_segments(texts, window, block_bytes)
        )
        segments_df = scratch.store(
            occurrences_df.groupBy("anchor", "digest")
            .agg(
                count("*").alias("copies"),
                first("data", ignorenulls=True).alias("data"),
            )
            .withColumn("n_bytes", length("data"))
        )
        anchor_sizes_df = segments_df.groupBy("anchor").agg(
            F.sum("n_bytes").alias("load")
        )
        skewed_anchors_df = scratch.store(
            anchor_sizes_df.where(col("load") > _SKEW_THRESHOLD_SHARDS * shard_bytes)
        )
        n_shards = ceil(
            (segments_df.agg(F.sum("n_bytes")).first()[0] or 1) / shard_bytes
        )

        non_skewed_df = join_lookup(
            segments_df, skewed_anchors_df, "anchor", how="left_anti"
        )
        skewed_df = join_lookup(
            segments_df, skewed_anchors_df, "anchor", how="left_semi"
        )
        matches_df = _find_matches_by_index(non_skewed_df, window, n_shards)
        if not skewed_anchors_df.isEmpty():
            matches_df = matches_df.union(
                _find_matches_by_count(
                    scratch.store(skewed_df), window, 4 * shard_bytes
                )
            )

        doc_matches_df = join_lookup(
            occurrences_df.select("key", "offset", "digest"),
            scratch.store(matches_df),
            "digest",
        )
        span = struct(
            *((col("offset") + col(bound)).alias(bound) for bound in ("start", "end"))
        )
        spans = merge_spans(sort_array(collect_set(span)))
        return materialize(doc_matches_df.groupBy("key").agg(spans.alias("spans")))


def _find_shared_segments(texts: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Return segments whose anchor repeats. Identical segments carry ``data`` once per block."""

    def extract_anchors(block: pa.Table) -> tuple:
        data = block["data"].to_pylist()
        segments = split_into_segments(data, window, anchor_length=ceil(window / 6))
        anchors = np.concatenate(
            [segments.anchor, segments.anchor[segments.n_anchors > 1]]
        )
        return anchors, mix64(anchors), (data, segments)

    def filter_shared_segments(
        block: pa.Table, state: tuple, counts: np.ndarray
    ) -> pa.Table:
        data, segments = state
        is_shared = counts[: len(segments.anchor)] > 1
        text_index, start, end, anchor, _ = (column[is_shared] for column in segments)
        payloads = [
            data[i][a:b]
            for i, a, b in zip(text_index.tolist(), start.tolist(), end.tolist())
        ]
        last_row = {payload: row for row, payload in enumerate(payloads)}
        deduplicated = [
            payload if last_row[payload] == row else None
            for row, payload in enumerate(payloads)
        ]
        return pa.table(
            {
                "key": block["key"].take(text_index),
                "offset": start,
                "anchor": anchor.view(np.int64),
                "digest": pa.array(map(xxhash.xxh3_128_digest, payloads), pa.binary()),
                "data": pa.array(deduplicated, pa.binary()),
            }
        )

    blocks = partition_into_blocks(
        texts.where(length("data") >= window), "data", block_bytes
    )
    return count_keys_globally(
        blocks, extract_anchors, filter_shared_segments, _SEGMENTS_SCHEMA
    )


def _find_matches_by_index(
    segments_df: DataFrame, window: int, n_shards: int
) -> DataFrame:
    def find_matches(shard: pa.Table) -> pa.Table:
        index = RunIndex(shard["data"].to_pylist(), shard["copies"].to_numpy())
        lengths = index.matching_statistics()
        starts = np.flatnonzero(lengths >= window)
        return _merge_segment_matches(
            shard, index.offsets, starts, starts + lengths[starts]
        )

    sharded_df = segments_df.withColumn(
        "shard", pmod(xxhash64("anchor"), lit(n_shards))
    )
    return (
        repartition_by_key(sharded_df, "shard")
        .groupBy("shard")
        .applyInArrow(find_matches, _MATCHES_SCHEMA)
    )


def _find_matches_by_count(
    segments_df: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    def hash_windows(block: pa.Table) -> tuple:
        data = np.frombuffer(b"\0".join(block["data"].to_pylist()), np.uint8)
        lengths = block["n_bytes"].to_numpy()
        offsets = lengths_to_offsets(lengths + 1)
        n_windows = lengths - window + 1
        repeat_counts = np.repeat(np.minimum(block["copies"].to_numpy(), 2), n_windows)
        starts = np.repeat(concat_ranges(offsets[:-1], n_windows), repeat_counts)
        keys, bucket_hashes = (
            RollingHash(data, base).between(starts, starts + window)
            for base in HASH_BASES[1:]
        )
        return keys, bucket_hashes, (offsets, starts)

    def find_matches(block: pa.Table, state: tuple, counts: np.ndarray) -> pa.Table:
        offsets, starts = state
        return _merge_segment_matches(
            block, offsets, starts[counts > 1], starts[counts > 1] + window
        )

    return count_keys_globally(
        partition_into_blocks(segments_df, "data", block_bytes),
        hash_windows,
        find_matches,
        _MATCHES_SCHEMA,
    )


def _merge_segment_matches(
    segments: pa.Table, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Merge matches in concatenated segments and convert them to segment-relative offsets."""
    starts, ends = merge_intervals(starts, ends)
    segment_indices = np.searchsorted(offsets, starts, "right") - 1
    segment_starts = offsets[segment_indices]
    digests = segments["digest"].take(segment_indices)
    return pa.table(
        {
            "digest": digests,
            "start": starts - segment_starts,
            "end": ends - segment_starts,
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def iter_cleaned_texts() -> Iterator[tuple]:
        for data, removed_spans in zip(texts.to_pylist(), spans.to_pylist()):
            if data is None:
                yield None, None
                continue
            boundaries = [
                0,
                *(offset for span in removed_spans for offset in span.values()),
                len(data),
            ]
            parts = [
                data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            ]
            yield b"".join(parts), "".join(
                part.decode(errors="ignore") for part in parts
            )

    return pa.array(
        iter_cleaned_texts(), pa.struct({"kept": pa.binary(), "text": pa.string()})
    )
