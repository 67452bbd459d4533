"""Build each document's word-shingle set and its rarest-first prefix for prefix filtering."""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from feedpulse.llm.arrays import (
    RollingHash,
    changes,
    lengths_to_offsets,
    slices_by_weight,
)
from feedpulse.llm.columns import ROW_KEY_TYPE
from feedpulse.llm.exchange import BLOCK_BYTES, Blocks, count_keys_globally
from feedpulse.llm.words import TokenizedTexts

_PROFILES_SCHEMA = f"key {ROW_KEY_TYPE}, size bigint, digest binary, group binary, prefix array<bigint>"


def build_shingle_profiles(
    blocks: Blocks, width: int, threshold: Fraction
) -> DataFrame:
    """Return the shingle set ``size``, ``digest`` and ``prefix`` for each (``key``, ``text``) row.

    Under any global ordering, sets with a similarity of at least ``threshold`` share one of their
    first ``size - ceil(threshold * size) + 1`` shingles. Shingles are ordered here by document
    frequency. Those unique to one document sort first and are omitted from ``prefix`` because they
    cannot match. ``group`` is a digest of the size and prefix.
    """

    def hash_shingles(block: pa.Table) -> tuple:
        sets = _sets(block["text"], width)
        shingles = np.concatenate(sets).view(np.uint64)
        # 32 bits suffice for counting: a collision only sorts a shingle later, in all its sets.
        return shingles >> 32, shingles, sets

    def build_profile(shingles: np.ndarray, doc_freqs: np.ndarray) -> tuple:
        size = len(shingles)
        prefix_indices = np.argsort(doc_freqs, kind="stable")[
            : size - ceil(threshold * size) + 1
        ]
        prefix = shingles[prefix_indices[doc_freqs[prefix_indices] > 1]]
        group = xxhash.xxh3_128_digest(np.append(prefix, size))
        return size, xxhash.xxh3_128_digest(shingles), group, prefix

    def build_block_profiles(
        block: pa.Table, sets: list, doc_freqs: np.ndarray
    ) -> pa.Table:
        freqs_per_set = np.split(
            doc_freqs, lengths_to_offsets([len(s) for s in sets])[1:-1]
        )
        columns = map(pa.array, zip(*map(build_profile, sets, freqs_per_set)))
        return pa.table(
            [block["key"], *columns], ["key", "size", "digest", "group", "prefix"]
        )

    return count_keys_globally(
        blocks, hash_shingles, build_block_profiles, _PROFILES_SCHEMA
    )


def shingle_sets(nodes: DataFrame, width: int) -> DataFrame:
    """Convert each ``node``'s ``text`` to its distinct ``shingles``, as 64-bit hashes."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_weight(
                pc.binary_length(batch["text"]).to_numpy(), BLOCK_BYTES
            ):
                sets = _sets(pa.chunked_array([batch["text"][row_slice]]), width)
                yield pa.record_batch(
                    {"node": batch["node"][row_slice], "shingles": sets}
                )

    return nodes.select("node", "text").mapInArrow(
        shingle_batches, "node bigint, shingles array<bigint>"
    )


def _sets(texts: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles. Non-empty texts under ``width`` words get one."""
    tokens = TokenizedTexts(texts, lower_case=True)
    widths = np.clip(tokens.lengths, 1, width)
    shingle_counts = tokens.lengths - widths + 1
    starts = tokens.first_positions(shingle_counts)
    hasher = RollingHash(tokens.distinct_hashes()[0][tokens.codes])
    hashes = hasher.between(starts, starts + np.repeat(widths, shingle_counts)).view(
        np.int64
    )
    sorted_hashes = map(
        np.sort, np.split(hashes, lengths_to_offsets(shingle_counts)[1:-1])
    )
    return [shingles[changes(shingles)] for shingles in sorted_hashes]
