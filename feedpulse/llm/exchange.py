"""Corpus-wide counts and lookups for high-cardinality keys, on the order of one per word.

One Spark row per n-gram would shuffle several times the size of the text. Instead, documents are
partitioned into *blocks* and keys into *buckets*, each a few megabytes, so their number scales with
the corpus. A block sends each bucket one packed row, a *cell*, containing its distinct keys for
that bucket. The bucket replies with only the values, in the same order, so no ids or positions are
shuffled.

Keys are deduplicated within each block, which prevents skew from hot keys. Cells depend only on a
block's set of keys, so a retried task produces exactly the same output as the failed attempt.

With millions of buckets, each cell would hold a single key. Above a few thousand buckets, a block
therefore sends one cell per bucket range to a *relay*, which merges cells from many blocks and
repartitions them by bucket. This keeps hundreds of keys per cell up to about 100 TB of text, at the
cost of one extra shuffle in each direction.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from feedpulse.llm.arrays import changes, find_unique_rows, mix64, sort_with_order

BLOCK_BYTES = 6 << 20

# Maximum number of cells a block sends per channel.
_MOST_CELLS = 4096

# Keys and values are matrices with one column per key. Each channel is a separate key namespace.
CELL_SCHEMA = (
    "channel int, bucket int, block int, n_keys int, keys binary, values binary"
)
_BUCKET_KEYS = ("channel", "bucket")
_RELAY_KEYS = ("channel", "range", "relay")


class Blocks(NamedTuple):
    """A DataFrame with a ``block`` column, and the number of blocks."""

    rows: DataFrame
    n: int


def partition_into_blocks(
    df: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES
) -> Blocks:
    """Hash-partition rows into blocks of about ``block_bytes`` of the ``text`` column each.

    The hash is salted with the input partition id, so that even identical rows are spread out.
    """
    n_bytes = df.agg(F.sum(octet_length(text))).first()[0] or 0
    n_blocks = max(
        ceil(n_bytes / block_bytes), df.sparkSession.sparkContext.defaultParallelism
    )
    block = pmod(xxhash64(spark_partition_id(), *df.columns), lit(n_blocks))
    return Blocks(df.withColumn("block", block.cast("int")), n_blocks)


class BucketedKeys:
    """The keys of one block, deduplicated and sorted by bucket.

    ``keys`` has one column of 64-bit integers per key. ``routes`` are the hashes used to assign
    buckets. If they are independent of the keys, they help distinguish keys without being shuffled.
    ``direct`` disables relays and emits one cell per bucket, regardless of the bucket count.
    """

    def __init__(
        self,
        keys: np.ndarray,
        n_buckets: int,
        routes: np.ndarray | None = None,
        direct: bool = False,
    ):
        if routes is None:
            indices, inverse = find_unique_rows(keys)
            keys = keys.take(indices, axis=1)
            routes = reduce(lambda acc, part: mix64(acc + part), keys, np.uint64(1))
            buckets, indices = sort_with_order(routes % n_buckets)
            sorted_positions = np.empty(len(indices), np.int32)
            sorted_positions[indices] = np.arange(len(indices))
            self._index = sorted_positions.take(inverse)
        else:
            indices, self._index = find_unique_rows([routes % n_buckets, *keys])
            buckets = routes.take(indices) % n_buckets
        self._keys = keys.take(indices, axis=1)
        if not direct and (range_width := _range_width(n_buckets)) > 1:
            self._keys = np.vstack([self._keys, buckets])
            buckets = buckets // range_width
        self._starts = np.flatnonzero(changes(buckets))
        self._buckets = buckets[self._starts]

    def cells(
        self, block: int, channel: int = 0, values: Iterable[np.ndarray | None] = ()
    ) -> pa.Table:
        """Build the outgoing cells, summing each of ``values`` by key. A None entry counts occurrences."""
        sums = [np.bincount(self._index, weights).astype(float) for weights in values]
        sizes = np.diff(self._starts, append=self._keys.shape[1])
        return _cells(channel, self._buckets, block, sizes, self._keys, sums)

    def answers(self, replies: pa.Table) -> np.ndarray:
        """Unpack the reply values into one column per input key, in the original order."""
        values = unpack_cell_values(replies.sort_by("bucket"))
        if values.shape[1] != self._keys.shape[1]:
            raise RuntimeError(
                "a block changed between its two reads; store the input first"
            )
        return values.take(self._index, axis=1)


def count_keys_globally(
    blocks: Blocks,
    extract_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray, object]],
    finalize: Callable[[pa.Table, object, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Count each key across the whole corpus and pass the counts back to each block.

    ``extract_keys(block)`` returns the keys, their routing hashes and any intermediate state.
    ``finalize(block, state, counts)`` builds the block's output.
    """
    n_buckets = blocks.n

    def count_block_keys(key: tuple, block: pa.Table) -> pa.Table:
        keys, routes, _ = extract_keys(block)
        return BucketedKeys(keys[None], n_buckets, routes).cells(
            key[0].as_py(), values=[None]
        )

    def sum_counts(cells: pa.Table) -> pa.Table:
        _, inverse, sums = _sum_bucket_values(cells)
        return _build_replies(cells, sums.take(inverse, axis=1))

    def finalize_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        keys, routes, state = extract_keys(block)
        counts = BucketedKeys(keys[None], n_buckets, routes).answers(replies).ravel()
        return finalize(block, state, counts)

    cells = blocks.rows.groupBy("block").applyInArrow(count_block_keys, CELL_SCHEMA)
    replies = _collect_bucket_replies(
        cells, n_buckets, lambda grouped: grouped.applyInArrow(sum_counts, CELL_SCHEMA)
    )
    return cogroup_with_replies(blocks.rows, replies, finalize_block, schema)


def cogroup_with_replies(
    blocks_df: DataFrame,
    replies_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each block's rows with the replies to its cells and apply ``func``."""
    return (
        blocks_df.groupBy("block")
        .cogroup(replies_df.groupBy("block"))
        .applyInArrow(func, schema)
    )


def sum_by_key(
    cells: DataFrame,
    n_buckets: int,
    finalize: Callable[[np.ndarray, int], np.ndarray] = lambda sums, _: sums,
) -> DataFrame:
    """Sum values by key into a lookup table with one cell per bucket and ``block`` set to the bucket id.

    ``finalize(sums, bucket)`` optionally transforms a bucket's sums before they are stored.
    """

    def aggregate_bucket(key: tuple, cells: pa.Table) -> pa.Table:
        channel, bucket = (part.as_py() for part in key)
        keys, _, sums = _sum_bucket_values(cells)
        sizes = np.array([keys.shape[1]])
        return _cells(channel, bucket, bucket, sizes, keys, finalize(sums, bucket))

    return _group_by_bucket(cells, n_buckets).applyInArrow(
        aggregate_bucket, CELL_SCHEMA
    )


def lookup_keys(
    cells: DataFrame,
    lookup_df: DataFrame,
    n_buckets: int,
    n_values: Callable[[int], int] = lambda _: 1,
) -> DataFrame:
    """Look up the cells' keys in a table with ``n_values(channel)`` values per key, defaulting to 0."""

    def lookup_bucket(cells: pa.Table, stored_cells: pa.Table) -> pa.Table:
        if not cells.num_rows:
            return cells
        n_stored = sum(stored_cells["n_keys"].to_pylist())
        values = unpack_cell_values(stored_cells)
        unique_indices, inverse = find_unique_rows(
            _decompress_cells("keys", np.uint64, stored_cells, cells)
        )
        values_by_key = np.zeros(
            (n_values(cells["channel"][0].as_py()), len(unique_indices))
        )
        values_by_key[: len(values), inverse[:n_stored]] = values
        return _build_replies(cells, values_by_key.take(inverse[n_stored:], axis=1))

    def lookup_all_buckets(grouped: GroupedData) -> DataFrame:
        return grouped.cogroup(lookup_df.groupBy(*_BUCKET_KEYS)).applyInArrow(
            lookup_bucket, CELL_SCHEMA
        )

    return _collect_bucket_replies(cells, n_buckets, lookup_all_buckets)


def map_rows(
    df: DataFrame, func: Callable[[pa.Table], Iterable[pa.Table]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over a DataFrame in which each row holds a whole block or bucket."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                for result in func(pa.table(batch.slice(row_index, 1))):
                    yield from result.to_batches()

    return df.mapInArrow(map_batches, schema)


def keys_in(cells: pa.Table) -> np.ndarray:
    """Decompress and concatenate the cells' keys into a matrix with one column per key."""
    return _decompress_cells("keys", np.uint64, cells)


def unpack_cell_values(cells: pa.Table) -> np.ndarray:
    """Decompress and concatenate the cells' values into a matrix with one column per key."""
    return _decompress_cells("values", np.float64, cells)


def compress_cells(matrix: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split a 64-bit matrix column-wise into cells, and compress each in byte-plane order with zstd."""
    if not len(matrix) or not len(sizes):
        return pa.nulls(len(sizes), pa.binary())
    byte_planes = (
        np.ascontiguousarray(matrix)[:, :, None].view(np.uint8).transpose(0, 2, 1)
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    chunks = np.split(byte_planes, np.cumsum(sizes)[:-1], axis=2)
    return pa.array([compress(chunk.copy()) for chunk in chunks], pa.binary())


def _range_width(n_buckets: int) -> int:
    """Return the number of buckets per cell, which is also the number of blocks per relay."""
    return ceil(n_buckets / _MOST_CELLS)


def _group_by_relay(cells: DataFrame, n_buckets: int) -> GroupedData:
    relay = expr(f"int(block div {_range_width(n_buckets)})")
    return cells.withColumns({"range": col("bucket"), "relay": relay}).groupBy(
        *_RELAY_KEYS
    )


def _rebucket_relay_keys(cells: pa.Table, n_buckets: int) -> BucketedKeys:
    """Regroup a relay's keys by target bucket, which is stored as the last component of each key."""
    keys = keys_in(cells)
    return BucketedKeys(keys[:-1], n_buckets, routes=keys[-1], direct=True)


def _group_by_bucket(cells: DataFrame, n_buckets: int) -> GroupedData:
    def forward_to_buckets(key: tuple, cells: pa.Table) -> pa.Table:
        channel, _, relay = (part.as_py() for part in key)
        values = () if cells["values"].null_count else unpack_cell_values(cells)
        return _rebucket_relay_keys(cells, n_buckets).cells(relay, channel, values)

    if _range_width(n_buckets) > 1:
        cells = _group_by_relay(cells, n_buckets).applyInArrow(
            forward_to_buckets, CELL_SCHEMA
        )
    return cells.groupBy(*_BUCKET_KEYS)


def _collect_bucket_replies(
    cells: DataFrame,
    n_buckets: int,
    compute_replies: Callable[[GroupedData], DataFrame],
) -> DataFrame:
    """Run ``compute_replies`` on the cells grouped by bucket and route the replies to the source blocks."""

    def forward_to_blocks(cells: pa.Table, replies: pa.Table) -> pa.Table:
        return _build_replies(
            cells, _rebucket_relay_keys(cells, n_buckets).answers(replies)
        )

    replies = compute_replies(_group_by_bucket(cells, n_buckets))
    range_width = _range_width(n_buckets)
    if range_width == 1:
        return replies
    relay_cols = {
        "range": expr(f"int(bucket div {range_width})"),
        "relay": col("block"),
    }
    replies_by_relay = replies.withColumns(relay_cols).groupBy(*_RELAY_KEYS)
    return (
        _group_by_relay(cells, n_buckets)
        .cogroup(replies_by_relay)
        .applyInArrow(forward_to_blocks, CELL_SCHEMA)
    )


def _decompress_cells(col_name: str, dtype: type, *tables: pa.Table) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = [
        np.frombuffer(decompress(blob), np.uint8).reshape(-1, 8, size)
        for cells in tables
        for blob, size in zip(cells[col_name].to_pylist(), cells["n_keys"].to_pylist())
    ]
    if not chunks:
        return np.empty((0, 0), dtype)
    byte_planes = np.concatenate(chunks, axis=2).transpose(1, 0, 2)
    return np.stack(byte_planes, axis=2).view(dtype)[:, :, 0]


def _sum_bucket_values(cells: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a bucket's distinct keys, the inverse index of its input keys, and the sums per key."""
    keys = keys_in(cells)
    unique_indices, inverse = find_unique_rows(keys)
    sums = np.stack(
        [np.bincount(inverse, weights) for weights in unpack_cell_values(cells)]
    )
    return keys.take(unique_indices, axis=1), inverse, sums


def _build_replies(cells: pa.Table, values: np.ndarray) -> pa.Table:
    metadata = (cells[name].to_numpy() for name in (*_BUCKET_KEYS, "block", "n_keys"))
    return _cells(*metadata, keys=(), values=values)


def _cells(channel, bucket, block, sizes, keys, values) -> pa.Table:
    metadata = {"channel": channel, "bucket": bucket, "block": block, "n_keys": sizes}
    columns = {
        name: np.full(len(sizes), value, np.int32) for name, value in metadata.items()
    }
    return pa.table(
        {
            **columns,
            "keys": compress_cells(keys, sizes),
            "values": compress_cells(values, sizes),
        }
    )
