"""NumPy helpers for work inside one task. Hash arithmetic wraps around at 2**64."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Odd multipliers with well-spread bits, those of the SplitMix64 generator.
HASH_BASES = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several concatenated lists begins, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut concatenated values back into lists."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def changes(values: np.ndarray) -> np.ndarray:
    """True for the first value and for each that differs from the one before it."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh about ``limit``, plus at most one more item."""
    cuts = np.flatnonzero(changes(lengths_to_offsets(weights)[:-1] // limit)).tolist()
    return (slice(start, end) for start, end in pairwise([*cuts, len(weights)]))


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The maximal intervals that these, sorted by start, cover. Touching intervals merge."""
    reach = np.maximum.accumulate(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> 30)) * HASH_BASES[1]
    values = (values ^ (values >> 27)) * HASH_BASES[2]
    return values ^ (values >> 31)


class RollingHash:
    """Rabin-Karp hashes of any stretches of a sequence, each in constant time from prefix sums."""

    def __init__(self, values: np.ndarray, base: int = HASH_BASES[0]):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _compute_powers(base, len(values)), out=self._sums[1:])
        self._unshift = _compute_powers(pow(base, -1, 2**64), len(values))

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """The hash of ``values[start:end]`` for each start and end."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._unshift[starts])


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative integer keys in ascending order, and where each of them came from."""
    index_bits = len(keys).bit_length()
    if _max_bit_length(keys) + index_bits > 64:
        order = np.argsort(keys)
        return keys[order], order
    # Sorting plain numbers that carry their index is three times as fast as an indirect sort.
    packed = keys.astype(np.uint64)
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return packed >> index_bits, (packed & ((1 << index_bits) - 1)).view(np.int64)


def find_unique_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The index of one row per distinct row, in ascending order, and each row's rank among those.

    The columns hold non-negative integers. They are packed into one sort key, exactly: where
    they do not fit, their ranks stand in for them.
    """
    keys = columns[0]
    for column in columns[1:]:
        if _max_bit_length(keys) + _max_bit_length(column) > 63:
            column = find_unique_rows([column])[1]
        if _max_bit_length(keys) + _max_bit_length(column) > 63:
            keys = find_unique_rows([keys])[1]
        keys = keys.astype(np.int64) << _max_bit_length(column) | column.astype(
            np.int64
        )
    keys, order = sort_with_order(keys)
    is_new = changes(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return order.compress(is_new), ranks


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _compute_powers(base: int, n: int) -> np.ndarray:
    step = 1024
    low = np.cumprod(np.full(step, base, np.uint64))
    return np.outer(np.cumprod(np.full(n // step + 1, low[-1])), low).ravel()[:n]
