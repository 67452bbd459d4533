"""Run-length BWT index (r-index) over one shard of byte strings (Gagie, Navarro and Prezza, 2020).

The Burrows-Wheeler transform (BWT) lists the byte preceding each suffix, in sorted suffix order.
For repetitive text it consists of few runs of identical bytes. The index stores those runs and
samples the suffix array only at run boundaries.
"""

from collections.abc import Sequence

import numpy as np

from feedpulse.llm.arrays import changes, lengths_to_offsets, sort_with_order

_TERMINATOR = 0


class RunIndex:
    """Run-length index of ``strings``, where ``copy_counts`` gives each one's corpus frequency.

    Positions refer to the concatenated strings. Each string starts at its entry in ``offsets`` and
    is followed by a terminator that never matches. ``run_symbols`` and ``run_lengths`` hold each
    run's symbol and length; ``first_samples`` and ``last_samples`` hold the positions of its first
    and last suffix. Duplicates only lengthen runs, so each string is sorted once.
    """

    def __init__(self, strings: Sequence[bytes], copy_counts: np.ndarray):
        lengths = np.array([len(string) + 1 for string in strings])
        self.offsets = lengths_to_offsets(lengths)
        self._data = np.frombuffer(b"\0".join([*strings, bytes(8)]), np.uint8)
        self._ends = np.repeat(self.offsets[1:] - 1, lengths)
        self._copies = np.repeat(copy_counts, lengths)

        in_alphabet = (
            np.bincount(np.frombuffer(b"".join(strings), np.uint8), minlength=1) > 0
        )
        symbols = np.cumsum(in_alphabet, dtype=np.int16)[self._data[:-8]]
        symbols[self.offsets[1:] - 1] = _TERMINATOR
        suffix_array = _build_suffix_array(symbols, self._ends)
        bwt = symbols[suffix_array - 1]
        run_starts = np.flatnonzero(changes(bwt) | (bwt == _TERMINATOR))
        self.run_symbols = bwt[run_starts]
        self.run_lengths = np.add.reduceat(self._copies[suffix_array], run_starts)
        self.first_samples = suffix_array[run_starts]
        self.last_samples = suffix_array[np.roll(run_starts, -1) - 1]

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position.

        A suffix's longest match is with a neighbour in sorted order. Within a run, neighbours share
        the preceding byte, so their match just continues the previous position's match. New matches
        therefore start only at run boundaries. The longest common prefix (LCP) is computed there,
        and a running maximum propagates the farthest match end along the text.
        """
        positions = np.arange(len(self._ends))
        prev_samples = self.last_samples[:-1]
        next_samples = self.first_samples[1:]
        lcp = self._common_prefixes(prev_samples, next_samples)
        match_ends = np.where(self._copies > 1, self._ends, positions)
        for samples in (prev_samples, next_samples):
            match_ends[samples] = np.maximum(match_ends[samples], samples + lcp)
        return np.maximum.accumulate(match_ends) - positions

    def _common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair, comparing eight bytes at a time."""
        uint64_view = np.ndarray(len(self._ends), "<u8", self._data, strides=(1,))
        max_lcp = np.minimum(self._ends[left] - left, self._ends[right] - right)
        lcp = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        depth = 0
        while len(active):
            diff_bits = (
                uint64_view[left[active] + depth] ^ uint64_view[right[active] + depth]
            )
            lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            depth += 8
            active = active[(diff_bits == 0) & (max_lcp[active] > depth)]
        return np.minimum(lcp, max_lcp)


def _build_suffix_array(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes in each pass.

    Suffixes that are equal up to their terminators are ordered by position.
    """
    n = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    depth = min((62 - n.bit_length()) // symbol_bits, n)
    slots = np.arange(n)
    keys = np.zeros(n, np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys[: n - offset] |= symbols[offset:]
    excess_bits = np.maximum(depth - (ends - slots), 0) * symbol_bits
    keys = np.where(
        symbols == _TERMINATOR, slots, (keys >> excess_bits << excess_bits) + n
    )

    suffix_array = np.empty(n, np.int64)
    ranks = np.empty(n, np.int64)
    tied = slots
    while True:
        keys, order = sort_with_order(keys)
        suffix_array[slots] = tied = tied[order]
        is_group_start = changes(keys)
        ranks[tied] = group_ranks = np.maximum.accumulate(slots * is_group_start)
        unresolved = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        if not len(unresolved):
            return suffix_array
        slots, tied = slots[unresolved], tied[unresolved]
        keys = group_ranks[unresolved] * n + ranks[np.minimum(tied + depth, ends[tied])]
        depth *= 2
