"""Split texts into overlapping segments so that identical windows share the same anchor.

A window's *anchor* is its minimizer (Roberts et al., 2004): the minimum hash of its fixed-length
substrings. It depends only on the window's bytes. A *segment* is a run of consecutive windows with
the same anchor.
"""

from typing import NamedTuple

import numpy as np

from feedpulse.llm.arrays import RollingHash, changes, lengths_to_offsets

# Number of windows hashed per chunk, sized so that the arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 15

# The anchor never changes in periodic text, so segments are split after this many windows.
_MAX_WINDOWS = 1024


class Segments(NamedTuple):
    """Segments of multiple texts, each identified by a ``text`` index and a byte range.

    ``n_anchors`` is the number of positions in the segment at which its anchor was selected.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    n_anchors: np.ndarray


def split_into_segments(
    texts: list[bytes], window_size: int, anchor_length: int
) -> Segments:
    """Split texts into segments that cover each window of ``window_size`` bytes exactly once."""
    offsets = lengths_to_offsets([len(text) for text in texts])
    change_points, anchors = _find_anchor_changes(
        np.frombuffer(b"".join(texts), np.uint8), window_size, anchor_length
    )
    starts = np.sort(np.concatenate([change_points, offsets[:-1]]))
    starts = starts[changes(starts)]
    text_ids = np.searchsorted(offsets[:-1], starts, "right") - 1
    in_bounds = starts + window_size <= offsets[text_ids + 1]
    starts = starts[in_bounds]
    text_ids = text_ids[in_bounds]
    anchor = anchors[np.searchsorted(change_points, starts, "right") - 1]

    is_run_start = changes(anchor) | changes(text_ids)
    run_offsets = starts - np.maximum.accumulate(starts * is_run_start)
    boundaries = np.flatnonzero(is_run_start | changes(run_offsets // _MAX_WINDOWS))
    n_anchors = np.diff(boundaries, append=len(starts))
    starts = starts[boundaries]
    text_ids = text_ids[boundaries]
    ends = np.minimum(
        np.append(starts, offsets[-1])[1:] + window_size - 1, offsets[text_ids + 1]
    )
    return Segments(
        text_ids,
        starts - offsets[text_ids],
        ends - offsets[text_ids],
        anchor[boundaries],
        n_anchors,
    )


def _find_anchor_changes(
    data: np.ndarray, window_size: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return the offsets and anchor hashes of the windows where the anchor position changes."""
    n_candidates = window_size - anchor_length + 1
    position_mask = (1 << (_CHUNK_SIZE + window_size).bit_length()) - 1
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for chunk_start in range(0, len(data) - window_size + 1, _CHUNK_SIZE):
        chunk = data[chunk_start : chunk_start + _CHUNK_SIZE + window_size - 1]
        n = len(chunk) - anchor_length + 1
        hashes = RollingHash(chunk).between(slice(n), slice(anchor_length, None))
        # Pack the position into the low bits, so the minimum also gives the leftmost argmin.
        minima = (hashes & ~np.uint64(position_mask)) | np.arange(n, dtype=np.uint64)
        span = 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        change_points = np.flatnonzero(changes(minima))
        positions = (minima[change_points] & position_mask).astype(np.int64)
        results.append(
            (change_points + chunk_start, positions + chunk_start, hashes[positions])
        )
    change_points, positions, anchors = map(np.concatenate, zip(*results))
    position_changed = changes(positions)
    return change_points[position_changed], anchors[position_changed]
