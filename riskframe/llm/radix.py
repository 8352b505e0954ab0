"""Fixed-depth suffix sorting, partitioned by minimizer so that identical windows are sorted together.

A window is the first ``depth`` bytes of a suffix. Its anchor (minimizer) is the minimum hash over its substrings of a
fixed shorter length, so identical windows have the same anchor. Adjacent windows usually share an anchor and are
shuffled as one segment.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from riskframe.llm.arrays import (
    is_run_start,
    in_duplicate_run,
    mix_hashes,
    sliding_min,
    split_ranges,
)
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

DIGIT_BYTES = 8
# Number of windows whose anchors are computed at once. Small enough to fit in the CPU cache for any text length.
STRIPE_WINDOWS = 1 << 15


def find_repeated_windows(
    data: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return the ``suffixes`` whose first ``depth`` bytes are duplicated, using a most-significant-digit radix sort.

    Identical windows must be in the same contiguous run of ``groups``. Each pass sorts and splits the groups by their
    next digit. Singleton groups are dropped, so only repeated windows remain after the last pass.
    """
    digits = np.ndarray(len(data) - DIGIT_BYTES + 1, "<u8", data, strides=1)
    suffixes = suffixes.copy()
    is_group_start = is_run_start(groups)
    for offset in (*range(0, depth - DIGIT_BYTES, DIGIT_BYTES), depth - DIGIT_BYTES):
        digit = digits[offset:][suffixes]
        is_split = is_run_start(digit) & ~is_group_start
        if is_split.any():
            group_ids = np.cumsum(is_group_start, dtype=np.int32)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[is_split]] = True
            unsorted_indices = np.flatnonzero(needs_sort[group_ids])
            order = unsorted_indices[
                np.lexsort(
                    (digit[unsorted_indices].byteswap(), group_ids[unsorted_indices])
                )
            ]
            suffixes[unsorted_indices] = suffixes[order]
            is_group_start[unsorted_indices] |= is_run_start(digit[order])
            is_tied = in_duplicate_run(is_group_start)
            suffixes = suffixes[is_tied]
            is_group_start = is_group_start[is_tied]
    return suffixes[in_duplicate_run(is_group_start)]


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of every ``length``-byte substring by prefix doubling. ``length`` must be at least 8."""
    hashes = mix_hashes(
        ~np.ndarray(len(data) - DIGIT_BYTES + 1, "<u8", data, strides=1)
    )
    hashed_length = DIGIT_BYTES
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes = mix_hashes(hashes[:-step]) + hashes[step:]
        hashed_length += step
    return hashes


class Segments(NamedTuple):
    """Runs of windows that share an anchor, each with its text's row index, byte offset in the batch and window count.

    ``recurs`` flags segments whose anchor occurs more than once, so they may contain duplicate windows. It can have
    false positives but no false negatives.
    """

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, depth: int, n_candidates: int
) -> Segments:
    """Split each text into segments of at most ``n_candidates`` windows, the number of candidate anchors per window.

    A text's segment boundaries are independent of the other texts in the batch.
    """
    rows, starts, counts = split_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - depth + 1, 0), STRIPE_WINDOWS
    )
    stripe_starts = np.flatnonzero(is_run_start(starts // STRIPE_WINDOWS))
    stripes = [
        Segments(
            *(
                np.empty(0, dtype)
                for dtype in (np.int64, np.int64, np.int64, np.int64, bool)
            )
        )
    ]
    for first, end in zip(stripe_starts, [*stripe_starts[1:], len(rows)]):
        stripes.append(
            _segment_stripe(
                data,
                rows[first:end],
                starts[first:end],
                counts[first:end],
                depth,
                n_candidates,
            )
        )
    return Segments(*map(np.concatenate, zip(*stripes)))


def _segment_stripe(
    data: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    depth: int,
    n_candidates: int,
) -> Segments:
    """Compute the segments for one stripe of nearby window ranges."""
    base_offset = starts[0]
    starts, ends = starts - base_offset, starts + counts - base_offset
    hashes = substring_hashes(
        data[base_offset : base_offset + ends[-1] + depth - 1], depth - n_candidates + 1
    )
    min_hashes = sliding_min(hashes, n_candidates)
    is_boundary = np.append(is_run_start(min_hashes), True)
    is_boundary[starts] = is_boundary[ends] = True
    boundaries = np.flatnonzero(is_boundary)
    range_ids = np.searchsorted(starts, boundaries[:-1], "right") - 1
    in_range = boundaries[:-1] < ends[range_ids]
    run_ids, segment_starts, n_windows = split_ranges(
        boundaries[:-1][in_range], np.diff(boundaries)[in_range], n_candidates
    )
    anchors = min_hashes[segment_starts]
    sorted_hashes = np.sort(hashes[hashes <= anchors.max()])
    recurs = (
        np.searchsorted(sorted_hashes, anchors, "right")
        - np.searchsorted(sorted_hashes, anchors)
        > 1
    )
    return Segments(
        rows[range_ids[in_range][run_ids]],
        base_offset + segment_starts,
        n_windows,
        anchors.view(np.int64),
        recurs,
    )
