"""Task-local NumPy routines for substring deduplication: anchors, suffix sorting and longest previous factors.

A *window* is a fixed-length substring starting at any byte offset of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WORD_BYTES = 8
ANCHOR_BYTES = 32
# Small enough for the hashes to stay in the CPU cache. This is also the maximum run length.
WINDOWS_PER_CHUNK = 1 << 15
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. In a ``periodic`` run, the anchor occurs more than once."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def find_anchor_runs(
    content: bytes, offsets: np.ndarray, length: int
) -> Iterator[AnchorRuns]:
    """Group the windows of the texts delimited by ``offsets`` into runs that share an anchor.

    A window's anchor is its minimizer: the minimum hash of the shorter substrings it contains. Equal windows
    therefore have equal anchors regardless of position, and adjacent windows usually share an anchor.
    """
    width = min(ANCHOR_BYTES, max(length // 3 // WORD_BYTES, 1) * WORD_BYTES)
    valid_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    split_points = np.stack([offsets[:-1], valid_ends], axis=1).ravel()
    num_windows = len(content) - length + 1
    for chunk_start in range(0, num_windows, WINDOWS_PER_CHUNK):
        count = min(WINDOWS_PER_CHUNK, num_windows - chunk_start)
        hashes = _hash_windows(content, chunk_start, count + length - width, width)
        minimizers = _sliding_minimum(hashes, length - width + 1)
        is_run_start = np.concatenate(
            [[True], minimizers[1:] != minimizers[:-1], [True]]
        )
        is_run_start[
            split_points[
                slice(
                    *np.searchsorted(split_points, [chunk_start, chunk_start + count])
                )
            ]
            - chunk_start
        ] = True
        boundaries = np.flatnonzero(is_run_start)
        starts = boundaries[:-1]
        has_repeated_anchor = (hashes[:count] == minimizers) & ~is_run_start[1:]
        rows = np.searchsorted(offsets, starts + chunk_start, "right") - 1
        periodic = np.logical_or.reduceat(has_repeated_anchor, starts)
        runs = AnchorRuns(
            rows,
            starts + chunk_start - offsets[rows],
            np.diff(boundaries),
            minimizers[starts].view(np.int64),
            periodic,
        )
        is_within_text = starts + chunk_start < valid_ends[rows]
        yield AnchorRuns(*(column[is_within_text] for column in runs))


def _hash_windows(content: bytes, start: int, count: int, width: int) -> np.ndarray:
    """Hash the ``width`` bytes at each of ``count`` consecutive offsets from ``start``."""
    words = np.ndarray(count + width - WORD_BYTES, "<u8", content, start, (1,)).copy()
    hashes = np.zeros(count, np.uint64)
    for offset in range(0, width, WORD_BYTES):
        hashes ^= hashes >> np.uint64(32)
        hashes += words[offset : offset + count]
        hashes *= _ODD_MULTIPLIER
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def sort_suffixes(
    content: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array of ``starts``, comparing the first ``depth`` bytes.

    Suffixes are sorted by their first 8-byte word. Tied groups that are not all identical are re-sorted from the
    first byte at which they differ. Every suffix must be at least ``depth`` bytes long.
    """
    windows = sliding_window_view(np.frombuffer(content, np.uint8), depth)
    words, half_words = (
        np.ndarray(len(content) - size + 1, f">u{size}", content, 0, (1,))
        for size in (8, 4)
    )
    keys = words[starts].astype(np.uint64)
    sort_order = np.argsort(keys)
    suffix_array = starts[sort_order]
    active_ranks = np.arange(len(starts))
    lcp = _compute_lcp(windows[suffix_array])
    while True:
        keys = keys[sort_order]
        is_tied = np.concatenate([[False], keys[1:] == keys[:-1]])
        group_ids = np.cumsum(~is_tied) - 1
        group_lcp = np.full(group_ids[-1] + 1, depth)
        mismatches = np.flatnonzero(is_tied & (lcp[active_ranks] < depth))
        if not mismatches.size:
            return suffix_array, lcp
        np.minimum.at(group_lcp, group_ids[mismatches], lcp[active_ranks[mismatches]])
        unsorted = np.flatnonzero(group_lcp[group_ids] < depth)
        active_ranks = active_ranks[unsorted]
        group_ids = group_ids[unsorted]
        is_tied = is_tied[unsorted]
        keys = (
            group_ids << 32
            | half_words[
                suffix_array[active_ranks]
                + np.minimum(group_lcp[group_ids], depth - half_words.itemsize)
            ]
        )
        sort_order = np.argsort(keys)
        suffix_array[active_ranks] = suffix_array[active_ranks][sort_order]
        lcp[active_ranks[is_tied]] = _compute_lcp(windows[suffix_array[active_ranks]])[
            is_tied
        ]


def _compute_lcp(windows: np.ndarray) -> np.ndarray:
    is_mismatch = windows[1:] != windows[:-1]
    first_mismatch = is_mismatch.argmax(axis=1)
    return np.concatenate(
        [
            [0],
            np.where(
                (first_mismatch > 0) | is_mismatch[:, 0],
                first_mismatch,
                windows.shape[1],
            ),
        ]
    )


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each suffix's longest prefix that also starts earlier, or 0 if below ``min_length``.

    The longest earlier match is with the nearest preceding or following suffix in sorted order that starts at a
    smaller position (Crochemore and Ilie, 2008).
    """
    previous_lcp = _match_previous_smaller(suffix_array, lcp, min_length)
    next_lcp = _match_previous_smaller(
        suffix_array[::-1], np.concatenate([[0], lcp[:0:-1]]), min_length
    )[::-1]
    return np.maximum(previous_lcp, next_lcp)


def _match_previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix at a smaller position, using pointer jumping."""
    pointers = np.arange(len(suffix_array)) - 1
    lengths = lcp.copy()
    active = np.flatnonzero(lengths >= min_length)
    while (
        active := active[suffix_array[pointers[active]] > suffix_array[active]]
    ).size:
        skipped = pointers[active]
        lengths[active], pointers[active] = (
            np.minimum(lengths[active], lengths[skipped]),
            pointers[skipped],
        )
        active = active[lengths[active] >= min_length]
    return np.where(lengths >= min_length, lengths, 0)
