"""Partition text suffixes into independently sortable groups and find earlier matches in suffix order.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is its minimizer: the substring, about
a third as long, with the smallest hash. Equal windows have equal anchors, and adjacent windows usually
share an anchor, so a run of them is shuffled as a single *segment*.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgerloom.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    sliding_uint64,
    positions_in_runs,
    mix64,
)

MIN_LENGTH, MAX_LENGTH = 8, 1 << 16

_BLOCK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 17) - 1)
_ANCHORS_PER_SEGMENT = 64


class Segments(NamedTuple):
    """Runs of windows, each with a ``text`` index, ``start`` offset, ``windows`` count and anchor hash ``key``."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray


def iter_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[Segments]:
    """Yield segments covering every window exactly once. A repeated window's key appears in at least two segments."""
    words = sliding_uint64(data)
    word_offsets = range(0, 8 * max(1, length // 24), 8)
    bounds = np.concatenate([offsets[:-1], offsets[1:] - length + 1])
    for block_start in range(0, len(data) - length + 1, _BLOCK_WINDOWS):
        n_windows = min(_BLOCK_WINDOWS, len(data) - length + 1 - block_start)
        block = words[block_start : block_start + n_windows + length - 8].copy()
        minimizers = _find_minimizers(block, word_offsets, length)
        is_start = changes(minimizers)
        is_start[
            bounds[(bounds >= block_start) & (bounds < block_start + n_windows)]
            - block_start
        ] = True
        starts = np.flatnonzero(is_start)
        text_idx = np.searchsorted(offsets, starts + block_start, side="right") - 1
        in_bounds = starts + block_start + length <= offsets[text_idx + 1]
        text_idx = text_idx[in_bounds]
        sizes = np.diff(starts, append=n_windows)[in_bounds]
        starts = starts[in_bounds]

        anchors = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
        keys = np.zeros(len(starts), np.uint64)
        for word_offset in word_offsets:
            keys = mix64(keys + GOLDEN_GAMMA + block[anchors + word_offset])
        # Periodic text repeats the same anchor many times, so merge all but the first of those segments.
        run_positions = positions_in_runs(changes(text_idx, keys))
        keep_idx = np.flatnonzero(
            (run_positions == 0) | (run_positions % _ANCHORS_PER_SEGMENT == 1)
        )
        starts_in_text = starts + block_start - offsets[text_idx]
        yield Segments(
            text_idx[keep_idx],
            starts_in_text[keep_idx],
            np.add.reduceat(sizes, keep_idx),
            keys[keep_idx],
        )


def _find_minimizers(block: np.ndarray, offsets: range, length: int) -> np.ndarray:
    """Return each window's minimum substring hash, with its leftmost position packed into the low bits."""
    count = len(block) - offsets[-1]
    hashes = np.zeros(count, np.uint64)
    for offset in offsets:
        hashes += block[offset : offset + count]
        hashes *= GOLDEN_GAMMA
    minima = hashes & ~_POSITION_MASK | np.arange(count, dtype=np.uint64)
    span = 1
    max_span = length - offsets.stop + 1
    while span < max_span:
        step = min(span, max_span - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length, capped at ``limit``, with any earlier one in ``starts``.

    The best match is the nearest earlier suffix on either side in suffix order (Crochemore
    and Ilie, "Computing longest previous factor in linear time", 2008).
    """
    windows = sliding_window_view(data, limit)[starts]
    suffix_array = np.argsort(windows.view(f"S{limit}").ravel(), kind="stable").astype(
        np.int32
    )
    factors = np.zeros(len(starts), np.int64)
    for order in (suffix_array, suffix_array[::-1]):
        neighbour = previous_smaller(order)
        later = order[neighbour >= 0]
        earlier = order[neighbour[neighbour >= 0]]
        mismatches = windows.take(later, 0) != windows.take(earlier, 0)
        lcp = mismatches.argmax(axis=1)
        lcp[~mismatches[np.arange(len(lcp)), lcp]] = limit
        factors[later] = np.maximum(factors[later], lcp)
    return factors


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous smaller value, or -1. Values must be distinct and non-negative."""
    minima = [np.concatenate([[-1], values], dtype=values.dtype)]
    while (width := 1 << len(minima) - 1) < len(values):
        minima.append(
            np.concatenate(
                [
                    minima[-1][:width],
                    np.minimum(minima[-1][width:], minima[-1][:-width]),
                ]
            )
        )
    indices = np.arange(len(values))
    for level in reversed(range(len(minima))):
        indices -= (minima[level].take(indices) > values) * (1 << level)
    return indices - 1
