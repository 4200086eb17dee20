"""Compact windows: all sufficiently long token spans of a text, grouped by their min-hash.

Recursively splitting a sequence at its minimum hash gives its Cartesian tree.
Every span that lies within a node's range and contains its centre has the centre's hash as its
min-hash. Only nodes whose range is long enough matter. There are about ``2 * n / min_length`` of them, but they
represent quadratically many spans (Peng, Wang and Deng, "Near-duplicate sequence search at scale
for large language model memorization evaluation", 2023).
"""

from typing import NamedTuple

import numpy as np

from ledgerloom.llm.arrays import changes, concat_ranges

# Ties are broken by position times an odd number, which keeps the tree over a repeated token balanced.
_TIEBREAK_MULTIPLIER = 0x9E3779B1
_TIEBREAK_INVERSE = pow(_TIEBREAK_MULTIPLIER, -1, 1 << 32)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class Windows(NamedTuple):
    """Cartesian tree nodes. ``centre`` is the position of the minimum hash in ``[left, right)``."""

    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray

    def starts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's first and last start position for spans of the given length."""
        return np.maximum(self.left, self.centre - length + 1), np.minimum(
            self.centre, self.right - length
        )


def build_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, min_length: int
) -> Windows:
    """Return the nodes covering at least ``min_length`` tokens, using one tree per text regardless of its length.

    The centres are the minima of the ``min_length`` spans. Each node extends to the nearest centres with smaller hashes.
    """
    values = hashes & ~_LOW_32_MASK | np.arange(
        len(hashes), dtype=np.uint32
    ) * np.uint32(_TIEBREAK_MULTIPLIER)
    minima = _sliding_minima(values, min_length)[
        concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - min_length + 1, 0))
    ]
    minima = minima[changes(minima)]
    centre = (minima * np.uint64(_TIEBREAK_INVERSE) & _LOW_32_MASK).astype(np.int64)
    text_ids = np.searchsorted(offsets, centre, side="right") - 1
    left = np.append(centre, -1)[_previous_smaller_indices(minima)] + 1
    right = np.append(centre[::-1], len(hashes))[
        _previous_smaller_indices(minima[::-1])
    ][::-1]
    return Windows(
        np.maximum(left, offsets[text_ids]),
        centre,
        np.minimum(right, offsets[text_ids + 1]),
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's nearest preceding smaller value, or -1. Values must be distinct."""
    previous = np.arange(len(values)) - 1
    pending = np.arange(1, len(values))
    values = np.append(values, np.uint64(0))
    while len(pending := pending[values[previous[pending]] > values[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous


def find_interval_overlaps(
    first: np.ndarray, last: np.ndarray, min_depth: int, max_gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return inclusive bounds of runs covered by at least ``min_depth`` closed intervals, merging runs within ``max_gap``."""
    starts = np.sort(first)[min_depth - 1 :]
    ends = np.sort(last)[: len(starts)]
    has_overlap = starts <= ends
    starts = starts[has_overlap]
    ends = ends[has_overlap]
    breaks = np.flatnonzero(starts[1:] - ends[:-1] > max_gap)
    return np.concatenate([starts[:1], starts[breaks + 1]]), np.concatenate(
        [ends[breaks], ends[-1:]]
    )


def find_matching_runs(
    windows: Windows, text_ids: np.ndarray, min_depth: int, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs covering every span of at least ``min_length`` tokens that is shared by ``min_depth`` windows.

    Returns each run's first and last token positions, and the indices of the windows that may contain such a span.
    ``text_ids`` maps each window to its text. Texts occupy widely separated position ranges, so a text has
    converged once an iteration prunes none of its windows.
    """
    is_candidate = np.bincount(text_ids)[text_ids] >= min_depth
    pending = np.flatnonzero(is_candidate)
    while len(pending):
        left, centre, right = (column[pending] for column in windows)
        first, last = _find_runs_with_min_depth(left, right, min_depth, min_length)
        # Every span of a window contains its centre, so windows centred outside the runs can be pruned.
        run_ids = np.searchsorted(last, centre)
        keep_mask = np.append(first, np.iinfo(np.int64).max)[run_ids] <= centre
        keep_mask &= np.bincount(run_ids, keep_mask)[run_ids] >= min_depth
        # A shared span contains the centres of all its windows, so each window's range must contain them too.
        sorted_centres = np.append(
            np.sort(centre), np.full(min_depth, np.iinfo(np.int64).max)
        )
        keep_mask &= (
            sorted_centres[np.searchsorted(sorted_centres, left) + min_depth - 1]
            < right
        )
        is_candidate[pending] = keep_mask
        pending = pending[
            keep_mask
            & (np.bincount(text_ids[pending], ~keep_mask) > 0)[text_ids[pending]]
        ]
    first, last = _find_runs_with_min_depth(
        windows.left[is_candidate], windows.right[is_candidate], min_depth, min_length
    )
    nonempty_runs = np.flatnonzero(
        np.bincount(np.searchsorted(last, windows.centre[is_candidate]))
    )
    return first[nonempty_runs], last[nonempty_runs], np.flatnonzero(is_candidate)


def _find_runs_with_min_depth(
    left: np.ndarray, right: np.ndarray, min_depth: int, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    first, last_start = find_interval_overlaps(
        left, right - min_length, min_depth, min_length - 1
    )
    return first, last_start + min_length - 1
