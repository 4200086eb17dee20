"""Partition sets into Voronoi regions by Jaccard distance, and run each region's similarity join in one task.

Two sets match if their distance is at most ``reach``. Jaccard distance is a metric, so if matching sets have
different nearest pivots, each is at most ``2 * reach`` further from the other's pivot than from its own. It is
therefore enough to copy the sets in that window into the neighbouring region as *replicas* (Jacox and Samet,
"Metric space similarity joins", 2008). Sets far from all pivots form a final, outer region.

Each set has *tags*. A pair that shares a tag is handled by another region, for example when both sets are
replicas in this one. This assigns every pair to exactly one region.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from ledgerloom.llm.arrays import lengths_to_offsets, concat_ranges

MAX_PIVOTS = 8
# A split is ineffective if any one region retains more than this fraction of the sets.
MAX_SHARE = 0.9

_ROUNDING_TOLERANCE = 1e-9


class Sets:
    """Non-empty sets of small integers in a flat array, with a Jaccard similarity threshold of ``percent``."""

    def __init__(
        self, codes: np.ndarray, offsets: np.ndarray, threshold_pct: int
    ) -> None:
        self._codes = codes
        self._offsets = offsets
        self._sizes = np.diff(offsets)
        self.percent = threshold_pct
        self._marks = np.zeros(codes.max() + 1, np.uint8)
        self.reach = 1 - threshold_pct / 100

    @classmethod
    def of(
        cls, elements: np.ndarray, offsets: np.ndarray, threshold_pct: int
    ) -> "Sets":
        """Build sets by dictionary-encoding their elements."""
        return cls(np.unique(elements, return_inverse=True)[1], offsets, threshold_pct)

    def subset(self, rows: np.ndarray) -> "Sets":
        """Return the sets at the given row indices."""
        sizes = self._sizes[rows]
        return Sets(
            self._codes[concat_ranges(self._offsets[rows], sizes)],
            lengths_to_offsets(sizes),
            self.percent,
        )

    def measure(self, row: int) -> "Pivot":
        """Compute the Jaccard distance from one set to all sets. Matches are decided with integer arithmetic."""
        pivot_codes = self._codes[self._offsets[row] : self._offsets[row + 1]]
        self._marks[pivot_codes] = 1
        intersection = np.add.reduceat(
            self._marks.take(self._codes), self._offsets[:-1], dtype=np.int64
        )
        self._marks[pivot_codes] = 0
        union = self._sizes + len(pivot_codes) - intersection
        return Pivot(
            row, 1 - intersection / union, 100 * intersection >= self.percent * union
        )


class Pivot(NamedTuple):
    """A pivot's ``row`` index, its ``distance`` to every set, and a ``linked`` mask of the sets it matches."""

    row: int
    distance: np.ndarray
    linked: np.ndarray


def choose_pivots(sets: Sets, candidates: np.ndarray) -> list[Pivot]:
    """Greedily pick pivots outside each other's windows; closer ones would only replicate each other's region."""
    pivots = []
    while len(candidates) and len(pivots) < MAX_PIVOTS:
        pivots.append(sets.measure(candidates[0]))
        candidates = candidates[pivots[-1].distance[candidates] > 2 * sets.reach]
    return pivots


def iter_regions(
    pivots: Sequence[Pivot], radius: float, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the member ``rows`` and their replica mask for each pivot's region, then for the outer region.

    Sets are replicated only to regions that precede their own. The outer region acts as a pivot at a fixed
    distance from every set, which halves the window for its members.
    """
    distances = np.array(
        [*(pivot.distance[rows] for pivot in pivots), np.full(len(rows), 2 * radius)]
    )
    nearest = distances.argmin(axis=0)
    max_distance = (
        distances.min(axis=0)
        + np.where(nearest == len(pivots), radius, 2 * radius)
        + _ROUNDING_TOLERANCE
    )
    for region, distance in enumerate(distances):
        in_region = (nearest >= region) & (distance <= max_distance)
        yield rows[in_region], nearest[in_region] > region


class RegionJoin:
    """Find a region's matches by recursive partitioning. Each pivot is compared with all sets, then removed.

    Connected sets end up with the same ``label``. With ``weights``, every match is found and ``links`` sums the
    weights of each set's neighbours. Otherwise, sets already known to be connected, such as the ``settled`` ones,
    are not compared, so a large cluster of near-duplicates takes linear time.
    """

    def __init__(
        self, sets: Sets, settled: np.ndarray, weights: np.ndarray | None
    ) -> None:
        self._sets, self._weights = sets, weights
        self.label = np.where(settled, settled.argmax(), np.arange(len(settled)))
        self.links = np.zeros(len(settled), np.int64)

    def run(self, tags: Sequence[Sequence[int]]) -> None:
        """Run the similarity join over all pairs that do not share a tag."""
        bits: dict[int, int] = {}
        masks = np.array(
            [
                sum(1 << bits.setdefault(tag, len(bits)) for tag in set(row))
                for row in tags
            ],
            object,
        )
        stack = [(np.arange(len(masks)), masks, 1 << len(bits))]
        while stack:
            rows, masks, replica_bit = stack.pop()
            for indices, is_replica in self._split(rows, masks):
                stack.append(
                    (
                        rows[indices],
                        masks[indices] | is_replica.astype(object) * replica_bit,
                        replica_bit << 1,
                    )
                )

    def _split(
        self, rows: np.ndarray, masks: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Join a region's pivots and return its subregions. Fall back to a nested-loop join if it cannot be split."""
        if len(rows) < 2 or not len(active := self._active(rows, masks)):
            return []
        sets = self._sets.subset(rows)
        is_pending = np.ones(len(rows), bool)

        def join_pivot(pivot: Pivot) -> None:
            is_pending[pivot.row] = False
            neighbours = np.flatnonzero(pivot.linked & is_pending)
            self._link(
                rows[pivot.row],
                rows[neighbours],
                (masks[neighbours] & masks[pivot.row]) == 0,
            )

        pivots = choose_pivots(
            sets, np.random.default_rng(len(rows)).permutation(active)
        )
        for pivot in pivots:
            join_pivot(pivot)
        pending_idx = np.flatnonzero(is_pending)
        if len(pending_idx) < 2:
            return []
        subregions = list(iter_regions(pivots, sets.reach, pending_idx))
        sizes = np.array([len(indices) for indices, _ in subregions])
        if sizes.max() <= MAX_SHARE * len(rows) and (sizes**2).sum() < len(rows) ** 2:
            return subregions
        for row in pending_idx[self._active(rows[pending_idx], masks[pending_idx])]:
            join_pivot(sets.measure(row))
        return []

    def _active(self, rows: np.ndarray, masks: np.ndarray) -> np.ndarray:
        """Return the indices outside the largest known group of sets that need not be compared with each other."""
        most_common_mask = Counter(masks).most_common(1)[0][0]
        groups = [
            (masks & bit) != 0
            for bit in {
                most_common_mask & -most_common_mask,
                1 << most_common_mask.bit_length() >> 1,
            }
        ]
        if self._weights is None:
            groups.append(self.label[rows] == np.bincount(self.label[rows]).argmax())
        return np.flatnonzero(~max(groups, key=np.count_nonzero))

    def _link(
        self, row: int, neighbours: np.ndarray, owned_by_region: np.ndarray
    ) -> None:
        if len(neighbours):
            self.label[np.isin(self.label, self.label[neighbours])] = self.label[row]
        if self._weights is not None:
            self.links[row] += self._weights[neighbours[owned_by_region]].sum()
            self.links[neighbours[owned_by_region]] += self._weights[row]
