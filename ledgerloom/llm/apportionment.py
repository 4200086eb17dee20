"""Apportion a total among weighted parties, as capped shares or as integer seats using the Sainte-Laguë method."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[Fraction]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess among the other parties until no cap is exceeded."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    eligible_parties = [party for party, weight in enumerate(weights) if weight]
    for party in sorted(
        eligible_parties, key=lambda party: caps[party] / weights[party]
    ):
        shares[party] = min(caps[party], total * weights[party] / remaining_weight)
        total -= shares[party]
        remaining_weight -= weights[party]
    return shares


def sainte_lague(votes: np.ndarray, limits: np.ndarray, total_seats: int) -> np.ndarray:
    """Return seats per party, awarding each of ``total_seats`` to the highest quotient votes / (2 * seats + 1).

    Ties go to the lower index, and a party at its limit receives no more seats. Increasing ``total_seats``
    never reduces a party's seats, so allocations for successive totals can be subtracted from one another.
    """
    limits = np.where(votes > 0, limits, 0)
    if total_seats >= limits.sum():
        return limits

    def allocate_at_rate(rate: float) -> np.ndarray:
        return np.minimum(np.floor(votes * rate + 0.5), limits).astype(np.int64)

    # Binary search for a common divisor to allocate most seats in bulk, then assign those near the cutoff one by one.
    low = 0.0
    high = float(np.max((limits + 1)[votes > 0] / votes[votes > 0]))
    while (high - low) * votes.max() > 1 and low < (middle := (low + high) / 2) < high:
        low, high = (
            (middle, high)
            if allocate_at_rate(middle).sum() <= total_seats
            else (low, middle)
        )
    seats = np.maximum(allocate_at_rate(low) - 1, 0)
    for _ in range(total_seats - seats.sum()):
        seats[np.argmax(np.where(seats < limits, votes / (2 * seats + 1), -1))] += 1
    return seats
