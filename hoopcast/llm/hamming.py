"""Multi-index hashing of 64-bit fingerprints (Norouzi, Punjani and Fleet, 2012)."""

from __future__ import annotations

from itertools import combinations, pairwise
from typing import NamedTuple

BITS = 64


class Segment(NamedTuple):
    """A `width`-bit slice of a fingerprint starting at bit `shift`, searched within Hamming distance `radius`."""

    shift: int
    width: int
    radius: int

    @property
    def mask(self) -> int:
        return (1 << self.width) - 1


def covering_segments(max_distance: int, n_segments: int) -> list[Segment]:
    """Return segments such that fingerprints within `max_distance` bits match within the radius of at least one.

    By the pigeonhole principle: the `radius + 1` values sum to `max_distance + 1`, so a pair that exceeds every radius
    also exceeds `max_distance`.
    """
    if not 0 <= max_distance < BITS or n_segments < 2:
        raise ValueError(
            "The distance must be from 0 to 63 bits, and there must be at least two segments"
        )
    bounds = pairwise(BITS * i // n_segments for i in range(n_segments + 1))
    segments = (
        Segment(low, high - low, (max_distance - i) // n_segments)
        for i, (low, high) in enumerate(bounds)
    )
    return [segment for segment in segments if segment.radius >= 0]


def hamming_ball_masks(width: int, radius: int) -> list[int]:
    """Return all `width`-bit masks with at most `radius` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    ]
