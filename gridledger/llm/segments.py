"""All maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, ISMB 1999)."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    # Index of the nearest earlier candidate with a smaller total_before, or -1. These links keep the search linear.
    lower: int


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], background_score: float
) -> list[Segment]:
    """Return the disjoint, end-exclusive segments whose score cannot be improved by extending or trimming them.

    ``hits`` holds a ``(position, score)`` pair for each positive score, sorted by position. Every other position
    scores ``background_score``, which must not be positive.
    """
    candidates: list[_Candidate] = []
    total, end = 0.0, 0
    for position, score in hits:
        start = position
        total_before = total + (position - end) * background_score
        total, end = total_before + score, position + 1
        lower_idx = len(candidates) - 1
        while True:
            while lower_idx >= 0 and candidates[lower_idx].total_before >= total_before:
                lower_idx = candidates[lower_idx].lower
            if lower_idx < 0 or candidates[lower_idx].total_after >= total:
                break
            merged = candidates[lower_idx]
            del candidates[lower_idx:]
            start = merged.start
            total_before = merged.total_before
            lower_idx = merged.lower
        candidates.append(_Candidate(start, end, total_before, total, lower_idx))
    return [Segment(c.start, c.end, c.total_after - c.total_before) for c in candidates]
