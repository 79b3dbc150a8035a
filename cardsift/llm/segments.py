"""Maximal scoring segments and the statistical significance of their scores."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """An inclusive token range from ``first`` to ``last``, with its total score."""

    first: int
    last: int
    score: float


class _Candidate(NamedTuple):
    first: int
    last: int
    total_before: float
    total_after: float
    # Index of the nearest preceding candidate with a lower total_before, or -1 if there is none.
    lower: int


def maximal_segments(hits: Sequence[tuple[int, float]], drift: float) -> list[Segment]:
    """Find all maximal scoring segments in linear time (Ruzzo and Tompa, 1999).

    Args:
        hits: (position, score) pairs for the positive-scoring tokens, sorted by position.
        drift: the negative score assigned to all other tokens.
    """
    stack: list[_Candidate] = []
    total = 0.0
    prev_position = hits[0][0] - 1 if hits else 0
    for position, score in hits:
        first = position
        total_before = total + (position - prev_position - 1) * drift
        total = total_before + score
        prev_position = position
        lower_idx = len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx].total_before >= total_before:
                lower_idx = stack[lower_idx].lower
            if lower_idx < 0 or stack[lower_idx].total_after >= total:
                break
            merged = stack[lower_idx]
            del stack[lower_idx:]
            first = merged.first
            total_before = merged.total_before
            lower_idx = merged.lower
        stack.append(_Candidate(first, position, total_before, total, lower_idx))
    return [
        Segment(entry.first, entry.last, entry.total_after - entry.total_before)
        for entry in stack
    ]


@dataclass(frozen=True)
class ExtremeValues:
    """Gumbel distribution of segment scores in background text (Karlin and Altschul, 1990).

    In n tokens, ``n * rate * exp(-decay * (score - floor))`` segments are expected to reach a given
    score by chance.
    """

    rate: float
    decay: float
    floor: float

    @classmethod
    def fit(cls, scores: np.ndarray, n_tokens: int, floor: float) -> "ExtremeValues":
        """Fit to segment scores, all at least ``floor``, from ``n_tokens`` background tokens.

        The prior is a decay of 1, the value for exact log-odds, weighted as two observations.
        """
        excess = float((scores - floor).sum())
        return cls(
            (len(scores) + 1) / (n_tokens + 1), (len(scores) + 2) / (excess + 2), floor
        )

    def surprise(self, scores: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
        """Return each score's negative log E-value for a text of ``n_tokens`` tokens."""
        return self.decay * (scores - self.floor) - np.log(self.rate * n_tokens)
