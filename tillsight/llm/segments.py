"""Find the maximal scoring segments of a sequence and estimate their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    first: int
    last: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative scores before and after it.

    ``lower`` is the stack index of the nearest earlier candidate with a lower ``before``.
    """

    first: int
    last: int
    before: float
    after: float
    lower: int


def maximal_segments(scores: Iterable[float]) -> list[Segment]:
    """Return all maximal scoring segments, in order and in linear time (Ruzzo and Tompa, 1999).

    Equivalent to taking the highest-scoring segment and recursing on either side of it until no
    positive segment remains. Ties go to the shorter segment.
    """
    stack: list[_Candidate] = []
    total = 0.0
    for index, score in enumerate(scores):
        first, start_total = index, total
        total += score
        if score <= 0:
            continue
        lower_index = len(stack) - 1
        while True:
            while lower_index >= 0 and stack[lower_index].before >= start_total:
                lower_index = stack[lower_index].lower
            if lower_index < 0 or stack[lower_index].after >= total:
                break
            merged = stack[lower_index]
            del stack[lower_index:]
            first = merged.first
            start_total = merged.before
            lower_index = merged.lower
        stack.append(_Candidate(first, index, start_total, total, lower_index))
    return [
        Segment(entry.first, entry.last, entry.after - entry.before) for entry in stack
    ]


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """The null distribution of segment scores (Karlin and Altschul, 1990).

    Among n words, ``rate * n * exp(-decay * s)`` segments are expected to score at least s, so the
    maximum score follows a Gumbel distribution.
    """

    log_rate: float
    decay: float

    @classmethod
    def fit(cls, scores: np.ndarray, n_words: int) -> ExtremeValueDistribution:
        """Fit the distribution to the ``scores`` of all segments in ``n_words`` of background text.

        The model holds only in the tail, so the top n ** (2 / 3) of n scores are used. The decay is
        estimated from their excesses over the lowest of them, and the rate from their count. A
        pseudocount of one segment is added, and the decay is capped at 1, the theoretical value for
        true log-odds, so that a small sample cannot make the tail look too light.
        """
        tail = np.sort(scores)[::-1][: math.ceil(len(scores) ** (2 / 3))]
        threshold = tail[-1] if len(tail) else 0.0
        decay = min((len(tail) + 1) / (np.sum(tail - threshold) + 1), 1.0)
        return cls(math.log((len(tail) + 1) / (n_words + 1)) + decay * threshold, decay)

    def surprise(self, scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the negative log E-value of each score in a text of ``n_words`` words.

        The E-value is the expected number of segments that score at least as high.
        """
        return self.decay * scores - self.log_rate - np.log(n_words)

    def p_values(self, scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the probability of a score at least as high in ``n_words`` of background text."""
        return -np.expm1(-np.exp(-self.surprise(scores, n_words)))
