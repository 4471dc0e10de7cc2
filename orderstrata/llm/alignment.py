"""Smith-Waterman local alignment of two sequences of word hashes."""

from typing import NamedTuple

import numpy as np

# The penalty for a substitution, insertion or deletion is half the match score.
_MATCH, _MISMATCH, _GAP = 2, -1, 1


class Alignment(NamedTuple):
    """The best local alignment: its score (1 per matching word) and word span in the passage."""

    score: float
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the span of ``passage`` that best aligns with any span of ``query``.

    Uses linear memory: a forward pass finds the end, and a reverse pass from there finds the start.
    """
    score, query_end, end = _find_max_score_cell(query, passage)
    _, _, length = _find_max_score_cell(query[:query_end][::-1], passage[:end][::-1])
    return Alignment(score / _MATCH, end - length, end)


def _find_max_score_cell(
    query: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the scoring matrix's maximum and the row and column of its first occurrence."""
    gap_penalties = _GAP * np.arange(len(passage) + 1)
    scores = np.zeros_like(gap_penalties)
    best = (0, 0, 0)
    for row, word_hash in enumerate(query, start=1):
        diagonal = scores[:-1] + np.where(passage == word_hash, _MATCH, _MISMATCH)
        scores[1:] = np.maximum(np.maximum(diagonal, scores[1:] - _GAP), 0)
        # A cumulative maximum handles horizontal gaps of every length in one vectorised step.
        scores = np.maximum.accumulate(scores + gap_penalties) - gap_penalties
        column = int(scores.argmax())
        if scores[column] > best[0]:
            best = (int(scores[column]), row, column)
    return best
