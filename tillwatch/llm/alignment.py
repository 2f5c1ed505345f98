"""Local alignment of two word sequences (Smith and Waterman, 1981)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1


class Alignment(NamedTuple):
    """The best alignment score and its word span `first:end` in the passage."""

    score: int
    first: int
    end: int


def align(item: Sequence[int], passage: Sequence[int]) -> Alignment:
    """Return the best local alignment of two word id sequences, storing only one matrix row."""
    item = np.asarray(item)
    passage = np.asarray(passage)
    score, item_end, end = _find_best_alignment_end(item, passage)
    _, _, length = _find_best_alignment_end(item[:item_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _find_best_alignment_end(
    item: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the best score and the earliest end positions in item and passage that reach it."""
    best = (0, 0, 0)
    row = np.zeros(len(passage) + 1, np.int64)
    gap_scores = GAP_SCORE * np.arange(len(row))
    for item_end, word in enumerate(item.tolist(), start=1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH_SCORE, MISMATCH_SCORE),
            row[1:] + GAP_SCORE,
        )
        # With a linear gap penalty, gaps along the row reduce to a single cumulative maximum.
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_scores) + gap_scores
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (int(row[end]), item_end, end)
    return best
