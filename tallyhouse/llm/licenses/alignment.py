"""Banded Smith-Waterman alignment of two word sequences."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def align(
    template: np.ndarray, words: np.ndarray, min_diagonal: int, max_diagonal: int
) -> tuple[int, list[int]]:
    """Return the score of the best local alignment and the positions in ``words`` that it matches to the template.

    Template word i can only align with words ``i + min_diagonal`` to ``i + max_diagonal``, so time and memory scale
    with the template length and band width, regardless of the text length.
    """
    width = max_diagonal - min_diagonal + 1
    word_indices = np.arange(len(template))[:, None] + np.arange(
        min_diagonal, max_diagonal + 1
    )
    is_match = (
        (words.take(word_indices, mode="clip") == template[:, None])
        & (word_indices >= 0)
        & (word_indices < len(words))
    )
    match_scores = np.where(is_match, MATCH, MISMATCH)

    # Pad with zeros: one row on top and one column on the right. Gaps within a row reduce to a running maximum.
    scores = np.zeros((len(template) + 1, width + 1), np.int32)
    gap_penalties = GAP * np.arange(width)
    for previous_row, row, row_match_scores in zip(scores, scores[1:], match_scores):
        best = np.maximum(
            np.maximum(previous_row[:-1] + row_match_scores, previous_row[1:] + GAP), 0
        )
        row[:-1] = np.maximum.accumulate(best - gap_penalties) + gap_penalties

    row, column = divmod(int(scores.argmax()), width + 1)
    max_score = int(scores[row, column])
    matched_positions = []
    while (score := scores[row, column]) > 0:
        if score == scores[row - 1, column] + match_scores[row - 1, column]:
            row -= 1
            if is_match[row, column]:
                matched_positions.append(row + min_diagonal + column)
        elif score == scores[row - 1, column + 1] + GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return max_score, matched_positions[::-1]
