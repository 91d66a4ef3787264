"""Keeping the best-scored entries of many rankings while candidates come in blocks."""

from __future__ import annotations

import numpy as np

LOWEST = np.iinfo(np.int64).min


class Best:
    """The ``k`` best entries of each ranking: highest score first, ties by smaller id.

    Scores are integers; ``LOWEST`` marks what does not count.
    """

    def __init__(self, rankings: int, k: int):
        self.k = k
        #: The score an entry has to reach to be among the best.
        self.least = np.full(rankings, LOWEST)
        self.ranking, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, rankings: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in a block: a row of scores for each of the given rankings, a column for each id."""
        least = self.least[rankings]
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero((scores >= least[:, None]) & (scores > LOWEST))
        if len(row) == 0:
            return
        ranking = np.concatenate([self.ranking, rankings[row]])
        id_ = np.concatenate([self.id, ids[column]])
        score = np.concatenate([self.score, scores[row, column]])
        order = np.lexsort((id_, -score, ranking))
        ranking, id_, score = ranking[order], id_[order], score[order]
        place = np.arange(len(ranking)) - np.searchsorted(ranking, ranking)
        self.least[ranking[place == self.k - 1]] = score[place == self.k - 1]
        kept = place < self.k
        self.ranking, self.id, self.score = ranking[kept], id_[kept], score[kept]
