"""Learning how far to trust voters that say good (1), bad (-1) or nothing (0), without any labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp

# Before seeing data, a voter counts as having been right in 8 of 10 votes. This settles which of the two
# classes is the good one, and keeps a voter that hardly ever votes from being trusted blindly.
PRIOR_RIGHT, PRIOR_VOTES = 8, 10


@dataclass(frozen=True)
class LabelModel:
    """The share of good rows, and each voter's chance of being right when it votes. Voters err independently."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, rows: np.ndarray, tolerance: float = 1e-9
    ) -> LabelModel:
        """Expectation-maximisation over the different patterns of ``votes``, of which ``rows`` tells the counts."""
        model = cls(0.5, np.full(votes.shape[1], PRIOR_RIGHT / PRIOR_VOTES))
        cast = rows @ (votes != 0)
        while True:
            good = rows * model.posterior(votes)
            right = good @ (votes > 0) + (rows - good) @ (votes < 0)
            better = cls(
                (good.sum() + 1) / (rows.sum() + 2),
                (right + PRIOR_RIGHT) / (cast + PRIOR_VOTES),
            )
            changes = [
                better.good_share - model.good_share,
                *(better.accuracies - model.accuracies),
            ]
            if np.abs(changes).max() < tolerance:
                return better
            model = better

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The probability of good for each row of votes."""
        return 1 / (
            1 + np.exp(-_log_odds(self.good_share) - votes @ _log_odds(self.accuracies))
        )

    def posterior_column(self, votes: Sequence[Column]) -> Column:
        """``posterior`` as an expression over one column for each voter."""
        evidence = sum(
            vote * weight
            for vote, weight in zip(
                votes, _log_odds(self.accuracies).tolist(), strict=True
            )
        )
        return 1 / (1 + exp(-evidence - float(_log_odds(self.good_share))))


def _log_odds(probability: float | np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
