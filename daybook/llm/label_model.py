"""Label model that estimates the accuracy of noisy labelers from their agreement alone (Dawid and Skene, 1979).

Each labeler votes 1 (positive), -1 (negative) or 0 (abstain). The fit depends only on the number of items with
each vote pattern, so Spark aggregates pattern counts over the full dataset and the EM iterations run on those.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.llm.logistic import logit, sigmoid

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The prevalence of the positive class, and each labeler's sensitivity and specificity."""

    prevalence: float
    sensitivity: np.ndarray
    specificity: np.ndarray

    @classmethod
    def assumed(
        cls, n_labelers: int, prevalence: float, sensitivity: float, specificity: float
    ) -> Self:
        """Create a model with the same sensitivity and specificity for every labeler."""
        return cls(
            prevalence,
            np.full(n_labelers, sensitivity),
            np.full(n_labelers, specificity),
        )

    @property
    def evidence(self) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood ratios of each labeler's positive and negative votes, or zero if it is worse than chance."""
        positive_lr = self.sensitivity / (1 - self.specificity)
        negative_lr = (1 - self.sensitivity) / self.specificity
        return np.log(positive_lr).clip(min=0), np.log(negative_lr).clip(max=0)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of ``votes``."""
        positive_llr, negative_llr = self.evidence
        return sigmoid(
            logit(self.prevalence)
            + (votes > 0) @ positive_llr
            + (votes < 0) @ negative_llr
        )

    def posterior_column(self, votes: Column) -> Column:
        """Return :meth:`posterior` as a Spark expression over a column of vote arrays."""
        log_odds = F.lit(logit(self.prevalence))
        for index, (positive_llr, negative_llr) in enumerate(zip(*self.evidence)):
            log_odds += (
                F.when(votes[index] > 0, float(positive_llr))
                .when(votes[index] < 0, float(negative_llr))
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))

    def fitted(
        self, votes: np.ndarray, counts: np.ndarray, prior_weight: float = 20.0
    ) -> Self:
        """Fit a new model by expectation-maximisation on the patterns in ``votes``, weighted by ``counts``.

        This model is both the initial estimate and a prior worth ``prior_weight`` pseudo-observations per rate.
        Rates therefore fall back to the prior when there is no data, and never reach 0 or 1.
        """

        def estimate_rate(
            successes: np.ndarray, trials: np.ndarray, prior: np.ndarray | float
        ) -> np.ndarray:
            return (successes + prior_weight * prior) / (trials + prior_weight)

        posterior = self.posterior(votes)
        for _ in range(_MAX_ITERATIONS):
            positives = counts * posterior
            negatives = counts * (1 - posterior)
            model = type(self)(
                float(estimate_rate(positives.sum(), counts.sum(), self.prevalence)),
                estimate_rate(
                    positives @ (votes > 0), positives @ (votes != 0), self.sensitivity
                ),
                estimate_rate(
                    negatives @ (votes < 0), negatives @ (votes != 0), self.specificity
                ),
            )
            previous = posterior
            posterior = model.posterior(votes)
            if np.abs(posterior - previous).max(initial=0) < _TOLERANCE:
                break
        return model
