"""Label model that estimates rule accuracies from agreement alone (Dawid and Skene, 1979)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from shelfrank.functions.numbers import sigmoid

GOOD, ABSTAIN, BAD = 1, 0, -1

_MAX_VOTE_PATTERNS = 3**12
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9

# The prior on each accuracy, and its weight as a fraction of all rows. Using a fraction rather
# than a pseudo-count means that replicating the corpus does not change the model.
_PRIOR_ACCURACY = 0.8
_PRIOR_WEIGHT = 0.002


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good rows, and each rule's accuracy when it votes on good and bad rows.

    Rule errors are assumed to be independent. Abstentions carry no evidence, and a vote never
    counts towards the opposite label: a rule that does no better than chance is ignored.
    """

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, votes: Column, n_rules: int) -> LabelModel:
        """Fit the model by expectation-maximisation over the ``votes`` arrays of all rows.

        Rows with the same votes are indistinguishable to the model, so Spark aggregates them once
        and the iterations run on the pattern counts, of which there are at most ``3**n_rules``.
        """
        pattern_counts = (
            df.groupBy(votes.alias("votes"))
            .count()
            .limit(_MAX_VOTE_PATTERNS + 1)
            .collect()
        )
        if len(pattern_counts) > _MAX_VOTE_PATTERNS:
            raise ValueError(
                f"more than {_MAX_VOTE_PATTERNS} vote patterns; use fewer rules"
            )
        pattern_counts.sort()
        patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
            -1, n_rules
        )
        counts = np.array([count for _, count in pattern_counts], float)
        return cls.from_patterns(patterns, counts / max(counts.sum(), 1))

    @classmethod
    def from_patterns(cls, patterns: np.ndarray, frequencies: np.ndarray) -> LabelModel:
        """Fit the model from distinct vote patterns and their relative frequencies."""
        voted_good = patterns == GOOD
        voted_bad = patterns == BAD

        def estimate_accuracy(
            is_correct: np.ndarray, weights: np.ndarray
        ) -> tuple[float, ...]:
            correct = weights @ is_correct + _PRIOR_WEIGHT * _PRIOR_ACCURACY
            return tuple(
                (correct / (weights @ (patterns != ABSTAIN) + _PRIOR_WEIGHT)).tolist()
            )

        # Initialise with a soft AND of the rules: each BAD vote halves the probability of GOOD.
        posterior = 0.5 ** voted_bad.sum(axis=1)
        for _ in range(_MAX_ITERATIONS):
            good = frequencies * posterior
            bad = frequencies * (1 - posterior)
            good_share = (good.sum() + _PRIOR_WEIGHT) / (
                frequencies.sum() + 2 * _PRIOR_WEIGHT
            )
            model = cls(
                float(good_share),
                estimate_accuracy(voted_good, good),
                estimate_accuracy(voted_bad, bad),
            )
            prior_log_odds, good_weights, bad_weights = model.log_odds()
            log_odds = (
                prior_log_odds + voted_good @ good_weights + voted_bad @ bad_weights
            )
            previous = posterior
            posterior = 1 / (1 + np.exp(-log_odds))
            if np.abs(posterior - previous).max(initial=0) < _TOLERANCE:
                break
        return model

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good row, and each rule's GOOD and BAD vote weights."""
        sensitivity = np.array(self.accuracy_on_good)
        specificity = np.array(self.accuracy_on_bad)
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.maximum(np.log(sensitivity / (1 - specificity)), 0),
            np.minimum(np.log((1 - sensitivity) / specificity), 0),
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a row with these votes is good."""
        prior_log_odds, good_weights, bad_weights = self.log_odds()
        evidence = (
            when(votes[rule] == GOOD, good).when(votes[rule] == BAD, bad).otherwise(0.0)
            for rule, (good, bad) in enumerate(
                np.column_stack([good_weights, bad_weights]).tolist()
            )
        )
        return sigmoid(sum(evidence, lit(prior_log_odds)))
