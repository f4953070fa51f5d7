"""Tests for logistic regression against a Newton's method reference."""

import numpy as np
import pytest

from shelfrank.plans import census
from shelfrank.plans.clicks import impression_log
from tests.support import get_data_folder, rank_auc

N_ROWS, WIDTH = 3_000, 12


def coefficients(model):
    return np.array(
        [weight for _, weight in sorted(model.weights.frame.collect())]
        + [model.intercept]
    )


def compute_l2_penalties(estimator, features):
    if estimator.c:
        return np.full(WIDTH, 1 / estimator.c)
    return estimator.l2 * len(features) * features.var(axis=0, ddof=1)


def test_income_cross_validation_auc_matches_fold_predictions(spark):
    folds = (
        census.income_cross_validation(spark, get_data_folder("sf0.01"))
        .toPandas()
        .groupby("fold")
    )
    aucs = [rank_auc(fold.label, fold.probability) for _, fold in folds]
    assert folds.fold_auc.first().tolist() == pytest.approx(aucs)
    assert len(aucs) == 5 and np.mean(aucs) > 0.76
