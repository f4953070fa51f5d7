"""Tests for evaluation metrics against hand-computed examples."""

import math

import pytest
from shelfrank.evaluation.ratings import masked_rmse
from shelfrank.storage import create_local_df


def make_user_item_df(spark, items_by_user):
    rows = [(user, item) for user, items in items_by_user.items() for item in items]
    return create_local_df(spark, rows, "user_id int, item_id string")


def test_masked_rmse_ignores_errors_on_unrated_entries(spark):
    predictions_df = create_local_df(
        spark, [(5, 4), (0, 9), (3, 3), (None, 1)], "rating double, prediction double"
    )
    assert tuple(masked_rmse(predictions_df).first()) == pytest.approx(
        (2, 2, math.sqrt(0.5))
    )
    assert masked_rmse(predictions_df, average_over_all=True).first().rmse == 0.5
