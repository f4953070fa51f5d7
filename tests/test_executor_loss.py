"""Fault tolerance tests: results must not depend on executor-local state."""

import pytest

from shelfrank.plans import clicks, ratings, recall
from tests.support import (
    assert_same_rows,
    get_data_folder,
    simulate_executor_loss,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    "query",
    [
        clicks.one_hot_ids,
        ratings.sorted_rating_log,
        ratings.fm_rating_job,
        recall.swing_recommendations,
        recall.node2vec_walks,
    ],
)
@pytest.mark.usefixtures("as_if_large")
def test_results_unchanged_by_executor_loss_after_each_checkpoint(
    spark, monkeypatch, query
):
    folder = get_data_folder("sf0.001")
    baseline_df = query(spark, folder)
    expected = collect_sorted_rows(baseline_df)
    original_checkpoint = type(baseline_df).checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(type(baseline_df), "checkpoint", checkpoint_with_executor_loss)
    assert_same_rows(query(spark, folder), expected)
