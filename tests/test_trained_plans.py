"""Tests for the predefined queries that train a model, run on the edge-case tables."""

import numpy as np
import pytest

from shelfrank.plans import census, ratings, recall
from shelfrank.plans.ratings_sql import HELDOUT_PROFILES, LATEST_RATINGS_CTE
from shelfrank.plans.recall_sql import SWING_EVALUATION
from tests.support import run_duckdb_query


@pytest.fixture
def result_of(spark, awkward_folder):
    return lambda query: query(spark, awkward_folder).toPandas()


@pytest.fixture
def sql(awkward_folder):
    return lambda statement: run_duckdb_query(statement, awkward_folder).to_pandas()


def user_item_pairs(pdf):
    return set(zip(pdf.user_id, pdf.item_id, strict=True))


@pytest.mark.parametrize(
    "query", [ratings.autoencoder_rating_job, ratings.autoencoder_refeeding]
)
def test_predicts_every_heldout_rating_of_known_items(result_of, sql, query):
    predicted = result_of(query)
    heldout = sql(
        f"SELECT user_id, unnest(heldout_items) AS item_id FROM ({HELDOUT_PROFILES})"
    )
    assert len(predicted) == len(heldout) and user_item_pairs(
        predicted
    ) == user_item_pairs(heldout)
    assert np.isfinite(predicted.prediction).all()


def test_recommends_up_to_five_unrated_items_per_user(result_of, sql):
    top_items = result_of(ratings.autoencoder_top_items)
    rated = sql(f"WITH {LATEST_RATINGS_CTE} FROM latest")
    assert not user_item_pairs(top_items) & user_item_pairs(rated)
    n_unrated = rated.item_id.nunique() - rated.groupby("user_id").size()
    assert (
        top_items.groupby("user_id").size().to_dict()
        == n_unrated[n_unrated > 0].clip(upper=5).to_dict()
    )


def test_item2vec_embeds_every_item(result_of, sql):
    vectors = result_of(recall.item2vec_vectors).set_index("item_id")
    users_per_item = sql("FROM ratings").groupby("item_id").user_id.nunique()
    assert vectors.n_users.to_dict() == users_per_item.to_dict()
    assert np.stack(vectors.vector).any(axis=1).all()


def test_item2vec_evaluation_uses_same_metrics_and_users_as_swing(result_of, sql):
    metrics = result_of(recall.item2vec_evaluation)
    swing_metrics = sql(SWING_EVALUATION)
    assert list(metrics.columns) == list(swing_metrics.columns)
    assert metrics.n_users[0] == swing_metrics.n_users[0]
    assert (
        0 < metrics.n_hits[0] <= metrics.n_recommendations[0] <= 5 * metrics.n_users[0]
    )


def test_wide_and_deep_training_loss_decreases(result_of):
    losses = (
        result_of(census.wide_deep_history).pivot(index="epoch", columns="subset").loss
    )
    assert losses.shape == (10, 2) and losses.notna().all(axis=None)
    assert losses.train[10] < losses.train[1]
