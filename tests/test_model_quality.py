"""Model quality tests using production settings, each on the smallest dataset that shows quality."""

import numpy as np
import pandas as pd
import pytest

from shelfrank.plans import ratings, recall
from shelfrank.plans.ratings_sql import (
    ITEM_TRANSITIONS,
    LEAVE_LAST_FIVE_CTE,
    LATEST_RATINGS_CTE,
    PARSED_RATING_LINES,
)
from shelfrank.plans.recall_sql import SWING_CANDIDATES
from tests.support import (
    assert_matches_sql,
    get_data_folder,
    run_duckdb_query,
    rank_auc,
)


@pytest.fixture
def result_of(spark):
    return lambda query, scale="sf0.01": query(spark, get_data_folder(scale)).toPandas()


def sql(statement, scale="sf0.01"):
    return run_duckdb_query(statement, get_data_folder(scale)).to_pandas()


def compute_auc(scores, column="probability"):
    return rank_auc(scores.label, scores[column])


def rmse(predictions, targets):
    return np.sqrt(((predictions - targets) ** 2).mean())


def test_item2vec_hit_rate_beats_random_baseline(result_of):
    log_pdf = sql(
        f"FROM ({PARSED_RATING_LINES}) WHERE file_name LIKE '%.dat'", "sf0.1"
    ).dropna()
    recency_rank = (
        log_pdf.sort_values(["epoch_s", "line_no"])
        .groupby("user_id")
        .cumcount(ascending=False)
    )
    n_items = log_pdf.item_id[recency_rank >= 5].nunique()
    assert result_of(recall.item2vec_recommend_job, "sf0.1").hit.mean() >= 15 / n_items


def test_item2vec_evaluation_precision_beats_random_baseline(result_of):
    [metrics] = result_of(recall.item2vec_evaluation, "sf0.1").itertuples()
    n_items = sql(f"WITH {LEAVE_LAST_FIVE_CTE} FROM train", "sf0.1").item_id.nunique()
    assert metrics.n_hits / metrics.n_recommendations >= 15 / n_items


def test_autoencoder_recommends_highly_rated_items(result_of):
    top_items_pdf = result_of(ratings.autoencoder_top_items)
    ratings_pdf = sql(f"WITH {LATEST_RATINGS_CTE} FROM latest")
    item_means = ratings_pdf.groupby("item_id").rating.mean()
    assert (
        top_items_pdf.item_id.map(item_means).mean() >= ratings_pdf.rating.mean() + 0.3
    )


def test_recall_and_rank_ranks_all_swing_candidates_and_beats_mean_baseline(spark):
    ranked_df = recall.recall_and_rank_job(spark, get_data_folder("sf0.01"))
    assert_matches_sql(
        ranked_df.drop("prediction", "rank"),
        SWING_CANDIDATES,
        get_data_folder("sf0.01"),
    )
    ranked_pdf = ranked_df.toPandas().sort_values(
        ["prediction", "item_id"], ascending=[False, True]
    )
    assert (ranked_pdf["rank"] == ranked_pdf.groupby("user_id").cumcount() + 1).all()
    train_pdf, test_pdf = (
        sql(f"WITH {LEAVE_LAST_FIVE_CTE} FROM {x} WHERE rating > 0")
        for x in ("train", "test")
    )
    joined_pdf = ranked_pdf.merge(test_pdf, on=["user_id", "item_id"])
    assert rmse(joined_pdf.prediction, joined_pdf.rating) <= 0.85 * rmse(
        train_pdf.rating.mean(), joined_pdf.rating
    )
