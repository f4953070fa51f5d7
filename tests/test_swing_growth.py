"""Tests that Swing shuffle size scales with input rows, regardless of item popularity."""

from itertools import combinations

import numpy as np
import pytest

from shelfrank.plans import recall
from shelfrank.recall import swing
from shelfrank.recall.swing import Swing
from shelfrank.storage import measure_size
from tests.support import assert_same_rows
from tests.test_swing import make_log_df, reference_swing_scores
from tests.test_swing_shuffles import max_shuffled_rows
from tests.test_swing_traffic import PairCandidatesCaptured

QUERIES = [
    recall.swing_similarity,
    recall.evaluate_recommender,
    recall.swing_recommendations,
    recall.swing_capped_users,
    recall.recall_and_rank_job,
]


@pytest.mark.parametrize("query", QUERIES)
def test_shuffle_bytes_scale_linearly_with_users_per_item(
    spark, tmp_path, monkeypatch, query
):
    def capture_candidates(candidates):
        raise PairCandidatesCaptured(*candidates)

    def measure_shuffle_bytes(n_users):
        id_exprs = ("id AS line_no", "id DIV 8 AS user_id", "id % 8 AS item_id")
        log_df = spark.range(8 * n_users).selectExpr(
            *id_exprs, "3D AS rating", "id AS epoch_s"
        )
        log_df.write.parquet(f"{tmp_path}/{n_users}/ratings.parquet")
        with pytest.raises(PairCandidatesCaptured) as exc_info:
            query(spark, f"{tmp_path}/{n_users}")
        return sum(
            measure_size(candidates.rows).n_bytes for candidates in exc_info.value.args
        )

    monkeypatch.setattr(swing, "_shared_items", capture_candidates)
    assert 0 < measure_shuffle_bytes(100) <= 4 * measure_shuffle_bytes(25)


def test_profile_subsets_are_not_shuffled(spark):
    rng = np.random.default_rng(0)
    item_sets = [rng.permutation(30)[:12].tolist() for _ in range(40)]
    scores_df = Swing(max_paired_users=0).similarity(make_log_df(spark, item_sets))
    assert_same_rows(
        [tuple(row) for row in scores_df.collect()], reference_swing_scores(item_sets)
    )
    assert max_shuffled_rows(scores_df) <= 40 * 12 * 12


def test_heavy_users_are_not_shuffled_once_per_user_of_popular_item(spark):
    item_sets = [list(range(6))] * 20 + [[0, 1]] * 300
    model = Swing(max_paired_users=10, max_profile_items=4, max_summed_items=2)
    scores_df = model.similarity(make_log_df(spark, item_sets))
    assert_same_rows(
        [tuple(row) for row in scores_df.collect()], reference_swing_scores(item_sets)
    )
    assert max_shuffled_rows(scores_df) <= sum(map(len, item_sets))


def test_scores_are_independent_of_long_profile_tile_size(spark, monkeypatch):
    monkeypatch.setattr(swing, "_TILE_PROFILES", 4)
    item_sets = [
        list(items)
        for size in (2, 3, 4, 4, 5)
        for items in combinations(range(7), size)
    ]
    scores_df = Swing(max_paired_users=0, max_summed_items=3).similarity(
        make_log_df(spark, item_sets)
    )
    assert_same_rows(scores_df, reference_swing_scores(item_sets))


def test_similarity_handles_string_ids_and_skewed_user(spark):
    item_sets = [
        list(range(500)),
        [1, 2, 10, 600],
        [2, 10, 600],
        [1, 2, 10, 499],
        [499, 1, 600],
    ]
    log_df = make_log_df(spark, item_sets).selectExpr(
        "string(user_id)", "string(item_id)"
    )
    expected = [
        (str(i), str(j), score) for i, j, score in reference_swing_scores(item_sets)
    ]
    assert_same_rows(
        Swing(max_paired_users=3, max_summed_items=2).similarity(log_df), expected
    )
