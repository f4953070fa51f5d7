"""Tests that each task prunes its Swing scores to per-item top-k candidates before the shuffle."""

import numpy as np
import pytest

from shelfrank.recall import swing_terms
from shelfrank.recall.swing import Swing
from tests.support import assert_same_rows
from tests.test_swing import make_log_df, reference_swing_scores
from tests.test_swing_shuffles import max_shuffled_rows


def reference_neighbours(item_sets, k):
    candidates_by_item = {}
    for item, neighbour, score in reference_swing_scores(item_sets):
        candidates_by_item.setdefault(item, []).append(
            (-round(score, 6), neighbour, score)
        )
    return [
        (item, rank, neighbour, score)
        for item, candidates in candidates_by_item.items()
        for rank, (_, neighbour, score) in enumerate(sorted(candidates)[:k], start=1)
    ]


def test_item_pairs_are_pruned_before_top_k_shuffle(spark):
    rng = np.random.default_rng(0)
    item_sets = [rng.permutation(150)[:100].tolist() for _ in range(8)]
    neighbours_df = Swing().neighbours(make_log_df(spark, item_sets))
    assert_same_rows(
        [tuple(row) for row in neighbours_df.collect()],
        reference_neighbours(item_sets, 5),
    )
    assert max_shuffled_rows(neighbours_df) <= 2 * 150 * 5


@pytest.mark.parametrize("limits", [{}, {"max_profile_items": 4}])
def test_top_k_is_exact_with_popular_items_and_heavy_users(spark, limits):
    rng = np.random.default_rng(1)
    item_sets = [
        rng.permutation(700)[:size].tolist() for size in [300, 300, *[25] * 50]
    ]
    neighbours_df = Swing(max_paired_users=4, **limits).neighbours(
        make_log_df(spark, item_sets), 3
    )
    assert_same_rows(neighbours_df, reference_neighbours(item_sets, 3))


def test_pruning_keeps_lower_scores_that_may_tie_after_rounding():
    scores = np.array([0.4999996, 0.5000004, 0.5000004, 0.5000004, 0.4])
    _, neighbour_ids, _ = swing_terms._prune_to_top_k_candidates(
        [(np.full(5, 9), np.arange(5), scores)], 2
    )
    assert sorted(neighbour_ids) == [0, 1, 2]
