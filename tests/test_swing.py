"""Tests for Swing and the recommender against reference implementations."""

from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from shelfrank.recall.swing import Swing
from shelfrank.storage import create_local_df
from tests.support import assert_same_rows, max_operator_output_rows


def make_log_df(spark, item_sets):
    pairs = [(user, item) for user, items in enumerate(item_sets) for item in items]
    return create_local_df(spark, pairs, "user_id bigint, item_id bigint")


def reference_swing_scores(item_sets, offset=5, exponent=0.35, smoothing=1):
    scores = Counter()
    for u_items, v_items in permutations(map(set, item_sets), 2):
        weight = ((len(u_items) + offset) * (len(v_items) + offset)) ** -exponent
        for pair in permutations(u_items & v_items, 2):
            scores[pair] += weight / (smoothing + len(u_items & v_items))
    return [(*pair, score) for pair, score in scores.items()]


@pytest.fixture(scope="module")
def item_sets():
    """Return per-user items with skewed popularity, including a full catalog and duplicates."""
    rng = np.random.default_rng(0)
    items = np.arange(-5, 35)
    probabilities = 0.9 / np.arange(1, 41) ** 0.7
    return [items[rng.random(40) < probabilities].tolist() for _ in range(60)] + [
        items.tolist(),
        [3, 3],
    ]


def test_similarity_matches_hand_computed_example(spark):
    scores_df = Swing().similarity(
        make_log_df(spark, [[1, 2, 3], [1, 2, 3], [1, 2, 4], [4]])
    )
    upper_triangle = {(i, j): score for i, j, score in scores_df.collect() if i < j}
    assert upper_triangle == pytest.approx(
        {(1, 2): 0.427640, (1, 3): 0.116629, (2, 3): 0.116629}, abs=1e-6
    )


@pytest.mark.parametrize(
    "limits",
    [
        (1_000, 9, 9),
        (45, 9, 9),
        (20, 3, 2),
        (0, 99, 12),
        (0, 99, 0),
        (0, 6, 4),
        (0, 0, 0),
    ],
)
def test_scores_are_independent_of_popularity_and_profile_size_thresholds(
    spark, item_sets, limits
):
    swing = Swing(5, 0.35, 1, *limits)
    assert_same_rows(
        swing.similarity(make_log_df(spark, item_sets)),
        reference_swing_scores(item_sets),
    )


@pytest.mark.usefixtures("as_if_large")
def test_shuffle_plan_matches_reference_with_custom_hyperparameters(spark, item_sets):
    swing = Swing(2, 0.5, 0, max_paired_users=5, max_profile_items=7)
    scores_df = swing.similarity(make_log_df(spark, item_sets))
    assert_same_rows(scores_df, reference_swing_scores(item_sets, 2, 0.5, 0))


def test_popular_items_with_one_common_user_are_not_scored(spark):
    assert (
        Swing(max_paired_users=0)
        .similarity(make_log_df(spark, [[1, 2], [1, 3], [2, 4]]))
        .isEmpty()
    )


@pytest.mark.usefixtures("at_any_size")
def test_user_overlap_includes_users_sharing_only_popular_items(spark, item_sets):
    overlaps = (
        (u, v, sorted(set(u_items) & set(v_items)))
        for (u, u_items), (v, v_items) in combinations(enumerate(item_sets), 2)
    )
    expected = [
        (u, v, len(items), items) for u, v, items in overlaps if len(items) >= 2
    ]
    swing = Swing(max_paired_users=12, max_profile_items=4)
    assert_same_rows(swing.user_overlap(make_log_df(spark, item_sets)), expected)


def test_items_shared_by_all_users_do_not_generate_user_pairs(spark):
    n_users = 200_000
    log_df = spark.range(n_users).selectExpr(
        "id AS user_id", "explode(array(-1L, -2L, id)) AS item_id"
    )
    expected_score = n_users * (n_users - 1) * 8**-0.7 / 3
    assert_same_rows(
        Swing().similarity(log_df), [(-1, -2, expected_score), (-2, -1, expected_score)]
    )


def test_many_popular_items_do_not_generate_user_pairs(spark):
    # Each user has a unique pair out of 800 items, and each item has 400 users.
    grid_df = spark.range(400 * 400).selectExpr(
        "id", "explode(array(id % 400, 400 + id DIV 400))"
    )
    log_df = make_log_df(spark, [[]] * 160_000 + [[3, 401]]).union(grid_df)
    expected_score = 2 * 7**-0.7 / 3
    scores_df = Swing(max_paired_users=100).similarity(log_df)
    assert_same_rows(scores_df, [(3, 401, expected_score), (401, 3, expected_score)])


def test_intermediate_rows_scale_linearly_with_users_of_popular_items(spark):
    def measure_peak_rows(n_users, swing):
        samples = np.random.default_rng(0).integers(40, size=(n_users, 4)).tolist()
        return max_operator_output_rows(
            swing.similarity(make_log_df(spark, [[-1, -2, *s] for s in samples]))
        )

    small_peak, large_peak = (
        measure_peak_rows(n_users, Swing(max_paired_users=100))
        for n_users in (2_000, 4_000)
    )
    assert large_peak < 2.1 * small_peak
    assert small_peak < measure_peak_rows(2_000, Swing(max_paired_users=500)) / 10
