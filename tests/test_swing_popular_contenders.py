"""Tests that tasks emit only top-k candidates per popular item, however many items they score."""

from shelfrank.recall import swing
from shelfrank.recall.swing import Swing
from tests.support import assert_same_rows
from tests.test_swing import make_log_df
from tests.test_swing_contenders import reference_neighbours
from tests.test_swing_shuffles import max_shuffled_rows


def test_popular_item_pairs_are_pruned_before_top_k_shuffle(spark, monkeypatch):
    monkeypatch.setattr(swing, "core_count", lambda spark: 4)
    item_sets = [list(range(300))] * 2 + [list(range(20))]
    neighbours_df = Swing(max_paired_users=2).neighbours(
        make_log_df(spark, item_sets), 2
    )
    assert_same_rows(
        [tuple(row) for row in neighbours_df.collect()],
        reference_neighbours(item_sets, 2),
    )
    assert max_shuffled_rows(neighbours_df) <= 3 * 300 * 2
