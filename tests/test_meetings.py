"""Tests for computing the shared items of user pairs from lists of co-occurring users."""

import pyarrow as pa

from shelfrank.recall.meetings import pairs_of_visits

COLUMNS = ("n_items", "user_id", "profile", "item_id", "partners", "sizes", "profiles")


def collect_user_pairs(*rows):
    table = pa.Table.from_pylist([dict(zip(COLUMNS, row, strict=True)) for row in rows])
    return sorted(tuple(pair.values()) for pair in pairs_of_visits(table).to_pylist())


def test_counts_profile_items_once_and_drops_pairs_with_one_shared_item():
    assert collect_user_pairs(
        (2, "d", [], 1, ["b", "c"], [5, 6], []),
        (4, "a", [8, 9], 1, ["b", "c"], [5, 6], [[7, 9], [7]]),
        (4, "a", [8, 9], 2, ["b"], [5], [[7, 9]]),
        (4, "a", [8, 9], None, ["e"], [7], [[8, 9]]),
    ) == [("a", "b", 4, 5, 2, [1, 2, 9]), ("a", "e", 4, 7, 0, [8, 9])]
