"""Tests for ordering and splitting interaction logs."""

import pytest

from shelfrank.features.ratings import fit_id_maps, build_rating_vectors, with_dense_ids
from shelfrank.operators import interactions
from shelfrank.storage import create_local_df
from tests.support import LOG_SCHEMA, collect_sorted_rows


def make_log_with_user_counts(spark, event_counts):
    """Build a log in which, for each count n, user n has n interactions with the same item."""
    events = [
        (count, 1, 3.0, epoch_s) for count in event_counts for epoch_s in range(count)
    ]
    return create_local_df(
        spark, [(i, *event) for i, event in enumerate(events)], LOG_SCHEMA
    )


def count_rows_per_user(df):
    return dict(df.groupBy("user_id").count().collect())


def test_users_with_at_most_k_rows_are_fully_held_out(spark):
    train_df, test_df = interactions.split_train_test_last_k(
        make_log_with_user_counts(spark, [4, 5, 7]), 5
    )
    assert count_rows_per_user(train_df) == {7: 2}
    assert count_rows_per_user(test_df) == {4: 4, 5: 5, 7: 5}


def test_train_fraction_uses_double_precision_arithmetic(spark):
    split_df = interactions.temporal_split(
        make_log_with_user_counts(spark, [1, 2, 10, 90])
    )
    assert count_rows_per_user(split_df.filter("is_train")) == {2: 1, 10: 7, 90: 62}
    assert count_rows_per_user(split_df) == {2: 2, 10: 10, 90: 90}


def test_temporal_split_orders_by_event_time_and_drops_cold_start_items(spark):
    rows = [
        (1, 1, 20, 3.0, 9),
        (2, 1, 10, 3.0, 1),
        (3, 2, 30, 3.0, 1),
        (4, 2, 10, 3.0, 1),
    ]
    split_df = interactions.temporal_split(create_local_df(spark, rows, LOG_SCHEMA))
    assert collect_sorted_rows(split_df.select("line_no", "is_train")) == [
        (2, True),
        (3, True),
        (4, False),
    ]


def test_latest_ratings_ignore_unrated_rows(spark):
    rows = [
        (1, 1, 1, 2.0, 5),
        (2, 1, 1, 4.0, 5),
        (3, 1, 1, 1.0, 4),
        (4, 1, 1, 0.0, 9),
        (5, 1, 2, None, 9),
    ]
    latest_df = interactions.get_latest_ratings(
        create_local_df(spark, rows, LOG_SCHEMA)
    )
    assert collect_sorted_rows(latest_df) == [(1, 1, 4.0, 5, 2)]


def test_fitted_id_maps_encode_new_data(spark):
    id_maps = fit_id_maps(
        create_local_df(spark, [(1, 9, 5, 1.0, 0), (2, 3, 5, 1.0, 0)], LOG_SCHEMA)
    )
    new_df = create_local_df(spark, [(1, 3, 5, 4.0, 0), (2, 3, 6, 2.0, 0)], LOG_SCHEMA)
    indices_df = with_dense_ids(new_df, id_maps).select("user_idx", "item_idx")
    assert collect_sorted_rows(indices_df) == [(1, 0), (1, None)]
    assert collect_sorted_rows(build_rating_vectors(new_df, id_maps, "users")) == [
        (3, 1, [0], [4.0], 1)
    ]
    with pytest.raises(ValueError, match="orientation"):
        build_rating_vectors(new_df, id_maps, "ratings")


def test_rating_vectors_are_split_by_block_size(spark):
    log_df = make_log_with_user_counts(spark, [1, 2, 3])
    blocks_df = build_rating_vectors(log_df, fit_id_maps(log_df), "items", block_size=2)
    assert collect_sorted_rows(blocks_df.select("user_indices", "width")) == [
        ([0, 1], 3),
        ([2], 3),
    ]
