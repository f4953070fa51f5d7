"""Rating features: dense IDs, sparse vectors and evaluation profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from shelfrank.features.vocabulary import Vocabulary
from shelfrank.operators.interactions import get_latest_ratings
from shelfrank.operators.windows import collect_sorted_lists
from shelfrank.storage import checkpoint

_ORIENTATIONS = {"items": ("item", "user"), "users": ("user", "item")}


def fit_id_maps(ratings_df: DataFrame) -> Vocabulary:
    """Fit reusable zero-based user and item ID mappings, ordered by first occurrence."""
    return Vocabulary.fit_first_seen(ratings_df, ["user_id", "item_id"])


def with_dense_ids(
    ratings_df: DataFrame, id_maps: Vocabulary, how: str = "left"
) -> DataFrame:
    """Add ``user_idx`` and ``item_idx``. Unknown IDs get null, or are dropped by an inner join."""
    renames = {"user_id_idx": "user_idx", "item_id_idx": "item_idx"}
    return id_maps.encode(ratings_df, how).withColumnsRenamed(renames)


def with_one_hot_positions(ratings_df: DataFrame, id_maps: Vocabulary) -> DataFrame:
    """Add ``user_pos`` and ``item_pos`` in a shared one-hot space of size ``width``, users first."""
    return with_dense_ids(ratings_df, id_maps).selectExpr(
        "* EXCEPT (user_idx, item_idx)",
        "user_idx AS user_pos",
        f"item_idx + {id_maps.offsets['item_id']} AS item_pos",
        f"{id_maps.width}L AS width",
    )


def build_rating_vectors(
    ratings_df: DataFrame,
    id_maps: Vocabulary,
    orientation: str = "items",
    block_size: int | None = None,
) -> DataFrame:
    """Build the sparse matrix of latest ratings, with one vector per item or per user.

    Item vectors have ``user_indices`` in ascending order, ``user_ratings`` and ``width``; user
    vectors have the equivalent ``item_`` columns. IDs missing from ``id_maps`` are dropped.

    The vector of an item with tens of millions of raters is too large for a single row. Set
    ``block_size`` to split each vector into one row per index range of that size.
    """
    if orientation not in _ORIENTATIONS:
        raise ValueError(f"orientation must be 'items' or 'users', not {orientation!r}")
    major, minor = _ORIENTATIONS[orientation]
    block_id = expr(f"{minor}_idx DIV {block_size}") if block_size else lit(0)
    indexed_df = checkpoint(
        with_dense_ids(get_latest_ratings(ratings_df), id_maps, how="inner")
    )
    group_keys = [f"{major}_id", f"{major}_idx", "block"]
    entry_columns = [f"{minor}_idx", "rating"]
    return collect_sorted_lists(
        indexed_df.withColumn("block", block_id), group_keys, entry_columns
    ).selectExpr(
        f"{major}_id",
        f"{major}_idx",
        f"entries.{minor}_idx AS {minor}_indices",
        f"entries.rating AS {minor}_ratings",
        f"{id_maps.sizes[f'{minor}_id']}L AS width",
    )


def build_heldout_profiles(split_df: DataFrame) -> DataFrame:
    """Pair each user's held-out ratings with their training ratings, both sorted by item ID."""
    return (
        collect_sorted_lists(
            checkpoint(split_df), ["user_id"], ["item_id", "rating", "is_train"]
        )
        .selectExpr(
            "user_id",
            "filter(entries, entry -> entry.is_train) AS train",
            "filter(entries, entry -> NOT entry.is_train) AS heldout",
        )
        .filter("size(heldout) > 0")
        .selectExpr(
            "user_id",
            "train.item_id AS train_items",
            "train.rating AS train_ratings",
            "heldout.item_id AS heldout_items",
            "heldout.rating AS heldout_ratings",
        )
    )
