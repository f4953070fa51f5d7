"""Deduplicate, sort and split interaction logs.

A log has ``user_id``, ``item_id``, ``rating``, ``epoch_s`` and ``line_no``. The unique
``line_no`` breaks timestamp ties, so every ordering here is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, floor, struct, when

from shelfrank.functions.draws import DEFAULT_SEED, uniform
from shelfrank.functions.numbers import is_finite
from shelfrank.functions.times import calendar_fields, from_epoch
from shelfrank.operators.numbering import with_global_row_number
from shelfrank.operators.rows import pad_missing_groups
from shelfrank.operators.skew import skew_aware_join
from shelfrank.operators.windows import collect_sorted_lists, with_lag, with_rank
from shelfrank.storage import checkpoint, checkpoint_partitioned

TIME_ORDER = ("epoch_s", "line_no")


def is_rated() -> Column:
    """Return a predicate for explicit ratings; null, 0 or non-finite means seen but not rated."""
    return is_finite("rating") & (col("rating") != 0)


def get_latest_ratings(log_df: DataFrame) -> DataFrame:
    """Return the latest explicit rating for each user-item pair."""
    latest = F.max(struct(*TIME_ORDER, "rating")).alias("latest")
    pairs_df = log_df.filter(is_rated()).groupBy("user_id", "item_id").agg(latest)
    return pairs_df.select(
        "user_id", "item_id", "latest.rating", "latest.epoch_s", "latest.line_no"
    )


def get_first_occurrences(log_df: DataFrame) -> DataFrame:
    """Return the earliest interaction, rated or not, for each user-item pair."""
    pairs_df = log_df.groupBy("user_id", "item_id").agg(
        F.min(struct(*TIME_ORDER)).alias("first")
    )
    return pairs_df.select("user_id", "item_id", "first.*")


def sort_log(log_df: DataFrame) -> DataFrame:
    """Add a 1-based ``position``, ordered by user and time, and calendar fields."""
    numbered_df = with_global_row_number(log_df, ["user_id", *TIME_ORDER], start=1)
    timestamped_df = numbered_df.withColumn("rated_at", from_epoch("epoch_s"))
    return timestamped_df.withColumns(calendar_fields("rated_at", "rated"))


def build_user_sequences(log_df: DataFrame) -> DataFrame:
    """Collect each user's distinct item ids as strings, in order of first occurrence.

    Items are deduplicated before grouping by user, so a list is never longer than the catalogue.
    """
    deduplicated_df = checkpoint(get_first_occurrences(log_df))
    return collect_sorted_lists(
        deduplicated_df, ["user_id"], [*TIME_ORDER, "item_id"]
    ).selectExpr(
        "user_id",
        "CAST(entries.item_id AS array<string>) AS item_sequence",
        "size(entries) AS n_items",
    )


def build_item_transitions(log_df: DataFrame) -> DataFrame:
    """Build (src, dst, weight) edges counting item-to-item transitions in user sequences."""
    history_df = checkpoint(get_first_occurrences(log_df))
    transitions_df = with_lag(history_df, ["user_id"], TIME_ORDER, "item_id", "src")
    return (
        transitions_df.filter("src IS NOT NULL")
        .groupBy("src", col("item_id").alias("dst"))
        .agg(count("*").alias("weight"))
    )


def compute_item_popularity(log_df: DataFrame) -> DataFrame:
    """Count the distinct users of each item as ``n_users``."""
    return log_df.groupBy("item_id").agg(count_distinct("user_id").alias("n_users"))


def leave_last_k(log_df: DataFrame, k: int = 5) -> DataFrame:
    """Add ``split``: 'test' for each user's last ``k`` rows, 'train' for any earlier ones."""
    split = expr(f"if(rank > group_size - {k}, 'test', 'train')")
    ranked_df = with_rank(log_df, ["user_id"], TIME_ORDER)
    return ranked_df.withColumn("split", split).drop("rank", "group_size")


def split_train_test_last_k(
    log_df: DataFrame, k: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets of :func:`leave_last_k`, checkpointed for reuse.

    Both stay partitioned by user, unless a user has too many rows for one task.
    """
    split_df = checkpoint_partitioned(leave_last_k(log_df, k))
    return split_df.filter("split = 'train'").drop("split"), split_df.filter(
        "split = 'test'"
    ).drop("split")


def temporal_split(log_df: DataFrame, train_fraction: float = 0.7) -> DataFrame:
    """Add ``is_train``, true for the earliest ``floor(train_fraction * n)`` of a user's n rows.

    Users with one row are dropped, as are held-out rows whose item is absent from the training
    set, because a model cannot score either. The product uses double precision, so 0.7 of 90 rows
    floors to 62.
    """
    ranked_df = with_rank(log_df, ["user_id"], TIME_ORDER).filter("group_size >= 2")
    is_train = col("rank") <= floor(col("group_size") * float(train_fraction))
    split_df = checkpoint(
        ranked_df.withColumn("is_train", is_train).drop("rank", "group_size")
    )
    return drop_cold_items(split_df, split_df.filter("is_train"))


def drop_cold_items(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Keep the rows whose item occurs in ``train_df``."""
    return skew_aware_join(
        df, train_df.select("item_id").distinct(), ["item_id"], "left_semi"
    )


def with_validation_split(split_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``split`` to a temporal split, assigning held-out rows to 'valid' or 'test' by user.

    Each user is assigned at random, with equal probability.
    """
    is_validation_user = uniform("validation", seed, "user_id") < 0.5
    split_name = (
        when(col("is_train"), "train")
        .when(is_validation_user, "valid")
        .otherwise("test")
    )
    return split_df.withColumn("split", split_name)


def compute_interaction_stats(scoped_df: DataFrame, scopes: Sequence[str]) -> DataFrame:
    """Compute row, user and item counts and time range per ``scope``, including empty ``scopes``."""
    return (
        pad_missing_groups(
            scoped_df.select("scope", "user_id", "item_id", "epoch_s"), "scope", scopes
        )
        .groupBy("scope")
        .agg(
            count("user_id").alias("n_ratings"),
            count_distinct("user_id").alias("n_users"),
            count_distinct("item_id").alias("n_items"),
            F.min("epoch_s").alias("min_epoch_s"),
            F.max("epoch_s").alias("max_epoch_s"),
        )
    )
