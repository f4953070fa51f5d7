"""Incrementally maintain single-category association rules from a stream of baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators.skew import skew_aware_join
from shelfrank.recall.rules import (
    MIN_CONFIDENCE,
    MIN_SUPPORT,
    filter_minable_baskets,
    min_support_count,
)
from shelfrank.streaming.tables import UpsertTable, start_foreach_batch


def pair_count_table(path: str) -> UpsertTable:
    """Return the table of basket counts per category pair, ordered so that ``low <= high``.

    Rows where ``low = high`` hold single-category counts; the null pair holds the basket total.
    """
    return UpsertTable(
        path, "low string, high string, n_baskets bigint", keys=["low", "high"]
    )


def count_pairs(
    baskets_df: DataFrame,
    counts_table: UpsertTable,
    checkpoint_path: str,
    interval: str | None = None,
    max_categories: int = 9,
) -> StreamingQuery:
    """Maintain running pair counts. ``max_categories`` bounds the number of pairs per basket."""
    exploded_df = filter_minable_baskets(baskets_df, max_categories).selectExpr(
        "categories", "posexplode(array_append(categories, NULL)) AS (place, low)"
    )
    pairs_df = exploded_df.selectExpr(
        "low", "explode_outer(slice(categories, place + 1, size(categories))) AS high"
    )
    counts_df = pairs_df.groupBy("low", "high").agg(count("*").alias("n_baskets"))
    return start_foreach_batch(
        counts_df, counts_table.write, checkpoint_path, interval, "update"
    )


def derive_pair_rules(
    counts_df: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Derive (category, target, n_baskets, confidence) rules from the current counts.

    Thresholds are applied at read time, because a rare pair may become frequent later.
    """
    [(n_baskets,)] = (
        counts_df.filter("low IS NULL").selectExpr("nvl(sum(n_baskets), 0)").collect()
    )
    frequent_df = counts_df.filter(
        f"n_baskets >= {min_support_count(min_support, n_baskets)}"
    )
    category_counts_df = frequent_df.filter("low = high").selectExpr(
        "low AS category", "n_baskets AS with_category"
    )
    directed_pairs_df = frequent_df.filter("low < high").selectExpr(
        "stack(2, low, high, high, low) AS (category, target)", "n_baskets"
    )
    rules_df = skew_aware_join(
        directed_pairs_df, category_counts_df, ["category"], "inner"
    ).selectExpr(
        "category", "target", "n_baskets", "n_baskets / with_category AS confidence"
    )
    return rules_df.filter(col("confidence") >= min_confidence)
