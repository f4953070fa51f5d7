"""Market basket analysis: frequent itemsets, rules, affinities and category recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs.baskets import (
    PER_ORDER_MINING_CONFIG,
    RULE_MINING_CONFIG,
    WEEKLY_MINING_CONFIG,
    MiningConfig,
    publish_affinities,
    publish_order_recommendations,
    publish_rules_csv,
    write_rules_parquet,
)
from shelfrank.recall.rules import compute_category_affinities, recommend_categories
from shelfrank.sources.exports import read_affinities, read_rules
from shelfrank.sources.tables import read_table
from shelfrank.storage import create_local_df, new_scratch_path


def recent_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the input to weekly affinity mining: the latest million baskets within size limits."""
    baskets_df = WEEKLY_MINING_CONFIG.baskets(read_table(spark, sf_dir, "week_baskets"))
    return baskets_df.select("created_at", "categories")


def frequent_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all sets of categories frequently bought in the same week."""
    frequent_sets = RULE_MINING_CONFIG.frequent_sets(
        read_table(spark, sf_dir, "week_baskets")
    )
    return frequent_sets.itemsets.selectExpr(
        "itemset",
        "size(split(itemset, ',')) AS n_items",
        "n_baskets",
        f"n_baskets / {frequent_sets.n_baskets} AS support",
    )


def basket_rules_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the association rules of weekly baskets as CSV and read them back."""
    path = new_scratch_path(spark, "rules")
    publish_rules_csv(read_table(spark, sf_dir, "week_baskets"), path)
    return read_rules(spark, path)


def basket_completion_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish up to five recommended categories per order, based on the weekly rules."""
    output_dir = new_scratch_path(spark, "completions")
    write_rules_parquet(
        read_table(spark, sf_dir, "week_baskets"), f"{output_dir}/rules"
    )
    publish_order_recommendations(
        read_table(spark, sf_dir, "order_baskets"),
        f"{output_dir}/rules",
        f"{output_dir}/table",
    )
    return spark.read.parquet(f"{output_dir}/table")


def weekly_affinity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the affinities of the latest million weekly baskets and read them back."""
    return _get_published_affinities(
        read_table(spark, sf_dir, "week_baskets"), WEEKLY_MINING_CONFIG
    )


def order_affinity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the affinities of all order baskets and read them back."""
    return _get_published_affinities(
        read_table(spark, sf_dir, "order_baskets"), PER_ORDER_MINING_CONFIG
    )


def affinity_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five unpurchased categories per buyer, ranked by affinity to past purchases."""
    orders_df = read_table(spark, sf_dir, "order_baskets")
    rules_df = PER_ORDER_MINING_CONFIG.frequent_sets(orders_df).rules(
        PER_ORDER_MINING_CONFIG.min_confidence
    )
    return recommend_categories(orders_df, compute_category_affinities(rules_df))


def _get_published_affinities(baskets_df: DataFrame, config: MiningConfig) -> DataFrame:
    spark = baskets_df.sparkSession
    path = new_scratch_path(spark, "affinities")
    if publish_affinities(baskets_df, path, config).published:
        return read_affinities(spark, path)
    return create_local_df(spark, [], "category string, target string, score double")
