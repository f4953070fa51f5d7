"""Market basket jobs that publish association rules, recommendations and category affinities."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfrank.recall.completion import complete_orders
from shelfrank.recall.rules import (
    MIN_CONFIDENCE,
    MIN_SUPPORT,
    FrequentItemsets,
    compute_category_affinities,
    filter_minable_baskets,
    get_latest_baskets,
)
from shelfrank.sources.exports import write_affinities, write_rules
from shelfrank.storage import checkpoint

logger = logging.getLogger(__name__)

# Fewer categories than this indicates a bad extract rather than a change in customer behaviour.
_MIN_PUBLISHED_CATEGORIES = 2


@dataclass(frozen=True)
class MiningConfig:
    """Basket filters and support and confidence thresholds for association rule mining."""

    max_categories: int
    newest: int | None = None
    min_support: float = MIN_SUPPORT
    min_confidence: float = MIN_CONFIDENCE

    def baskets(self, raw_df: DataFrame) -> DataFrame:
        """Parse ``raw_df`` and return the baskets eligible for mining."""
        eligible_df = filter_minable_baskets(raw_df, self.max_categories)
        return (
            eligible_df
            if self.newest is None
            else get_latest_baskets(eligible_df, self.newest)
        )

    def frequent_sets(self, raw_df: DataFrame) -> FrequentItemsets:
        """Mine frequent itemsets from the eligible baskets."""
        return FrequentItemsets.mine(self.baskets(raw_df), self.min_support)


RULE_MINING_CONFIG = MiningConfig(max_categories=10)
WEEKLY_MINING_CONFIG = MiningConfig(max_categories=9, newest=1_000_000)
PER_ORDER_MINING_CONFIG = MiningConfig(max_categories=9)


@dataclass(frozen=True)
class AffinityReport:
    """Input and output counts of an affinity run, and whether the result was published."""

    n_rows: int
    n_baskets: int
    n_categories: int
    published: bool


def publish_rules_csv(
    raw_df: DataFrame, path: str, config: MiningConfig = RULE_MINING_CONFIG
) -> None:
    """Mine association rules and overwrite the CSV file at ``path``."""
    write_rules(config.frequent_sets(raw_df).rules(config.min_confidence), path)


def write_rules_parquet(
    raw_df: DataFrame, path: str, config: MiningConfig = RULE_MINING_CONFIG
) -> None:
    """Mine association rules and overwrite the Parquet table at ``path``."""
    config.frequent_sets(raw_df).rules(config.min_confidence).write.parquet(
        path, mode="overwrite"
    )


def publish_order_recommendations(
    orders_df: DataFrame, rules_path: str, path: str
) -> None:
    """Apply the saved rules to each order and overwrite ``path`` with the recommendations."""
    rules_df = orders_df.sparkSession.read.parquet(rules_path)
    complete_orders(orders_df, rules_df).write.parquet(path, mode="overwrite")


def publish_affinities(
    raw_df: DataFrame, path: str, config: MiningConfig
) -> AffinityReport:
    """Mine category affinities and overwrite the JSON Lines output at ``path``.

    A result with fewer than two categories is not published, so the previous output is preserved.
    """
    itemsets = config.frequent_sets(raw_df)
    affinities_df = checkpoint(
        compute_category_affinities(itemsets.rules(config.min_confidence))
    )
    n_categories = affinities_df.select("category").distinct().count()
    should_publish = n_categories >= _MIN_PUBLISHED_CATEGORIES
    if should_publish:
        write_affinities(affinities_df, path)
    report = AffinityReport(
        raw_df.count(), itemsets.n_baskets, n_categories, should_publish
    )
    logger.info("%s: %s", path, report)
    return report
