"""Mine frequent itemsets, association rules and category affinities from baskets."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc_nulls_last, expr, to_date

from shelfrank.functions.text import join_itemset
from shelfrank.operators.numbering import with_global_row_number
from shelfrank.operators.skew import skew_aware_join
from shelfrank.recall.recommend import recommend, top_neighbours
from shelfrank.session import get_shuffle_partitions
from shelfrank.sources.baskets import parse_baskets
from shelfrank.storage import checkpoint, measure_size

MIN_SUPPORT = 0.00003
MIN_CONFIDENCE = 0.3

_AFFINITY_RANKING_DIGITS = 9
_MAX_ENUMERATED_CATEGORIES = 12
_BASKETS_PER_TASK = 50_000


def filter_minable_baskets(df: DataFrame, max_categories: int = 10) -> DataFrame:
    """Parse basket rows and keep those with 2 to ``max_categories`` categories."""
    return parse_baskets(df, max_categories).filter("minable")


def get_latest_baskets(baskets: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` baskets.

    Null timestamps count as oldest, and ties are broken by ascending ``category_list``. Daily
    counts identify the cutoff date, so only that day's baskets have to be sorted.
    """
    created_date = coalesce(
        to_date("created_at"), expr(f"DATE '{date.min.isoformat()}'")
    )
    remaining = limit
    for day, n_baskets in sorted(
        baskets.groupBy(created_date).count().collect(), reverse=True
    ):
        if n_baskets > remaining:
            cutoff = expr(f"DATE '{day.isoformat()}'")
            order_by = [desc_nulls_last("created_at"), "category_list"]
            ranked = with_global_row_number(
                baskets.filter(created_date == cutoff), order_by, "_place"
            )
            within_limit = ranked.filter(f"_place < {remaining}").drop("_place")
            return baskets.filter(created_date > cutoff).union(within_limit)
        remaining -= n_baskets
    return baskets


def min_support_count(min_support: float, n_baskets: int) -> int:
    """Convert ``min_support`` to a minimum basket count without floating-point error."""
    return max(1, math.ceil(Fraction(str(min_support)) * n_baskets))


@dataclass(frozen=True)
class FrequentItemsets:
    """The itemsets that meet the minimum support across ``n_baskets`` baskets.

    ``itemsets`` has columns (itemset, n_baskets), where ``itemset`` is a comma-separated string
    of categories in code point order.
    """

    itemsets: DataFrame
    n_baskets: int

    @classmethod
    def mine(
        cls, baskets: DataFrame, min_support: float = MIN_SUPPORT
    ) -> FrequentItemsets:
        """Mine frequent itemsets from the ``categories`` column of parsed baskets.

        If all baskets are small, their subsets are bounded in number and are counted directly.
        This takes one aggregation that combines map-side and can spill to disk, whereas FP-Growth
        needs whole prefix trees in memory. Inputs with larger baskets fall back to FP-Growth.
        """
        basket_counts = checkpoint(baskets.groupBy("categories").count())
        stats = basket_counts.selectExpr(
            "nvl(sum(count), 0)", "greatest(max(size(categories)), 1)"
        )
        [(n_baskets, max_basket_size)] = stats.collect()
        min_count = min_support_count(min_support, n_baskets)
        if max_basket_size <= _MAX_ENUMERATED_CATEGORIES:
            num_partitions = get_shuffle_partitions(
                baskets.sparkSession, n_baskets / _BASKETS_PER_TASK
            )
            itemset_counts = _count_subsets(
                basket_counts.repartition(num_partitions, "categories"), max_basket_size
            )
            return cls(itemset_counts.filter(f"n_baskets >= {min_count}"), n_baskets)
        # Subtract 0.5 so that MLlib rounds the threshold up to exactly min_count.
        return cls(_run_fp_growth(baskets, (min_count - 0.5) / n_baskets), n_baskets)

    def rules(self, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
        """Generate single-consequent rules as (antecedent, consequent, confidence, lift, support)."""
        itemsets = checkpoint(self.itemsets)
        candidates = (
            itemsets.filter("contains(itemset, ',')")
            .selectExpr("split(itemset, ',') AS items", "n_baskets AS together")
            .selectExpr("*", "explode(items) AS consequent")
            .selectExpr(
                "array_join(array_remove(items, consequent), ',') AS itemset",
                "consequent",
                "together",
            )
        )
        confident_rules = (
            candidates.join(itemsets.hint("shuffle_hash"), "itemset")
            .selectExpr("*", "together / n_baskets AS confidence")
            .filter(col("confidence") >= min_confidence)
        )
        consequent_counts = itemsets.filter("NOT contains(itemset, ',')").toDF(
            "consequent", "with_consequent"
        )
        return skew_aware_join(
            confident_rules, measure_size(consequent_counts), ["consequent"], "inner"
        ).selectExpr(
            "split(itemset, ',') AS antecedent",
            "consequent",
            "confidence",
            f"confidence * {self.n_baskets} / with_consequent AS lift",
            f"together / {self.n_baskets} AS support",
        )


def compute_category_affinities(rules: DataFrame) -> DataFrame:
    """Average rule confidence by antecedent category and consequent, as (category, target, score)."""
    category_pairs = rules.selectExpr(
        "explode(antecedent) AS category", "consequent AS target", "confidence"
    )
    return category_pairs.groupBy("category", "target").agg(
        avg("confidence").alias("score")
    )


def recommend_categories(df: DataFrame, affinities: DataFrame, k: int = 5) -> DataFrame:
    """Recommend the top ``k`` unpurchased categories per known user, by affinity to their purchases."""
    user_baskets = parse_baskets(df.filter("user_id IS NOT NULL"))
    purchases = user_baskets.selectExpr("user_id", "explode(categories) AS item_id")
    scores = affinities.selectExpr(
        "category AS item_id", "target AS neighbour_id", "score"
    )
    neighbours = top_neighbours(scores, k, _AFFINITY_RANKING_DIGITS)
    recommendations = recommend(purchases, neighbours, k, _AFFINITY_RANKING_DIGITS)
    return recommendations.withColumnRenamed("item_id", "category")


def _count_subsets(basket_counts: DataFrame, max_basket_size: int) -> DataFrame:
    masks = basket_counts.filter("size(categories) > 0").selectExpr(
        "*", "explode(sequence(1, shiftleft(1, size(categories)) - 1)) AS mask"
    )
    item_exprs = ", ".join(
        f"if((mask & {1 << i}) > 0, categories[{i}], NULL)"
        for i in range(max_basket_size)
    )
    subsets = masks.groupBy(expr(f"concat_ws(',', {item_exprs}) AS itemset"))
    return subsets.agg(F.sum("count").alias("n_baskets"))


def _run_fp_growth(baskets: DataFrame, min_support: float) -> DataFrame:
    fp_growth = FPGrowth(
        itemsCol="categories",
        minSupport=min_support,
        numPartitions=get_shuffle_partitions(baskets.sparkSession),
    )
    frequent_itemsets = fp_growth.fit(baskets).freqItemsets
    return frequent_itemsets.select(
        join_itemset("items", ",").alias("itemset"), col("freq").alias("n_baskets")
    )
