"""Basket completion: apply association rules to orders to suggest missing categories.

Enumerating an order's subsets would be exponential in its size. Instead, each antecedent is indexed
by its two least frequent categories. Orders are joined to that index on their single categories and
category pairs, so only a few candidate antecedents need a full subset check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, expr, struct, xxhash64

from shelfrank.functions.text import split_distinct
from shelfrank.operators.skew import skew_aware_join
from shelfrank.operators.windows import top_k_per_group
from shelfrank.session import get_shuffle_partitions
from shelfrank.storage import checkpoint

_RANKING_DIGITS = 9


def complete_orders(df: DataFrame, rules: DataFrame, k: int = 5) -> DataFrame:
    """Return each order's top ``k`` missing categories as (order_name, rank, category, confidence).

    Categories are merged across all rows of ``df`` with the same order name. A category suggested
    by several rules keeps its highest confidence, and ties are broken by ascending category.
    """
    candidates = skew_aware_join(
        _explode_join_keys(_aggregate_order_categories(df, rules)),
        _index_rules_by_join_key(rules),
        ["anchor"],
        "inner",
    )
    suggestions = (
        candidates.filter(
            "forall(antecedent, category -> array_contains(held, category))"
        )
        .selectExpr("order_name", "held", "inline(outcomes) AS (category, confidence)")
        .filter("NOT array_contains(held, category)")
        .groupBy("order_name", "category")
        .agg(F.max("confidence").alias("confidence"))
    )
    order_by = [F.round("confidence", _RANKING_DIGITS).desc(), "category"]
    top_k = top_k_per_group(suggestions, ["order_name"], order_by, k)
    return top_k.select("order_name", "rank", "category", "confidence")


def _aggregate_order_categories(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect each order's categories that appear in any rule into the sorted array ``held``."""
    rule_categories = rules.selectExpr(
        "explode(array_append(antecedent, consequent)) AS category"
    )
    category_col = explode(split_distinct("category_list"))
    order_categories = df.select("order_name", category_col.alias("category"))
    matched_categories = skew_aware_join(
        order_categories, rule_categories.distinct(), ["category"], "left_semi"
    )
    orders = matched_categories.groupBy("order_name").agg(
        expr("sort_array(collect_set(category)) AS held")
    )
    # Repartition explicitly: rule matching costs far more than the input size suggests.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return checkpoint(orders.repartition(num_partitions, xxhash64("order_name")))


def _explode_join_keys(orders: DataFrame) -> DataFrame:
    """Explode each order into one row per join key: every single category and category pair."""
    singles = orders.selectExpr("*", "posexplode(held) AS (place, low)")
    pairs = singles.selectExpr(
        "*", "explode(slice(held, place + 1, size(held))) AS high"
    )
    join_key_expr = "concat_ws(',', low, nullif(high, low)) AS anchor"
    return pairs.selectExpr("order_name", "held", join_key_expr)


def _index_rules_by_join_key(rules: DataFrame) -> DataFrame:
    """Group rules by antecedent into (anchor, antecedent, outcomes) rows.

    ``anchor`` is the join key: the antecedent's two least frequent categories, comma-separated.
    """
    outcomes = collect_list(struct("consequent", "confidence")).alias("outcomes")
    grouped_rules = checkpoint(rules.groupBy("antecedent").agg(outcomes))
    antecedent_categories = grouped_rules.selectExpr(
        "antecedent", "explode(antecedent) AS category"
    )
    least_frequent_expr = (
        "slice(sort_array(collect_list(struct(count, category))), 1, 2).category"
    )
    join_keys = (
        skew_aware_join(
            antecedent_categories,
            antecedent_categories.groupBy("category").count(),
            ["category"],
        )
        .groupBy("antecedent")
        .agg(expr(f"array_join(sort_array({least_frequent_expr}), ',') AS anchor"))
    )
    return join_keys.join(grouped_rules.hint("merge"), "antecedent")
