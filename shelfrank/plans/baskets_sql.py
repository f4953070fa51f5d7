"""DuckDB SQL for the market basket queries, mining itemsets by enumerating all basket subsets."""

from shelfrank.plans.common_sql import recommendations

_DATE_PATTERN = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?"


def parsed_baskets_cte(table: str) -> str:
    """Build the ``parsed`` CTE, which adds ``created_at`` and sorted ``categories`` to baskets."""
    return f"""
    parsed AS (
        SELECT *,
               CASE WHEN regexp_full_match(create_date, '{_DATE_PATTERN}')
                    THEN try_cast(create_date AS TIMESTAMP) END AS created_at,
               list_sort(list_distinct(list_filter(
                   string_split(coalesce(category_list, ''), ','), lambda piece: piece != ''
               ))) AS categories
        FROM {table}
    )"""


def _mining_ctes(table: str, max_categories: int, limit_clause: str = "") -> str:
    return f"""{parsed_baskets_cte(table)},
    baskets AS (FROM parsed WHERE len(categories) BETWEEN 2 AND {max_categories} {limit_clause}),
    total AS (SELECT count(*) AS n FROM baskets),
    itemsets AS (
        SELECT list_filter(categories, lambda category, i: (mask >> (i - 1)) & 1 = 1) AS items,
               count(*) AS n_baskets
        FROM (SELECT categories, unnest(range(1, 1 << len(categories))) AS mask FROM baskets)
        GROUP BY 1 HAVING count(*) >= 0.00003 * (FROM total)
    ),
    rules AS (
        SELECT a.items AS antecedent, consequent, whole.n_baskets / a.n_baskets AS confidence,
               confidence * n / c.n_baskets AS lift, whole.n_baskets / n AS support
        FROM total, (
            SELECT n_baskets, consequent, list_filter(items, lambda item: item != consequent)
                AS rest
            FROM (SELECT *, unnest(items) AS consequent FROM itemsets)
        ) whole
        JOIN itemsets a ON a.items = rest JOIN itemsets c ON c.items = [consequent]
        WHERE 10 * whole.n_baskets >= 3 * a.n_baskets
    ),
    affinities AS (
        SELECT category, consequent AS target, avg(confidence) AS score
        FROM (SELECT *, unnest(antecedent) AS category FROM rules) GROUP BY 1, 2
    )"""


_LATEST_MILLION_CLAUSE = (
    "ORDER BY created_at DESC NULLS LAST, category_list LIMIT 1000000"
)

RECENT_BASKETS = f"""
WITH {_mining_ctes("week_baskets", 9, _LATEST_MILLION_CLAUSE)} SELECT created_at, categories FROM baskets"""

FREQUENT_ITEMSETS = f"""
WITH {_mining_ctes("week_baskets", 10)}
SELECT array_to_string(items, ',') AS itemset, len(items)::INT AS n_items, n_baskets,
       n_baskets / n AS support
FROM itemsets, total"""

ASSOCIATION_RULES = f"""
WITH {_mining_ctes("week_baskets", 10)}
SELECT * REPLACE (array_to_string(antecedent, '_') AS antecedent) FROM rules"""

WEEKLY_AFFINITIES = (
    f"WITH {_mining_ctes('week_baskets', 9, _LATEST_MILLION_CLAUSE)} FROM affinities"
)

ORDER_AFFINITIES = f"WITH {_mining_ctes('order_baskets', 9)} FROM affinities"

CATEGORY_RECOMMENDATIONS = f"""
WITH {_mining_ctes("order_baskets", 9)},
bought AS (SELECT DISTINCT user_id, unnest(categories) AS item_id FROM parsed
    WHERE user_id IS NOT NULL),
scores AS (SELECT category AS item_id, target AS neighbour_id, score FROM affinities),
{recommendations("bought", "scores", 9)}
SELECT user_id, rank, item_id AS category, score FROM recommended"""

ORDER_COMPLETIONS = f"""
WITH {_mining_ctes("week_baskets", 10)},
held AS (
    SELECT DISTINCT order_name, unnest(string_split(category_list, ',')) AS category
    FROM order_baskets
),
members AS (SELECT *, unnest(antecedent) AS category FROM (SELECT DISTINCT antecedent FROM rules)),
triggered AS (
    SELECT order_name, antecedent FROM held JOIN members USING (category)
    GROUP BY 1, 2 HAVING count(*) = len(antecedent)
),
suggested AS (
    SELECT order_name, consequent AS category, max(confidence) AS confidence
    FROM triggered JOIN rules USING (antecedent) GROUP BY 1, 2
)
SELECT order_name, (row_number() OVER best)::INT AS rank, category, confidence
FROM suggested ANTI JOIN held USING (order_name, category)
WINDOW best AS (PARTITION BY order_name ORDER BY round(confidence, 9) DESC, category)
QUALIFY rank <= 5"""
