"""Brute-force DuckDB SQL reference implementations of the exact recall queries."""

from shelfrank.plans.common_sql import recommendations
from shelfrank.plans.ratings_sql import LEAVE_LAST_FIVE_CTE


def _swing_ctes(ratings_table: str) -> str:
    return f"""
    held AS (SELECT DISTINCT user_id, item_id FROM {ratings_table}),
    weighted AS (SELECT *, (count(*) OVER (PARTITION BY user_id) + 5) ** -0.35 AS weight FROM held),
    user_pairs AS (
        SELECT u.user_id, v.user_id AS other_user_id, any_value(u.weight * v.weight) AS weight,
               list(item_id ORDER BY item_id) AS shared
        FROM weighted u JOIN weighted v USING (item_id)
        WHERE u.user_id != v.user_id GROUP BY 1, 2 HAVING count(*) >= 2
    ),
    swing AS (
        SELECT item_id, neighbour_id, sum(weight / (1 + len(shared))) AS score
        FROM (
            SELECT *, unnest(shared) AS neighbour_id
            FROM (SELECT weight, shared, unnest(shared) AS item_id FROM user_pairs)
        )
        WHERE item_id != neighbour_id GROUP BY 1, 2
    ),
    {recommendations("held", "swing", 6)}"""


_SWING_HITS_CTE = f"""{LEAVE_LAST_FIVE_CTE}, {_swing_ctes("train")},
hits AS (
    SELECT *, EXISTS (FROM test WHERE test.user_id = r.user_id AND test.item_id = r.item_id) AS hit
    FROM recommended r
)"""

_VALID_VECTORS_CTE = """
complete AS (
    FROM item_vectors
        WHERE len(vector) = 64 AND len(list_filter(vector, lambda x: isfinite(x))) = 64
)"""

_COSINE_SIMILARITY_CTE = f"""{_VALID_VECTORS_CTE},
usable AS (SELECT item_id, vector::DOUBLE[] AS v FROM complete WHERE list_dot_product(v, v) > 0),
cosines AS (
    SELECT a.item_id, b.item_id AS neighbour_id, list_cosine_similarity(a.v, b.v) AS score
    FROM usable a JOIN usable b ON a.item_id != b.item_id
),
seen AS (SELECT DISTINCT user_id, item_id FROM ratings),
{recommendations("seen", "cosines", 6)}"""

SWING_SIMILARITY = f"""
WITH {_swing_ctes("ratings")} SELECT item_id, neighbour_id AS other_item_id, score FROM swing"""

SWING_NEIGHBOURS = f"""
WITH {_swing_ctes("ratings")} SELECT item_id, rank, neighbour_id, score FROM neighbours"""

USER_OVERLAP = f"""
WITH {_swing_ctes("ratings")}
SELECT user_id, other_user_id, len(shared)::INT AS n_shared, shared AS shared_items
FROM user_pairs WHERE user_id < other_user_id"""

SWING_RECOMMENDATIONS = f"WITH {_SWING_HITS_CTE} FROM hits"

SWING_EVALUATION = f"""
WITH {_SWING_HITS_CTE},
popularity AS (SELECT item_id, count(*) AS n FROM held GROUP BY item_id),
listed AS (
    SELECT count(*) AS n_recommendations, count(*) FILTER (hit) AS n_hits,
           count(DISTINCT item_id) AS n_items, avg(ln(1 + n)) AS fame
    FROM hits JOIN popularity USING (item_id)
),
tested AS (
    SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT (user_id, item_id)) AS n_pairs
    FROM test
)
SELECT n_users, n_recommendations, n_hits,
       round_even(n_hits / nullif(5 * n_users, 0), 2) AS "precision",
       round_even(n_hits / nullif(n_pairs, 0), 2) AS recall,
       round_even(n_items / nullif((SELECT count(*) FROM popularity), 0), 2) AS coverage,
       round_even(fame, 2) AS popularity
FROM listed, tested"""

NEAREST_ITEMS = f"""
WITH {_COSINE_SIMILARITY_CTE} SELECT item_id, rank, neighbour_id, score AS cosine FROM neighbours"""

VECTOR_RECOMMENDATIONS = f"WITH {_COSINE_SIMILARITY_CTE} FROM recommended"

EDGE_EMBEDDINGS = f"""
WITH {_VALID_VECTORS_CTE}
SELECT src, dst,
       coalesce(a.vector, repeat([0::FLOAT], 64)) || coalesce(b.vector, repeat([0::FLOAT], 64))
           AS features,
       (a.vector IS NOT NULL)::INT + (b.vector IS NOT NULL)::INT AS n_found
FROM (SELECT DISTINCT src, dst FROM item_edges)
LEFT JOIN complete a ON a.item_id = src LEFT JOIN complete b ON b.item_id = dst"""

TRANSITION_PROBABILITIES = """
SELECT *, weight / sum(weight) OVER (PARTITION BY src) AS probability,
       sum(weight) OVER (PARTITION BY src ORDER BY dst) / sum(weight) OVER (PARTITION BY src)
           AS cumulative
FROM (
    SELECT src, dst, sum(weight) AS weight FROM item_edges
    WHERE isfinite(item_edges.weight) AND item_edges.weight > 0 GROUP BY src, dst
)"""

SWING_CANDIDATES = f"""
WITH {LEAVE_LAST_FIVE_CTE}, {_swing_ctes("train")} FROM candidates ANTI JOIN held USING (user_id, item_id)"""
