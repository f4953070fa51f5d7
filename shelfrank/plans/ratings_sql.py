"""DuckDB SQL equivalents of the rating queries that have exact results."""

from shelfrank.plans.common_sql import try_cast_integer, try_cast_double

LATEST_RATINGS_CTE = """
latest AS (
    FROM ratings WHERE isfinite(rating) AND rating != 0
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id
        ORDER BY epoch_s DESC, line_no DESC) = 1
)"""

LEAVE_LAST_FIVE_CTE = """
marked AS (
    SELECT *,
        row_number() OVER (PARTITION BY user_id ORDER BY epoch_s DESC, line_no DESC) <= 5 AS is_test
    FROM ratings
),
train AS (FROM marked WHERE NOT is_test),
test AS (FROM marked WHERE is_test)"""

_FIRST_INTERACTIONS_CTE = """
firsts AS (
    FROM ratings
        QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY epoch_s, line_no) = 1
)"""

_PARSED_LINES_CTE = f"""
parsed AS (
    SELECT line_no, file_name, {try_cast_integer("f[1]")} AS user_id, {try_cast_integer("f[2]")} AS item_id,
           {try_cast_double("f[3]")} AS rating, {try_cast_integer("f[4]")} AS epoch_s
    FROM (
        SELECT *, string_split(trim(line, ' '), if(ends_with(file_name, '.dat'), '::', chr(9))) AS f
        FROM rating_lines
    )
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
      AND (len(f) = 3 OR len(f) = 4 AND epoch_s IS NOT NULL)
)"""


def _temporal_split_cte(table: str) -> str:
    return f"""
    timed AS (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY epoch_s, line_no)
                  <= floor(0.7::DOUBLE * count(*) OVER (PARTITION BY user_id)) AS is_train
        FROM {table} QUALIFY count(*) OVER (PARTITION BY user_id) >= 2
    ),
    split AS (FROM timed WHERE item_id IN (SELECT item_id FROM timed WHERE is_train))"""


def _id_index_ctes(table: str) -> str:
    return ", ".join(f"""{entity}s AS (
            SELECT {entity}_id, row_number() OVER (ORDER BY min(line_no)) - 1 AS {entity}_idx
            FROM {table} GROUP BY {entity}_id
        )""" for entity in ("user", "item"))


def _rating_vectors_query(row_entity: str, col_entity: str) -> str:
    return f"""
    WITH {LATEST_RATINGS_CTE}, {_id_index_ctes("ratings")}
    SELECT {row_entity}_id, {row_entity}_idx, list({col_entity}_idx ORDER BY {col_entity}_idx) AS {col_entity}_indices,
           list(rating ORDER BY {col_entity}_idx) AS {col_entity}_ratings,
           (SELECT count(*) FROM {col_entity}s) AS width
    FROM latest JOIN users USING (user_id) JOIN items USING (item_id) GROUP BY 1, 2"""


PARSED_RATING_LINES = f"WITH {_PARSED_LINES_CTE} FROM parsed"

# Covers all of the split job's output columns except the randomly assigned one.
DENSE_SPLIT_ROWS = f"""
WITH {_PARSED_LINES_CTE}, dump AS (FROM parsed WHERE ends_with(file_name, '.dat') AND epoch_s IS NOT NULL),
{_id_index_ctes("dump")}, {_temporal_split_cte("dump")}
SELECT line_no, user_idx, item_idx, rating, is_train
FROM split JOIN users USING (user_id) JOIN items USING (item_id)"""

RATING_STATISTICS = f"""
WITH {_temporal_split_cte("ratings")},
scoped AS (
    SELECT 'all' AS scope, * FROM ratings
    UNION ALL BY NAME SELECT if(is_train, 'train', 'heldout') AS scope, * FROM split
)
SELECT scope, count(line_no) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items, min(epoch_s) AS min_epoch_s, max(epoch_s) AS max_epoch_s
FROM (SELECT unnest(['all', 'train', 'heldout']) AS scope) LEFT JOIN scoped USING (scope)
GROUP BY scope"""

SORTED_LOG = """
SELECT line_no,
    row_number() OVER (ORDER BY user_id, epoch_s, line_no) AS position, user_id, item_id,
       rated_at, rated_at::DATE AS rated_date, month(rated_at)::INT AS rated_month,
       day(rated_at)::INT AS rated_day, hour(rated_at)::INT AS rated_hour,
       minute(rated_at)::INT AS rated_minute, second(rated_at)::INT AS rated_second
FROM (
    SELECT *, CASE WHEN epoch_s BETWEEN 0 AND 253402300799
                   THEN make_timestamp(epoch_s * 1000000) END AS rated_at
    FROM ratings
)"""

LEAVE_LAST_FIVE = f"""
WITH {LEAVE_LAST_FIVE_CTE} SELECT line_no, user_id, item_id, if(is_test, 'test', 'train') AS split
    FROM marked"""

TEMPORAL_SPLIT = f"WITH {_temporal_split_cte('ratings')} SELECT line_no, user_id, item_id, is_train FROM split"

USER_SEQUENCES = f"""
WITH {_FIRST_INTERACTIONS_CTE}
SELECT user_id, list(item_id::VARCHAR ORDER BY epoch_s, line_no) AS item_sequence,
       count(*)::INT AS n_items
FROM firsts GROUP BY user_id"""

ITEM_TRANSITIONS = f"""
WITH {_FIRST_INTERACTIONS_CTE}
SELECT src, item_id AS dst, count(*) AS weight
FROM (SELECT *, lag(item_id) OVER (PARTITION BY user_id ORDER BY epoch_s, line_no) AS src
    FROM firsts)
WHERE src IS NOT NULL GROUP BY 1, 2"""

ITEM_POPULARITY = f"""
WITH {LEAVE_LAST_FIVE_CTE}
SELECT item_id, count(DISTINCT user_id) AS n_users, ln(1 + n_users) AS log_popularity
FROM train GROUP BY item_id"""

ITEM_RATING_VECTORS = _rating_vectors_query("item", "user")

USER_RATING_VECTORS = _rating_vectors_query("user", "item")

HELDOUT_PROFILES = f"""
WITH {LATEST_RATINGS_CTE}, {_temporal_split_cte("latest")}
SELECT user_id,
       list(item_id ORDER BY item_id) FILTER (is_train) AS train_items,
       list(rating ORDER BY item_id) FILTER (is_train) AS train_ratings,
       list(item_id ORDER BY item_id) FILTER (NOT is_train) AS heldout_items,
       list(rating ORDER BY item_id) FILTER (NOT is_train) AS heldout_ratings
FROM split GROUP BY user_id HAVING NOT bool_and(is_train)"""

MASKED_RMSE = f"""
WITH {LEAVE_LAST_FIVE_CTE},
rated AS (FROM train WHERE isfinite(rating) AND rating != 0),
errors AS (
    SELECT if(isfinite(rating) AND rating != 0, rating, NULL)
           - coalesce(mean, (SELECT avg(rating) FROM rated), 0) AS miss
    FROM test LEFT JOIN (SELECT item_id, avg(rating) AS mean FROM rated GROUP BY 1) USING (item_id)
)
SELECT count(miss) AS n_rated, count(*) - count(miss) AS n_masked, sqrt(avg(miss * miss)) AS rmse
FROM errors"""

INDICATOR_POSITIONS = f"""
WITH {_PARSED_LINES_CTE},
folds AS (
    SELECT *, ends_with(file_name, '.base') AS is_train FROM parsed
    WHERE (is_train OR ends_with(file_name, '.test')) AND epoch_s IS NOT NULL AND rating != 0
),
{_id_index_ctes("(FROM folds WHERE is_train)")}
SELECT line_no, is_train, rating, user_idx AS user_pos,
       item_idx + (SELECT count(*) FROM users) AS item_pos,
       (SELECT count(*) FROM users) + (SELECT count(*) FROM items) AS width
FROM folds LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)"""
