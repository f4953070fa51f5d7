"""DuckDB SQL equivalents of the click-log queries that have exact results."""

from shelfrank.features.clicks import OUTLIER_PRONE
from shelfrank.plans.common_sql import format_each, try_cast_integer, try_cast_double
from shelfrank.sources.click_schema import (
    CATEGORY_FIELDS,
    ID_FIELDS,
    LAST_ACTION_FIELDS,
    SHARD_NUMERIC_FIELDS,
)

NUMERIC_FEATURES = [
    name for name in SHARD_NUMERIC_FIELDS if name not in LAST_ACTION_FIELDS
]

DICTIONARY_CTE = """
dictionary AS (
    SELECT field, code, row_number() OVER (PARTITION BY field ORDER BY min(line_no)) - 1 AS idx
    FROM category_codes
    JOIN (VALUES ('catid1', 3), ('catid2', 5), ('catid3', 8)) levels(field, size)
      ON length(code) = size OR code = '-1'
    GROUP BY field, code
)"""

KNOWN_IMPRESSIONS_CTE = f"""{DICTIONARY_CTE},
known AS (
    SELECT log.*, {format_each("d{i}.idx AS {x}_idx", CATEGORY_FIELDS)}
    FROM impression_log log
    {format_each("JOIN dictionary d{i} ON d{i}.field = '{x}' AND d{i}.code = {x}", CATEGORY_FIELDS, " ")}
)"""

VALIDATED_LINES_CTE = f"""
judged AS (
    SELECT *, CASE
        WHEN starts_with(line, 'log_date|pid|') THEN 'header'
        WHEN len(f) != 119 THEN 'field_count'
        WHEN {try_cast_integer("f[2]")} IS NULL THEN 'bad_pid'
        WHEN list_count(list_transform(f[6:89] || f[91:118], lambda t: {try_cast_double("t")})) < 112
            THEN 'bad_number'
        WHEN f[119] NOT IN ('0', '1') THEN 'bad_label'
        ELSE 'ok' END AS form
    FROM (SELECT *, string_split(line, '|') AS f FROM impression_lines)
)"""

ID_POSITIONS_CTE = f"""
ids AS (
    SELECT DISTINCT unnest(range(5)) AS field, unnest([{format_each("{x}::VARCHAR", ID_FIELDS)}]) AS id
    FROM impression_log
),
space AS (
    SELECT *, row_number() OVER (ORDER BY field, if(field = 0, try_cast(id AS BIGINT), 0), id) - 1
        AS place
    FROM ids WHERE id IS NOT NULL
),
positioned AS (
    SELECT line_no, {format_each("s{i}.place AS {x}_pos", ID_FIELDS)}, (SELECT count(*)
        FROM space) AS width
    FROM impression_log
    {format_each("LEFT JOIN space s{i} ON s{i}.field = {i} AND s{i}.id = {x}::VARCHAR", ID_FIELDS, " ")}
)"""

_NUMBERS_OR_ZERO = (
    f"[{format_each('if(isfinite({x}) AND {x} != 0, {x}, 0)', NUMERIC_FEATURES)}]"
)

_SCORES_CTE = """
scores AS (
    SELECT 'ctr_1d' AS score_column, ctr_1d AS p, label AS y FROM impression_log
    UNION ALL SELECT 'ctr_7d', ctr_7d, label FROM impression_log
),
score_columns AS (SELECT unnest(['ctr_1d', 'ctr_7d']) AS score_column)"""

_IN_DICTIONARY_TEMPLATE = (
    "f[3 + {i}] IN (SELECT code FROM dictionary WHERE field = '{x}')"
)
SHARD_AUDIT = f"""
WITH {DICTIONARY_CTE}, {VALIDATED_LINES_CTE}
SELECT file_name,
       if(form != 'ok' OR ({format_each(_IN_DICTIONARY_TEMPLATE, CATEGORY_FIELDS, " AND ")}), form, 'unknown_category')
           AS verdict,
       count(*) AS n_lines, min(line_no) AS first_line_no
FROM judged GROUP BY 1, 2"""

DISTINCT_IMPRESSIONS = """
SELECT line_no, log_date, pid, cid, label, n_copies
FROM (
    SELECT * EXCLUDE (line_no), min(line_no) AS line_no, count(*) AS n_copies
    FROM impression_log GROUP BY ALL
)"""

LABEL_COUNTS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, label NULLS LAST)::INT AS rank,
       label, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM impression_log GROUP BY label"""

NUMERIC_FEATURE_STATISTICS = f"""
WITH cells AS (
    SELECT unnest([{format_each("'{x}'", NUMERIC_FEATURES)}]) AS column_name,
           unnest([{format_each("if(isfinite({x}), {x}, NULL)", NUMERIC_FEATURES)}]) AS x
    FROM impression_log
)
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS max_value
FROM (SELECT unnest([{format_each("'{x}'", NUMERIC_FEATURES)}]) AS column_name) LEFT JOIN cells USING (column_name)
GROUP BY column_name"""

ID_CARDINALITIES = format_each(
    "SELECT '{x}' AS field, count(DISTINCT {x}) AS n_distinct, count(*) - count({x}) AS n_null"
    " FROM impression_log",
    ID_FIELDS,
    " UNION ALL ",
)

CATEGORY_DICTIONARY = f"WITH {DICTIONARY_CTE} FROM dictionary"

CATEGORY_INDICES = f"""
WITH {KNOWN_IMPRESSIONS_CTE}
SELECT line_no, pid, label, catid1_idx, catid2_idx, catid3_idx FROM known"""

_REPLACE_OUTLIER_TEMPLATE = (
    "if(s{i} > 0 AND abs({x} - m{i}) > 3 * s{i}, sign({x}) * q{i}, {x}) AS {x}"
)
OUTLIERS_REPLACED = f"""
WITH finite AS (
    SELECT line_no, {format_each("if(isfinite({x}), {x}, NULL) AS {x}", OUTLIER_PRONE)} FROM impression_log
),
fitted AS (
    SELECT {format_each("avg({x}) AS m{i}, stddev_samp({x}) AS s{i}, median({x}) AS q{i}", OUTLIER_PRONE)}
    FROM finite
)
SELECT line_no, {format_each(_REPLACE_OUTLIER_TEMPLATE, OUTLIER_PRONE)} FROM finite, fitted"""

_DECAY_TEMPLATE = "exp(-floor((epoch_us(TIMESTAMP '2024-03-29') - epoch_us({x})) / 86400e6) / 30) AS {x}_ts"
RECENCY_DECAY = f"SELECT line_no, {format_each(_DECAY_TEMPLATE, LAST_ACTION_FIELDS)} FROM impression_log"

ONE_HOT_IDS = f"WITH {ID_POSITIONS_CTE} FROM positioned"

ASSEMBLED_FEATURES = f"""
WITH {KNOWN_IMPRESSIONS_CTE},
sizes AS (SELECT {format_each("count(*) FILTER (field = '{x}') AS n{i}", CATEGORY_FIELDS)} FROM dictionary)
SELECT line_no, label, (106 + n0 + n1 + n2)::INT AS width,
       (list_filter(range(106), lambda i: numbers[i + 1] != 0)
        || [106 + catid1_idx, 106 + n0 + catid2_idx, 106 + n0 + n1 + catid3_idx])::INT[]
            AS positions,
       list_filter(numbers, lambda x: x != 0) || [1, 1, 1] AS amounts
FROM (SELECT *, {_NUMBERS_OR_ZERO} AS numbers FROM known), sizes"""

INDEXED_SLOTS = f"""
WITH cells AS (
    SELECT line_no, unnest(range(106)) AS slot, unnest({_NUMBERS_OR_ZERO}) AS x FROM impression_log
),
numbered AS (
    SELECT slot, x, count(*) OVER (PARTITION BY slot) AS n_values,
           row_number() OVER (PARTITION BY slot ORDER BY x != 0, x) - 1 AS number
    FROM (SELECT DISTINCT slot, x FROM cells)
)
SELECT line_no, list(if(n_values <= 200, number, x) ORDER BY slot) AS features
FROM cells JOIN numbered USING (slot, x) GROUP BY line_no"""

ROC_AUC = f"""
WITH {_SCORES_CTE},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY score_column ORDER BY p)
              + (count(*) OVER (PARTITION BY score_column, p) - 1) / 2 AS mid_rank
    FROM scores WHERE y IN (0, 1) AND isfinite(p)
)
SELECT score_column, count(*) FILTER (y = 1) AS n_positive, count(*) FILTER (y = 0) AS n_negative,
       (sum(mid_rank * y) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM score_columns LEFT JOIN ranked USING (score_column) GROUP BY score_column"""

LOSS_METRICS = f"""
WITH {_SCORES_CTE},
usable AS (
    SELECT *, ln(greatest(p, 1e-15)) AS log_yes, ln(greatest(1 - p, 1e-15)) AS log_no
    FROM scores WHERE y IN (0, 1) AND p BETWEEN 0 AND 1
)
SELECT score_column, count(y) AS n, round_even(avg(((p > 0.5) = (y = 1))::INT), 4) AS accuracy,
       -avg(y * log_yes + (1 - y) * log_no) AS log_loss,
       avg((p - y) ** 2) AS mse, avg(abs(p - y)) AS mae,
       CASE WHEN min(y) < max(y)
           THEN log_loss / -(avg(y) * ln(avg(y)) + (1 - avg(y)) * ln(1 - avg(y)))
       END AS normalized_entropy,
       -avg((1 + y) / 2 * log_yes + (1 - y) / 2 * log_no) AS signed_label_entropy
FROM score_columns LEFT JOIN usable USING (score_column) GROUP BY score_column"""
