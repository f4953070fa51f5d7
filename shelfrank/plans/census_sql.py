"""DuckDB SQL equivalents of the census queries that have exact results."""

from collections.abc import Sequence

from shelfrank.features.census import (
    CATEGORICAL_COLUMNS,
    CONTINUOUS_COLUMNS,
    TEXT_COLUMNS,
)
from shelfrank.plans.census import SCALED_COLUMNS
from shelfrank.plans.common_sql import format_each, try_cast_integer
from shelfrank.sources.census import CENSUS_SCHEMA

_NUMERIC_COLUMNS = [name for name in CENSUS_SCHEMA if name not in TEXT_COLUMNS]
_QUARTILE_BINNED_COLUMNS = ["age", "education_num"]
_EQUAL_WIDTH_BINNED_COLUMNS = ["capital_gain", "capital_loss", "hours_per_week"]

CLEANED_ROWS_CTE = f"""
trimmed AS (
    SELECT * REPLACE ({format_each("coalesce(nullif(trim({x}, ' '), ''), '?') AS {x}", TEXT_COLUMNS)})
    FROM census_records
),
tidy AS (
    SELECT *, contains(income_bracket, '>50K')::INT AS label,
           CASE WHEN age <= 0 THEN NULL WHEN age <= 25 THEN 0 WHEN age <= 65 THEN 1
                WHEN age <= 90 THEN 2 END AS age_group,
           education || '-' || occupation AS education_occupation,
           native_country || '-' || occupation AS native_country_occupation
    FROM trimmed
)"""

_COMPLETE_ROWS_CTE = f"""{CLEANED_ROWS_CTE},
complete AS (
    SELECT *, (income_bracket IN ('>50K', '>50K.'))::INT AS label FROM trimmed
    WHERE {format_each("{x} != '?'", TEXT_COLUMNS, " AND ")}
        AND {format_each("{x} IS NOT NULL", _NUMERIC_COLUMNS, " AND ")}
)"""

_LOW = "min({x}::DOUBLE) OVER ()"
_SPAN = "(max({x}::DOUBLE) OVER () - min({x}::DOUBLE) OVER ())"
_QUARTILE_BIN_EXPR = " + ".join(
    f"({{x}} >= quantile_cont({{x}}::DOUBLE, {quantile}) OVER ())::INT"
    for quantile in (0.25, 0.5, 0.75)
)
_EQUAL_WIDTH_BIN_EXPR = " + ".join(
    f"({{x}} > {_LOW} + {k} * {_SPAN} / 4)::INT" for k in (1, 2, 3)
)
_CATEGORICAL_BLOCK_EXPRS = (
    "dense_rank() OVER (ORDER BY {x}) - 1",
    "count(DISTINCT {x}) OVER ()",
)


def _one_hot_sql(
    table: str, column_groups: Sequence[tuple[Sequence[str], tuple[str, str]]]
) -> str:
    block_exprs = [
        (index_expr.format(x=c), size_expr.format(x=c))
        for columns, (index_expr, size_expr) in column_groups
        for c in columns
    ]
    return f"""
    SELECT line_no, is_train, label,
           list_filter(
               list_transform(slots, lambda slot, i: slot + coalesce(list_sum(sizes[:i - 1]), 0)),
               lambda place: place IS NOT NULL
           )::INT[] AS positions,
           list_sum(sizes)::INT AS width
    FROM (SELECT *, [{format_each("{x[0]}", block_exprs)}] AS slots, [{format_each("{x[1]}", block_exprs)}] AS sizes
        FROM {table})"""


def _deep_encoding_sql(
    fit_predicate: str, transform_predicate: str, passthrough_columns: str
) -> str:
    vocabulary_join = """LEFT JOIN (
        SELECT {x}, row_number() OVER (ORDER BY min((NOT is_train, line_no))) - 1 AS {x}_number
        FROM fitted GROUP BY {x}
    ) USING ({x})"""
    index_expr = (
        "coalesce({x}_number, (SELECT count(DISTINCT {x}) FROM fitted))::INT AS {x}_idx"
    )
    return f"""
    WITH {CLEANED_ROWS_CTE}, fitted AS (FROM tidy WHERE {fit_predicate}),
    moments AS (SELECT {format_each("avg({x}) AS m{i}, stddev_pop({x}) AS s{i}", CONTINUOUS_COLUMNS)} FROM fitted)
    SELECT {passthrough_columns}, {format_each(index_expr, CATEGORICAL_COLUMNS)},
           {format_each("if(s{i} = 0, 0 * {x}, ({x} - m{i}) / s{i}) AS {x}_z", CONTINUOUS_COLUMNS)}
    FROM moments, tidy {format_each(vocabulary_join, CATEGORICAL_COLUMNS, " ")} WHERE {transform_predicate}"""


_IS_PARSEABLE_EXPR = (
    f"(texts.{{x}} IS NULL OR {try_cast_integer('texts.{x}', 'INT')} IS NOT NULL)"
)
PARSED_CENSUS_LINES = f"""
WITH texts AS (
    SELECT line_no, NOT ends_with(file_name, '.test') AS is_train,
           {format_each("nullif(nullif(trim(f[{i} + 1], ' '), ''), '?') AS {x}", CENSUS_SCHEMA)}
    FROM (SELECT *, string_split(line, ',') AS f FROM census_lines)
    WHERE len(f) = 15 AND NOT starts_with(line, '|')
)
SELECT * REPLACE ({format_each(try_cast_integer("{x}", "INT") + " AS {x}", _NUMERIC_COLUMNS)}) FROM texts
WHERE {format_each(_IS_PARSEABLE_EXPR, _NUMERIC_COLUMNS, " AND ")}"""

COMPLETE_ROWS = (
    f"WITH {_COMPLETE_ROWS_CTE} SELECT * EXCLUDE (fnlwgt, income_bracket) FROM complete"
)

_MIN_MAX_SCALE_EXPR = f"if({_SPAN} = 0, 0 * {{x}}, ({{x}} - {_LOW}) / {_SPAN}) AS {{x}}"
MIN_MAX_SCALED = f"SELECT line_no, {format_each(_MIN_MAX_SCALE_EXPR, SCALED_COLUMNS)} FROM census_records"

QUARTILE_BINS = f"""
SELECT line_no, {format_each(f"1 + {_QUARTILE_BIN_EXPR} AS {{x}}_bin", _QUARTILE_BINNED_COLUMNS)} FROM census_records"""

EQUAL_WIDTH_BINS = f"""
SELECT line_no, {format_each(f"1 + {_EQUAL_WIDTH_BIN_EXPR} AS {{x}}_bin", _EQUAL_WIDTH_BINNED_COLUMNS)} FROM census_records"""

_CATEGORY_CODE_EXPR = "if({x} = '?', NULL, dense_rank() OVER (ORDER BY {x} = '?', {x}) - 1)::INT AS {x}_code"
SORTED_CATEGORY_CODES = f"WITH {CLEANED_ROWS_CTE} SELECT line_no, {format_each(_CATEGORY_CODE_EXPR, CATEGORICAL_COLUMNS)} FROM tidy"

CROSSED_COLUMNS = f"""
WITH {CLEANED_ROWS_CTE}
SELECT line_no, age_group, education_occupation, native_country_occupation, label FROM tidy"""

BINNED_ONE_HOT = f"WITH {_COMPLETE_ROWS_CTE}" + _one_hot_sql(
    "complete",
    [
        (CATEGORICAL_COLUMNS, _CATEGORICAL_BLOCK_EXPRS),
        (_QUARTILE_BINNED_COLUMNS, (_QUARTILE_BIN_EXPR, "4")),
        (_EQUAL_WIDTH_BINNED_COLUMNS, (_EQUAL_WIDTH_BIN_EXPR, "4")),
    ],
)

WIDE_ONE_HOT = f"WITH {CLEANED_ROWS_CTE}" + _one_hot_sql(
    "tidy",
    [
        (CATEGORICAL_COLUMNS, _CATEGORICAL_BLOCK_EXPRS),
        (["age_group"], ("{x}", "3")),
        (
            ["education_occupation", "native_country_occupation"],
            _CATEGORICAL_BLOCK_EXPRS,
        ),
    ],
)

DEEP_FEATURES = _deep_encoding_sql("true", "true", "line_no, is_train, label")

HELDOUT_ENCODED = _deep_encoding_sql("is_train", "NOT is_train", "line_no")
