"""Shared helpers for building DuckDB SQL expressions and CTEs."""

from __future__ import annotations

from collections.abc import Iterable


def format_each(template: str, values: Iterable, separator: str = ", ") -> str:
    """Format the template with each value (``{x}``) and its 0-based index (``{i}``), then join."""
    return separator.join(template.format(x=x, i=i) for i, x in enumerate(values))


def try_cast_integer(expr: str, sql_type: str = "BIGINT") -> str:
    """Build SQL that casts a string expression to an integer, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def try_cast_double(expr: str) -> str:
    """Build SQL that casts a string expression to a finite double, or null if it is invalid."""
    is_numeric_expr = rf"regexp_full_match({expr}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    cast_expr = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN {is_numeric_expr} AND isfinite({cast_expr}) THEN {cast_expr} END"


def recommendations(
    interactions_table: str, scores_table: str, score_decimals: int
) -> str:
    """Build ``neighbours`` and ``recommended`` CTEs from user-item pairs and item-item scores."""
    return f"""
    neighbours AS (
        SELECT item_id, neighbour_id, score,
               row_number() OVER (
                   PARTITION BY item_id ORDER BY round(score, {score_decimals}) DESC, neighbour_id
               )::INT AS rank
        FROM {scores_table} QUALIFY rank <= 5
    ),
    candidates AS (
        SELECT user_id, neighbour_id AS item_id, max(score) AS score
        FROM {interactions_table} JOIN neighbours USING (item_id) GROUP BY 1, 2
    ),
    recommended AS (
        SELECT user_id,
               row_number() OVER (
                   PARTITION BY user_id ORDER BY round(score, {score_decimals}) DESC, item_id
               )::INT AS rank,
               item_id, score
        FROM candidates ANTI JOIN {interactions_table} USING (user_id, item_id) QUALIFY rank <= 5
    )"""
