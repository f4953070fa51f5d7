"""Spark SQL string builders for wide projections of a hundred columns or more.

Each ``Column`` operation is a JVM call, so wide projections are built as SQL strings and
parsed in one step.
"""

from __future__ import annotations

from collections.abc import Iterable


def name(column: str) -> str:
    """Quote a column name with backticks."""
    return "`" + column.replace("`", "``") + "`"


def names(columns: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(name, columns))


def string(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float | None) -> str:
    """Return a SQL double literal for ``value`` without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def array(elements: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(elements)})"


def is_finite(expression: str) -> str:
    """Build a predicate that rejects NaN and infinite values; Spark orders NaN above infinity."""
    return f"abs({expression}) < double('inf')"


def finite_or_default(column: str, default: float | None = None) -> str:
    """Cast to double, replacing null, NaN and infinite values with ``default`` and -0 with 0."""
    return f"if({is_finite(f'double({name(column)})')}, {name(column)} + 0D, {double_literal(default)})"


def finite_array(columns: Iterable[str], default: float | None = None) -> str:
    """Combine the columns into an array, applying :func:`finite_or_default` to each."""
    return array(finite_or_default(column, default) for column in columns)


def trim_or_default(expression: str, na_value: str, default: str | None = None) -> str:
    """Trim spaces, falling back to ``default`` if the result is null, empty or ``na_value``."""
    trimmed = f"trim({expression})"
    replacement = "NULL" if default is None else string(default)
    return f"if({trimmed} NOT IN ('', {string(na_value)}), {trimmed}, {replacement})"
