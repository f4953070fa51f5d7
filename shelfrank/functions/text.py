"""Column expressions for categorical strings and comma-separated lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    lit,
    sort_array,
    split,
    when,
)

UNKNOWN = "?"


def split_distinct(text: Column | str) -> Column:
    """Split on commas into sorted, distinct, non-empty tokens, untrimmed; empty array for null."""
    tokens = split(coalesce(text, lit("")), ",")
    return sort_array(array_distinct(array_remove(tokens, "")))


def join_itemset(items: Column | str, separator: str = "_") -> Column:
    """Join the items into a single string, sorted by code point."""
    return array_join(sort_array(items), separator)


def cross_features(columns: Sequence[str]) -> Column:
    """Build a hyphen-separated feature cross. Nulls become ``UNKNOWN`` to preserve positions."""
    return concat_ws(
        "-", *(coalesce(col(c).cast("string"), lit(UNKNOWN)) for c in columns)
    )


def label_equals(column: str, positive_values: Sequence[str]) -> Column:
    """Return 1 if the column's value is in ``positive_values``, else 0."""
    return when(col(column).isin(*positive_values), 1).otherwise(0)


def label_contains(column: str, substring: str) -> Column:
    """Return 1 if the column's value contains ``substring``, else 0."""
    return when(col(column).contains(substring), 1).otherwise(0)
