"""Column expressions shared by the corpus operators. All are evaluated in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    transform,
    when,
)

# Matches one or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty_string(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Return :func:`text_or_empty_string` with invalid UTF-8 replaced, so Python can decode it."""
    return make_valid_utf8(text_or_empty_string(column))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimizer may inline a named column's expression at every reference, even inside a
    lambda that runs once per word. Lambda arguments are never inlined.
    """
    return transform(array(value), lambda x: body(x))[0]


def named_struct(**fields: Column) -> Column:
    """Build a struct from the keyword arguments, preserving their order."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def indices(count: Column) -> Column:
    """Return the array [0, ..., ``count`` - 1], or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())
