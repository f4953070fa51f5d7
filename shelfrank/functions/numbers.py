"""Strict number parsing and numeric column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, lit, when

# Spark's casts also accept padding, "Infinity", "1d" and hexadecimal; these patterns reject them.
INTEGER_PATTERN = r"[+-]?+[0-9]++"
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinite values."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as an integer; null if malformed or out of range."""
    return when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast(data_type))


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; null if malformed or not finite."""
    number = text.try_cast("double")
    return when(text.rlike(rf"\A{NUMBER_PATTERN}\z") & is_finite(number), number)


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability."""
    return 1 / (1 + exp(-logit))
