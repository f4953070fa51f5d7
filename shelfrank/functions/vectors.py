"""Column expressions for vectors stored as arrays, and conversion to MLlib vectors."""

from __future__ import annotations

import math

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_repeat,
    array_size,
    coalesce,
    col,
    from_json,
    lit,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructField, StructType

from shelfrank.functions.draws import uniform

_SPARSE_VECTOR_TAG = 0


def is_valid_vector(vector_col: str, size: int) -> Column:
    """Check that the array has exactly ``size`` elements, all finite and non-null."""
    # NaN sorts above infinity, and array_contains returns null on no match if an element is null.
    all_finite = (array_max(vector_col) < math.inf) & ~array_contains(
        vector_col, -math.inf
    )
    return coalesce((array_size(vector_col) == size) & all_finite, lit(False))


def random_vector(size: int, bound: float, seed: int, key_col: str) -> Column:
    """Generate ``size`` uniform random floats in (-bound, bound), deterministic per key."""
    return transform(
        array_repeat(lit(0), size),
        lambda _, index: (
            (2 * uniform("weights", seed, key_col, index) - 1) * bound
        ).cast("float"),
    )


def sparse_vector(size: int, indices_col: str, values_col: str | None = None) -> Column:
    """Build an MLlib sparse vector from ascending indices; values are 1 without ``values_col``.

    ``OneHotEncoder`` attaches metadata for every index, which is too costly for high-cardinality
    id columns. Parsing the vector from JSON avoids that and keeps the conversion in the JVM.
    """
    values = (
        col(values_col) if values_col else array_repeat(lit(1), F.size(indices_col))
    )
    vector_struct = struct(
        lit(_SPARSE_VECTOR_TAG).alias("type"),
        lit(size).alias("size"),
        col(indices_col).alias("indices"),
        values.alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(vector_struct.alias("vector"))), schema)["vector"]
