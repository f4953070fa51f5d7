"""Serialization of fitted models as named NumPy arrays, without pickle, on any Spark file system."""

from __future__ import annotations

from collections.abc import Mapping
from io import BytesIO

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from shelfrank.storage import create_local_df

_SCHEMA = "name string, npy binary"


def write_arrays(
    spark: SparkSession, arrays: Mapping[str, ArrayLike], path: str
) -> None:
    """Write a model's arrays to a new directory, as one Parquet row per array."""
    rows = [(name, _to_npy_bytes(values)) for name, values in arrays.items()]
    create_local_df(spark, rows, _SCHEMA).coalesce(1).write.parquet(path)


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by :func:`write_arrays`."""
    rows = spark.read.parquet(path).select("name", "npy").collect()
    return {name: np.load(BytesIO(npy)) for name, npy in rows}


def _to_npy_bytes(values: ArrayLike) -> bytes:
    buffer = BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()
