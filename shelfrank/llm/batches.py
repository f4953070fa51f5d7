"""Helpers for Spark tasks that process Arrow batches of text."""

from __future__ import annotations

import pickle
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

SPACE = ord(" ")

# Fixed overhead added to each row's size, so the byte limit also caps the rows per slice.
ROW_BYTES = 16
BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES``, unless the session already sets a byte limit.

    Spark's default of 10,000 rows per batch suits narrow tables. With documents, buffering such
    a batch takes hundreds of megabytes of off-heap memory per executor.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


class CachedBroadcast:
    """A broadcast for this package's objects, deserialized once per Python worker and cached."""

    def __init__(self, spark: SparkSession, value: Any) -> None:
        # A plain broadcast would require the object's class to be installed on the executors.
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        """The worker-local copy of the object, deserialized on first access."""
        payload = self._broadcast.value
        if "value" not in payload:
            payload["value"] = pickle.loads(payload.pop("packed"))
        return payload["value"]


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive row slices, each exceeding ``max_bytes`` by at most its last row."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    for start, end in pairwise(
        [*find_run_starts((np.cumsum(sizes) - sizes) // max_bytes), len(texts)]
    ):
        yield texts[start:end]
    # Python workers are reused, and Arrow's memory pool would otherwise stay at its peak size.
    pa.default_memory_pool().release_unused()


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each (start, count) pair."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def folding_table() -> np.ndarray:
    """Map code points to lowercase for letters, marks and digits, and to a space otherwise."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        c.lower()[0] if unicodedata.category(c)[0] in "LMN" else " " for c in characters
    )
    return to_code_points("".join(folded))


def iter_ngram_hashes(code_points: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield character n-gram hashes for n = 1..``max_n``, at each position where ``max_n`` fits.

    Use the high-order bits of each hash, as those are the well-mixed ones.
    """
    n_positions = max(len(code_points) - max_n + 1, 0)
    hashes = np.ones(n_positions, np.uint32)
    for offset in range(max_n):
        hashes = (hashes + code_points[offset : offset + n_positions]) * np.uint32(
            0x9E3779B1
        )
        yield hashes
