"""Deterministic pseudo-random values derived by hashing row keys.

Unlike ``rand()``, a hash returns the same value after a task retry or a repartition, so
samples and splits are reproducible even if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 2019

_MANTISSA_BITS = 53


def seeded_hash(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a 64-bit hash of the keys. Different salts or seeds give independent hashes."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def uniform(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a deterministic, uniformly distributed value in [0, 1) for each key."""
    bits = shiftrightunsigned(seeded_hash(salt, seed, *keys), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys uniformly to a bucket id in [0, ``n_buckets``)."""
    return pmod(xxhash64(*keys), lit(n_buckets)).cast("int")
