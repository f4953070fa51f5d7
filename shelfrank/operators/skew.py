"""Hot key detection and skew-aware joins between fact tables and lookup tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructType

from shelfrank.functions import sql
from shelfrank.functions.draws import hash_bucket
from shelfrank.session import (
    get_hot_key_threshold,
    session_settings,
    get_shuffle_partitions,
)
from shelfrank.storage import SizedTable, checkpoint, materialize

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000

_MAX_SALTS = 1_024
_SALT_COLUMN = "_salt"
_N_SALTS_COLUMN = "_n_salts"


def build_hot_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with too many rows for one task, or None if there are none.

    Keys are compared by hash, which handles both nulls and composite keys. A hash collision is
    harmless: it only causes a regular key to be treated as hot.
    """
    key_hash = f"xxhash64({sql.names(keys)})"
    threshold = get_hot_key_threshold(df.sparkSession)
    counts_df = df.selectExpr(f"{key_hash} AS key_hash").groupBy("key_hash").count()
    hot_keys_df = (
        counts_df.filter(f"count > {threshold}")
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    hashes = [f"{row.key_hash}L" for row in hot_keys_df.collect()]
    return expr(f"{key_hash} IN ({', '.join(hashes)})") if hashes else None


def skew_aware_join(
    fact_df: DataFrame,
    table: DataFrame | SizedTable,
    keys: Sequence[str],
    how: str = "left",
    *,
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Join ``fact_df`` to a lookup table of any size, salting hot keys to avoid skew.

    The table is broadcast if its measured size is small enough. Otherwise both sides are shuffled:
    each hot key's fact rows are salted across tasks and its lookup rows are replicated per salt.

    ``how`` is an inner, left, semi or anti join. When chaining joins, pass the original fact
    table as ``keys_of`` so that hot key detection does not recompute the earlier joins.
    """
    keys = list(keys)
    if not isinstance(table, SizedTable):
        table = materialize(table)
    if table.fits_broadcast:
        return fact_df.join(broadcast(table.frame), keys, how)

    # Align the join key types: equal values only hash equally when their types match.
    key_casts = {key: col(key).try_cast(fact_df.schema[key].dataType) for key in keys}
    lookup_df = table.frame.withColumns(key_casts)
    is_hot = build_hot_key_filter(fact_df if keys_of is None else keys_of, keys)
    if is_hot is None:
        return fact_df.join(lookup_df.hint("merge"), keys, how)

    n_salts = when(is_hot, _get_max_salts(fact_df)).otherwise(1)
    return _salted_join(fact_df, lookup_df, keys, n_salts, how)


def many_to_many_join(
    fact_df: DataFrame,
    table: DataFrame | SizedTable,
    keys: Sequence[str],
    part_rows: int,
) -> DataFrame:
    """Run an inner :func:`skew_aware_join` where both sides have duplicate join keys.

    The cost per key is quadratic, so even a small fraction of the rows can overload one task.
    Each key's fact rows are salted into buckets of about ``part_rows``, with no limit on the
    number of salted keys. The key types must match on both sides.
    """
    keys = list(keys)
    if not isinstance(table, SizedTable):
        table = materialize(table)
    if table.fits_broadcast:
        return skew_aware_join(fact_df, table, keys, "inner")

    n_salts = least(ceil(count("*") / max(part_rows, 1)), lit(_get_max_salts(fact_df)))
    salt_counts_df = fact_df.groupBy(*keys).agg(
        n_salts.cast("int").alias(_N_SALTS_COLUMN)
    )
    hot_keys = materialize(salt_counts_df.filter(col(_N_SALTS_COLUMN) > 1))
    join_sides = (skew_aware_join(df, hot_keys, keys) for df in (fact_df, table.frame))
    return _salted_join(
        *join_sides, keys, coalesce(_N_SALTS_COLUMN, lit(1)), "inner"
    ).drop(_N_SALTS_COLUMN)


def _get_max_salts(df: DataFrame) -> int:
    return min(get_shuffle_partitions(df.sparkSession), _MAX_SALTS)


def _salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: list[str], n_salts: Column, how: str
) -> DataFrame:
    salted_df = fact_df.withColumn(
        _SALT_COLUMN, hash_bucket(n_salts, *keys, *_iter_id_fields(fact_df.schema))
    )
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def _iter_id_fields(schema: StructType, prefix: str = "") -> Iterator[str]:
    """Yield the paths of integer and string fields, including nested ones, to distinguish rows."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_id_fields(
                field.dataType, f"{prefix}{sql.name(field.name)}."
            )
        elif isinstance(field.dataType, IntegralType | StringType):
            yield prefix + sql.name(field.name)


@dataclass(frozen=True)
class LookupTable:
    """A reusable lookup table, shuffled and sorted only once if it is too large to broadcast."""

    table: SizedTable
    keys: list[str]

    @classmethod
    def build(cls, table: SizedTable, keys: Sequence[str]) -> LookupTable:
        """Checkpoint the table partitioned and sorted by ``keys``, unless it can be broadcast."""
        if table.fits_broadcast:
            return cls(table, list(keys))
        spark = table.frame.sparkSession
        # A checkpoint preserves its partitioning only if it was planned with AQE disabled.
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            partitioned_df = table.frame.repartition(
                get_shuffle_partitions(spark), *keys
            )
            return cls(
                table.view(checkpoint(partitioned_df.sortWithinPartitions(*keys))),
                list(keys),
            )

    def attach(self, fact_df: DataFrame) -> DataFrame:
        """Left-join ``fact_df``, which should be cheap to recompute, to this table.

        Unless the table can be broadcast, only hot keys go through :func:`skew_aware_join`.
        """
        if self.table.fits_broadcast:
            return skew_aware_join(fact_df, self.table, self.keys)
        lookup_df = self.table.frame
        fact_df = fact_df.withColumns(
            {k: col(k).cast(lookup_df.schema[k].dataType) for k in self.keys}
        )
        is_hot = build_hot_key_filter(fact_df, self.keys)
        if is_hot is None:
            return fact_df.join(lookup_df.hint("merge"), self.keys, "left")
        regular_df = fact_df.filter(~is_hot).join(
            lookup_df.hint("merge"), self.keys, "left"
        )
        return regular_df.unionByName(
            skew_aware_join(fact_df.filter(is_hot), lookup_df.filter(is_hot), self.keys)
        )
