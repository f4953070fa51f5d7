"""Dense indices for categorical values, stored in a DataFrame to support high cardinality."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import IntegralType

from shelfrank.functions import sql
from shelfrank.operators.numbering import (
    PARTITION_ID,
    number_partitioned_rows,
    range_partition_and_sort,
)
from shelfrank.operators.skew import skew_aware_join
from shelfrank.storage import SizedTable, read_json_document, write_json_document

_ENTRY_SCHEMA = "field string, value string, idx bigint"
_ENTRY_OVERHEAD_BYTES = 40


@dataclass(frozen=True)
class Vocabulary:
    """Maps the distinct non-null values of each field to contiguous zero-based indices.

    ``entries`` has columns (field, value, idx), with values stored as strings. The fields are
    concatenated in ``sizes`` order to form one feature space, in which a value's *position* is
    its index plus the offset of its field.
    """

    entries: DataFrame
    sizes: dict[str, int]
    n_bytes: dict[str, int]

    @classmethod
    def fit_sorted(cls, df: DataFrame, fields: Sequence[str]) -> Vocabulary:
        """Index values in ascending order: integers numerically, strings by code point."""
        integer_fields = [
            f for f in fields if isinstance(df.schema[f].dataType, IntegralType)
        ]
        sort_key = when(col("field").isin(integer_fields), col("value").cast("bigint"))
        values_df = _unpivot_fields(df, fields).distinct()
        return cls.from_order(values_df.withColumn("sort_key", sort_key), fields)

    @classmethod
    def fit_first_seen(
        cls, df: DataFrame, fields: Sequence[str], order_by: Column | str = "line_no"
    ) -> Vocabulary:
        """Index values by first occurrence, as determined by ``order_by``."""
        values_df = _unpivot_fields(
            df, fields, col(order_by) if isinstance(order_by, str) else order_by
        )
        first_seen_df = values_df.groupBy("field", "value").agg(
            F.min("sort_key").alias("sort_key")
        )
        return cls.from_order(first_seen_df, fields)

    @classmethod
    def from_order(cls, values_df: DataFrame, fields: Sequence[str]) -> Vocabulary:
        """Index distinct (field, value, sort_key) rows by sort key, breaking ties by value."""
        partitioned_df = range_partition_and_sort(
            values_df, ["field", "sort_key", "value"]
        )
        size_stats = _collect_size_stats(partitioned_df, "field", PARTITION_ID)
        sizes = _sum_by_key(size_stats, "field", "n_rows")
        numbered_df = number_partitioned_rows(
            partitioned_df,
            _sum_by_key(size_stats, PARTITION_ID, "n_rows"),
            "place",
            start=0,
        )
        offsets = _compute_offsets({field: sizes[field] for field in sorted(fields)})
        entries_df = numbered_df.selectExpr(
            "field", "value", f"place - {_by_field(offsets)} AS idx"
        )
        return cls._from_parts(entries_df, fields, size_stats)

    @classmethod
    def from_entries(cls, entries_df: DataFrame, fields: Sequence[str]) -> Vocabulary:
        """Build a vocabulary from existing (field, value, idx) rows."""
        return cls._from_parts(
            entries_df, fields, _collect_size_stats(entries_df, "field")
        )

    @classmethod
    def _from_parts(
        cls, entries_df: DataFrame, fields: Sequence[str], size_stats: list[Row]
    ) -> Vocabulary:
        sizes = _sum_by_key(size_stats, "field", "n_rows")
        n_bytes = _sum_by_key(size_stats, "field", "n_bytes")
        return cls(
            entries_df, {f: sizes[f] for f in fields}, {f: n_bytes[f] for f in fields}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a vocabulary written by :meth:`save`."""
        entries_df = spark.read.schema(_ENTRY_SCHEMA).parquet(f"{path}/entries")
        return cls(entries_df, **read_json_document(spark, f"{path}/sizes"))

    def save(self, path: str) -> None:
        """Save the vocabulary, overwriting any existing output."""
        self.entries.write.mode("overwrite").parquet(f"{path}/entries")
        metadata = {"sizes": self.sizes, "n_bytes": self.n_bytes}
        write_json_document(self.entries.sparkSession, metadata, f"{path}/sizes")

    @property
    def fields(self) -> list[str]:
        """The field names, in feature space order."""
        return list(self.sizes)

    @property
    def width(self) -> int:
        """The dimension of the feature space."""
        return sum(self.sizes.values())

    @property
    def offsets(self) -> dict[str, int]:
        """The starting position of each field in the feature space."""
        return _compute_offsets(self.sizes)

    def positions(self) -> DataFrame:
        """Return the feature space as (position, field, value) rows."""
        position_expr = f"idx + {_by_field(self.offsets)} AS position"
        return self.entries.selectExpr(position_expr, "field", "value")

    def encode(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add ``<field>_idx`` for each field.

        Unknown values get a null index, or their rows are dropped if ``how='inner'``.
        """
        dtypes, encoded_df = dict(df.dtypes), df
        for field, size in self.sizes.items():
            index_df = self.entries.filter(f"field = {sql.string(field)}").selectExpr(
                f"try_cast(value AS {dtypes[field]}) AS {sql.name(field)}",
                f"idx AS {sql.name(f'{field}_idx')}",
            )
            lookup = SizedTable(index_df, size, self.n_bytes[field])
            encoded_df = skew_aware_join(encoded_df, lookup, [field], how, keys_of=df)
        return encoded_df

    def blocks(self) -> dict[str, int]:
        """Return the cardinality of each index column added by :meth:`encode`."""
        return {f"{field}_idx": size for field, size in self.sizes.items()}


def _unpivot_fields(
    df: DataFrame, fields: Sequence[str], sort_key: Column | None = None
) -> DataFrame:
    stack_args = ", ".join(
        f"{sql.string(field)}, string({sql.name(field)})" for field in fields
    )
    stack_expr = expr(f"stack({len(fields)}, {stack_args}) AS (field, value)")
    extra_columns = [] if sort_key is None else [sort_key.alias("sort_key")]
    return df.select(stack_expr, *extra_columns).filter("value IS NOT NULL")


def _collect_size_stats(entries_df: DataFrame, *group_keys: str) -> list[Row]:
    n_bytes = expr(f"sum(octet_length(value) + {_ENTRY_OVERHEAD_BYTES}) AS n_bytes")
    return (
        entries_df.groupBy(*group_keys)
        .agg(expr("count(*) AS n_rows"), n_bytes)
        .collect()
    )


def _sum_by_key(rows: list[Row], key_column: str, value_column: str) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[key_column]] += row[value_column]
    return totals


def _compute_offsets(sizes: dict[str, int]) -> dict[str, int]:
    return dict(zip(sizes, accumulate(sizes.values(), initial=0), strict=False))


def _by_field(offsets: dict[str, int]) -> str:
    when_clauses = " ".join(
        f"WHEN {sql.string(field)} THEN {offset}L" for field, offset in offsets.items()
    )
    return f"CASE field {when_clauses} END"
