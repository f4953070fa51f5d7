"""Consecutive global row numbers without a single-partition window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from shelfrank.functions import sql
from shelfrank.storage import checkpoint

PARTITION_ID = "_slice"

_INDEX_IN_PARTITION = "_index_in_slice"
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_COUNTER_MASK = 2**33 - 1


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort ``df``, adding each row's ``PARTITION_ID`` and index within it.

    Range boundaries come from a sample, so the result is checkpointed: every later read, and
    every retried task, must see the same rows in the same partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(
        sorted_df.selectExpr(
            "*",
            f"spark_partition_id() AS {PARTITION_ID}",
            f"monotonically_increasing_id() & {_ROW_COUNTER_MASK} AS {_INDEX_IN_PARTITION}",
        )
    )


def number_partitioned_rows(
    df: DataFrame, partition_sizes: Mapping[int, int], output_col: str, start: int
) -> DataFrame:
    """Number the output of :func:`range_partition_and_sort`, given each partition's row count."""
    counts = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = sql.array(f"{offset}L" for offset in accumulate(counts, initial=start))
    position = expr(f"{offsets}[{PARTITION_ID}] + {_INDEX_IN_PARTITION}")
    return df.withColumn(output_col, position).drop(PARTITION_ID, _INDEX_IN_PARTITION)


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "position",
    start: int = 0,
) -> DataFrame:
    """Number all rows consecutively in the given order, beginning at ``start``."""
    sorted_df = range_partition_and_sort(df, order_by)
    return number_partitioned_rows(
        sorted_df,
        dict(sorted_df.groupBy(PARTITION_ID).count().collect()),
        output_col,
        start,
    )
