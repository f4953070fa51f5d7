"""Skew-aware window operations for groups of any size.

A window processes each group in a single task, which becomes a bottleneck when one user or node
accounts for a third of the table. Here, regular groups use a plain window. Hot groups are
range-partitioned; each partition gets its own window, combined with a carryover value from the
preceding partitions.

The input is read more than once, so checkpoint it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    flatten,
    lag,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from shelfrank.operators.numbering import PARTITION_ID, range_partition_and_sort
from shelfrank.operators.skew import build_hot_key_filter

SortOrder = Sequence[Column | str]

_GROUP_COLUMN = "_group"


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so a hot group shuffles only ``k`` rows
    from each input partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {k}")


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    *,
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Add ``rank``, the 1-based row number within the group, and ``group_size``.

    If ``df`` only adds columns to a materialized table, pass that table as ``keys_of``. Hot keys
    are then detected on it, and ``df`` needs no checkpoint of its own.
    """
    counter_df = df.selectExpr("*", "1 AS _row")
    ranked_df = with_running_totals(
        counter_df, keys, order_by, ["_row"], keys_of=keys_of
    )
    renames = {"running__row": "rank", "total__row": "group_size"}
    return ranked_df.drop("_row").withColumnsRenamed(renames)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value_cols: Sequence[str],
    *,
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Add ``running_<col>``, the inclusive cumulative sum, and ``total_<col>``, the group sum."""

    def sum_over(prefix: str, window: WindowSpec) -> dict[str, Column]:
        return {
            f"{prefix}_{column}": F.sum(column).over(window) for column in value_cols
        }

    regular_df, hot_df = _split_hot_groups(df, keys, order_by, keys_of)
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    result_df = regular_df.withColumns(
        sum_over("running", _cumulative_frame(group_window, 0))
        | sum_over("total", _unbounded_frame(group_window))
    )
    if hot_df is None:
        return result_df

    carryover_window = Window.partitionBy(_GROUP_COLUMN).orderBy(PARTITION_ID)
    carryover_df = (
        hot_df.groupBy(_GROUP_COLUMN, PARTITION_ID)
        .agg(*(F.sum(column).alias(column) for column in value_cols))
        .withColumns(
            sum_over("carry", _cumulative_frame(carryover_window, -1))
            | sum_over("total", _unbounded_frame(carryover_window))
        )
        .drop(*value_cols)
    )
    partition_window = _cumulative_frame(
        Window.partitionBy(_GROUP_COLUMN, PARTITION_ID).orderBy(*order_by), 0
    )
    running_totals = {
        f"running_{column}": F.sum(column).over(partition_window)
        + zeroifnull(f"carry_{column}")
        for column in value_cols
    }
    return result_df.union(
        _join_partition_carryover(hot_df, carryover_df)
        .withColumns(running_totals)
        .select(result_df.columns)
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the previous row's ``input_col``, or null for a group's first row."""
    regular_df, hot_df = _split_hot_groups(df, keys, order_by)
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    result_df = regular_df.withColumn(output_col, lag(input_col).over(group_window))
    if hot_df is None:
        return result_df

    carryover_df = (
        hot_df.groupBy(_GROUP_COLUMN, PARTITION_ID)
        .agg(max_by(input_col, struct(*order_by)).alias("_carry"))
        .withColumn(
            "_carry",
            lag("_carry").over(Window.partitionBy(_GROUP_COLUMN).orderBy(PARTITION_ID)),
        )
    )
    partition_window = Window.partitionBy(_GROUP_COLUMN, PARTITION_ID).orderBy(
        *order_by
    )
    is_first_in_partition = row_number().over(partition_window) == 1
    previous = when(is_first_in_partition, col("_carry")).otherwise(
        lag(input_col).over(partition_window)
    )
    hot_result_df = _join_partition_carryover(hot_df, carryover_df).withColumn(
        output_col, previous
    )
    return result_df.union(hot_result_df.select(result_df.columns))


def collect_sorted_lists(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Collect each group's ``fields`` into ``entries``, an array of structs in ascending order.

    A hot group is sorted in parallel across range partitions, so its final task only
    concatenates the sorted arrays.
    """

    def collect_entries(input_df: DataFrame, *extra_keys: str) -> DataFrame:
        entries = sort_array(collect_list(struct(*fields)))
        return input_df.groupBy(*keys, *extra_keys).agg(entries.alias("entries"))

    regular_df, hot_df = _split_hot_groups(df.select(*keys, *fields), keys, fields)
    if hot_df is None:
        return collect_entries(regular_df)
    concatenated = flatten(
        sort_array(collect_list(struct(PARTITION_ID, "entries")))["entries"]
    )
    return collect_entries(regular_df).union(
        collect_entries(hot_df, PARTITION_ID).groupBy(*keys).agg(concatenated)
    )


def _split_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    keys_of: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    is_hot = build_hot_key_filter(df if keys_of is None else keys_of, keys)
    if is_hot is None:
        return df, None
    # Wrap the keys in a struct to make the carryover join null-safe.
    hot_df = range_partition_and_sort(df.filter(is_hot), [*keys, *order_by]).withColumn(
        _GROUP_COLUMN, struct(*keys)
    )
    return df.filter(~is_hot), hot_df


def _join_partition_carryover(hot_df: DataFrame, carryover_df: DataFrame) -> DataFrame:
    # Safe to broadcast: range partitioning by key gives at most MAX_HOT_KEYS + partition count rows.
    return hot_df.join(broadcast(carryover_df), [_GROUP_COLUMN, PARTITION_ID])


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
