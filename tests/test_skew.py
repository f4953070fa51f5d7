"""Tests for joins, windows and row numbering on skewed data (one key has a third of the rows)."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    sort_array,
    spark_partition_id,
    struct,
)

from shelfrank.operators.numbering import with_global_row_number
from shelfrank.operators.skew import (
    MAX_HOT_KEYS,
    LookupTable,
    build_hot_key_filter,
    skew_aware_join,
    many_to_many_join,
)
from shelfrank.operators.windows import (
    collect_sorted_lists,
    top_k_per_group,
    with_lag,
    with_rank,
    with_running_totals,
)
from shelfrank.session import HOT_KEY_ROWS_CONF, session_settings
from shelfrank.storage import materialize
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
)

N_ROWS = 6_000


@pytest.fixture
def facts(spark):
    """Yield a skewed fact table: a third key 7, a third null, the rest spread over many keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    settings = LARGE_DATA_SETTINGS | {
        HOT_KEY_ROWS_CONF: "100",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, settings):
        yield spark.range(N_ROWS, numPartitions=2).selectExpr(
            "id", key_expr, "id % 11 AS amount"
        )


def largest_partition_share(df):
    sizes = (
        df.select("*", spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
    )
    return sizes.max() / sizes.sum()


def to_pandas_sorted_by_id(df):
    return df.toPandas().sort_values("id", ignore_index=True)


def test_hot_keys_include_null(facts):
    hot_df = facts.where(build_hot_key_filter(facts, ["key"]))
    assert collect_sorted_rows(hot_df.select("key").distinct()) == [(7,), (None,)]
    assert build_hot_key_filter(facts, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, facts, how):
    lookup_df = spark.range(1, 600, 2).selectExpr("int(id % 400) AS key", "id AS value")
    joined_df = skew_aware_join(facts, lookup_df, ["key"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, collect_sorted_rows(facts.join(lookup_df, "key", how)))
    assert largest_partition_share(joined_df) < 0.15


def test_salting_balances_rows_that_differ_only_in_struct_fields(spark, facts):
    nested_df = facts.selectExpr("key", "struct(id AS `a.b`) AS row")
    assert (
        largest_partition_share(
            skew_aware_join(nested_df, spark.range(9).toDF("key"), ["key"])
        )
        < 0.15
    )


def test_lookup_table_is_not_reshuffled(spark, facts):
    lookup_df = spark.range(1, 600, 2).selectExpr("id % 400 AS key", "id AS value")
    lookup = LookupTable.build(materialize(lookup_df), ["key"])
    assert (
        get_physical_plan(lookup.attach(facts.where("key > 7"))).count("Exchange") == 1
    )
    assert_same_rows(
        lookup.attach(facts), collect_sorted_rows(facts.join(lookup_df, "key", "left"))
    )
    assert largest_partition_share(lookup.attach(facts)) < 0.15


def test_small_table_is_broadcast(spark):
    plan = get_physical_plan(skew_aware_join(spark.range(100), spark.range(5), ["id"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_collect_sorted_lists_sorts_hot_groups_in_slices(facts):
    lists_df = collect_sorted_lists(facts, ["key"], ["amount", "id"])
    expected_df = facts.groupBy("key").agg(
        sort_array(collect_list(struct("amount", "id")))
    )
    assert collect_sorted_rows(lists_df) == collect_sorted_rows(expected_df)
    assert "_slice" in get_physical_plan(lists_df)


def test_running_totals_accumulate_across_hot_group_slices(facts):
    totals_df = with_running_totals(facts, ["key"], ["id"], ["amount"])
    actual = to_pandas_sorted_by_id(totals_df)
    groups = actual.groupby("key", dropna=False).amount
    assert len(actual) == N_ROWS
    assert actual.running_amount.tolist() == groups.cumsum().tolist()
    assert actual.total_amount.tolist() == groups.transform("sum").tolist()
    assert largest_partition_share(totals_df) < 0.15


def test_rank_supports_descending_order(facts):
    actual = to_pandas_sorted_by_id(with_rank(facts, ["key"], [desc("id")]))
    expected = actual.groupby("key", dropna=False).cumcount(ascending=False) + 1
    assert actual["rank"].tolist() == expected.tolist()


def test_lag_crosses_slice_boundaries_and_preserves_nulls(facts):
    nullable_df = facts.withColumn("amount", expr("nullif(amount, 4)"))
    actual = to_pandas_sorted_by_id(
        with_lag(nullable_df, ["key"], ["id"], "amount", "before")
    )
    expected = actual.groupby("key", dropna=False).amount.shift()
    pd.testing.assert_series_equal(actual.before, expected, check_names=False)


def test_global_row_numbers_are_consecutive_and_avoid_single_partition(facts):
    numbered_df = with_global_row_number(facts, ["key", "id"], start=1)
    ordered = numbered_df.toPandas().sort_values(["key", "id"], na_position="first")
    assert np.array_equal(ordered.position, np.arange(1, N_ROWS + 1))
    assert largest_partition_share(numbered_df) < 0.15
    assert with_global_row_number(facts.where("id < 0"), ["id"]).isEmpty()


def test_top_k_applies_partial_limit_before_shuffle(facts):
    top_k_df = top_k_per_group(facts, ["key"], [desc("id")], 2)
    assert ", 2, Partial" in get_physical_plan(top_k_df)
    assert collect_sorted_rows(top_k_df.where("key = 7").select("rank", "id")) == [
        (1, 5_997),
        (2, 5_994),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_many_to_many_join_splits_hot_keys_beyond_max_hot_keys(spark):
    n_keys = 2 * MAX_HOT_KEYS
    facts = spark.range(40 * n_keys + 1).selectExpr("id", "id DIV 40 AS key")
    with session_settings(
        spark, {HOT_KEY_ROWS_CONF: "100", "spark.sql.shuffle.partitions": "8"}
    ):
        pairs_df = many_to_many_join(
            facts, facts.toDF("other_id", "key"), ["key"], part_rows=5
        )
        by_key = pairs_df.withColumn("task", spark_partition_id()).groupBy("key")
        aggs = count("*"), F.sum(col("id") - col("other_id")), count_distinct("task")
        _, n_pairs, id_diff_sums, n_partitions = np.array(
            sorted(by_key.agg(*aggs).collect())
        ).T
    assert pairs_df.columns == ["key", "id", "other_id"]
    assert n_pairs.tolist() == [40 * 40] * n_keys + [1] and not id_diff_sums.any()
    assert (n_partitions > 1).sum() > 0.99 * n_keys
