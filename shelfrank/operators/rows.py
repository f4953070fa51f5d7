"""Helpers to select, union and deduplicate rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from shelfrank.functions import sql
from shelfrank.session import core_count


def get_feature_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the double columns in schema order, which leaves out ids, dates and the label."""
    excluded = set(exclude)
    return [
        name for name, dtype in df.dtypes if dtype == "double" and name not in excluded
    ]


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union by column name, keeping duplicates; ``fill_missing`` sets missing columns to null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def union_tagged(dfs: Mapping[Any, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, recording each one's mapping key in ``tag_col``."""
    return union_all(df.withColumn(tag_col, lit(key)) for key, df in dfs.items())


def deduplicate_rows(df: DataFrame, id_col: str = "line_no") -> DataFrame:
    """Deduplicate on all columns except ``id_col``, keeping the lowest id and adding ``n_copies``."""
    value_cols = [column for column in df.columns if column != id_col]
    return df.sparkSession.sql(
        f"SELECT min({sql.name(id_col)}) AS {sql.name(id_col)}, {sql.names(value_cols)},"
        " count(*) AS n_copies FROM {df} GROUP BY ALL",
        df=df,
    )


def pad_missing_groups(
    df: DataFrame, group_col: str, values: Sequence[str]
) -> DataFrame:
    """Add an otherwise null row for each ``group_col`` value so that empty groups are reported."""
    explode_sql = (
        f"explode({sql.array(map(sql.string, values))}) AS {sql.name(group_col)}"
    )
    return df.unionByName(
        df.sparkSession.sql(f"SELECT {explode_sql}"), allowMissingColumns=True
    )


def with_mapped_value(
    df: DataFrame, key_col: str, mapping: Mapping[float, float | None], output_col: str
) -> DataFrame:
    """Add ``output_col`` by looking up the numeric ``key_col`` in a small ``mapping``."""
    entries = ", ".join(
        f"{sql.double_literal(k)}, {sql.double_literal(v)}" for k, v in mapping.items()
    )
    map_sql = f"CAST(map({entries}) AS map<double, double>)"
    return df.withColumn(output_col, expr(f"{map_sql}[double({sql.name(key_col)})]"))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns, evaluating them once per row even if later filters reference them.

    The optimizer inlines a plain projection into every filter that uses it, but never inlines a
    generator.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(fields)))


def repartition_if_few_files(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to one partition per core if ``df`` has fewer input files than cores.

    Useful before CPU-heavy per-row work. Input with enough files is returned without a shuffle.
    """
    # Count on the JVM side: DataFrame.inputFiles would fetch every path, possibly a million of them.
    n_cores = core_count(df.sparkSession)
    n_files = len(df._jdf.inputFiles())
    return df.repartition(n_cores, *keys) if 0 < n_files < n_cores else df
