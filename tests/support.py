"""Helpers that compare Spark results with DuckDB and with plain Python."""

from __future__ import annotations

import math
import os
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfrank.session import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from shelfrank.storage import create_local_df

LOG_SCHEMA = (
    "line_no bigint, user_id bigint, item_id bigint, rating double, epoch_s bigint"
)

LARGE_DATA_SETTINGS = {
    HOT_KEY_ROWS_CONF: "3",
    BROADCAST_BYTES_CONF: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def get_data_folder(name: str) -> str:
    """Return the path of the named test dataset under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_duckdb_query(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in the folder registered as a view."""
    with duckdb.connect() as connection:
        for table in Path(folder).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.sql(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        return pa.table(connection.sql(statement))


def assert_matches_sql(result_df: DataFrame, statement: str, folder: str) -> None:
    """Assert that the schema and rows match the DuckDB query result, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_duckdb_query(statement, folder)
    assert [(f.name, _normalize_type_name(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type_name(f.type)) for f in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(
    actual: DataFrame | Sequence[Sequence], expected: Sequence[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order, with a float tolerance of 1e-9."""
    if isinstance(actual, DataFrame):
        actual = collect_sorted_rows(actual)
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert _is_close(left, right), f"{left} != {right}"


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(_to_tuples(df.toArrow()), key=_row_sort_key)


def make_lines_df(spark: SparkSession, files: dict[str, Sequence[str]]) -> DataFrame:
    """Build a parser input DataFrame from a mapping of file names to lines."""
    lines = [(name, line) for name, content in files.items() for line in content]
    numbered_lines = [(line_no, *line) for line_no, line in enumerate(lines, start=1)]
    return create_local_df(
        spark, numbered_lines, "line_no bigint, file_name string, line string"
    )


def rank_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC using the rank-sum (Mann-Whitney U) formula."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(list(scores)).rank().to_numpy()
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def fit_logistic_newton(
    features: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise summed log loss + sum(penalty * w**2) / 2; return the weights, then the intercept."""
    x = np.c_[features, np.ones(len(features))]
    ridge = np.r_[penalties, 0]
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * (p * (1 - p))) @ x + np.diag(ridge)
        weights -= np.linalg.solve(hessian, x.T @ (p - labels) + ridge * weights)
    return weights


def write_raw_files(table: str, scale: str, folder: Path) -> Path:
    """Reconstruct the original text files from a table of raw lines and return their folder."""
    folder.mkdir()
    lines = pd.read_parquet(f"{get_data_folder(scale)}/{table}.parquet").sort_values(
        "line_no"
    )
    for name, content in lines.groupby("file_name"):
        (folder / name).write_text(
            "".join(line + "\n" for line in content.line), encoding="utf-8"
        )
    return folder


def read_part_lines(folder: Path) -> list[str]:
    """Read all lines from the part files of a text output, in file name order."""
    parts = sorted(folder.glob("part-*"))
    return [
        line for part in parts for line in part.read_text(encoding="utf-8").splitlines()
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def max_operator_output_rows(df: DataFrame) -> int:
    """Execute the query and return the largest output row count of any plan operator."""

    def max_output_rows(node) -> int:
        name = node.nodeName()
        metric = node.metrics().get("numOutputRows")
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return max_output_rows(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        child_counts = (
            max_output_rows(node.children().apply(n))
            for n in range(node.children().size())
        )
        return max([metric.get().value() if metric.isDefined() else 0, *child_counts])

    df.collect()
    return max_output_rows(df._jdf.queryExecution().executedPlan())


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle outputs and cached blocks to simulate losing the only executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def _normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return f"list<{_normalize_type_name(data_type.value_type)}>"
    return str(data_type).removeprefix("large_")


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _row_sort_key(row: Sequence) -> tuple[str, str]:
    """Sort by non-float values first so floating-point error cannot misalign two results."""
    exact_values = [value for value in row if not _contains_floats(value)]
    return repr(exact_values), repr(
        [f"{value:.6g}" for value in row if isinstance(value, float)]
    )


def _contains_floats(value: object) -> bool:
    return isinstance(value[0] if isinstance(value, list) and value else value, float)


def _is_close(left: object, right: object) -> bool:
    if left == right:
        return True
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return False
