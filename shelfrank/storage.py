"""Persist intermediate results to shared storage, so that they survive executor loss."""

from __future__ import annotations

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from shelfrank.functions import sql
from shelfrank.session import get_broadcast_threshold, session_settings

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8
_VARIABLE_LENGTH_TYPES = (StructType, StringType, BinaryType, MapType, ArrayType)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor reaches, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="shelfrank-")
    atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    spark.conf.set(CHECKPOINT_DIR_CONF, checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def list_completed_outputs(spark: SparkSession, parent_dir: str) -> list[str]:
    """List the names of the subdirectories of ``parent_dir`` that have a ``_SUCCESS`` marker."""
    marker_glob = spark._jvm.org.apache.hadoop.fs.Path(f"{parent_dir}/*/_SUCCESS")
    markers = marker_glob.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(
        marker_glob
    )
    return [marker.getPath().getParent().getName() for marker in markers]


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def checkpoint_partitioned(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but preserve partitioning to avoid shuffles on the same keys."""
    planned_df = df.select("*")
    # A checkpoint preserves its partitioning only if it was planned without AQE. Other threads
    # share the setting, so disable it only during planning.
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        planned_df._jdf.queryExecution().executedPlan()
    return checkpoint(planned_df)


def get_known_partition_count(df: DataFrame) -> int:
    """Return the partition count of a :func:`checkpoint_partitioned` result, or 0 if unknown.

    Spark skips a ``repartition`` with this partition count and the same keys.
    """
    return df._jdf.queryExecution().executedPlan().outputPartitioning().numPartitions()


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but also trigger immediate cleanup of upstream shuffle files.

    They would otherwise remain until garbage collection and accumulate across loop iterations.
    """
    checkpointed_df = checkpoint(df)
    source_rdd = df.rdd
    # Spark only cleans dependencies it has already traversed; toDebugString() forces that.
    source_rdd.toDebugString()
    source_rdd.cleanShuffleDependencies(blocking=False)
    return checkpointed_df


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`checkpoint`, but as Parquet, enabling column pruning and predicate pushdown."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class SizedTable:
    """A materialized table with its measured size, so that joins need not rely on estimates."""

    frame: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table's size is within the broadcast threshold."""
        return self.n_bytes <= get_broadcast_threshold(self.frame.sparkSession)

    def view(self, df: DataFrame) -> SizedTable:
        """Wrap a filtered or renamed view of the table, keeping its size as an upper bound."""
        return replace(self, frame=df)


def measure_size(df: DataFrame) -> SizedTable:
    """Count the rows and bytes of ``df``, which should be cheap to rescan."""
    return measure_subset_sizes(df, ["true"])[0]


def measure_subset_sizes(df: DataFrame, conditions: Sequence[str]) -> list[SizedTable]:
    """Like :func:`measure_size` for the rows matching each condition, in a single pass."""
    row_size_expr = f"{_ROW_OVERHEAD_BYTES}L + {_struct_size_expr(df.schema)}"
    agg_exprs = (
        f"struct(count_if({c}), nvl(sum(if({c}, {row_size_expr}, 0)), 0))"
        for c in conditions
    )
    [sizes] = df.selectExpr(*agg_exprs).collect()
    return [
        SizedTable(df.where(c), *size)
        for c, size in zip(conditions, sizes, strict=True)
    ]


def materialize(df: DataFrame) -> SizedTable:
    """Checkpoint ``df`` and measure its size."""
    return measure_size(checkpoint(df))


def _struct_size_expr(struct: StructType, prefix: str = "") -> str:
    return " + ".join(
        _value_size_expr(prefix + sql.name(field.name), field.dataType)
        for field in struct
    )


def _value_size_expr(value_expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return (
            f"{_ROW_OVERHEAD_BYTES}L + {_struct_size_expr(data_type, value_expr + '.')}"
        )
    if isinstance(data_type, StringType | BinaryType):
        return f"{_FIELD_BYTES}L + coalesce(octet_length({value_expr}), 0)"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _value_size_expr(f"map_entries({value_expr})", ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        if isinstance(data_type.elementType, _VARIABLE_LENGTH_TYPES):
            element_size = _value_size_expr("element", data_type.elementType)
            return f"nvl(aggregate({value_expr}, {2 * _FIELD_BYTES}L, (n, element) -> n + {element_size}), 0)"
        return f"{_FIELD_BYTES}L * (2 + coalesce(array_size({value_expr}), 0))"
    return f"{_FIELD_BYTES}L"


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_json_document(spark: SparkSession, document: Any, path: str) -> None:
    """Write a small JSON document, such as a model's settings, overwriting ``path``."""
    text = lit(json.dumps(document, ensure_ascii=False))
    spark.range(1, numPartitions=1).select(text).write.mode("overwrite").text(path)


def read_json_document(spark: SparkSession, path: str) -> Any:
    """Read a document written by :func:`write_json_document`."""
    [(text,)] = spark.read.text(path).collect()
    return json.loads(text)
