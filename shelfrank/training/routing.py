"""Route to each shard of examples only the weight table rows that it references.

Examples have an ``example_id`` and a ``features`` array; a weight table has (feature, weights).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from shelfrank.functions.arrow import list_offsets, to_matrix
from shelfrank.functions.draws import hash_bucket

UNKNOWN_ROW = -1


def partition_by_shard(examples: DataFrame, n_shards: int) -> DataFrame:
    """Repartition by ``shard``, hashing ``shard_key`` or ``example_id`` if the column is absent."""
    if "shard" not in examples.columns:
        key = "shard_key" if "shard_key" in examples.columns else "example_id"
        examples = examples.withColumn("shard", hash_bucket(n_shards, key))
    return examples.repartitionById(n_shards, col("shard"))


def build_routing_table(shards: DataFrame) -> DataFrame:
    """Return the distinct (shard, feature) pairs. Even a hot feature has at most one per shard."""
    # Aliasing assigns a new expression ID, avoiding ambiguity in a cogroup with the source.
    return shards.selectExpr(
        "shard AS shard", "explode(features) AS feature"
    ).distinct()


def cogroup_by_shard(
    shards: DataFrame,
    rows: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    n_shards: int,
) -> DataFrame:
    """Repartition ``rows`` by ``shard`` and apply ``func(examples, rows)`` to each shard."""
    routed_df = rows.repartitionById(n_shards, col("shard"))
    return (
        shards.groupBy("shard")
        .cogroup(routed_df.groupBy("shard"))
        .applyInArrow(func, schema)
    )


def cogroup_by_shard_chunked(
    shards: DataFrame,
    rows: DataFrame,
    func: Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    n_shards: int,
) -> DataFrame:
    """Like :func:`cogroup_by_shard`, but stream rows through ``func`` without materializing them.

    The examples are also shuffled, and sorted ahead of the rows. A shard without rows produces
    no output.
    """

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            examples.append(
                pa.RecordBatch.from_struct_array(batch["example"].drop_null())
            )
            if len(examples[-1]) < len(batch):
                row_batches = chain([batch.slice(len(examples[-1]))], batches)
                yield from func(pa.Table.from_batches(examples), row_batches)

    examples_df = shards.select("shard", struct("*").alias("example"))
    return (
        rows.unionByName(examples_df, allowMissingColumns=True)
        .repartitionById(n_shards, col("shard"))
        .sortWithinPartitions(isnull("example"))
        .mapInArrow(process_shard, schema)
    )


def map_features_to_row_indices(examples: pa.Table, rows: pa.Table) -> pa.Table:
    """Replace the examples' features with their row indices in ``rows``."""
    features = examples["features"]
    positions = pc.index_in(pc.list_flatten(features), rows["feature"].combine_chunks())
    flat_indices = positions.fill_null(UNKNOWN_ROW).combine_chunks()
    indices = pa.ListArray.from_arrays(list_offsets(features), flat_indices)
    return (
        examples.drop_columns("features")
        .append_column("features", indices)
        .combine_chunks()
    )


def apply_with_weights(
    examples: DataFrame,
    weights_df: DataFrame,
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    n_shards: int,
) -> DataFrame:
    """Apply ``func(examples, weights)`` per shard, with features as row indices into weights.

    Features missing from ``weights_df`` map to ``UNKNOWN_ROW``. A shard that contains only
    unknown features produces no output.
    """

    def process_shard(shard: pa.Table, rows: pa.Table) -> pa.Table:
        if len(rows) == 0:
            return pa.table({})
        return func(
            map_features_to_row_indices(shard, rows), to_matrix(rows["weights"])
        )

    shards = partition_by_shard(examples, n_shards)
    shard_weights_df = build_routing_table(shards).join(
        weights_df.hint("merge"), "feature"
    )
    return cogroup_by_shard(shards, shard_weights_df, process_shard, schema, n_shards)
