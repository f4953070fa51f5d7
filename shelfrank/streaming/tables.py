"""Idempotent Parquet sinks for exactly-once streaming writes.

On restart, Spark replays the last micro-batch with the same ID. Each batch is therefore written
to a partition named after its ID, which a replay overwrites.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from shelfrank.session import session_settings
from shelfrank.storage import list_completed_outputs, create_local_df

BATCH_COLUMN = "batch"

# Late rows are never dropped, so state is unbounded. RocksDB keeps it on disk rather than on the
# heap, and changelog checkpointing saves only each batch's changes rather than the full state.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query triggered every ``interval``, or ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with session_settings(stream_df.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return writer.option("checkpointLocation", checkpoint_path).start()


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. Only one stream, with one checkpoint, may write to it."""

    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any partial output from an interrupted attempt."""
        writer = df.selectExpr("*", f"{batch_id} AS {BATCH_COLUMN}").write.mode(
            "overwrite"
        )
        dynamic_writer = writer.option("partitionOverwriteMode", "dynamic")
        dynamic_writer.partitionBy(*self.partition_by, BATCH_COLUMN).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows."""
        return self.read_batches(spark).drop(BATCH_COLUMN)

    def read_batches(self, spark: SparkSession) -> DataFrame:
        """Read all rows, including the ``batch`` ID column."""
        return spark.read.schema(f"{self.schema}, {BATCH_COLUMN} bigint").parquet(
            self.path
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that resolves ``keys`` to the row with the highest ``version``.

    A batch writes only changed rows, so its cost does not grow with the table. Readers merge
    those changes into the latest snapshot, which is taken every ``snapshot_every`` batches.
    Older changes and snapshots are no longer read and may be expired.
    """

    path: str
    schema: str
    keys: Sequence[str]
    version: Sequence[str] = (BATCH_COLUMN,)
    snapshot_every: int = 100

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch idempotently, taking a snapshot if one is due."""
        self._changes.write(df, batch_id)
        spark = df.sparkSession
        is_snapshot_due = (batch_id + 1) % self.snapshot_every == 0
        if is_snapshot_due and self._newest_snapshot(spark) != batch_id:
            self.read(spark).write.mode("overwrite").parquet(
                f"{self.path}/snapshots/{batch_id}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        versions_df = self._versions(spark)
        columns = [column for column in versions_df.columns if column != BATCH_COLUMN]
        latest_row = max_by(struct(*columns), struct(*self.version)).alias("current")
        return versions_df.groupBy(*self.keys).agg(latest_row).select("current.*")

    def versions_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Return unmerged row versions, including those that were current before ``batch_id``.

        The result may also contain superseded rows and, on replay, the batch's own rows.
        """
        if batch_id == 0:
            return create_local_df(spark, [], self.schema)
        return self._versions(spark).drop(BATCH_COLUMN)

    def _versions(self, spark: SparkSession) -> DataFrame:
        versions_df = self._changes.read_batches(spark)
        snapshot_id = self._newest_snapshot(spark)
        if snapshot_id is not None:
            snapshot_df = spark.read.schema(self.schema).parquet(
                f"{self.path}/snapshots/{snapshot_id}"
            )
            delta_df = versions_df.filter(col(BATCH_COLUMN) > snapshot_id)
            versions_df = delta_df.unionByName(
                snapshot_df.withColumn(BATCH_COLUMN, lit(snapshot_id))
            )
        return versions_df

    @property
    def _changes(self) -> AppendTable:
        return AppendTable(f"{self.path}/changes", self.schema)

    def _newest_snapshot(self, spark: SparkSession) -> int | None:
        return max(
            map(int, list_completed_outputs(spark, f"{self.path}/snapshots")),
            default=None,
        )
