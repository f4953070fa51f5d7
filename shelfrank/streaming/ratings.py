"""Incrementally maintain the rating matrix from a stream of ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators.interactions import TIME_ORDER, get_latest_ratings
from shelfrank.streaming.tables import UpsertTable, start_foreach_batch


def rating_table(path: str) -> UpsertTable:
    """Return the table of the latest rating per user and item."""
    schema = (
        "user_id bigint, item_id bigint, rating double, epoch_s bigint, line_no bigint"
    )
    return UpsertTable(path, schema, keys=["user_id", "item_id"], version=TIME_ORDER)


def upsert_ratings(
    ratings_df: DataFrame,
    rating_sink: UpsertTable,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest ratings from each micro-batch.

    Rows are versioned by event time, so a late row never overwrites a newer one and the
    stream is stateless.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rating_sink.write(get_latest_ratings(batch_df), batch_id)

    return start_foreach_batch(ratings_df, write_batch, checkpoint_path, interval)
