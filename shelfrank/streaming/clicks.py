"""Streaming jobs for the click log: ingestion, product counters and scoring."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    date_add,
    date_sub,
    expr,
    lit,
    to_date,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from shelfrank.features.clicks import attach_categories
from shelfrank.functions.times import parse_timestamp
from shelfrank.operators.rows import union_tagged
from shelfrank.operators.sampling import filter_labelled
from shelfrank.operators.skew import skew_aware_join
from shelfrank.ranking.logistic import LinearModel
from shelfrank.sources.click_schema import CATEGORY_FIELDS, SHARD_TYPES
from shelfrank.sources.clicks import parse_click_lines, shard_column_exprs
from shelfrank.sources.exports import read_index
from shelfrank.sources.lines import OK, ParsedLines
from shelfrank.sources.tables import to_ddl
from shelfrank.storage import materialize
from shelfrank.streaming.tables import AppendTable, UpsertTable, start_foreach_batch

DAYS_PER_WEEK = 7


def impression_table(path: str) -> AppendTable:
    """Return the impression table, partitioned by ``log_day`` (null for a bad ``log_date``)."""
    return AppendTable(
        path, f"{to_ddl(SHARD_TYPES)}, log_day date", partition_by=["log_day"]
    )


def quarantine_table(path: str) -> AppendTable:
    """Return the table of malformed lines, each with its first source file and reject reason."""
    return AppendTable(path, "file_name string, reason string, line string")


def counter_table(path: str) -> UpsertTable:
    """Return the table of daily and trailing 7-day impression and click counts per product."""
    schema = (
        "pid bigint, log_date date, shown_day bigint, clicked_day bigint,"
        " shown_week bigint, clicked_week bigint, click_rate_week double"
    )
    return UpsertTable(path, schema, keys=["pid", "log_date"])


def score_table(path: str) -> AppendTable:
    """Return the table of predicted click probabilities per impression."""
    return AppendTable(path, "line_no bigint, pid bigint, probability double")


def ingest_shards(
    lines: DataFrame,
    impression_sink: AppendTable,
    quarantine_sink: AppendTable,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate shard lines, append the valid ones and quarantine the malformed ones.

    Duplicates can arrive arbitrarily late, so no watermark is used. The state store keeps a
    32-byte digest of every distinct line on the executors' disks.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Both tables are written from this cache, and neither needs the raw text of valid lines.
        line_if_invalid = when(col("verdict") != OK, col("line"))
        validated_df = parse_click_lines(batch_df).lines.withColumn(
            "line", line_if_invalid
        )
        parsed = ParsedLines(validated_df.persist())
        try:
            valid_df = parsed.rows.withColumn(
                "log_day", to_date(parse_timestamp("log_date"))
            )
            # Range partitioning writes few files per day but still splits large days across tasks.
            partitioned_df = valid_df.repartitionByRange(
                "log_day", xxhash64("cid", "numbers")
            )
            impression_sink.write(
                partitioned_df.selectExpr(*shard_column_exprs(), "log_day"), batch_id
            )
            quarantine_sink.write(parsed.rejects, batch_id)
        finally:
            parsed.lines.unpersist()

    hashed_df = lines.selectExpr(
        "file_name", "line", "unhex(sha2(line, 256)) AS digest"
    )
    locally_deduped_df = hashed_df.filter(_is_first_in_arrow_batch("digest"))
    deduped_df = locally_deduped_df.dropDuplicates(["digest"]).drop("digest")
    return start_foreach_batch(deduped_df, write_batch, checkpoint_path, interval)


def update_product_counters(
    impressions_df: DataFrame,
    counter_sink: UpsertTable,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily and trailing 7-day counters per product and day.

    The state holds one entry per product and day. Weekly counts are rolling sums of the daily
    counts, so a late row updates its own day and the following six.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = counter_sink.versions_before(batch_df.sparkSession, batch_id)
        counter_sink.write(_recompute_weekly_counters(batch_df, existing_df), batch_id)

    daily_counts_df = (
        filter_labelled(impressions_df)
        .filter("log_date IS NOT NULL")
        .groupBy("pid", "log_date")
        .agg(expr("count(*) AS shown_day"), expr("count_if(label = 1) AS clicked_day"))
    )
    return start_foreach_batch(
        daily_counts_df, write_batch, checkpoint_path, interval, "update"
    )


def score_impressions(
    impressions_df: DataFrame,
    index_path: str,
    weights_path: str,
    score_sink: AppendTable,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score impressions with known categories using a published index and its logistic weights.

    The model is loaded once; restart the stream to pick up a new one.
    """
    spark = impressions_df.sparkSession
    vocabulary = read_index(spark, index_path, CATEGORY_FIELDS)
    linear_model = LinearModel.read(spark, weights_path)
    if linear_model.weights.n_rows != vocabulary.width:
        raise ValueError(
            f"{linear_model.weights.n_rows} weights do not fit {vocabulary.width} categories"
        )
    model = linear_model.by_value(vocabulary)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = model.predict(attach_categories(batch_df, vocabulary))
        score_sink.write(scored_df.select("line_no", "pid", "probability"), batch_id)

    input_df = impressions_df.select("line_no", "pid", *CATEGORY_FIELDS)
    return start_foreach_batch(input_df, write_batch, checkpoint_path, interval)


def _recompute_weekly_counters(
    updates_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Recompute counters for each product and day whose 7-day window includes an updated day."""
    updates = materialize(updates_df)
    lookback_days = DAYS_PER_WEEK - 1
    [(min_date, max_date)] = updates.frame.selectExpr(
        "min(log_date)", "max(log_date)"
    ).collect()
    start_date = date_sub(lit(min_date), lookback_days)
    end_date = date_add(lit(max_date), lookback_days)
    in_range_df = existing_df.filter(
        col("log_date").between(start_date, end_date)
    ).select(updates_df.columns)
    history_df = skew_aware_join(
        in_range_df, updates.view(updates.frame.select("pid")), ["pid"], "left_semi"
    )
    week_window = f"OVER (PARTITION BY pid ORDER BY unix_date(log_date) RANGE {lookback_days} PRECEDING)"
    return (
        union_tagged({True: updates.frame, False: history_df}, "is_changed")
        .repartition("pid")
        .groupBy("pid", "log_date")
        # Counts never decrease, so the maximum across versions is the latest value.
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("shown_day", "clicked_day", "is_changed")
            )
        )
        .selectExpr(
            "* EXCEPT (is_changed)",
            f"sum(shown_day) {week_window} AS shown_week",
            f"sum(clicked_day) {week_window} AS clicked_week",
            f"max(is_changed) {week_window} AS is_affected",
        )
        .filter("is_affected")
        .selectExpr(
            "* EXCEPT (is_affected)", "clicked_week / shown_week AS click_rate_week"
        )
    )


def _is_first_in_arrow_batch(digest_column: str) -> Column:
    """Flag the first occurrence of each digest in its Arrow batch; only digests leave the JVM.

    Streaming deduplication runs after the shuffle, so a heavily duplicated line would otherwise
    cause skew on a single task.
    """

    @arrow_udf("boolean")
    def is_first(digests: pa.Array) -> pa.Array:
        return pa.array(
            pc.index_in(digests, digests).to_numpy() == np.arange(len(digests))
        )

    return is_first.asNondeterministic()(digest_column)
