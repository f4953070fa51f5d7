"""Subcommands for streaming jobs that process new files in an input directory."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from shelfrank.cli.common import QUARANTINE_HELP, SubParsers, add_command
from shelfrank.sources.lines import stream_lines
from shelfrank.streaming import baskets, clicks, ratings


def register(subparsers: SubParsers) -> None:
    """Register the streaming subcommands."""
    model_path_options = {
        "category_index": "the published category index",
        "coefficients": "its logistic weights",
    }
    jobs = (
        ("stream-ingest", ingest, {"quarantine": QUARANTINE_HELP}),
        ("stream-counters", counters, {}),
        ("stream-scores", scores, model_path_options),
        ("stream-ratings", latest_ratings, {}),
        ("stream-pairs", pairs, {}),
    )
    for name, handler, extra_path_options in jobs:
        parser = add_command(
            subparsers,
            name,
            handler,
            arrivals="the folder in which new files appear",
            table="the table that is kept up to date",
            progress="the stream's checkpoint; reuse it to resume",
            **extra_path_options,
        )
        parser.add_argument(
            "--interval", help="such as '1 minute'; without it, stop when caught up"
        )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate, de-duplicate and store click-log shards as they arrive."""
    table = clicks.impression_table(args.table)
    quarantine_table = clicks.quarantine_table(args.quarantine)
    lines_df = stream_lines(spark, args.arrivals)
    clicks.ingest_shards(
        lines_df, table, quarantine_table, args.progress, args.interval
    ).awaitTermination()


def counters(spark: SparkSession, args: Namespace) -> None:
    """Update one-day and seven-day product counters from a stream of Parquet impressions."""
    impressions_df = _read_input_stream(
        spark, args, "pid bigint, log_date date, label int"
    )
    table = clicks.counter_table(args.table)
    clicks.update_product_counters(
        impressions_df, table, args.progress, args.interval
    ).awaitTermination()


def scores(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of Parquet impressions with a logistic model on category features."""
    schema = "line_no bigint, pid bigint, catid1 string, catid2 string, catid3 string"
    clicks.score_impressions(
        _read_input_stream(spark, args, schema),
        args.category_index,
        args.coefficients,
        clicks.score_table(args.table),
        args.progress,
        args.interval,
    ).awaitTermination()


def latest_ratings(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest rating per user and item from a stream of Parquet ratings."""
    table = ratings.rating_table(args.table)
    ratings_df = _read_input_stream(spark, args, table.schema)
    ratings.upsert_ratings(
        ratings_df, table, args.progress, args.interval
    ).awaitTermination()


def pairs(spark: SparkSession, args: Namespace) -> None:
    """Update pair counts for single-category rules from a stream of Parquet baskets."""
    baskets_df = _read_input_stream(
        spark, args, "create_date string, category_list string"
    )
    table = baskets.pair_count_table(args.table)
    baskets.count_pairs(
        baskets_df, table, args.progress, args.interval
    ).awaitTermination()


def _read_input_stream(spark: SparkSession, args: Namespace, schema: str) -> DataFrame:
    return spark.readStream.schema(schema).parquet(args.arrivals)
