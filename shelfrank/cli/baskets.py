"""Subcommands for market basket analysis."""

from __future__ import annotations

import json
from argparse import Namespace
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfrank.cli.common import SubParsers, add_command
from shelfrank.jobs.baskets import (
    PER_ORDER_MINING_CONFIG,
    RULE_MINING_CONFIG,
    WEEKLY_MINING_CONFIG,
    MiningConfig,
    publish_affinities,
    publish_order_recommendations,
    publish_rules_csv,
    write_rules_parquet,
)
from shelfrank.recall.rules import MIN_CONFIDENCE, MIN_SUPPORT
from shelfrank.sources.baskets import read_basket_files
from shelfrank.sources.database import Database
from shelfrank.storage import checkpoint


def register(subparsers: SubParsers) -> None:
    """Register the basket subcommands."""
    rules_parser = add_command(
        subparsers,
        "basket-rules",
        rules,
        baskets="headerless, pipe-separated basket files",
        output="where the rules are published as CSV",
    )

    completions_parser = add_command(
        subparsers,
        "complete-baskets",
        completions,
        orders="the order baskets, as Parquet",
        rules="where the rules are stored as Parquet",
        output="where the suggestions are written as Parquet",
    )
    completions_parser.add_argument(
        "--baskets",
        metavar="PATH",
        help="first mine the rules anew from these Parquet baskets",
    )

    affinities_parser = add_command(subparsers, "affinities", affinities)
    for flag, basket_type in (("--weekly", "weekly"), ("--orders", "order")):
        help_text = f"the {basket_type} baskets, as a Parquet path or a SELECT, and where to publish"
        affinities_parser.add_argument(
            flag, nargs=2, metavar=("SOURCE", "OUTPUT"), help=help_text
        )
    affinities_parser.add_argument(
        "--jdbc-url", help="take the sources as queries on this database"
    )
    affinities_parser.add_argument(
        "--jdbc-properties", type=Path, help="a JSON file with user, password and so on"
    )
    affinities_parser.add_argument(
        "--split-by", help="a number or time column by which to read in parallel"
    )

    for parser in (rules_parser, completions_parser, affinities_parser):
        parser.add_argument(
            "--min-support", type=float, default=MIN_SUPPORT, help="share of baskets"
        )
        parser.add_argument(
            "--min-confidence", type=float, default=MIN_CONFIDENCE, help="of a rule"
        )


def rules(spark: SparkSession, args: Namespace) -> None:
    """Mine association rules and publish them as one CSV file."""
    publish_rules_csv(
        read_basket_files(spark, args.baskets),
        args.output,
        _apply_threshold_args(RULE_MINING_CONFIG, args),
    )


def completions(spark: SparkSession, args: Namespace) -> None:
    """Recommend additional categories for each order using stored association rules."""
    if args.baskets:
        write_rules_parquet(
            spark.read.parquet(args.baskets),
            args.rules,
            _apply_threshold_args(RULE_MINING_CONFIG, args),
        )
    publish_order_recommendations(
        spark.read.parquet(args.orders), args.rules, args.output
    )


def affinities(spark: SparkSession, args: Namespace) -> None:
    """Publish category affinities from weekly baskets, order baskets or both."""
    if not (args.weekly or args.orders):
        raise SystemExit("give --weekly, --orders or both")
    for locations, config in (
        (args.weekly, WEEKLY_MINING_CONFIG),
        (args.orders, PER_ORDER_MINING_CONFIG),
    ):
        if locations:
            source, output_path = locations
            publish_affinities(
                _read_basket_source(spark, source, args),
                output_path,
                _apply_threshold_args(config, args),
            )


def _read_basket_source(spark: SparkSession, source: str, args: Namespace) -> DataFrame:
    if not args.jdbc_url:
        return spark.read.parquet(source)
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    # The job reads its input several times, so checkpoint it to query the database only once.
    return checkpoint(
        Database(args.jdbc_url, properties).read(spark, source, args.split_by)
    )


def _apply_threshold_args(config: MiningConfig, args: Namespace) -> MiningConfig:
    return replace(
        config, min_support=args.min_support, min_confidence=args.min_confidence
    )
