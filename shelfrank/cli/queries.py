"""Subcommand for running a predefined query."""

from __future__ import annotations

from argparse import Namespace
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from shelfrank.cli.common import SubParsers, add_command


def register(subparsers: SubParsers) -> None:
    """Register the query subcommand."""
    parser = add_command(
        subparsers, "query", query, data="the folder of Parquet tables"
    )
    parser.add_argument(
        "name", help="module and function, such as recall.swing_top_neighbours"
    )
    parser.add_argument(
        "--output", metavar="PATH", help="write Parquet instead of showing some rows"
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the queries in shelfrank.plans."""
    result_df = resolve_name(f"shelfrank.plans.{args.name}")(spark, args.data)
    if args.output:
        result_df.write.parquet(args.output, mode="overwrite")
    else:
        result_df.show()
