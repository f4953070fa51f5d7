"""Subcommands for the click model."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace
from datetime import datetime

from pyspark.sql import SparkSession

from shelfrank.cli.common import QUARANTINE_HELP, SubParsers, add_command
from shelfrank.jobs import click_experiment, click_model
from shelfrank.jobs.click_backtest import Backtest
from shelfrank.ranking.stacking import LEAF_ENCODINGS
from shelfrank.sources.lines import read_lines


def register(subparsers: SubParsers) -> None:
    """Register the click model subcommands."""
    train_parser = add_command(
        subparsers,
        "click-model",
        train,
        shards="pipe-separated click-log shards",
        codes="the category dictionary, one code per line",
        trees="where the tree model is published",
        coefficients="where the logistic coefficients are published",
        category_index="where the category index is published",
        quarantine=QUARANTINE_HELP,
    )
    train_parser.add_argument(
        "--scores", metavar="PATH", help="also write every line's score as Parquet"
    )
    train_parser.add_argument(
        "--positive-rate", type=float, default=0.1, help="share of clicks sampled"
    )

    experiment_parser = add_command(
        subparsers,
        "click-experiment",
        experiment,
        impressions="the typed click log, as Parquet",
        scores="where the held-out scores are written as Parquet",
    )
    experiment_parser.add_argument(
        "--as-of", required=True, type=datetime.fromisoformat, help="when the log ends"
    )

    for parser, boosting in (
        (train_parser, click_model.BOOSTING),
        (experiment_parser, click_experiment.BOOSTING),
    ):
        parser.add_argument(
            "--n-trees", type=int, default=boosting.n_trees, help="trees to boost"
        )
        parser.add_argument(
            "--max-depth", type=int, default=boosting.max_depth, help="depth of a tree"
        )

    backtest_parser = add_command(
        subparsers,
        "click-backtest",
        backtest,
        impressions="the typed click log, as Parquet",
        trees="where the kept trees are saved",
        coefficients="where the logistic coefficients are saved",
        scores="where all scores are written as Parquet",
    )
    defaults = Backtest()
    add_option = backtest_parser.add_argument
    add_option(
        "--patience",
        type=int,
        default=defaults.patience,
        help="rounds without a better AUC",
    )
    add_option(
        "--max-rounds",
        type=int,
        default=defaults.boosting.n_trees,
        help="the most trees to boost",
    )
    add_option(
        "--leaf-encoding",
        choices=LEAF_ENCODINGS,
        default=defaults.leaf_encoding,
        help="of leaves",
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train and publish the click model from raw log shards."""
    scores_df = click_model.train_click_model(
        read_lines(spark, args.shards),
        read_lines(spark, args.codes).withColumnRenamed("line", "code"),
        click_model.ClickModelPaths(args.trees, args.coefficients, args.category_index),
        args.quarantine,
        replace(click_model.BOOSTING, n_trees=args.n_trees, max_depth=args.max_depth),
        args.positive_rate,
    )
    if args.scores:
        scores_df.write.parquet(args.scores, mode="overwrite")


def experiment(spark: SparkSession, args: Namespace) -> None:
    """Compare regularization strengths for the click model on a held-out set."""
    boosting = replace(
        click_experiment.BOOSTING, n_trees=args.n_trees, max_depth=args.max_depth
    )
    result = click_experiment.run_experiment(
        spark.read.parquet(args.impressions), args.as_of, boosting
    )
    result.scores.write.parquet(args.scores, mode="overwrite")


def backtest(spark: SparkSession, args: Namespace) -> None:
    """Backtest the click model on a date-based train/validation/test split with early stopping."""
    boosting = replace(Backtest().boosting, n_trees=args.max_rounds)
    job = Backtest(boosting, args.patience, args.leaf_encoding)
    scores_df = job.run(
        spark.read.parquet(args.impressions), args.trees, args.coefficients
    )
    scores_df.write.parquet(args.scores, mode="overwrite")
