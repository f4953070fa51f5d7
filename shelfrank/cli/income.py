"""Subcommands for the income models."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from dataclasses import replace

from pyspark.sql import SparkSession

from shelfrank.cli.common import QUARANTINE_HELP, SubParsers, add_command
from shelfrank.jobs.income import (
    DEEP_FM,
    WIDE_AND_DEEP,
    DeepRecipe,
    run_deep,
    run_logistic,
)
from shelfrank.ranking.deep_learner import LOSSES, METRICS
from shelfrank.sources.lines import read_train_and_heldout
from shelfrank.training.optimizers import OPTIMIZERS


def register(subparsers: SubParsers) -> None:
    """Register the income model subcommands."""
    jobs = (
        ("income-logistic", logistic, None),
        ("income-wide-deep", wide_and_deep, WIDE_AND_DEEP),
        ("income-deepfm", deep_fm, DEEP_FM),
    )
    for name, handler, recipe in jobs:
        parser = add_command(
            subparsers,
            name,
            handler,
            train="census files to train on",
            scores="where the held-out scores are written as Parquet",
            quarantine=QUARANTINE_HELP,
        )
        parser.add_argument("--heldout", metavar="PATH", help="census files to score")
        if recipe:
            _add_network_options(parser, recipe)


def logistic(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate a logistic regression for high income and score the held-out files."""
    result = run_logistic(
        read_train_and_heldout(spark, args.train, args.heldout), args.quarantine
    )
    result.scores.write.parquet(args.scores, mode="overwrite")


def wide_and_deep(spark: SparkSession, args: Namespace) -> None:
    """Train Wide & Deep for high income and score the held-out files."""
    _run_network_job(spark, args, WIDE_AND_DEEP)


def deep_fm(spark: SparkSession, args: Namespace) -> None:
    """Train DeepFM for high income; without held-out files, a fifth of the rows is held out."""
    _run_network_job(spark, args, DEEP_FM)


def _add_network_options(parser: ArgumentParser, recipe: DeepRecipe) -> None:
    tower = recipe.tower
    schedule = recipe.schedule
    add_option = parser.add_argument
    add_option("--model", metavar="PATH", help="also save the model")
    add_option(
        "--layers",
        type=int,
        nargs="+",
        default=tower.hidden,
        help="units of the hidden layers",
    )
    add_option(
        "--dropout", type=float, default=tower.dropout, help="after each hidden layer"
    )
    add_option(
        "--loss", choices=list(LOSSES), default=tower.loss, help="what is minimised"
    )
    add_option(
        "--metric",
        choices=METRICS,
        default=tower.metric,
        help="what is reported beside the loss",
    )
    add_option(
        "--optimizer",
        choices=OPTIMIZERS,
        default=schedule.optimizer,
        help="the update rule",
    )
    add_option(
        "--learning-rate",
        type=float,
        default=schedule.learning_rate,
        help="of the optimizer",
    )
    add_option(
        "--batch-size", type=int, default=schedule.batch_size, help="rows per update"
    )
    add_option(
        "--epochs", type=int, default=schedule.epochs, help="passes over the data"
    )


def _run_network_job(spark: SparkSession, args: Namespace, recipe: DeepRecipe) -> None:
    tower = replace(
        recipe.tower,
        hidden=args.layers,
        dropout=args.dropout,
        loss=args.loss,
        metric=args.metric,
    )
    schedule = replace(
        recipe.schedule,
        epochs=args.epochs,
        batch_size=args.batch_size,
        optimizer=args.optimizer,
        learning_rate=args.learning_rate,
    )
    lines_df = read_train_and_heldout(spark, args.train, args.heldout)
    result = run_deep(
        lines_df, args.quarantine, replace(recipe, tower=tower, schedule=schedule)
    )
    result.scores.write.parquet(args.scores, mode="overwrite")
    if args.model:
        result.save(args.model)
