"""Subcommands for splitting rating files and training rating models."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from dataclasses import replace

from pyspark.sql import SparkSession

from shelfrank.cli.common import QUARANTINE_HELP, SubParsers, add_command
from shelfrank.jobs.item2vec import run_item2vec
from shelfrank.jobs.rating_models import (
    ratings_of_split_file,
    run_autoencoder,
    run_factorization,
)
from shelfrank.jobs.rating_splits import split_ratings
from shelfrank.jobs.two_stage import recall_and_rank
from shelfrank.ranking.factorization import FactorizationMachine
from shelfrank.recall.autoencoder import DEFAULT_SCHEDULE
from shelfrank.recall.autoencoder_learner import Architecture, AutoencoderLearner
from shelfrank.sources.lines import read_lines, read_train_and_heldout
from shelfrank.training.layers import ACTIVATIONS
from shelfrank.training.optimizers import OPTIMIZERS

_RATING_FILES_HELP = "rating files of the form user::item::rating::seconds"
_MODEL_HELP = "where the model is saved"
_PREDICTIONS_HELP = "where the predictions are written as Parquet"


def register(subparsers: SubParsers) -> None:
    """Register the rating subcommands."""
    add_command(
        subparsers,
        "split-ratings",
        split,
        ratings=_RATING_FILES_HELP,
        prefix="the outputs are this plus .train, .valid and .test",
        quarantine=QUARANTINE_HELP,
    )

    add_command(
        subparsers,
        "recall-and-rank",
        two_stage,
        ratings="the rating log, as Parquet",
        recommendations="where each user's best five are written as Parquet",
    )

    item2vec_parser = add_command(
        subparsers,
        "item2vec",
        item2vec,
        ratings=_RATING_FILES_HELP,
        recommendations="where the recommendations are written as Parquet",
        vectors="where the item vectors are written as Parquet",
        quarantine=QUARANTINE_HELP,
    )
    item2vec_parser.add_argument(
        "--approximate", action="store_true", help="search neighbours approximately"
    )

    factorization_parser = add_command(
        subparsers,
        "factorization",
        factorization,
        train="tab-separated user, item, rating and seconds",
        test="the same, for the ratings to predict",
        model=_MODEL_HELP,
        predictions=_PREDICTIONS_HELP,
        quarantine=QUARANTINE_HELP,
    )
    defaults = FactorizationMachine()
    factorization_parser.add_argument(
        "--factors", type=int, default=defaults.n_factors, help="per user and item"
    )
    factorization_parser.add_argument(
        "--epochs",
        type=int,
        default=defaults.schedule.epochs,
        help="passes over the data",
    )

    autoencoder_parser = add_command(
        subparsers,
        "autoencoder",
        autoencoder,
        train="tab-separated user, item and rating, as written by split-ratings",
        heldout="the same, for the ratings to predict",
        model=_MODEL_HELP,
        predictions=_PREDICTIONS_HELP,
    )
    _add_autoencoder_options(autoencoder_parser)


def split(spark: SparkSession, args: Namespace) -> None:
    """Split a ratings dump by time into training, validation and test files."""
    split_ratings(read_lines(spark, args.ratings), args.prefix, args.quarantine)


def two_stage(spark: SparkSession, args: Namespace) -> None:
    """Retrieve candidates with Swing, rank with a factorization machine and publish the top N."""
    recall_and_rank(spark.read.parquet(args.ratings), args.recommendations)


def item2vec(spark: SparkSession, args: Namespace) -> None:
    """Train item embeddings on a ratings dump, then generate and evaluate recommendations."""
    result = run_item2vec(
        read_lines(spark, args.ratings), args.quarantine, approximate=args.approximate
    )
    result.vectors.write.parquet(args.vectors, mode="overwrite")
    result.recommendations.write.parquet(args.recommendations, mode="overwrite")


def factorization(spark: SparkSession, args: Namespace) -> None:
    """Train a factorization machine and predict the test ratings."""
    schedule = replace(FactorizationMachine().schedule, epochs=args.epochs)
    estimator = FactorizationMachine(n_factors=args.factors, schedule=schedule)
    result = run_factorization(
        read_train_and_heldout(spark, args.train, args.test), args.quarantine, estimator
    )
    result.model.save(args.model)
    result.predictions.write.parquet(args.predictions, mode="overwrite")


def autoencoder(spark: SparkSession, args: Namespace) -> None:
    """Train a rating autoencoder and predict the held-out ratings."""
    architecture = Architecture(
        args.layers,
        args.activation,
        args.tied,
        args.dropout,
        activate_output=not args.linear_output,
        normalise_input=not args.raw_input,
    )
    learner = AutoencoderLearner(
        architecture,
        args.refeed_steps,
        args.refeed_noise,
        weight_decay=args.weight_decay,
    )
    schedule = replace(
        DEFAULT_SCHEDULE,
        epochs=args.epochs,
        optimizer=args.optimizer,
        learning_rate=args.learning_rate,
        # Rescale so the total learning rate decay is the same for any number of epochs.
        decay=DEFAULT_SCHEDULE.decay ** (DEFAULT_SCHEDULE.epochs / max(args.epochs, 1)),
    )
    result = run_autoencoder(
        ratings_of_split_file(read_lines(spark, args.train)),
        ratings_of_split_file(read_lines(spark, args.heldout)),
        args.model,
        learner,
        schedule,
    )
    result.predictions.write.parquet(args.predictions, mode="overwrite")


def _add_autoencoder_options(parser: ArgumentParser) -> None:
    architecture = Architecture()
    schedule = DEFAULT_SCHEDULE
    add_option = parser.add_argument
    add_option(
        "--layers",
        type=int,
        nargs="+",
        default=architecture.layers,
        help="encoder layers, down to the code",
    )
    add_option(
        "--activation",
        choices=list(ACTIVATIONS),
        default=architecture.activation,
        help="of every layer",
    )
    add_option(
        "--linear-output",
        action="store_true",
        help="leave the activation off the last layer",
    )
    add_option(
        "--tied",
        action="store_true",
        help="let the decoder reuse the encoder's weights",
    )
    add_option(
        "--raw-input", action="store_true", help="feed ratings as they are, not centred"
    )
    add_option(
        "--weight-decay", type=float, default=0.0, help="L2 penalty on the weights"
    )
    add_option(
        "--dropout", type=float, default=architecture.dropout, help="on the code"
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
        help="in the first epoch",
    )
    add_option(
        "--epochs", type=int, default=schedule.epochs, help="passes over the data"
    )
    add_option(
        "--refeed-steps",
        type=int,
        default=0,
        help="extra updates on the model's own output",
    )
    add_option(
        "--refeed-noise", type=float, default=0.5, help="dropout on the re-fed output"
    )
