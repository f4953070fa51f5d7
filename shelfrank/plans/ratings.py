"""Query plans for loading, sorting, splitting and encoding ratings and running rating models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfrank.evaluation import ratings as rating_error
from shelfrank.features import ratings as encoding
from shelfrank.jobs.rating_models import run_autoencoder, run_factorization
from shelfrank.jobs.rating_splits import split_ratings
from shelfrank.operators import interactions
from shelfrank.operators.rows import union_all
from shelfrank.recall.autoencoder import fit_autoencoder
from shelfrank.recall.autoencoder_learner import Architecture, AutoencoderLearner
from shelfrank.sources.ratings import FOLD_FORMAT, parse_rating_lines
from shelfrank.sources.tables import read_table
from shelfrank.storage import checkpoint, new_scratch_path


def read_rating_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the typed log of user-item views and ratings."""
    return read_table(spark, sf_dir, "ratings")


def read_dump_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the raw lines of the ``*.dat`` rating dumps."""
    return read_table(spark, sf_dir, "rating_lines").filter(
        col("file_name").endswith(".dat")
    )


def read_fold_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the raw lines of the ``*.base`` and ``*.test`` rating files and add ``is_train``."""
    file_name = col("file_name")
    lines_df = read_table(spark, sf_dir, "rating_lines").withColumn(
        "is_train", file_name.endswith(".base")
    )
    return lines_df.filter(col("is_train") | file_name.endswith(".test"))


def load_rating_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse all rating files into typed rows and quarantine invalid lines."""
    parsed = parse_rating_lines(read_table(spark, sf_dir, "rating_lines"))
    return parsed.quarantine(new_scratch_path(spark, "quarantine"))


def rating_split_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the dumps into training, validation and test files, and return the written rows."""
    output_dir = new_scratch_path(spark, "rating-splits")
    return split_ratings(
        read_dump_lines(spark, sf_dir),
        f"{output_dir}/ratings",
        f"{output_dir}/quarantine",
    ).rows


def rating_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rating, user and item counts and time range, overall and per temporal split."""
    log_df = read_rating_log(spark, sf_dir)
    split_df = interactions.temporal_split(log_df).selectExpr(
        "*", "if(is_train, 'train', 'heldout') AS scope"
    )
    scoped_df = union_all(
        [log_df.withColumn("scope", lit("all")), split_df.drop("is_train")]
    )
    return interactions.compute_interaction_stats(
        scoped_df, ["all", "train", "heldout"]
    )


def sorted_rating_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add a global row number, ordered by user and timestamp, and date and time columns."""
    sorted_df = interactions.sort_log(read_rating_log(spark, sf_dir).drop("rating"))
    return sorted_df.selectExpr(
        "line_no", "position", "* EXCEPT (line_no, position, epoch_s)"
    )


def leave_last_five_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each user's last five interactions to 'test' and the rest to 'train'."""
    split_df = interactions.leave_last_k(read_rating_log(spark, sf_dir), 5)
    return split_df.select("line_no", "user_id", "item_id", "split")


def temporal_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use each user's earliest 70% of rows for training; hold out later rows of training items."""
    split_df = interactions.temporal_split(read_rating_log(spark, sf_dir))
    return split_df.select("line_no", "user_id", "item_id", "is_train")


def user_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's distinct items in chronological order."""
    return interactions.build_user_sequences(read_rating_log(spark, sf_dir))


def item_transition_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a graph for random walks, weighted by item transition counts in user histories."""
    return interactions.build_item_transitions(read_rating_log(spark, sf_dir))


def item_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct users per item after holding out each user's last five interactions."""
    train_df = leave_last_five_split(spark, sf_dir).filter("split = 'train'")
    return interactions.compute_item_popularity(train_df).selectExpr(
        "*", "ln(1 + n_users) AS log_popularity"
    )


def item_rating_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a sparse rating vector for each item, indexed by user."""
    log_df = read_rating_log(spark, sf_dir)
    return encoding.build_rating_vectors(log_df, encoding.fit_id_maps(log_df), "items")


def user_rating_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a sparse rating vector for each user, indexed by item."""
    log_df = read_rating_log(spark, sf_dir)
    return encoding.build_rating_vectors(log_df, encoding.fit_id_maps(log_df), "users")


def heldout_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's held-out ratings alongside their training ratings."""
    return encoding.build_heldout_profiles(_split_latest_ratings(spark, sf_dir))


def masked_rmse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the item-mean baseline's RMSE on each user's last five rows, masking unrated ones."""
    train_df, test_df = interactions.split_train_test_last_k(
        read_rating_log(spark, sf_dir), 5
    )
    return rating_error.masked_rmse(rating_error.predict_item_means(train_df, test_df))


def fm_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode users and items in the fold files, fitting ID maps on the training rows."""
    valid_df = parse_rating_lines(read_fold_lines(spark, sf_dir), FOLD_FORMAT).rows
    rated_df = checkpoint(valid_df.filter(interactions.is_rated()))
    encoded_df = encoding.with_one_hot_positions(
        rated_df, encoding.fit_id_maps(rated_df.filter("is_train"))
    )
    return encoded_df.select(
        "line_no", "is_train", "rating", "user_pos", "item_pos", "width"
    )


def fm_rating_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a factorization machine on the training file and predict the test ratings."""
    result = run_factorization(
        read_fold_lines(spark, sf_dir), new_scratch_path(spark, "quarantine")
    )
    return result.predictions


def autoencoder_rating_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an autoencoder on users' earlier ratings and predict their later ones."""
    return _autoencoder_predictions(spark, sf_dir, AutoencoderLearner(Architecture()))


def autoencoder_refeeding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like :func:`autoencoder_rating_job`, with one dense re-feeding step after each update."""
    return _autoencoder_predictions(
        spark, sf_dir, AutoencoderLearner(Architecture(), refeed_steps=1)
    )


def autoencoder_top_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend each user's top five unrated items, ranked by autoencoder-predicted rating."""
    ratings_df = checkpoint(
        interactions.get_latest_ratings(read_rating_log(spark, sf_dir))
    )
    model, _ = fit_autoencoder(ratings_df)
    return model.top_items(ratings_df, 5)


def _split_latest_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    latest_df = checkpoint(
        interactions.get_latest_ratings(read_rating_log(spark, sf_dir))
    )
    return interactions.temporal_split(latest_df)


def _autoencoder_predictions(
    spark: SparkSession, sf_dir: str, learner: AutoencoderLearner
) -> DataFrame:
    split_df = _split_latest_ratings(spark, sf_dir)
    path = new_scratch_path(spark, "autoencoder")
    result = run_autoencoder(
        split_df.filter("is_train"), split_df.filter("NOT is_train"), path, learner
    )
    return result.predictions
