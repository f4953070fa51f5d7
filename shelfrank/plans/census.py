"""Query plans for loading and encoding census data and running the three income models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfrank.features import census
from shelfrank.features.binning import Bins
from shelfrank.features.scaling import Scaler
from shelfrank.features.vocabulary import Vocabulary
from shelfrank.jobs import income
from shelfrank.operators.rows import repartition_if_few_files, with_mapped_value
from shelfrank.sources.census import CENSUS_SCHEMA, parse_census_lines
from shelfrank.sources.tables import read_table
from shelfrank.storage import checkpoint, new_scratch_path

logger = logging.getLogger(__name__)

SCALED_COLUMNS = [
    "age",
    "education_num",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
]


def census_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the typed census records, both training and held-out."""
    return read_table(spark, sf_dir, "census_records")


def census_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the raw lines of the census files."""
    return repartition_if_few_files(
        read_table(spark, sf_dir, "census_lines"), "line_no"
    )


def load_census_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the census files into typed rows and quarantine invalid lines."""
    parsed = parse_census_lines(census_lines(spark, sf_dir))
    valid_df = parsed.quarantine(new_scratch_path(spark, "quarantine"))
    return valid_df.select("line_no", "is_train", *CENSUS_SCHEMA)


def complete_census_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop rows with missing values and add a binary income label."""
    return census.drop_incomplete_rows(census_records(spark, sf_dir)).drop(
        "fnlwgt", census.INCOME_COLUMN
    )


def minmax_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Min-max scale the continuous columns to the range [0, 1]."""
    df = census_records(spark, sf_dir).select("line_no", *SCALED_COLUMNS)
    return Scaler.fit_min_max(df, SCALED_COLUMNS).transform(df)


def quartile_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin age and years of education by quartile."""
    df = census_records(spark, sf_dir).select(
        "line_no", *census.QUARTILE_BINNED_COLUMNS
    )
    binned_df = Bins.fit_quartiles(df, census.QUARTILE_BINNED_COLUMNS).transform(df)
    return binned_df.drop(*census.QUARTILE_BINNED_COLUMNS)


def equal_width_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Discretise capital gain, capital loss and weekly hours into four equal-width bins."""
    df = census_records(spark, sf_dir).select(
        "line_no", *census.EQUAL_WIDTH_BINNED_COLUMNS
    )
    binned_df = Bins.fit_equal_width(df, census.EQUAL_WIDTH_BINNED_COLUMNS).transform(
        df
    )
    return binned_df.drop(*census.EQUAL_WIDTH_BINNED_COLUMNS)


def sorted_category_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ordinal-encode the categorical columns in sorted order; missing values become null."""
    df = census.replace_unknown_with_null(census_records(spark, sf_dir))
    encoded_df = Vocabulary.fit_sorted(df, census.CATEGORICAL_COLUMNS).encode(df)
    return encoded_df.selectExpr(
        "line_no", *(f"int({c}_idx) AS {c}_code" for c in census.CATEGORICAL_COLUMNS)
    )


def crossed_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the age group, feature crosses and label for each row."""
    crossed_df = census.with_feature_crosses(
        census.clean_census_rows(census_records(spark, sf_dir))
    )
    return crossed_df.select("line_no", "age_group", *census.FEATURE_CROSSES, "label")


def binned_one_hot_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the logistic regression design matrix from rows with no missing values."""
    return _select_design_matrix(
        *census.encode_binned_one_hot(
            census.drop_incomplete_rows(census_records(spark, sf_dir))
        )
    )


def wide_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode the wide model's base and crossed columns, fitting on all rows."""
    return _select_design_matrix(
        *census.encode_wide_one_hot(
            census.clean_census_rows(census_records(spark, sf_dir))
        )
    )


def deep_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the embedding network's inputs: category indices and standardised numeric features."""
    df = census.clean_census_rows(census_records(spark, sf_dir))
    encoder = census.DeepEncoder.fit(df)
    logger.info("distinct values per field: %s", encoder.vocabulary.sizes)
    return encoder.transform(df).select(
        "line_no", "is_train", "label", *encoder.output_columns
    )


def apply_fitted_encoders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an encoder on the training rows, save and reload it, then encode the held-out rows."""
    df = census.clean_census_rows(census_records(spark, sf_dir))
    path = new_scratch_path(spark, "encoder")
    census.DeepEncoder.fit(df.filter("is_train")).save(path)
    encoder = census.DeepEncoder.load(spark, path)
    return encoder.transform(df.filter("NOT is_train")).select(
        "line_no", *encoder.output_columns
    )


def income_cross_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the income logistic regression's out-of-fold probabilities and per-fold AUC."""
    train_df = census.drop_incomplete_rows(
        census_records(spark, sf_dir).filter("is_train")
    )
    scores_df, fold_aucs = income.cross_validate(
        *census.encode_binned_one_hot(checkpoint(train_df))
    )
    return with_mapped_value(scores_df, "fold", fold_aucs, "fold_auc")


def income_logistic_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the held-out census rows with a cross-validated logistic regression."""
    lines_df = census_lines(spark, sf_dir)
    return income.run_logistic(lines_df, new_scratch_path(spark, "quarantine")).scores


def income_wide_deep_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the held-out census rows with Wide & Deep."""
    lines_df = census_lines(spark, sf_dir)
    return income.run_deep(
        lines_df, new_scratch_path(spark, "quarantine"), income.WIDE_AND_DEEP
    ).scores


def wide_deep_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-epoch Wide & Deep loss and accuracy on the training and held-out sets."""
    lines_df = census_lines(spark, sf_dir)
    return income.run_deep(
        lines_df, new_scratch_path(spark, "quarantine"), income.WIDE_AND_DEEP
    ).history


def income_deepfm_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the held-out census rows with DeepFM."""
    lines_df = census_lines(spark, sf_dir)
    return income.run_deep(
        lines_df, new_scratch_path(spark, "quarantine"), income.DEEP_FM
    ).scores


def _select_design_matrix(encoded_df: DataFrame, num_features: int) -> DataFrame:
    return encoded_df.selectExpr(
        "line_no", "is_train", "label", "positions", f"{num_features} AS width"
    )
