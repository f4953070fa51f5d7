"""Query plans for auditing, sampling, profiling and encoding the click log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfrank.evaluation import classification
from shelfrank.features import clicks
from shelfrank.features.one_hot import assemble, index_categorical_slots
from shelfrank.features.outliers import OutlierReplacer
from shelfrank.features.vocabulary import Vocabulary
from shelfrank.functions import sql
from shelfrank.operators import profiling, sampling
from shelfrank.operators.rows import (
    deduplicate_rows,
    get_feature_columns,
    repartition_if_few_files,
)
from shelfrank.sources.click_schema import CATEGORY_FIELDS, ID_FIELDS
from shelfrank.sources.clicks import audit_shards
from shelfrank.sources.exports import read_index, write_index
from shelfrank.sources.tables import read_table
from shelfrank.storage import new_scratch_path

# Reference time for recency features: midnight at the end of the log's last day.
AS_OF = datetime(2024, 3, 29)
SAMPLE_RATES = {0: 0.001, 1: 0.003}
UPSTREAM_CLICK_RATES = ("ctr_1d", "ctr_7d")

_IMPRESSION_COLUMNS = ["line_no", "log_date", "pid", "cid", "label"]


def impression_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the typed impression log."""
    return read_table(spark, sf_dir, "impression_log")


def load_category_vocabulary(spark: SparkSession, sf_dir: str) -> Vocabulary:
    """Build the category vocabulary from the ``category_codes`` table."""
    return clicks.category_index(read_table(spark, sf_dir, "category_codes"))


def audit_click_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each shard's valid training lines and its rejected lines by reason."""
    lines_df = repartition_if_few_files(
        read_table(spark, sf_dir, "impression_lines"), "line_no"
    )
    return audit_shards(lines_df, load_category_vocabulary(spark, sf_dir))


def stratified_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a small stratified sample, sampling clicks at three times the rate of non-clicks."""
    return sampling.stratified_sample(
        impression_log(spark, sf_dir), SAMPLE_RATES
    ).select(_IMPRESSION_COLUMNS)


def balanced_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample 10% of clicks and roughly the same number of non-clicks."""
    return sampling.balanced_sample(impression_log(spark, sf_dir)).select(
        _IMPRESSION_COLUMNS
    )


def holdout_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each impression to 'test' with probability 0.2, otherwise to 'train'."""
    return sampling.with_holdout(
        impression_log(spark, sf_dir).select("line_no", "label")
    )


def distinct_impressions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate impressions and count how many times each was delivered."""
    return deduplicate_rows(impression_log(spark, sf_dir)).select(
        *_IMPRESSION_COLUMNS, "n_copies"
    )


def label_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the class distribution, including unexpected labels."""
    return profiling.label_counts(impression_log(spark, sf_dir))


def describe_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact summary statistics for each numeric column."""
    log_df = impression_log(spark, sf_dir)
    return profiling.describe(log_df, get_feature_columns(log_df))


def approximate_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the quartiles of each numeric column to within a rank error of 0.001."""
    log_df = impression_log(spark, sf_dir)
    return profiling.approximate_quartiles(
        repartition_if_few_files(log_df, "line_no"), get_feature_columns(log_df)
    )


def id_cardinalities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct values per ID field, for sizing one-hot blocks and embedding tables."""
    return profiling.cardinalities(impression_log(spark, sf_dir), ID_FIELDS)


def approximate_cardinalities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cardinality of each ID and numeric column."""
    log_df = impression_log(spark, sf_dir)
    return profiling.approximate_cardinalities(
        log_df, ID_FIELDS + get_feature_columns(log_df)
    )


def category_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the category vocabulary as JSON and read its entries back."""
    path = new_scratch_path(spark, "category-index")
    write_index(load_category_vocabulary(spark, sf_dir), path)
    return read_index(spark, path, CATEGORY_FIELDS).entries.toDF("field", "code", "idx")


def attach_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the three category codes with indices, dropping rows with unknown categories."""
    vocabulary = load_category_vocabulary(spark, sf_dir)
    log_df = impression_log(spark, sf_dir).select(
        "line_no", "pid", "label", *CATEGORY_FIELDS
    )
    return clicks.attach_categories(log_df, vocabulary).select(
        "line_no", "pid", "label", *vocabulary.blocks()
    )


def replace_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace values beyond three standard deviations with the median in outlier-prone columns."""
    log_df = impression_log(spark, sf_dir).selectExpr("line_no", *clicks.OUTLIER_PRONE)
    return OutlierReplacer.fit(log_df, clicks.OUTLIER_PRONE).transform(log_df)


def recency_decay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute recency decay for the customer's six last-action timestamps as of ``AS_OF``."""
    recency_df = clicks.with_recency(impression_log(spark, sf_dir), AS_OF)
    return recency_df.select("line_no", *clicks.RECENCY_COLUMNS)


def one_hot_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map product, customer and category IDs to positions in a shared one-hot feature space."""
    ids_df = impression_log(spark, sf_dir).select("line_no", *ID_FIELDS)
    vocabulary = Vocabulary.fit_sorted(ids_df, ID_FIELDS)
    position_exprs = (
        f"{field}_idx + {offset} AS {field}_pos"
        for field, offset in vocabulary.offsets.items()
    )
    return vocabulary.encode(ids_df).selectExpr(
        "line_no", *position_exprs, f"{vocabulary.width}L AS width"
    )


def assemble_click_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble a sparse vector per impression: numeric features, then one-hot categories."""
    log_df = impression_log(spark, sf_dir)
    vocabulary = load_category_vocabulary(spark, sf_dir)
    numeric_columns = get_feature_columns(log_df)
    numeric_array_expr = f"{sql.finite_array(numeric_columns, 0.0)} AS numbers"
    features_df = log_df.selectExpr(
        "line_no", "label", *CATEGORY_FIELDS, numeric_array_expr
    )
    indexed_df = clicks.attach_categories(
        repartition_if_few_files(features_df, "line_no"), vocabulary
    )
    vectors_df = assemble(
        indexed_df, "numbers", len(numeric_columns), vocabulary.blocks()
    )
    return vectors_df.select("line_no", "label", "width", "positions", "amounts")


def index_low_cardinality_slots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a numeric feature array, indexing slots with at most 200 values as categorical."""
    log_df = impression_log(spark, sf_dir)
    features_expr = f"{sql.finite_array(get_feature_columns(log_df), 0.0)} AS features"
    return index_categorical_slots(
        log_df.selectExpr("line_no", features_expr), "features"
    )


def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the ROC AUC of each upstream CTR column against the click label."""
    scores_df = classification.scores_by_column(
        impression_log(spark, sf_dir), UPSTREAM_CLICK_RATES
    )
    return classification.roc_auc(scores_df, ["score_column"])


def click_loss_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute loss metrics for each upstream CTR column, treated as a predicted probability."""
    scores_df = classification.scores_by_column(
        impression_log(spark, sf_dir), UPSTREAM_CLICK_RATES
    )
    return classification.loss_metrics(scores_df, ["score_column"])
