"""Train and publish the click model: boosted trees plus logistic regression on leaf features."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.features.clicks import attach_categories, category_index
from shelfrank.operators.sampling import (
    compute_balancing_rates,
    count_classes,
    is_sampled,
)
from shelfrank.ranking.logistic import DesignMatrix, LinearModel, Logistic
from shelfrank.ranking.stacking import LeafAndIdEncoder
from shelfrank.ranking.trees import (
    Boosting,
    TreeModel,
    tree_examples,
    with_tree_features,
)
from shelfrank.sources.click_schema import CATEGORY_FIELDS
from shelfrank.sources.clicks import parse_click_lines
from shelfrank.sources.exports import read_index, write_index
from shelfrank.storage import new_scratch_path

logger = logging.getLogger(__name__)

BOOSTING = Boosting(max_depth=9, learning_rate=0.05, column_share=0.8)
DEFAULT_LOGISTIC = Logistic(l2=0.3)


@dataclass(frozen=True)
class ClickModelPaths:
    """Paths of the click model's three published artifacts."""

    trees: str
    coefficients: str
    category_index: str


@dataclass(frozen=True)
class ClickModel:
    """A trained click model, made up of a feature encoder and a linear model."""

    encoder: LeafAndIdEncoder
    linear: LinearModel

    def __post_init__(self) -> None:
        if self.linear.weights.n_rows != self.encoder.width:
            raise ValueError(
                "the published parts do not belong together; rerun the training job"
            )

    @classmethod
    def load(cls, spark: SparkSession, paths: ClickModelPaths) -> ClickModel:
        """Load the artifacts published by :func:`train_click_model`."""
        categories = read_index(spark, paths.category_index, CATEGORY_FIELDS)
        encoder = LeafAndIdEncoder(TreeModel.load(paths.trees), categories)
        return cls(encoder, LinearModel.read(spark, paths.coefficients))

    def publish(self, paths: ClickModelPaths) -> None:
        """Write all three artifacts, overwriting any existing ones."""
        self.encoder.trees.save(paths.trees)
        write_index(self.encoder.ids, paths.category_index)
        self.linear.export(paths.coefficients)

    def predict(self, impressions_df: DataFrame) -> DataFrame:
        """Score parsed impressions, replacing ``numbers`` and categories with ``probability``."""
        features_df = with_tree_features(impressions_df, col("numbers")).drop("numbers")
        return self.linear.predict(self.encoder.transform(features_df)).drop(
            "positions"
        )


def train_click_model(
    lines_df: DataFrame,
    codes_df: DataFrame,
    paths: ClickModelPaths,
    quarantine_path: str,
    boosting: Boosting = BOOSTING,
    positive_rate: float = 0.1,
) -> DataFrame:
    """Train on a class-balanced sample of the raw shard lines and publish the model.

    Returns (line_no, label, in_sample, probability) for every valid line, scored by the model
    reloaded from ``paths``. Artifacts are published only after every stage is fitted, so a failed
    fit leaves the previous model intact. If the sample is missing a class, nothing is published
    and every line scores 0.5.
    """
    spark = lines_df.sparkSession
    categories = category_index(codes_df)
    valid_df = parse_click_lines(lines_df).stored().quarantine(quarantine_path)
    features_df = attach_categories(valid_df, categories).select(
        "line_no", "label", "numbers", *CATEGORY_FIELDS
    )
    flagged_df = features_df.withColumn(
        "in_sample", is_sampled(compute_balancing_rates(features_df, positive_rate))
    )
    sample_df = tree_examples(
        flagged_df.filter("in_sample"), col("numbers"), CATEGORY_FIELDS
    )
    n_negatives, n_positives = count_classes(sample_df)
    logger.info(
        "the sample holds %d clicks and %d other impressions", n_positives, n_negatives
    )
    if not (n_negatives and n_positives):
        logger.warning("the sample lacks a class; no model was published")
        return flagged_df.selectExpr(
            "line_no", "label", "in_sample", "0.5D AS probability"
        )

    staging_path = new_scratch_path(spark, "trees")
    boosting.fit(sample_df).save(staging_path)
    encoder = LeafAndIdEncoder(TreeModel.load(staging_path), categories)
    linear_model = DEFAULT_LOGISTIC.fit(
        DesignMatrix.store(encoder.transform(sample_df), encoder.width)
    )
    ClickModel(encoder, linear_model).publish(paths)
    return ClickModel.load(spark, paths).predict(flagged_df)
