"""Rating prediction error and an item-mean baseline for rating models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    sqrt,
    when,
)

from shelfrank.operators.interactions import is_rated
from shelfrank.operators.skew import skew_aware_join
from shelfrank.storage import materialize


def masked_rmse(predictions_df: DataFrame, average_over_all: bool = False) -> DataFrame:
    """Return a single row with ``n_rated``, ``n_masked`` and the ``rmse`` of ``prediction``.

    Unrated rows are masked and contribute no error. Squared errors are pooled across users and
    averaged over the rated rows, or over all rows if ``average_over_all`` is set.
    """
    squared_error = when(is_rated(), F.pow(col("prediction") - col("rating"), 2))
    mse = avg(squared_error.otherwise(0) if average_over_all else squared_error)
    return predictions_df.agg(
        count_if(is_rated()).alias("n_rated"),
        count_if(~is_rated()).alias("n_masked"),
        sqrt(mse).alias("rmse"),
    )


def predict_item_means(train_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Add ``prediction``: the item's mean training rating, falling back to the global mean or 0."""
    by_item = train_df.filter(is_rated()).groupBy("item_id")
    item_totals = materialize(
        by_item.agg(F.sum("rating").alias("_sum"), count("*").alias("_count"))
    )
    [(global_mean,)] = item_totals.frame.selectExpr(
        "nvl(sum(_sum) / sum(_count), 0)"
    ).collect()
    prediction = coalesce(expr("_sum / _count"), lit(global_mean))
    joined_df = skew_aware_join(requests_df, item_totals, ["item_id"])
    return joined_df.select(*requests_df.columns, prediction.alias("prediction"))
