"""Deterministic sampling, holdout splits and fold assignment based on a hash of each row's id."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from shelfrank.functions.draws import DEFAULT_SEED, seeded_hash, uniform
from shelfrank.operators.windows import with_rank


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``label`` is 0 or 1."""
    return df.filter("label IN (0, 1)")


def count_classes(df: DataFrame) -> tuple[int, int]:
    """Return the row counts for label 0 and label 1."""
    [(n_negatives, n_positives)] = df.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).collect()
    return n_negatives, n_positives


def is_sampled(
    rates: Mapping[int, float], seed: int = DEFAULT_SEED, id_col: str = "line_no"
) -> Column:
    """Return a predicate that samples rows at their label's rate, or 0 for unlisted labels."""
    rate = lit(0.0)
    for label, label_rate in rates.items():
        if not 0 <= label_rate <= 1:
            raise ValueError(
                f"the rate of label {label} must lie in [0, 1], not {label_rate}"
            )
        rate = when(col("label") == label, label_rate).otherwise(rate)
    return uniform("sample", seed, id_col) < rate


def stratified_sample(
    df: DataFrame,
    rates: Mapping[int, float],
    seed: int = DEFAULT_SEED,
    id_col: str = "line_no",
) -> DataFrame:
    """Sample rows at the rate given for their label, keeping all columns."""
    return df.filter(is_sampled(rates, seed, id_col))


def compute_balancing_rates(
    df: DataFrame, positive_rate: float = 0.1
) -> dict[int, float]:
    """Return sampling rates that balance the classes in expectation, given enough negatives."""
    n_negatives, n_positives = count_classes(df)
    return {
        1: positive_rate,
        0: min(1.0, positive_rate * n_positives / max(n_negatives, 1)),
    }


def balanced_sample(
    df: DataFrame,
    positive_rate: float = 0.1,
    seed: int = DEFAULT_SEED,
    id_col: str = "line_no",
) -> DataFrame:
    """Sample ``positive_rate`` of the positives and about as many negatives."""
    return stratified_sample(
        df, compute_balancing_rates(df, positive_rate), seed, id_col
    )


def with_holdout(
    df: DataFrame,
    test_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
    id_col: str = "line_no",
) -> DataFrame:
    """Add ``split``: 'test' with probability ``test_fraction``, otherwise 'train'."""
    is_test = uniform("holdout", seed, id_col) < test_fraction
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def with_random_folds(
    df: DataFrame, n_folds: int = 5, seed: int = DEFAULT_SEED, id_col: str = "line_no"
) -> DataFrame:
    """Add ``fold``, from 1 to ``n_folds``, assigned independently for each row."""
    return df.withColumn(
        "fold", (uniform("fold", seed, id_col) * n_folds).cast("int") + 1
    )


def with_stratified_folds(
    df: DataFrame, n_folds: int = 5, seed: int = DEFAULT_SEED, id_col: str = "line_no"
) -> DataFrame:
    """Add ``fold``, from 1 to ``n_folds``; within a label, fold sizes differ by at most one."""
    ranked_df = with_rank(df, ["label"], [seeded_hash("fold", seed, id_col), id_col])
    fold = expr(f"int((rank - 1) % {n_folds}) + 1")
    return ranked_df.withColumn("fold", fold).drop("rank", "group_size")
