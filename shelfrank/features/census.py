"""Census feature engineering for the three income models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from shelfrank.features.binning import Bins, fixed_bins
from shelfrank.features.one_hot import one_hot_positions
from shelfrank.features.scaling import Scaler
from shelfrank.features.vocabulary import Vocabulary
from shelfrank.functions import sql
from shelfrank.functions.text import (
    UNKNOWN,
    cross_features,
    label_contains,
    label_equals,
)
from shelfrank.session import run_actions_concurrently
from shelfrank.sources.census import CENSUS_SCHEMA

INCOME_COLUMN = "income_bracket"
HIGH_INCOME_LABEL = ">50K"

TEXT_COLUMNS = [name for name, dtype in CENSUS_SCHEMA.items() if dtype == "string"]
CATEGORICAL_COLUMNS = [name for name in TEXT_COLUMNS if name != INCOME_COLUMN]
CONTINUOUS_COLUMNS = ["age", "capital_gain", "capital_loss", "hours_per_week"]
QUARTILE_BINNED_COLUMNS = ["age", "education_num"]
EQUAL_WIDTH_BINNED_COLUMNS = ["capital_gain", "capital_loss", "hours_per_week"]
N_BINS = 4

AGE_BIN_EDGES = (0, 25, 65, 90)
FEATURE_CROSSES = {
    "education_occupation": ("education", "occupation"),
    "native_country_occupation": ("native_country", "occupation"),
}


def replace_unknown_with_null(df: DataFrame) -> DataFrame:
    """Trim the text columns and replace empty strings and '?' with null."""
    return _trim_text_columns(df, missing_as=None)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Trim the text columns, drop rows with missing values and add ``label``."""
    # The income bracket has a trailing period in held-out files.
    label = label_equals(INCOME_COLUMN, [HIGH_INCOME_LABEL, HIGH_INCOME_LABEL + "."])
    return (
        replace_unknown_with_null(df)
        .dropna(subset=list(CENSUS_SCHEMA))
        .withColumn("label", label)
    )


def clean_census_rows(df: DataFrame) -> DataFrame:
    """Trim the text columns and add ``label``, keeping missing text as its own category, '?'."""
    trimmed_df = _trim_text_columns(df, missing_as=UNKNOWN)
    return trimmed_df.withColumn(
        "label", label_contains(INCOME_COLUMN, HIGH_INCOME_LABEL)
    )


def with_feature_crosses(cleaned_df: DataFrame) -> DataFrame:
    """Add ``age_group`` and the feature crosses, which let a linear model learn interactions."""
    crosses = {
        name: cross_features(columns) for name, columns in FEATURE_CROSSES.items()
    }
    return cleaned_df.withColumns(
        {"age_group": fixed_bins("age", AGE_BIN_EDGES), **crosses}
    )


def encode_binned_one_hot(complete_df: DataFrame) -> tuple[DataFrame, int]:
    """One-hot encode the categorical columns, then the binned numeric ones, as ``positions``.

    Returns the encoded DataFrame and the feature dimension.
    """
    vocabulary, quartile_bins, equal_width_bins = run_actions_concurrently(
        complete_df.sparkSession,
        lambda: Vocabulary.fit_sorted(complete_df, CATEGORICAL_COLUMNS),
        lambda: Bins.fit_quartiles(complete_df, QUARTILE_BINNED_COLUMNS),
        lambda: Bins.fit_equal_width(complete_df, EQUAL_WIDTH_BINNED_COLUMNS, N_BINS),
    )
    binned_df = equal_width_bins.transform(
        quartile_bins.transform(complete_df, first_bin=0), first_bin=0
    )
    cardinalities = vocabulary.blocks() | {
        f"{c}_bin": N_BINS for c in QUARTILE_BINNED_COLUMNS + EQUAL_WIDTH_BINNED_COLUMNS
    }
    return _with_one_hot_positions(vocabulary.encode(binned_df), cardinalities)


def encode_wide_one_hot(cleaned_df: DataFrame) -> tuple[DataFrame, int]:
    """One-hot encode the categorical columns, age group and feature crosses as ``positions``.

    Returns the encoded DataFrame and the feature dimension.
    """
    crossed_df = with_feature_crosses(cleaned_df)
    vocabulary = Vocabulary.fit_sorted(
        crossed_df, [*CATEGORICAL_COLUMNS, *FEATURE_CROSSES]
    )

    def get_cardinalities(fields: Sequence[str]) -> dict[str, int]:
        return {f"{field}_idx": vocabulary.sizes[field] for field in fields}

    cardinalities = (
        get_cardinalities(CATEGORICAL_COLUMNS)
        | {"age_group": len(AGE_BIN_EDGES) - 1}
        | get_cardinalities(list(FEATURE_CROSSES))
    )
    return _with_one_hot_positions(vocabulary.encode(crossed_df), cardinalities)


@dataclass(frozen=True)
class DeepEncoder:
    """Encodes category indices and standardized numeric features for an embedding network."""

    vocabulary: Vocabulary
    scaler: Scaler

    @classmethod
    def fit(cls, cleaned_df: DataFrame) -> DeepEncoder:
        """Fit the scaler and index categories by first occurrence, with training rows first."""
        sort_key = struct((~col("is_train")).alias("held_out"), "line_no")
        vocabulary, scaler = run_actions_concurrently(
            cleaned_df.sparkSession,
            lambda: Vocabulary.fit_first_seen(
                cleaned_df, CATEGORICAL_COLUMNS, sort_key
            ),
            lambda: Scaler.fit_standard(cleaned_df, CONTINUOUS_COLUMNS),
        )
        return cls(vocabulary, scaler)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DeepEncoder:
        """Load an encoder written by :meth:`save`."""
        vocabulary = Vocabulary.load(spark, f"{path}/vocabulary")
        return cls(vocabulary, Scaler.load(spark, f"{path}/scaler"))

    def save(self, path: str) -> None:
        """Save the vocabulary and scaler statistics, overwriting any existing output."""
        self.vocabulary.save(f"{path}/vocabulary")
        self.scaler.save(self.vocabulary.entries.sparkSession, f"{path}/scaler")

    @property
    def output_columns(self) -> list[str]:
        """The columns that :meth:`transform` adds."""
        return [
            *self.vocabulary.blocks(),
            *(f"{column}_z" for column in self.scaler.scales),
        ]

    def transform(self, cleaned_df: DataFrame) -> DataFrame:
        """Add ``<field>_idx`` and ``<column>_z``. Unseen values map to the first unused index."""
        index_columns = {
            column: expr(f"int(coalesce({sql.name(column)}, {size}))")
            for column, size in self.vocabulary.blocks().items()
        }
        return self.scaler.transform(
            self.vocabulary.encode(cleaned_df).withColumns(index_columns), "_z"
        )


def _trim_text_columns(df: DataFrame, missing_as: str | None) -> DataFrame:
    return df.withColumns(
        {c: expr(sql.trim_or_default(c, UNKNOWN, missing_as)) for c in TEXT_COLUMNS}
    )


def _with_one_hot_positions(
    indexed_df: DataFrame, cardinalities: dict[str, int]
) -> tuple[DataFrame, int]:
    return indexed_df.withColumn("positions", one_hot_positions(cardinalities)), sum(
        cardinalities.values()
    )
