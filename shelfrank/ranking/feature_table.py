"""Lookup tables of model weights for categorical feature values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_prepend, col, expr, when

from shelfrank.functions import sql
from shelfrank.functions.vectors import random_vector
from shelfrank.operators.skew import skew_aware_join
from shelfrank.storage import SizedTable, checkpoint, measure_subset_sizes

_SCHEMA = "name string, linear double, embedding array<double>"


@dataclass(frozen=True)
class FeatureTable:
    """A table of (name, linear, embedding) weights, keyed by ``<field>=<value>``.

    Its size grows with field cardinality. The rows are scanned once per field, so they should be
    materialized to avoid recomputation.
    """

    rows: DataFrame

    @classmethod
    def from_values(cls, weights: DataFrame) -> FeatureTable:
        """Build a checkpointed table from (field, value, linear, embedding) rows."""
        name_expr = "concat(field, '=', value) AS name"
        return cls(checkpoint(weights.selectExpr(name_expr, "linear", "embedding")))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureTable:
        """Read a table written by :meth:`save`."""
        return cls(spark.read.schema(_SCHEMA).parquet(path))

    def save(self, path: str) -> None:
        """Write the table as Parquet, overwriting any existing data."""
        self.rows.write.mode("overwrite").parquet(path)

    def attach(
        self,
        df: DataFrame,
        fields: Sequence[str],
        embedding_fields: Sequence[str] = (),
        embedding_size: int = 0,
    ) -> DataFrame:
        """Add ``linear``, summed over ``fields``, and ``embeddings``, concatenated over ``embedding_fields``.

        Null and out-of-vocabulary values contribute zeros.
        """
        keyed_df = df.selectExpr(
            "*", *(f"{_feature_name_expr(f)} AS _name{i}" for i, f in enumerate(fields))
        )
        joined_df = keyed_df
        for i, field_table in enumerate(self._by_field(tuple(fields))):
            lookup = field_table.view(
                field_table.frame.toDF(f"_name{i}", f"_linear{i}", f"_embedding{i}")
            )
            joined_df = skew_aware_join(
                joined_df, lookup, [f"_name{i}"], keys_of=keyed_df
            )
        linear_expr = " + ".join(f"nvl(_linear{i}, 0)" for i in range(len(fields)))
        vector_exprs = (
            f"nvl(_embedding{fields.index(f)}, array_repeat(0D, {embedding_size}))"
            for f in embedding_fields
        )
        embeddings_expr = (
            f"concat({', '.join(['CAST(array() AS array<double>)', *vector_exprs])})"
        )
        input_cols = map(sql.name, df.columns)
        return joined_df.selectExpr(
            *input_cols, f"{linear_expr} AS linear", f"{embeddings_expr} AS embeddings"
        )

    def _by_field(self, fields: tuple[str, ...]) -> list[SizedTable]:
        """Split the table by field and measure each subset, so only large fields are shuffled."""
        if fields not in self._measured:
            predicates = [
                f"startswith(name, {sql.string(field + '=')})" for field in fields
            ]
            self._measured[fields] = measure_subset_sizes(self.rows, predicates)
        return self._measured[fields]

    @cached_property
    def _measured(self) -> dict[tuple[str, ...], list[SizedTable]]:
        return {}


@dataclass(frozen=True)
class FeatureIdMapping:
    """Maps feature names to the ids used in training.

    An id is the 64-bit hash of the name, so examples are encoded without a join.
    """

    names: DataFrame

    @staticmethod
    def of_row(fields: Sequence[str]) -> Column:
        """Return an array column of feature ids, one per field."""
        return expr(
            sql.array(f"xxhash64({_feature_name_expr(field)})" for field in fields)
        )

    @classmethod
    def find(cls, df: DataFrame, fields: Sequence[str]) -> FeatureIdMapping:
        """Build the feature vocabulary, flagging values seen in rows that are not ``held_out``."""
        occurrences = df.selectExpr(
            f"explode({sql.array(map(_feature_name_expr, fields))}) AS name", "held_out"
        )
        vocabulary = occurrences.groupBy("name").agg(
            expr("bool_or(NOT held_out) AS is_trained")
        )
        return cls(checkpoint(vocabulary.selectExpr("*", "xxhash64(name) AS feature")))

    def initial_table(
        self, embedding_size: int, init_bound: float, seed: int
    ) -> DataFrame:
        """Initialize (feature, weights) rows with a zero linear weight followed by an embedding.

        The embedding is random for features in the training set and all zeros otherwise.
        """
        zeros = expr(f"array_repeat(0F, {embedding_size})")
        embedding = when(
            col("is_trained"),
            random_vector(embedding_size, init_bound, seed, "feature"),
        )
        weights = array_prepend(embedding.otherwise(zeros), expr("0F"))
        return self.names.select("feature", weights.alias("weights"))

    def trained_table(self, weights: DataFrame) -> FeatureTable:
        """Build a feature table by joining trained (feature, weights) rows to their names."""
        named_weights = self.names.filter("is_trained AND name IS NOT NULL").join(
            weights, "feature"
        )
        embedding_expr = (
            "CAST(slice(weights, 2, size(weights)) AS array<double>) AS embedding"
        )
        return FeatureTable(
            checkpoint(
                named_weights.selectExpr(
                    "name", "double(weights[0]) AS linear", embedding_expr
                )
            )
        )


def _feature_name_expr(field: str) -> str:
    return f"concat({sql.string(field + '=')}, {sql.name(field)})"
