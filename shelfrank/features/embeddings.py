"""Embedding lookup for ID columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, coalesce, col, concat, lit

from shelfrank.functions.vectors import is_valid_vector
from shelfrank.operators.skew import skew_aware_join
from shelfrank.storage import materialize


def with_embeddings(
    df: DataFrame,
    id_columns: Sequence[str],
    embeddings_df: DataFrame,
    embedding_dim: int,
) -> DataFrame:
    """Add ``features``, the concatenated embeddings of ``id_columns``, and ``n_found``.

    ``embeddings_df`` has columns (item_id, vector). An ID without a valid vector of length
    ``embedding_dim`` gets a zero vector and is not counted in ``n_found``.
    """
    lookup = materialize(
        embeddings_df.filter(is_valid_vector("vector", embedding_dim)).select(
            "item_id", "vector"
        )
    )
    vector_columns = [f"_{id_column}_vector" for id_column in id_columns]
    joined_df = df
    for id_column, column in zip(id_columns, vector_columns, strict=True):
        joined_df = skew_aware_join(
            joined_df,
            lookup.view(lookup.frame.toDF(id_column, column)),
            [id_column],
            keys_of=df,
        )
    zero_vector = array_repeat(lit(0), embedding_dim).cast(
        embeddings_df.schema["vector"].dataType
    )
    return joined_df.select(
        *df.columns,
        concat(*(coalesce(column, zero_vector) for column in vector_columns)).alias(
            "features"
        ),
        sum(col(column).isNotNull().cast("int") for column in vector_columns).alias(
            "n_found"
        ),
    )
