"""Readers and parsers for basket files, which list the categories a user bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from shelfrank.functions.text import split_distinct
from shelfrank.functions.times import parse_timestamp
from shelfrank.operators.rows import with_columns_evaluated_once

BASKET_COLUMNS = ("user_id", "create_date", "order_week", "category_list")


def read_basket_files(
    spark: SparkSession, path: str, quoted: bool = False, multiline: bool = False
) -> DataFrame:
    """Read headerless, pipe-delimited basket files as untrimmed strings; empty fields are null.

    Set ``quoted`` to allow pipes inside double quotes, and ``multiline`` to allow line breaks
    there too. Files are splittable unless ``multiline`` is set, which reads each in one task.
    """
    return spark.read.csv(
        path,
        schema=", ".join(f"{column} string" for column in BASKET_COLUMNS),
        sep="|",
        quote='"' if quoted else "",
        escape='"',
        multiLine=multiline,
    )


def parse_baskets(df: DataFrame, max_categories: int = 10) -> DataFrame:
    """Add ``created_at``, the distinct ``categories``, their count, and a ``minable`` flag.

    Single-category baskets are not minable because they have no co-occurrences. Neither are very
    large baskets, which come from resellers and would dominate the counts.
    """
    return with_columns_evaluated_once(
        df, {"categories": split_distinct("category_list")}
    ).withColumns(
        {
            "created_at": parse_timestamp("create_date"),
            "n_categories": size("categories"),
            "minable": size("categories").between(2, max_categories),
        }
    )
