"""Parse and write delimited rating files: user, item, rating and optional epoch seconds."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, trim, when

from shelfrank.functions.numbers import parse_integer, parse_number
from shelfrank.operators.rows import with_columns_evaluated_once
from shelfrank.session import run_concurrently
from shelfrank.sources.lines import HEADER, OK, ParsedLines

SPLITS = ("train", "valid", "test")

_HEADER_MARKER = "userId"


@dataclass(frozen=True)
class RatingFormat:
    """The delimiter and zero-based field positions of a rating file.

    The delimiter defaults to ``::`` for files named ``*.dat`` and a tab for all others. The
    timestamp is optional when it is the last field, unless ``requires_seconds`` is set.
    """

    delimiter: str | None = None
    user: int = 0
    item: int = 1
    rating: int = 2
    seconds: int = 3
    requires_seconds: bool = False

    @property
    def field_counts(self) -> tuple[int, int]:
        """The minimum and maximum number of fields in a valid line."""
        fields_without_seconds = max(self.user, self.item, self.rating) + 1
        max_fields = max(fields_without_seconds, self.seconds + 1)
        return (
            max_fields if self.requires_seconds else fields_without_seconds
        ), max_fields

    def split(self) -> Column:
        """Trim the ``line`` column and split it into an array of fields."""
        line = trim("line")
        if self.delimiter:
            return F.split(line, re.escape(self.delimiter))
        is_dat_file = col("file_name").endswith(".dat")
        return when(is_dat_file, F.split(line, "::")).otherwise(F.split(line, "\t"))


AUTO_DETECT_FORMAT = RatingFormat()
DUMP_FORMAT = RatingFormat("::", requires_seconds=True)
FOLD_FORMAT = RatingFormat("\t", requires_seconds=True)
SPLIT_FILE_FORMAT = RatingFormat("\t")


def parse_rating_lines(
    lines: DataFrame, file_format: RatingFormat = AUTO_DETECT_FORMAT
) -> ParsedLines:
    """Parse lines into typed ``user_id``, ``item_id``, ``rating`` and ``epoch_s`` columns."""
    split_df = with_columns_evaluated_once(lines, {"fields": file_format.split()})
    typed_df = with_columns_evaluated_once(
        split_df,
        {
            "user_id": parse_integer(get("fields", file_format.user)),
            "item_id": parse_integer(get("fields", file_format.item)),
            "rating": parse_number(get("fields", file_format.rating)),
            "epoch_s": parse_integer(get("fields", file_format.seconds)),
        },
    )
    min_fields, max_fields = file_format.field_counts
    status_expr = f"""CASE
        WHEN contains(line, '{_HEADER_MARKER}') THEN '{HEADER}'
        WHEN size(fields) NOT BETWEEN {min_fields} AND {max_fields} THEN 'field_count'
        WHEN user_id IS NULL OR item_id IS NULL THEN 'bad_id'
        WHEN rating IS NULL THEN 'bad_rating'
        WHEN epoch_s IS NULL AND size(fields) > {file_format.seconds} THEN 'bad_time'
        ELSE '{OK}' END"""
    return ParsedLines(typed_df.withColumn("verdict", expr(status_expr)).drop("fields"))


def write_rating_splits(df: DataFrame, prefix: str) -> None:
    """Write ``<prefix>.train``, ``.valid`` and ``.test`` as tab-separated user, item, rating.

    All three are overwritten, even if a split is empty, so a rerun leaves no stale rows.
    """

    def write_split(split: str) -> None:
        ratings_df = df.filter(col("split") == split).select(
            "user_idx", "item_idx", "rating"
        )
        ratings_df.write.csv(f"{prefix}.{split}", mode="overwrite", sep="\t")

    run_concurrently(df.sparkSession, write_split, SPLITS)
