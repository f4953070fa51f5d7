"""Read raw text files as numbered lines and handle malformed records.

Every parser in this package takes (line_no, file_name, line), whether the lines come from
:func:`read_lines`, from a landing table or from a stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shelfrank.operators.rows import union_tagged
from shelfrank.operators.skew import skew_aware_join
from shelfrank.storage import SizedTable, checkpoint, create_local_df, store

OK = "ok"
HEADER = "header"
BLANK = "blank"

_SPLIT_ROW_BYTES = 32


class MalformedLineError(ValueError):
    """Raised when strictly validated input contains a malformed line."""


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files as (line_no, file_name, line), numbered from 1 by path, then position.

    The lines are not shuffled. To compute each file split's starting line number, the driver
    collects only one line count per split that Spark has already listed.
    """
    split_id_expr = "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split"
    raw_df = checkpoint(
        spark.read.text(paths if isinstance(paths, str) else list(paths)).selectExpr(
            split_id_expr,
            "_metadata.file_path",
            "_metadata.file_block_start",
            "monotonically_increasing_id() AS row_id",
            "value AS line",
        )
    )
    split_stats_df = raw_df.groupBy("file_path", "file_block_start", "split").agg(
        F.min("row_id").alias("first_row_id"), count("*").alias("n_lines")
    )
    splits = sorted(split_stats_df.collect())
    first_line_numbers = accumulate((row.n_lines for row in splits), initial=1)
    offsets = [
        (row.split, n - row.first_row_id)
        for row, n in zip(splits, first_line_numbers, strict=False)
    ]
    offsets_df = create_local_df(spark, offsets, "split bigint, shift bigint")
    joined_df = skew_aware_join(
        raw_df,
        SizedTable(offsets_df, len(offsets), len(offsets) * _SPLIT_ROW_BYTES),
        ["split"],
    )
    return joined_df.selectExpr(
        "row_id + shift AS line_no", _file_name_expr("file_path"), "line"
    )


def read_train_and_heldout(
    spark: SparkSession, train_path: str, heldout_path: str | None
) -> DataFrame:
    """Union training and held-out lines, with an ``is_train`` flag and continuous numbering."""
    dfs_by_is_train = {True: read_lines(spark, train_path)}
    if heldout_path:
        offset_line_no = col("line_no") + dfs_by_is_train[True].count()
        dfs_by_is_train[False] = read_lines(spark, heldout_path).withColumn(
            "line_no", offset_line_no
        )
    return union_tagged(dfs_by_is_train, "is_train")


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read text files as they arrive in a directory, as a stream of (file_name, line)."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(path).selectExpr(
        _file_name_expr("_metadata.file_path"), "value AS line"
    )


def _file_name_expr(uri_column: str) -> str:
    # Escape '+' before decoding: it is a literal in a URI path, unlike in a query string.
    return f"url_decode(replace(substring_index({uri_column}, '/', -1), '+', '%2B')) AS file_name"


@dataclass(frozen=True)
class ParsedLines:
    """All input lines with a ``verdict`` parse status; typed fields are valid where it is 'ok'."""

    lines: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The valid lines as typed rows."""
        return self.lines.filter(col("verdict") == OK).drop("verdict", "line")

    @property
    def rejects(self) -> DataFrame:
        """Malformed lines with their source and a ``reason``, excluding header and blank lines."""
        source_columns = [
            column
            for column in ("line_no", "file_name")
            if column in self.lines.columns
        ]
        malformed_df = self.lines.filter(~col("verdict").isin(OK, HEADER, BLANK))
        return malformed_df.select(
            *source_columns, col("verdict").alias("reason"), "line"
        )

    def stored(self) -> ParsedLines:
        """Return a materialized copy, so that repeated reads do not parse the lines again."""
        line_if_invalid = when(col("verdict") != OK, col("line"))
        return replace(
            self, lines=store(self.lines.withColumn("line", line_if_invalid), "lines")
        )

    def quarantine(self, path: str) -> DataFrame:
        """Overwrite ``path`` with the malformed lines and return the valid rows."""
        self.rejects.write.mode("overwrite").parquet(path)
        return self.rows

    def or_fail(self) -> DataFrame:
        """Return the valid rows, or raise :class:`MalformedLineError` for the first bad line."""
        first_reject = self.rejects.orderBy("line_no").first()
        if first_reject is not None:
            raise MalformedLineError(
                f"{first_reject.file_name}: {first_reject.reason}: {first_reject.line!r}"
            )
        return self.rows
