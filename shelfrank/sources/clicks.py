"""Parser for pipe-delimited click log shards. Fields are neither quoted nor trimmed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    get,
    isnull,
    size,
    split,
    when,
)

from shelfrank.features.vocabulary import Vocabulary
from shelfrank.functions.numbers import NUMBER_PATTERN, parse_integer
from shelfrank.functions.vectors import is_valid_vector
from shelfrank.operators.rows import with_columns_evaluated_once
from shelfrank.sources.click_schema import (
    CATEGORY_FIELDS,
    PRODUCT_FEATURES,
    SHARD_FIELDS,
    SHARD_NUMERIC_FIELDS,
    SHOPPER_NUMERIC_FIELDS,
)
from shelfrank.sources.lines import HEADER, OK, ParsedLines

_HEADER_PREFIX = "log_date|pid|"

# Validate all numeric fields with one regex per line, which is far cheaper than one per field.
_ANY_FIELD = r"(?:[^|]*+\|)"
_NUMBER_FIELD = rf"(?:{NUMBER_PATTERN}\|)"
_VALID_NUMERIC_FIELDS_PATTERN = (
    rf"\A{_ANY_FIELD}{{{SHARD_FIELDS.index(PRODUCT_FEATURES[0])}}}"
    rf"{_NUMBER_FIELD}{{{len(PRODUCT_FEATURES)}}}"
    rf"{_ANY_FIELD}"
    rf"{_NUMBER_FIELD}{{{len(SHOPPER_NUMERIC_FIELDS)}}}"
)


def parse_click_lines(lines: DataFrame) -> ParsedLines:
    """Parse the IDs and label, and pack the numeric features into the ``numbers`` array.

    ``verdict`` is set to the first matching status: 'header', 'field_count', 'bad_pid',
    'bad_number', 'bad_label' or 'ok'.
    """
    split_df = with_columns_evaluated_once(lines, {"fields": split("line", r"\|")})
    numeric_features = concat(
        _slice_fields(PRODUCT_FEATURES), _slice_fields(SHOPPER_NUMERIC_FIELDS)
    ).cast("array<double>")
    typed_df = with_columns_evaluated_once(
        split_df,
        {
            "pid": parse_integer(_get_field("pid")),
            "numbers": when(
                col("line").rlike(_VALID_NUMERIC_FIELDS_PATTERN), numeric_features
            ),
            "label": when(
                _get_field("label").isin("0", "1"), _get_field("label").cast("int")
            ),
        },
    )
    status = (
        when(col("line").startswith(_HEADER_PREFIX), HEADER)
        .when(size("fields") != len(SHARD_FIELDS), "field_count")
        .when(isnull("pid"), "bad_pid")
        .when(~is_valid_vector("numbers", len(SHARD_NUMERIC_FIELDS)), "bad_number")
        .when(isnull("label"), "bad_label")
        .otherwise(OK)
    )
    string_columns = {
        name: _get_field(name) for name in ("log_date", *CATEGORY_FIELDS, "cid")
    }
    return ParsedLines(
        typed_df.withColumns(string_columns | {"verdict": status}).drop("fields")
    )


def shard_column_exprs() -> list[str]:
    """Return SQL expressions that flatten parsed rows to one column per field, in file order."""
    numeric_exprs = {
        name: f"numbers[{index}] AS {name}"
        for index, name in enumerate(SHARD_NUMERIC_FIELDS)
    }
    return [numeric_exprs.get(name, name) for name in SHARD_FIELDS]


def audit_shards(lines: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count lines per shard and status; valid but out-of-vocabulary ones are 'unknown_category'."""
    parsed_df = parse_click_lines(lines).lines
    encoded_df = vocabulary.encode(
        parsed_df.select("line_no", "file_name", "verdict", *CATEGORY_FIELDS)
    )
    has_unknown_category = " OR ".join(
        f"{column} IS NULL" for column in vocabulary.blocks()
    )
    status = expr(
        f"if(verdict = '{OK}' AND ({has_unknown_category}), 'unknown_category', verdict)"
    )
    return encoded_df.groupBy("file_name", status.alias("verdict")).agg(
        count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )


def _get_field(name: str) -> Column:
    return get("fields", SHARD_FIELDS.index(name))


def _slice_fields(names: list[str]) -> Column:
    return F.slice("fields", SHARD_FIELDS.index(names[0]) + 1, len(names))
