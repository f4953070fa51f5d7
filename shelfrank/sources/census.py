"""Parser for headerless, comma-separated census files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, split

from shelfrank.functions import sql
from shelfrank.functions.numbers import parse_integer
from shelfrank.functions.text import UNKNOWN
from shelfrank.operators.rows import with_columns_evaluated_once
from shelfrank.sources.lines import BLANK, HEADER, OK, ParsedLines

# Census field names and types, in file order.
CENSUS_SCHEMA = {
    "age": "int",
    "workclass": "string",
    "fnlwgt": "int",
    "education": "string",
    "education_num": "int",
    "marital_status": "string",
    "occupation": "string",
    "relationship": "string",
    "race": "string",
    "gender": "string",
    "capital_gain": "int",
    "capital_loss": "int",
    "hours_per_week": "int",
    "native_country": "string",
    "income_bracket": "string",
}


def parse_census_lines(lines: DataFrame, null_token: str = UNKNOWN) -> ParsedLines:
    """Parse census lines into trimmed, typed columns; empty fields and ``null_token`` are null.

    Header lines, which start with '|', and blank lines are skipped. If the input has no
    ``is_train`` column, it is set to false for files named ``*.test`` and true for all others.
    """
    if "is_train" not in lines.columns:
        lines = lines.withColumn("is_train", ~col("file_name").endswith(".test"))
    split_df = with_columns_evaluated_once(lines, {"fields": split("line", ",")})
    string_exprs = {
        name: sql.trim_or_default(f"get(fields, {index})", null_token)
        for index, name in enumerate(CENSUS_SCHEMA)
    }
    int_columns = [
        name for name, data_type in CENSUS_SCHEMA.items() if data_type == "int"
    ]
    fields = {name: F.expr(expr) for name, expr in string_exprs.items()}
    fields |= {name: parse_integer(fields[name], "int") for name in int_columns}
    typed_df = with_columns_evaluated_once(split_df, fields)
    has_invalid_int = " OR ".join(
        f"({name} IS NULL AND {string_exprs[name]} IS NOT NULL)" for name in int_columns
    )
    status_expr = f"""CASE
        WHEN trim(line) = '' THEN '{BLANK}'
        WHEN startswith(line, '|') THEN '{HEADER}'
        WHEN size(fields) != {len(CENSUS_SCHEMA)} THEN 'field_count'
        WHEN {has_invalid_int} THEN 'bad_number'
        ELSE '{OK}' END"""
    return ParsedLines(
        typed_df.withColumn("verdict", F.expr(status_expr)).drop("fields")
    )
