"""Schemas and reader for the Parquet tables in a data directory.

``line_no`` gives the arrival order of rows. It is unique within a table but may have gaps.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.census import CENSUS_SCHEMA
from shelfrank.sources.click_schema import LAST_ACTION_FIELDS, SHARD_TYPES


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


_RAW_LINES_SCHEMA = "line_no bigint, file_name string, line string"
_LOG_TYPES = (
    SHARD_TYPES
    | {"log_date": "date"}
    | dict.fromkeys(LAST_ACTION_FIELDS, "timestamp_ntz")
)
_BASKET_SCHEMA = "create_date string, order_week string, category_list string"

SCHEMAS = {
    "impression_log": f"line_no bigint, {to_ddl(_LOG_TYPES)}",
    "impression_lines": _RAW_LINES_SCHEMA,
    "category_codes": "line_no bigint, code string",
    "ratings": "line_no bigint, user_id bigint, item_id bigint, rating double, epoch_s bigint",
    "rating_lines": _RAW_LINES_SCHEMA,
    "item_edges": "src bigint, dst bigint, weight double",
    "item_vectors": "item_id bigint, vector array<float>",
    "week_baskets": f"user_id string, {_BASKET_SCHEMA}",
    "order_baskets": f"user_id string, order_name string, {_BASKET_SCHEMA}",
    "census_records": f"line_no bigint, is_train boolean, {to_ddl(CENSUS_SCHEMA)}",
    "census_lines": _RAW_LINES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
