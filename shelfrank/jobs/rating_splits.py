"""Split a raw ratings dump into training, validation and test files."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit, to_date

from shelfrank.features.ratings import fit_id_maps, with_dense_ids
from shelfrank.functions.times import from_epoch
from shelfrank.jobs.reporting import report
from shelfrank.operators.interactions import (
    compute_interaction_stats,
    temporal_split,
    with_validation_split,
)
from shelfrank.operators.rows import union_all
from shelfrank.session import run_actions_concurrently
from shelfrank.sources.ratings import (
    DUMP_FORMAT,
    SPLITS,
    parse_rating_lines,
    write_rating_splits,
)
from shelfrank.storage import checkpoint

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RatingSplits:
    """The output ``rows``, labelled by ``split``, with overall and per-split ``statistics``."""

    rows: DataFrame
    statistics: list[Row]


def split_ratings(
    lines_df: DataFrame, output_prefix: str, quarantine_path: str
) -> RatingSplits:
    """Assign dense user and item ids, split each user's ratings by time, and write the splits."""
    spark = lines_df.sparkSession
    ratings_df = (
        parse_rating_lines(lines_df, DUMP_FORMAT).stored().quarantine(quarantine_path)
    )
    id_maps, split_df = run_actions_concurrently(
        spark, lambda: fit_id_maps(ratings_df), lambda: temporal_split(ratings_df)
    )
    indexed_df = checkpoint(with_dense_ids(with_validation_split(split_df), id_maps))
    write_rating_splits(indexed_df, output_prefix)

    scoped_dfs = [
        ratings_df.withColumn("scope", lit("all")),
        indexed_df.withColumnRenamed("split", "scope"),
    ]
    stats_df = compute_interaction_stats(
        union_all(scoped_dfs, fill_missing=True), ["all", *SPLITS]
    )
    date_columns = {
        "first_date": to_date(from_epoch("min_epoch_s")),
        "last_date": to_date(from_epoch("max_epoch_s")),
    }
    statistics = report(
        logger,
        "ratings",
        stats_df.withColumns(date_columns).drop("min_epoch_s", "max_epoch_s"),
    )
    output_columns = ["line_no", "user_idx", "item_idx", "rating", "is_train", "split"]
    return RatingSplits(indexed_df.select(output_columns), statistics)
