"""Generate recommendations from item2vec embeddings trained on a raw ratings dump."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from shelfrank.evaluation.top_n import evaluate_recommendations, with_hits
from shelfrank.jobs.reporting import report
from shelfrank.operators.interactions import split_train_test_last_k
from shelfrank.recall.embedding import SkipGram, history_sentences
from shelfrank.recall.neighbours import approximate_nearest_items, nearest_items
from shelfrank.recall.recommend import recommend
from shelfrank.sources.ratings import DUMP_FORMAT, parse_rating_lines
from shelfrank.storage import checkpoint

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Item2VecRun:
    """Job results. ``recommendations`` has columns (user_id, rank, item_id, score, hit)."""

    recommendations: DataFrame
    vectors: DataFrame
    metrics: Row


def run_item2vec(
    lines_df: DataFrame,
    quarantine_path: str,
    skip_gram: SkipGram | None = None,
    k: int = 5,
    approximate: bool = False,
) -> Item2VecRun:
    """Hold out each user's last ``k`` ratings, train on the rest and recommend ``k`` items.

    ``approximate`` enables approximate nearest neighbour search, for very large catalogues.
    """
    skip_gram = skip_gram or SkipGram()
    ratings_df = (
        parse_rating_lines(lines_df, DUMP_FORMAT).stored().quarantine(quarantine_path)
    )
    train_df, test_df = split_train_test_last_k(ratings_df, k)
    embeddings_df = skip_gram.fit(history_sentences(train_df, skip_gram.window))
    find_neighbours = approximate_nearest_items if approximate else nearest_items
    neighbours_df = find_neighbours(embeddings_df, skip_gram.size, k)
    recommendations_df = checkpoint(recommend(train_df, neighbours_df, k, digits=None))
    metrics_df = evaluate_recommendations(recommendations_df, train_df, test_df, k)
    [metrics] = report(logger, f"recommendations at {k}", metrics_df)
    return Item2VecRun(with_hits(recommendations_df, test_df), embeddings_df, metrics)
