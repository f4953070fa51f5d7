"""Two-stage recommender: Swing candidate retrieval, then factorization machine ranking."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from shelfrank.evaluation.top_n import evaluate_recommendations
from shelfrank.jobs.reporting import report
from shelfrank.operators.interactions import is_rated, split_train_test_last_k
from shelfrank.operators.windows import with_rank
from shelfrank.ranking.factorization import FactorizationMachine
from shelfrank.recall.recommend import best_by_score, unseen_candidates
from shelfrank.recall.swing import Swing
from shelfrank.session import run_actions_concurrently
from shelfrank.storage import checkpoint

logger = logging.getLogger(__name__)


def recall_and_rank(log: DataFrame, path: str, k: int = 5) -> DataFrame:
    """Overwrite the table at ``path`` with each user's top ``k`` items.

    Returns all candidates as (user_id, item_id, score, prediction, rank). Each user's last ``k``
    interactions are held out from both stages and used only to evaluate the two rankings.
    """
    train_df, test_df = split_train_test_last_k(log, k)
    candidates_df, (model, _) = run_actions_concurrently(
        log.sparkSession,
        lambda: checkpoint(
            unseen_candidates(train_df, Swing().neighbours(train_df, k))
        ),
        lambda: FactorizationMachine().fit(train_df.filter(is_rated())),
    )
    order_by = [desc("prediction"), "item_id"]
    ranked_df = with_rank(
        model.predict(candidates_df), ["user_id"], order_by, keys_of=candidates_df
    )
    ranked_df = checkpoint(
        ranked_df.withColumn("rank", col("rank").cast("int")).drop("group_size")
    )
    top_k_df = ranked_df.filter(col("rank") <= k)
    top_k_df.write.parquet(path, mode="overwrite")
    for sort_col, recommendations_df in (
        ("score", best_by_score(candidates_df, k)),
        ("prediction", top_k_df),
    ):
        report(
            logger,
            f"ranked by {sort_col}",
            evaluate_recommendations(recommendations_df, train_df, test_df, k),
        )
    return ranked_df
