"""Tests for the bytes that Swing queries shuffle per pair of users sharing an item."""

import pytest

from shelfrank.plans import recall
from shelfrank.recall import swing
from shelfrank.storage import measure_size

QUERIES = [
    recall.swing_top_neighbours,
    recall.swing_similarity,
    recall.evaluate_recommender,
    recall.swing_recommendations,
    recall.recall_and_rank_job,
    recall.swing_capped_users,
]


class PairCandidatesCaptured(Exception):
    """Aborts a query before it shuffles the pair candidates, exposing them in ``args``."""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("ratings")
    spark.range(800, numPartitions=1).selectExpr(
        "id AS line_no",
        "id DIV 8 AS user_id",
        "id % 8 AS item_id",
        "3D AS rating",
        "id AS epoch_s",
    ).write.parquet(f"{path}/ratings.parquet")
    return str(path)


@pytest.mark.parametrize("query", QUERIES)
def test_shuffle_bytes_per_user_pair_are_bounded(spark, folder, monkeypatch, query):
    def capture_candidates(candidates):
        raise PairCandidatesCaptured(*candidates)

    monkeypatch.setattr(swing, "_shared_items", capture_candidates)
    with pytest.raises(PairCandidatesCaptured) as exc_info:
        query(spark, folder)
    [candidates] = exc_info.value.args
    assert 0 < measure_size(candidates.rows).n_bytes < 20 * candidates.n_meetings
