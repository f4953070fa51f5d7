"""Related-item and recommendation queries based on co-occurrence, embeddings and the item graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.evaluation.top_n import evaluate_recommendations, with_hits
from shelfrank.features.embeddings import with_embeddings
from shelfrank.jobs.item2vec import run_item2vec
from shelfrank.jobs.two_stage import recall_and_rank
from shelfrank.operators.interactions import (
    compute_item_popularity,
    split_train_test_last_k,
)
from shelfrank.plans.ratings import read_dump_lines, read_rating_log
from shelfrank.recall import walks
from shelfrank.recall.embedding import SkipGram, history_sentences, walk_sentences
from shelfrank.recall.neighbours import approximate_nearest_items, nearest_items
from shelfrank.recall.recommend import recommend
from shelfrank.recall.swing import Swing
from shelfrank.sources.tables import read_table
from shelfrank.storage import new_scratch_path

VECTOR_SIZE = 64


def swing_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Swing score of every item pair shared by at least two users."""
    return Swing().similarity(read_rating_log(spark, sf_dir))


def swing_top_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's top five neighbours by Swing score."""
    return Swing().neighbours(read_rating_log(spark, sf_dir))


def swing_capped_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return Swing neighbours for very large logs, capping user pairing at 100 users per item.

    The contribution of more popular items is computed from sums over user profiles, so the
    lower cap does not reduce accuracy.
    """
    return Swing(max_paired_users=100).neighbours(read_rating_log(spark, sf_dir))


def user_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return user pairs with at least two items in common, along with the shared items."""
    return Swing().user_overlap(read_rating_log(spark, sf_dir))


def swing_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five unseen items per user with Swing, flagging hits in their last five rows."""
    train, test = split_train_test_last_k(read_rating_log(spark, sf_dir))
    return with_hits(recommend(train, Swing().neighbours(train)), test)


def evaluate_recommender(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision, recall, coverage and popularity for the Swing recommendations."""
    train, test = split_train_test_last_k(read_rating_log(spark, sf_dir))
    return evaluate_recommendations(
        recommend(train, Swing().neighbours(train)), train, test
    )


def recall_and_rank_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each user's Swing candidates by the rating a factorization machine predicts."""
    return recall_and_rank(
        read_rating_log(spark, sf_dir), new_scratch_path(spark, "recommendations")
    )


def similar_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's five nearest neighbours by exact cosine similarity."""
    neighbours = nearest_items(read_table(spark, sf_dir, "item_vectors"), VECTOR_SIZE)
    return neighbours.withColumnRenamed("score", "cosine")


def approximate_similar_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's five approximate nearest neighbours from nearby k-means clusters."""
    neighbours = approximate_nearest_items(
        read_table(spark, sf_dir, "item_vectors"), VECTOR_SIZE
    )
    return neighbours.withColumnRenamed("score", "cosine")


def vector_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five unseen items per user by embedding similarity to the items they have seen."""
    neighbours = nearest_items(read_table(spark, sf_dir, "item_vectors"), VECTOR_SIZE)
    return recommend(read_rating_log(spark, sf_dir), neighbours)


def embedding_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct edge with its source and destination embeddings concatenated."""
    edges = read_table(spark, sf_dir, "item_edges").select("src", "dst").distinct()
    vectors = read_table(spark, sf_dir, "item_vectors")
    return with_embeddings(edges, ["src", "dst"], vectors, VECTOR_SIZE)


def item2vec_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train an embedding for every item from the item sequences in user histories."""
    ratings = read_rating_log(spark, sf_dir)
    return compute_item_popularity(ratings).join(
        SkipGram(VECTOR_SIZE).fit(history_sentences(ratings)), "item_id"
    )


def item2vec_recommend_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train item2vec on the dumps and recommend five unseen items per user, flagging test hits."""
    result = run_item2vec(
        read_dump_lines(spark, sf_dir), new_scratch_path(spark, "quarantine")
    )
    return result.recommendations


def item2vec_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate item2vec with the same metrics and split as :func:`evaluate_recommender`.

    Uses approximate nearest neighbour search to avoid work quadratic in the catalogue size.
    """
    train, test = split_train_test_last_k(read_rating_log(spark, sf_dir))
    vectors = SkipGram(VECTOR_SIZE).fit(history_sentences(train))
    neighbours = approximate_nearest_items(vectors, VECTOR_SIZE)
    return evaluate_recommendations(recommend(train, neighbours), train, test)


def transition_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each node's transition probabilities and their cumulative sums."""
    return walks.transition_probabilities(read_table(spark, sf_dir, "item_edges"))


def node2vec_walks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate five biased random walks of ten nodes from every node of the item graph."""
    return walks.RandomWalks().steps(read_table(spark, sf_dir, "item_edges"))


def node2vec_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train an embedding for every node from biased random walks."""
    paths = walks.RandomWalks().paths(read_table(spark, sf_dir, "item_edges"))
    return SkipGram(VECTOR_SIZE).fit(walk_sentences(paths)).toDF("node", "vector")
