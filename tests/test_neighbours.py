"""Tests for nearest-neighbour search and learned item embeddings."""

import numpy as np
import pytest
from shelfrank.plans import recall
from shelfrank.storage import create_local_df
from tests.support import get_data_folder


def make_vectors_df(spark, matrix):
    return create_local_df(
        spark,
        enumerate(np.asarray(matrix).tolist()),
        "item_id bigint, vector array<double>",
    )


def cosine_similarity_matrix(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def test_adjacent_nodes_have_similar_embeddings(spark):
    folder = get_data_folder("sf0.01")
    nodes, vectors = map(
        np.array,
        zip(*sorted(recall.node2vec_vectors(spark, folder).collect()), strict=True),
    )
    edges_pdf = (
        recall.transition_probabilities(spark, folder).where("src != dst").toPandas()
    )
    similarity = cosine_similarity_matrix(vectors - vectors.mean(axis=0))
    edge_similarity = similarity[
        nodes.searchsorted(edges_pdf.src), nodes.searchsorted(edges_pdf.dst)
    ]
    assert edge_similarity.mean() > similarity.mean() + 0.2
