"""Tests for random walks against reference transition probabilities."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from shelfrank.recall.walks import RandomWalks
from shelfrank.session import session_settings
from shelfrank.storage import create_local_df
from tests.support import LARGE_DATA_SETTINGS, collect_sorted_rows

GRAPH = {
    1: {2: 3.0, 3: 1.0},
    2: {1: 1.0, 2: 0.5, 3: 2.0, 4: 1.5},
    3: {1: 0.1, 2: 5.0, 5: 0.4},
    4: {2: 1.0},
}


def make_edges_df(spark, rows):
    return create_local_df(spark, rows, "src bigint, dst bigint, weight double")


def make_edge_rows():
    return [
        (src, dst, weight)
        for src, targets in GRAPH.items()
        for dst, weight in targets.items()
    ]


def reference_transition_probabilities(previous, node, p, q):
    def bias(target):
        if previous is None:
            return 1
        return (
            1 / p if target == previous else 1 if target in GRAPH[previous] else 1 / q
        )

    weights = {target: weight * bias(target) for target, weight in GRAPH[node].items()}
    return {
        target: weight / sum(weights.values()) for target, weight in weights.items()
    }


@pytest.mark.parametrize(("p", "q"), [(2, 0.5), (0.25, 3), (1, 1)])
def test_transitions_match_second_order_probabilities(spark, p, q):
    paths = (
        RandomWalks(p, q, n_walks=5_000, length=4)
        .paths(make_edges_df(spark, make_edge_rows()))
        .collect()
    )
    assert len(paths) == 5 * 5_000
    transitions = defaultdict(Counter)
    for start, _, path in paths:
        assert path[0] == start
        assert len(path) == 4 or path[-1] not in GRAPH
        for previous, (node, target) in zip(
            [None, *path], pairwise(path), strict=False
        ):
            transitions[previous, node][target] += 1
    for (previous, node), counts in transitions.items():
        probs = reference_transition_probabilities(previous, node, p, q)
        n = counts.total()
        assert set(counts) <= set(probs)
        for target, prob in probs.items():
            assert (
                abs(counts[target] - n * prob)
                <= 4.5 * math.sqrt(n * prob * (1 - prob)) + 1
            )


def test_walks_are_independent_of_edge_representation_and_query_plan(spark):
    walks = RandomWalks(n_walks=20, length=3)
    expected = collect_sorted_rows(walks.steps(make_edges_df(spark, make_edge_rows())))
    split_edges = [
        (src, dst, weight / 2) for src, dst, weight in reversed(make_edge_rows())
    ] * 2
    invalid_edges = [
        (1, 9, None),
        (1, 9, 0.0),
        (9, 1, -1.0),
        (4, 9, math.inf),
        (4, 9, math.nan),
    ]
    with session_settings(spark, LARGE_DATA_SETTINGS):
        assert (
            collect_sorted_rows(
                walks.steps(make_edges_df(spark, split_edges + invalid_edges))
            )
            == expected
        )


def test_undirected_walks_traverse_edges_in_both_directions(spark):
    paths_df = RandomWalks(n_walks=1, length=3, directed=False).paths(
        make_edges_df(spark, [(1, 2, 1.0)])
    )
    assert collect_sorted_rows(paths_df) == [(1, 1, [1, 2, 1]), (2, 1, [2, 1, 2])]


def test_walks_through_hub_node_do_not_explode_its_edges(spark):
    n_spokes = 30_000
    edges_df = spark.range(1, n_spokes + 1).selectExpr(
        "stack(2, 0L, id, id, 0L) AS (src, dst)", "1D AS weight"
    )
    counts_df = (
        RandomWalks(n_walks=1, length=3)
        .paths(edges_df)
        .selectExpr("count(*)", "count(DISTINCT path[2])")
    )
    assert tuple(counts_df.first()) == (
        n_spokes + 1,
        pytest.approx(n_spokes * (1 - 1 / math.e), rel=0.02),
    )


def test_parameters_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        RandomWalks(q=0)
