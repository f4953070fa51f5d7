"""Second-order biased random walks over an edge table (Grover and Leskovec, 2016).

Walks never load a full adjacency list, which for a hub could be a large part of the graph.
Each step uses rejection sampling: it draws a few *proposals* in proportion to edge weight, each
looked up with one equi-join, and moves to the first one accepted under the second-order bias.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log1p, when

from shelfrank.functions import sql
from shelfrank.functions.draws import DEFAULT_SEED, uniform
from shelfrank.functions.numbers import is_finite
from shelfrank.operators.skew import LookupTable, skew_aware_join
from shelfrank.operators.windows import with_running_totals
from shelfrank.session import get_shuffle_partitions
from shelfrank.storage import SizedTable, checkpoint, materialize

# Probabilities use fixed-point units of 2**-48, so a node's edge intervals have no gaps or
# overlaps regardless of summation order.
_PROBABILITY_UNITS = 2**48
_STEPS_PER_CHECKPOINT = 5
_WALKS_PER_TASK = 50_000
_WALK_KEY_COLUMNS = ("start_node", "walk_no")


def merge_edges(edges: DataFrame, directed: bool = True) -> DataFrame:
    """Return one row per (src, dst), with the sum of its finite, positive weights."""
    valid_edges = edges.filter(is_finite("weight") & (col("weight") > 0)).select(
        "src", "dst", "weight"
    )
    if not directed:
        valid_edges = valid_edges.union(
            valid_edges.filter("src != dst").select("dst", "src", "weight")
        )
    return valid_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def transition_probabilities(edges: DataFrame, directed: bool = True) -> DataFrame:
    """Return each merged edge's ``probability`` given src, and its ``cumulative`` in dst order."""
    merged = checkpoint(merge_edges(edges, directed))
    return with_running_totals(merged, ["src"], ["dst"], ["weight"]).selectExpr(
        "src",
        "dst",
        "weight",
        "weight / total_weight AS probability",
        "running_weight / total_weight AS cumulative",
    )


@dataclass(frozen=True)
class RandomWalks:
    """Generate ``n_walks`` walks of ``length`` nodes per node, ending early only at dead ends.

    After moving from t to v, the weight of an edge (v, x) is multiplied by ``1/p`` if x is t,
    by 1 if an edge leads from t to x, and by ``1/q`` otherwise. The expected number of proposals
    per step is the ratio of the largest of these factors to the smallest.
    """

    p: float = 2.0
    q: float = 0.5
    n_walks: int = 5
    length: int = 10
    directed: bool = True
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if min(self.p, self.q, self.n_walks, self.length) <= 0:
            raise ValueError("p, q, n_walks and length must be positive")

    def steps(self, edges: DataFrame) -> DataFrame:
        """Return one row (start_node, walk_no, step, node) per step of each walk."""
        return self.paths(edges).selectExpr(
            *_WALK_KEY_COLUMNS, "posexplode(path) AS (step, node)"
        )

    def paths(self, edges: DataFrame) -> DataFrame:
        """Return one row (start_node, walk_no, path) per walk."""
        graph = _GraphTables.build(merge_edges(edges, self.directed))
        n_partitions = get_shuffle_partitions(
            edges.sparkSession, graph.nodes.n_rows * self.n_walks / _WALKS_PER_TASK
        )
        walks = graph.nodes.frame.selectExpr(
            "node AS start_node",
            f"explode(sequence(1, {self.n_walks})) AS walk_no",
            "array(node) AS path",
            "degree",
        ).repartition(n_partitions, *_WALK_KEY_COLUMNS)
        # A shuffle join first scans its input for hot keys, so that input must be checkpointed.
        checkpoint_interval = (
            _STEPS_PER_CHECKPOINT if graph.slots.table.fits_broadcast else 1
        )
        for step in range(1, self.length):
            walks = self._move(walks, graph, step)
            if step % checkpoint_interval == 0:
                walks = checkpoint(walks)
        return walks.drop("degree")

    def _move(self, walks: DataFrame, graph: _GraphTables, step: int) -> DataFrame:
        biases = (1 / self.p, 1.0, 1 / self.q) if step > 1 else (1.0,)
        min_bias, max_bias = min(biases), max(biases)
        trials = walks.withColumn(
            "last_trial", self._last_trial(step, min_bias / max_bias)
        ).selectExpr(
            "*",
            "explode(sequence(0, last_trial)) AS trial",
            "element_at(path, -1) AS src",
            "try_element_at(path, -2) AS previous",
        )
        with_draw = trials.withColumn("draw", self._uniform("proposal", step, "trial"))
        with_slot = with_draw.selectExpr("*", "floor(draw * degree) AS slot")
        proposals = graph.slots.attach(with_slot).filter(
            "degree = 0 OR (draw >= low AND draw < high)"
        )
        if min_bias < max_bias:
            if not graph.links.table.fits_broadcast:
                proposals = checkpoint(proposals)
            proposals = graph.links.attach(proposals)
            bias = expr(
                f"CASE WHEN dst = previous THEN {sql.double_literal(1 / self.p)}"
                f" WHEN linked THEN 1 ELSE {sql.double_literal(1 / self.q)} END"
            )
            threshold = (
                self._uniform("height", step, "trial") * (max_bias - min_bias)
                + min_bias
            )
            proposals = proposals.filter(
                expr("trial = last_trial") | (threshold < bias)
            )
        transitions = proposals.groupBy(*_WALK_KEY_COLUMNS, "path").agg(
            expr("min_by(dst, trial) AS dst"),
            expr("min_by(dst_degree, trial) AS degree"),
        )
        return transitions.selectExpr(
            *_WALK_KEY_COLUMNS,
            "nvl2(dst, array_append(path, dst), path) AS path",
            "nvl(degree, 0) AS degree",
        )

    def _last_trial(self, step: int, min_accept_prob: float) -> Column:
        """Sample the index of the first unconditionally accepted trial; later ones are not needed.

        A trial is accepted if a uniform threshold is below its bias, so a threshold below the
        minimum bias always accepts. Sampling this geometric waiting time up front avoids retries.
        """
        if min_accept_prob == 1:
            return lit(0)
        waiting_time = log1p(-self._uniform("wait", step)) / math.log1p(
            -min_accept_prob
        )
        return when(col("degree") > 0, waiting_time.cast("int")).otherwise(0)

    def _uniform(self, stream: str, step: int, *keys: str) -> Column:
        return uniform(f"{stream}-{step}", self.seed, *_WALK_KEY_COLUMNS, *keys)


@dataclass(frozen=True)
class _GraphTables:
    """Lookup tables for sampling random walks.

    Each edge covers the interval [low, high) of its source's cumulative distribution. The unit
    range is split into ``degree`` equal buckets, and ``slots`` has one row per edge and bucket
    that overlap, so a draw joins to about two rows regardless of the node's degree.
    """

    nodes: SizedTable
    slots: LookupTable
    links: LookupTable

    @classmethod
    def build(cls, merged_edges: DataFrame) -> _GraphTables:
        edge_table = materialize(merged_edges)
        edges = edge_table.frame
        endpoints = edges.selectExpr(
            "stack(2, src, weight, dst, NULL) AS (node, weight)"
        )
        nodes = materialize(
            endpoints.groupBy("node").agg(
                expr("count(weight) AS degree"), expr("sum(weight) AS total")
            )
        )
        sources = nodes.view(nodes.frame.toDF("src", "degree", "total"))
        targets = nodes.view(
            nodes.frame.selectExpr("node AS dst", "degree AS dst_degree")
        )
        enriched_edges = skew_aware_join(
            skew_aware_join(edges, sources, ["src"]), targets, ["dst"], keys_of=edges
        )
        units_expr = (
            f"greatest(ceil(weight / total * {_PROBABILITY_UNITS}), 1) AS units"
        )
        intervals = with_running_totals(
            checkpoint(enriched_edges.selectExpr("*", units_expr)),
            ["src"],
            ["dst"],
            ["units"],
        ).selectExpr(
            "*",
            "(running_units - units) / total_units AS low",
            "running_units / total_units AS high",
        )
        slot_expr = (
            "explode(sequence(floor(low * degree), floor(high * degree))) AS slot"
        )
        slots = materialize(
            intervals.selectExpr("src", slot_expr, "low", "high", "dst", "dst_degree")
        )
        links = edge_table.view(
            edges.selectExpr("src AS previous", "dst", "true AS linked")
        )
        return cls(
            nodes,
            LookupTable.build(slots, ["src", "slot"]),
            LookupTable.build(links, ["previous", "dst"]),
        )
