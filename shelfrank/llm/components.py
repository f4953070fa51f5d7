"""Distributed connected components using star contraction (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shelfrank.operators.skew import skew_aware_join
from shelfrank.storage import checkpoint, materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, root) for each node, given (node, parent) edges with ``parent < node``.

    The root is the smallest node id in the component. Iterations never increase the edge count,
    compute minima by partial aggregation and split hot join keys, so a giant component does not
    produce an oversized task.
    """
    edges_df = checkpoint(edges_df.distinct())
    while True:
        edges_df = checkpoint(_contract_edges(edges_df))
        if edges_df.filter("moved").count() == 0:
            break
    roots_df = edges_df.selectExpr("parent AS node", "parent AS root").distinct()
    return edges_df.selectExpr("node", "parent AS root").union(roots_df)


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    """Link each node's parents to its smallest parent, then do one step of pointer jumping."""
    min_parents = materialize(
        edges_df.groupBy("node").agg(F.min("parent").alias("least"))
    )
    relinked_df = skew_aware_join(edges_df, min_parents, ["node"], "inner").selectExpr(
        "if(parent = least, node, parent) AS node",
        "least AS parent",
        "parent != least AS moved",
    )
    grandparents = min_parents.view(min_parents.frame.toDF("parent", "grandparent"))
    return (
        skew_aware_join(relinked_df, grandparents, ["parent"])
        .groupBy("node", expr("nvl(grandparent, parent) AS parent"))
        .agg(expr("bool_or(moved OR grandparent IS NOT NULL) AS moved"))
    )
