"""Spanning forests and connected components by iterative graph contraction.

In each iteration, components point to a neighbour chosen by aggregation, so high-degree nodes do
not cause skew. The pointers are resolved to their roots, and the edges are rewritten between roots.
This repeats until no edges remain; the number of iterations is logarithmic in the number of nodes.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.sources.scratch import Scratch, materialize


def spanning_forest(edges: DataFrame, endpoints: Sequence[str], cost: str) -> DataFrame:
    """Return the edges of the minimum spanning forest, using Boruvka's algorithm.

    ``cost`` is a SQL expression. Ties are broken by the two ``endpoints`` columns.
    """
    attribute_columns = [name for name in edges.columns if name not in endpoints]
    edge_sql = f"struct({cost} AS _cost, {', '.join([*endpoints, *attribute_columns])}) AS edge"
    with Scratch(edges.sparkSession) as scratch:
        remaining = scratch.save(_normalize_edges(edges, *endpoints, edge_sql))
        forest_edges = [remaining.select("edge").filter("false")]
        while not remaining.isEmpty():
            cheapest_edges = scratch.save(
                remaining.selectExpr(
                    "stack(2, low, high, high, low) AS (node, root)", "edge"
                )
                .groupBy("node")
                .agg(F.expr("min(struct(edge, root)) AS best"))
                # If two components select the same edge, only the larger id points to the other.
                .groupBy("best.edge")
                .agg(F.max("node").alias("node"), F.min("best.root").alias("root"))
            )
            forest_edges.append(cheapest_edges.select("edge"))
            roots = _resolve_roots(cheapest_edges.select("node", "root"), scratch)
            grouped = _contract_edges(remaining, roots, "edge").groupBy("low", "high")
            remaining = scratch.save(
                grouped.agg(F.min("edge").alias("edge")), replacing=remaining
            )
        forest = reduce(DataFrame.unionByName, forest_edges).select("edge.*")
        return materialize(forest.select(*edges.columns))


def connected_components(edges: DataFrame, endpoints: Sequence[str]) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Nodes that are their own root are omitted.
    """
    with Scratch(edges.sparkSession) as scratch:
        remaining = scratch.save(_normalize_edges(edges, *endpoints))
        levels = []
        while not remaining.isEmpty():
            pointers = remaining.groupBy(F.col("high").alias("node")).agg(
                F.min("low").alias("root")
            )
            levels.append(_resolve_roots(scratch.save(pointers), scratch))
            remaining = scratch.save(
                _contract_edges(remaining, levels[-1]).distinct(), replacing=remaining
            )
        labels = (
            levels.pop()
            if levels
            else remaining.selectExpr("high AS node", "low AS root")
        )
        while levels:
            labels = (
                _advance_pointers(levels.pop(), labels)
                .drop("moved")
                .unionByName(labels)
            )
            labels = scratch.save(labels) if levels else labels
        return materialize(labels)


def _normalize_edges(
    edges: DataFrame, src: str, dst: str, *extra_columns: str
) -> DataFrame:
    """Order each edge's endpoints as ``low`` and ``high``, and drop self-loops."""
    endpoints = f"least({src}, {dst}) AS low", f"greatest({src}, {dst}) AS high"
    return edges.selectExpr(*endpoints, *extra_columns).filter("low < high")


def _contract_edges(
    edges: DataFrame, roots: DataFrame, *extra_columns: str
) -> DataFrame:
    for side in ("high", "low"):
        edges = edges.join(
            roots.selectExpr(f"node AS {side}", f"root AS {side}_root"), side, "left"
        )
    return _normalize_edges(
        edges, "coalesce(low_root, low)", "coalesce(high_root, high)", *extra_columns
    )


def _advance_pointers(pointers: DataFrame, parents: DataFrame) -> DataFrame:
    """Advance each pointer to its target's parent, if any, and flag updates in ``moved``."""
    joined = pointers.join(
        parents.selectExpr("node AS root", "root AS onward"), "root", "left"
    )
    return joined.selectExpr(
        "node", "coalesce(onward, root) AS root", "onward IS NOT NULL AS moved"
    )


def _resolve_roots(pointers: DataFrame, scratch: Scratch) -> DataFrame:
    """Apply pointer jumping until every node in the forest points to its root."""
    while True:
        pointers = scratch.save(
            _advance_pointers(pointers, pointers), replacing=pointers
        )
        if pointers.filter("moved").isEmpty():
            return pointers.drop("moved")
