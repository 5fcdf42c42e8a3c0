"""Multi-source shortest paths on a weighted graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from kickstand.operators.adjacency import Adjacency
from kickstand.storage.scratch import materialize_with_metrics

_HOPS_PER_CYCLE = 4


def find_shortest_paths(
    nodes: DataFrame, edges: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return ``(node, cost, n_links)`` for each node reachable via ``(src, dst, weight)`` edges.

    Ties in cost are broken by fewest edges. Weights must be non-negative. Each iteration extends
    only the paths improved by the previous one, until no path improves.
    """
    # Zero-weight self-loops keep each node's current best path as a candidate in the aggregation.
    self_loops = nodes.selectExpr("node AS src", "node AS dst", "0L AS weight")
    graph = Adjacency(edges.select(self_loops.columns).union(self_loops))
    paths = sources.selectExpr("node", "0L AS cost", "0 AS n_links", "true AS is_new")
    while True:
        for _ in range(_HOPS_PER_CYCLE):
            paths = _relax_edges(graph, paths)
        paths, metrics = materialize_with_metrics(paths, n_new=count_if("is_new"))
        if not metrics["n_new"]:
            return paths.drop("is_new")


def _relax_edges(graph: Adjacency, paths: DataFrame) -> DataFrame:
    path = "(cost + weight AS cost, n_links + int(src != dst) AS n_links, src != dst AS is_new)"
    return (
        graph.follow(paths)
        .filter("is_new OR src = dst")
        .groupBy("dst")
        .agg(expr(f"min({path}) AS best"))
        .selectExpr("dst AS node", "best.*")
    )
