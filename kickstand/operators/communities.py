"""Modularity-based community detection using a synchronous variant of the Louvain method."""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from kickstand.operators.adjacency import Adjacency
from kickstand.operators.lookup import Lookup
from kickstand.operators.skew import materialize_sized
from kickstand.storage.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

# If all nodes moved at once, neighbours would keep swapping communities.
_MOVE_FRACTION = 0.75
# Modularity differences below this tolerance are treated as rounding error.
_EPSILON = 1e-12


def find_communities(edges: DataFrame) -> DataFrame:
    """Return ``(node, community)`` for each node of the undirected ``(src, dst, weight)`` edges.

    Nodes move to the neighbouring community with the largest modularity gain. Once modularity stops
    improving, each community is contracted into a single node. This repeats until nothing merges.
    """
    graph = _build_graph(
        edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "weight")
    )
    total_weight = graph.loops.agg(F.sum("degree")).first()[0]
    membership = graph.loops.selectExpr("src AS node", "src AS community")
    while total_weight:
        with graph.held_by_destination():
            state = _optimize_modularity(graph, total_weight)
        if state is None:
            break
        community_lookup = Lookup(state.select("node", "community"), "node")
        membership = relabel(membership, community_lookup, "community")
        graph = _build_graph(relabel(graph.links, community_lookup, "src", "dst"))
    return membership


def relabel(df: DataFrame, community_lookup: Lookup, *columns: str) -> DataFrame:
    """Replace the node ids in ``columns`` with their community ids."""
    for column in columns:
        labelled = community_lookup.attach(df, column, prefix="_")
        df = labelled.withColumn(column, col("_community")).drop("_community")
    return df


def _build_graph(directed_edges: DataFrame) -> Adjacency:
    """Sum parallel edges, give every node a self-loop and add the weighted ``degree`` of ``dst``."""
    edges, size_bytes = materialize_sized(
        directed_edges.selectExpr(
            "src", "stack(2, dst, weight, src, 0L) AS (dst, weight)"
        )
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
    degrees = edges.groupBy("src").agg(F.sum("weight").cast("double").alias("degree"))
    return Adjacency(Lookup(degrees, "src", size_bound=size_bytes).attach(edges, "dst"))


def _optimize_modularity(graph: Adjacency, total_weight: float) -> DataFrame | None:
    """Run local move passes while modularity improves. Return None if no move improves it.

    Individually beneficial moves can cancel out when applied together. If the first pass does not
    help, it is retried with ever fewer nodes, down to the single node with the highest gain, whose
    move is guaranteed to improve modularity.
    """
    singletons = graph.loops.selectExpr("src AS node", "src AS community", "degree")
    state = singletons
    best_state = None
    best_fit = 0.0
    retry_fraction = 1.0
    tolerance = _EPSILON * total_weight
    # Moving only toward higher-degree nodes prevents swaps, so all nodes may move in the first pass.
    is_move_allowed = expr("volume > degree OR (volume = degree AND community > dst)")
    for iteration in count():
        next_state, metrics = materialize_with_metrics(
            _run_local_move_pass(graph, state, total_weight, is_move_allowed),
            fit=F.sum("fit"),
            gain=F.max("gain"),
            keenest=expr("max_by(node, (gain, node))"),
        )
        log.debug(
            "sweep %d: modularity up by %.4f", iteration, metrics["fit"] / total_weight
        )
        random_value = expr(f"pmod(xxhash64(dst, {iteration}), {2**32}) / {2**32}")
        if state is singletons:
            is_max_gain_node = col("dst") == lit(metrics["keenest"])
        elif metrics["fit"] > best_fit + tolerance:
            best_state, best_fit = state, metrics["fit"]
        elif best_state is None:
            retry_fraction /= 2
            state = singletons
            is_move_allowed = (random_value < retry_fraction) | is_max_gain_node
            continue
        else:
            break
        if metrics["gain"] <= 2 * tolerance:
            break
        state = next_state
        is_move_allowed = random_value < _MOVE_FRACTION
    return best_state


def _run_local_move_pass(
    graph: Adjacency, state: DataFrame, total_weight: float, is_move_allowed: Column
) -> DataFrame:
    """Return each node's next community, its ``fit`` in the current one and its maximum ``gain``.

    The ``fit`` values sum to the modularity improvement over singleton communities, multiplied by
    the total weight. A node's self-loop identifies its current community.
    """
    volumes = state.groupBy("community").agg(expr("sum(degree) AS volume"))
    members = Lookup(volumes, "community", size_bound=graph.node_bytes).attach(
        state.select("node", "community"), "community"
    )
    expected_weight = (
        f"degree * (volume - if(is_home, degree, 0)) / {total_weight:.17e}"
    )
    candidates = (
        graph.follow(members)
        .groupBy("dst", "degree", "community", "volume")
        .agg(
            expr("sum(if(src = dst, 0, weight)) AS pull"),
            expr("any(src = dst) AS is_home"),
        )
        .withColumn("fit", expr(f"pull - {expected_weight}"))
        .withColumn("is_open", col("is_home") | is_move_allowed)
    )
    best_community = (
        "max_by(community, (fit, is_home, community)) FILTER (WHERE is_open)"
    )
    current_fit = "max(fit) FILTER (WHERE is_home)"
    return candidates.groupBy(expr("dst AS node"), "degree").agg(
        expr(f"{best_community} AS community"),
        expr(f"{current_fit} AS fit"),
        expr(f"2 * (max(fit) - {current_fit}) AS gain"),
    )
