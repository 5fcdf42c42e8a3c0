"""Weighted PageRank with a configurable error tolerance."""

from __future__ import annotations

import logging
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kickstand.operators.adjacency import Adjacency
from kickstand.operators.columns import with_share
from kickstand.operators.lookup import Lookup
from kickstand.operators.skew import materialize_sized
from kickstand.storage.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

_STEPS_PER_CYCLE = 10


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute ``(node, score)`` from weighted edges ``(src, dst, weight)`` without self-loops.

    The scores solve ``x = 1 + damping * P'x``, normalized to sum to 1. Normalization accounts for
    all teleportation, including from dangling nodes. Each iteration is one join and one
    aggregation. After each cycle of iterations, the iterates are combined to minimize the residual
    (reduced rank extrapolation), which takes far fewer steps than plain power iteration. The L1
    error of the scores is less than ``tolerance``.
    """
    # Zero-weight self-loops preserve each node's row across an iteration.
    self_loops = nodes.selectExpr("node AS src", "node AS dst", "0 AS weight")
    edges, n_bytes = materialize_sized(
        edges.select(self_loops.columns).union(self_loops)
    )
    out_weights = Lookup(
        edges.groupBy("src").agg(expr("sum(weight) AS total")), "src", n_bytes
    )
    share_expr = f"if(weight = 0, 0, {damping}D * weight / total) AS share"
    transitions = Adjacency(
        out_weights.attach(edges, "src").selectExpr("src", "dst", share_expr)
    )

    scores = transitions.loops.selectExpr("src AS node", "1D AS x0")
    while True:
        scores, residual = _run_extrapolation_cycle(transitions, scores)
        log.debug("relative residual %.2e", residual)
        if 2 * residual * damping / (1 - damping) <= tolerance:
            return with_share(scores, "x0", "score").drop("x0")


def _run_iteration(transitions: Adjacency, iterates: DataFrame) -> DataFrame:
    iterate_cols = iterates.columns[1:]
    return (
        transitions.follow(iterates)
        .groupBy(expr("dst AS node"))
        .agg(
            *(
                expr(f"sum(if(src = dst, {name}, 0)) AS {name}")
                for name in iterate_cols
            ),
            expr(f"1 + sum(share * {iterate_cols[-1]}) AS x{len(iterate_cols)}"),
        )
    )


def _run_extrapolation_cycle(
    transitions: Adjacency, scores: DataFrame
) -> tuple[DataFrame, float]:
    """Run one cycle and return the updated scores and their L1 residual relative to their sum."""
    steps = range(_STEPS_PER_CYCLE)
    for _ in steps:
        scores = _run_iteration(transitions, scores)
    deltas = [f"(x{i + 1} - x{i})" for i in steps]
    pairs = list(combinations_with_replacement(steps, 2))
    iterates, inner_products = materialize_with_metrics(
        scores,
        **{f"p{i}_{j}": expr(f"sum({deltas[i]} * {deltas[j]})") for i, j in pairs},
    )
    gram = np.zeros((len(steps), len(steps)))
    for i, j in pairs:
        gram[i, j] = gram[j, i] = inner_products[f"p{i}_{j}"] or 0.0

    def weighted_sum(weights: np.ndarray, terms: list[str]) -> str:
        return " + ".join(
            f"{weight:.17e} * {term}" for weight, term in zip(weights, terms)
        )

    # Keep the last iterate as a candidate, so a cycle never does worse than power iteration.
    candidates = [np.eye(len(steps))[-1], _least_residual_weights(gram)]
    total, *residuals = iterates.selectExpr(
        f"sum(x{len(steps)})",
        *(f"ifnull(sum(abs({weighted_sum(w, deltas)})), 0)" for w in candidates),
    ).first()
    best = int(np.nanargmin(residuals))
    score_expr = weighted_sum(candidates[best], iterates.columns[2:])
    return iterates.selectExpr("node", f"{score_expr} AS x0"), residuals[best] / (
        total or 1
    )


def _least_residual_weights(gram: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, of the minimum-norm combination for a Gram matrix."""
    norms = np.sqrt(np.diag(gram))
    if not norms.all():
        return np.eye(len(gram))[-1]
    cosines = gram / np.outer(norms, norms) + 1e-14 * np.eye(len(gram))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()
