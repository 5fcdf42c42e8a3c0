"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from kickstand.shipping import ship_package
from kickstand.storage.scratch import materialize

_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected ``(src, dst)`` edges with string node ids.

    Each task contracts its edges into star graphs, similar to a map-side partial aggregation. A
    node in several stars connects their roots, forming a much smaller graph for the next pass.
    Roots are chosen by a hash that is reseeded each pass, so the number of passes is logarithmic
    regardless of graph diameter. A component's id is that of an arbitrary member.
    """
    ship_package(edges.sparkSession)
    parent_maps = []
    for iteration in count():
        contract_partition = partial(_contract_components, iteration)
        stars = materialize(
            edges.select("src", "dst").mapInPandas(
                contract_partition, "node string, centre string"
            )
        )
        parent_map = stars.groupBy("node").agg(F.min("centre").alias("component"))
        parent_maps.append(parent_map)
        edges = (
            stars.join(parent_map, "node")
            .where("centre != component")
            .selectExpr("centre AS src", "component AS dst")
            .distinct()
        )
        if edges.isEmpty():
            break

    labels = parent_maps.pop()
    for parent_map in reversed(parent_maps):
        merged = parent_map.join(
            labels.toDF("component", "merged"), "component", "left"
        )
        labels = merged.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return labels


def find_component_roots(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's component. Nodes are numbered from 0."""
    roots = np.arange(n_nodes)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _contract_components(
    seed: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        codes, nodes = pd.factorize(pd.concat(chunk).to_numpy().ravel())
        hash_order = np.argsort(pd.util.hash_array(nodes, hash_key=f"{seed:016d}"))
        nodes = nodes[hash_order]
        edges = np.argsort(hash_order)[codes].reshape(-1, 2)
        yield pd.DataFrame(
            {"node": nodes, "centre": nodes[find_component_roots(edges, len(nodes))]}
        )
