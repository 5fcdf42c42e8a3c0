"""Naive single-process reference implementations of the distributed algorithms."""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence

import numpy as np

Link = tuple[str, str, int]


def great_circle_metres(a: Sequence[float], b: Sequence[float]) -> float:
    def to_unit_vector(lat: float, lng: float) -> tuple[float, ...]:
        lat, lng = math.radians(lat), math.radians(lng)
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    return (
        2 * 6_371_010 * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)
    )


def group_by_label(labels: Iterable[tuple[str, Hashable]]) -> set[frozenset[str]]:
    members = defaultdict(set)
    for node, label in labels:
        members[label].add(node)
    return set(map(frozenset, members.values()))


def components(
    edges: Iterable[Sequence], nodes: Iterable[str] = ()
) -> set[frozenset[str]]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b, *_ in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def pagerank(nodes: Sequence[str], edges: Iterable[Link]) -> dict[str, float]:
    n = len(nodes)
    index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((n, n))
    for src, dst, weight in edges:
        weights[index[src], index[dst]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition = weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(n) - 0.85 * transition.T, np.full(n, 0.15 / n)),
        )
    )


def cheapest_paths(edges: Sequence[Link], source: str) -> dict[str, tuple[int, int]]:
    shortest, queue = {}, [(0, 0, source)]
    while queue:
        cost, n_hops, node = heapq.heappop(queue)
        if node not in shortest:
            shortest[node] = (cost, n_hops)
            for src, dst, weight in edges:
                if src == node:
                    heapq.heappush(queue, (cost + weight, n_hops + 1, dst))
    return shortest


def modularity(edges: Sequence[Link], community: Mapping[str, Hashable]) -> float:
    total_weight = sum(weight for *_, weight in edges)
    internal_weight = 0
    volume = Counter()
    for a, b, weight in edges:
        internal_weight += weight * (community[a] == community[b])
        volume[community[a]] += weight
        volume[community[b]] += weight
    return internal_weight / total_weight - sum(
        (v / (2 * total_weight)) ** 2 for v in volume.values()
    )


def match_nearest_first(nodes: Sequence[tuple[str, int, float, float]]) -> list[tuple]:
    remaining = {node: abs(amount) for node, amount, *_ in nodes}
    pairs = sorted(
        (
            math.floor(great_circle_metres(donor_coords, recipient_coords) + 0.5),
            donor,
            recipient,
        )
        for donor, surplus, *donor_coords in nodes
        for recipient, deficit, *recipient_coords in nodes
        if surplus > 0 > deficit
    )
    moves = []
    for distance, donor, recipient in pairs:
        if amount := min(remaining[donor], remaining[recipient]):
            remaining[donor] -= amount
            remaining[recipient] -= amount
            moves.append((donor, recipient, amount, distance))
    return moves
