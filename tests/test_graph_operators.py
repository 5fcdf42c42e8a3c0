"""Tests that compare graph algorithms with brute-force references on multi-partition graphs."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest

from kickstand.operators.communities import find_communities
from kickstand.operators.components import connected_components
from kickstand.operators.pagerank import pagerank
from kickstand.operators.paths import find_shortest_paths
from kickstand.operators.skew import BROADCAST_LIMIT_SETTING
from kickstand.storage.scratch import materialize
from tests import brute_force
from tests.builders import make_df
from tests.settings import changed_settings
from tests.work import recorded_work

NODES = [f"n{i:03d}" for i in range(400)]


def create_edges_df(spark, edges):
    return make_df(spark, "src string, dst string, weight bigint", edges).repartition(8)


def create_nodes_df(spark, nodes):
    return make_df(spark, "node string", [(node,) for node in nodes])


def generate_random_edges(seed, nodes, n_edges):
    rng = random.Random(seed)
    pairs = dict.fromkeys(tuple(rng.sample(nodes, 2)) for _ in range(n_edges))
    return [(*pair, rng.randint(1, 4)) for pair in pairs]


@pytest.mark.usefixtures("many_partitions")
def test_connected_components_on_chain_star_and_random_edges(spark):
    chain = [(a, b, 1) for a, b in pairwise(NODES[:200])]
    star = [(node, NODES[299], 1) for node in NODES[200:299]]
    edges = chain + star + star + generate_random_edges(1, NODES[300:], 45)
    labels = connected_components(create_edges_df(spark, edges)).collect()
    assert len(labels) == len(dict(labels))
    assert brute_force.group_by_label(labels) == brute_force.components(edges)


def test_pagerank_with_dangling_nodes_cycle_and_isolated_nodes(spark):
    cycle = [(a, b, 1) for a, b in pairwise([*NODES[30:34], NODES[30]])]
    edges = (
        generate_random_edges(2, NODES[:30], 50) + cycle + [(NODES[0], NODES[30], 9)]
    )
    scores_df = pagerank(
        create_nodes_df(spark, NODES[:40]), create_edges_df(spark, edges)
    )
    assert dict(scores_df.collect()) == pytest.approx(
        brute_force.pagerank(NODES[:40], edges), abs=1e-9
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_shortest_paths_break_ties_by_hop_count_and_follow_long_chains(spark):
    chain = [(a, b, 1) for a, b in pairwise(NODES[:15])]
    shortcuts = [
        (NODES[0], NODES[2], 2),
        (NODES[0], NODES[14], 99),
        (NODES[3], NODES[20], 1),
    ]
    hub_edges = [(NODES[20], node, 5) for node in NODES[21:50]]
    edges = chain + shortcuts + hub_edges + generate_random_edges(3, NODES[20:50], 60)
    paths_df = find_shortest_paths(
        create_nodes_df(spark, NODES[:60]),
        create_edges_df(spark, edges),
        create_nodes_df(spark, NODES[:1]),
    )
    assert {
        node: tuple(rest) for node, *rest in paths_df.collect()
    } == brute_force.cheapest_paths(edges, NODES[0])


@pytest.mark.usefixtures("no_broadcasts")
def test_communities_recover_loosely_connected_cliques(spark):
    cliques = [NODES[i:40:5] for i in range(5)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(a[0], b[1], 1) for a, b in pairwise(cliques)]
    labels = find_communities(create_edges_df(spark, edges)).collect()
    assert brute_force.group_by_label(labels) == set(map(frozenset, cliques))


def test_communities_form_on_ring_graph_despite_label_shifting(spark):
    # Each node's best higher-ranked neighbour is the next node, so labels would only shift by one.
    edges = [(a, b, 1) for a, b in pairwise([*NODES[:12], NODES[0]])]
    labels = dict(find_communities(create_edges_df(spark, edges)).collect())
    assert brute_force.modularity(edges, labels) > 0.3


def test_community_iterations_do_not_shuffle_edges_above_broadcast_limit(spark):
    edges_df = materialize(
        create_edges_df(spark, generate_random_edges(4, NODES[:200], 20_000))
    )
    with recorded_work(spark) as baseline_metrics:
        edges_df.repartition("dst").collect()
    broadcast_settings = {
        BROADCAST_LIMIT_SETTING: "100000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with changed_settings(spark, broadcast_settings), recorded_work(spark) as metrics:
        assert len(find_communities(edges_df).collect()) == 200
    assert metrics.shuffled_bytes < 10 * baseline_metrics.shuffled_bytes
