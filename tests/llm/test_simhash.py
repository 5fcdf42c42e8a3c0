"""Tests that SimHash groups match an all-pairs comparison regardless of the search plan."""

from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from kickstand.llm import pigeonhole, queries
from kickstand.llm.hamming import find_spanning_edges
from kickstand.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests import brute_force
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(s), seed=42).intdigest() for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints, max_distance=3):
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return brute_force.components(edges, fingerprints)


def reference_components(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    for group in reference_groups(fingerprints):
        members = [
            (doc_id, fp) for (doc_id, _), fp in zip(rows, fingerprints) if fp in group
        ]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((*member, component_id) for member in members)


def make_skewed_fingerprints():
    """Generate isolated fingerprints, a chain, a dense cluster and many sharing their low 32 bits."""
    rng = random.Random(1)

    def flip_random_bits(value, n_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    values = [rng.getrandbits(64) for _ in range(200)]
    values += [flip_random_bits(value, rng.randint(1, 6)) for value in values]
    for _ in range(50):
        values.append(flip_random_bits(values[-1], 3))
    values += [flip_random_bits(values[0], rng.randint(0, 5), 14) for _ in range(300)]
    low_bit_collisions = [rng.getrandbits(32) << 32 for _ in range(500)]
    values += [
        *low_bit_collisions,
        *(flip_random_bits(value, 3) for value in low_bit_collisions[:100]),
        0,
        2**64 - 1,
    ]
    return np.unique(np.array(values, np.uint64))


def test_fingerprints_match_reference():
    for text in [*EDGE_CASE_TEXTS, "a tie of two", prose(1, 120_000)]:
        assert simhash((text or "").encode()) % 2**64 == reference_fingerprint(text)


def test_correlated_bits_are_grouped_in_same_part():
    latent_bits = np.random.default_rng(1).integers(0, 2, (2000, 4))
    bits = np.tile(latent_bits, 16) ^ (
        np.random.default_rng(2).random((2000, 64)) < 0.2
    )
    parts = pigeonhole.group_correlated_bits(bits.T @ bits, 2000, 4)
    assert sorted(map(sorted, parts)) == [
        list(range(first, 64, 4)) for first in range(4)
    ]


def test_part_count_decreases_with_table_size():
    assert [pigeonhole.choose_part_count(10**n, 3) for n in (3, 8, 11)] == [4, 3, 2]


def test_thresholds_minimize_cost_and_skip_skewed_parts():
    values = make_skewed_fingerprints()
    parts = [tuple(range(start, start + 16)) for start in range(0, 64, 16)]
    keys = {part: pigeonhole.extract_bits(part, values) for part in parts}
    counts = {part: 10 * np.bincount(keys[part], minlength=2**16) for part in parts}
    planner = pigeonhole.ProbePlanner(parts, counts, 3)
    costs = [planner.costs(part, values) for part in parts]
    thresholds = planner.thresholds(values)

    neighbour_counts = (
        np.bitwise_count(keys[parts[0]][:, None] ^ keys[parts[0]]) <= 1
    ).sum(axis=1)
    assert np.ptp(costs[0][2] - 10 * neighbour_counts) < 0.01
    valid_allocations = (
        allocation for allocation in product(range(5), repeat=4) if sum(allocation) == 4
    )
    min_costs = np.min(
        [
            sum(cost[n] for cost, n in zip(costs, allocation))
            for allocation in valid_allocations
        ],
        axis=0,
    )
    assert sum(map(np.choose, thresholds + 1, costs)) == pytest.approx(min_costs)
    assert ((thresholds + 1).sum(axis=0) == 4).all()
    assert (thresholds[:2, values % 2**32 == 0] == -1).all()


@pytest.mark.parametrize(
    ("n_parts", "max_distance"), [(None, 3), (3, 3), (2, 3), (3, 5), (4, 0)]
)
def test_spanning_edges_produce_same_components_as_brute_force(
    spark, n_parts, max_distance
):
    values = make_skewed_fingerprints().view(np.int64).tolist()
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in [*values, *values, None]]
    )
    edges = find_spanning_edges(
        fingerprints_df, max_distance, n_parts, tile_side=64
    ).collect()
    assert brute_force.components(edges, values) == reference_groups(
        values, max_distance
    )


@pytest.mark.parametrize("joins", ["default_joins", "no_broadcasts"])
def test_edge_case_rows_are_grouped_and_deduplicated(request, spark, joins):
    request.getfixturevalue(joins)
    long_text = prose(9, 3000)
    rows = (
        EDGE_CASE_ROWS
        + [(500 - n, f"{long_text} {n}") for n in range(20)]
        + [(600, long_text.upper())] * 30
    )
    docs_df = with_conflicting_columns(
        documents(spark, rows), "fingerprint group identity n stays component_id"
    )
    expected = list(reference_components(rows))
    actual = find_near_duplicate_groups(docs_df).collect()
    assert_same_rows(
        [(doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual],
        expected,
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    component_by_fp = {fp: component_id for _, fp, component_id in expected}
    expected_retained = [
        (component_by_fp[min(group)], "mine")
        for group in reference_groups(list(component_by_fp))
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "group"), expected_retained)
    assert (481, "mine") in expected_retained and (500, "mine") not in expected_retained


def test_near_duplicates_match_brute_force_on_sample_data(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    reference_rows = reference_components(
        [(doc["doc_id"], doc["text"]) for doc in docs]
    )
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in reference_rows
    ]
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_empty_table_returns_no_groups(spark, tmp_path):
    assert queries.near_duplicates(spark, write_corpus(tmp_path)).collect() == []
