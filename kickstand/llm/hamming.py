"""Exact Hamming distance search for linking near-duplicate 64-bit fingerprints."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from kickstand.llm import pigeonhole
from kickstand.llm.pigeonhole import BLOCK_BITS, N_BITS, ProbePlanner
from kickstand.operators.components import find_component_roots
from kickstand.operators.lookup import Lookup
from kickstand.shipping import ship_package
from kickstand.storage.scratch import materialize_with_count


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_parts: int | None = None,
    tile_side: int = 512,
) -> DataFrame:
    """Return ``(src, dst)`` edges that connect ``fingerprint`` values within ``max_distance``.

    The edges yield the same connected components as the full set of matching pairs.

    The bits are split into ``n_parts``, chosen from the distinct count by default. Skewed buckets
    are split into tiles of roughly ``tile_side`` probes by ``tile_side`` members to spread them
    across tasks. Each tile emits a spanning forest instead of all pairs, which keeps its output
    linear for large near-duplicate clusters.
    """
    if not 0 <= max_distance < N_BITS:
        raise ValueError(f"max_distance must be between 0 and {N_BITS - 1}")
    spark = fingerprints.sparkSession
    ship_package(spark)
    non_null_df = fingerprints.select("fingerprint").dropna()
    distinct_df, n_distinct = materialize_with_count(non_null_df.distinct())
    n_parts = n_parts or pigeonhole.choose_part_count(n_distinct, max_distance)
    # Safe to broadcast: the planner holds a few tables of 2**16 entries regardless of input size.
    planner = spark.sparkContext.broadcast(
        _build_probe_planner(distinct_df, n_distinct, n_parts, max_distance)
    )
    entries = distinct_df.mapInArrow(
        partial(_generate_bucket_entries, planner),
        "bucket long, fingerprint long, is_probe boolean",
    )
    verify = partial(_verify_tiles, max_distance)
    return _build_tiles(entries, tile_side).mapInArrow(verify, "src long, dst long")


def _to_uint64(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _aggregate_counts(
    distinct_df: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``count_fn`` to each fingerprint batch and sum the results in an array of ``shape``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            counts += count_fn(_to_uint64(batch["fingerprint"]))
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.flat[cells]})

    cells = (
        distinct_df.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    return totals


def _build_probe_planner(
    distinct_df: DataFrame, n_distinct: int, n_parts: int, max_distance: int
) -> ProbePlanner:
    def count_bit_cooccurrences(fingerprints: np.ndarray) -> np.ndarray:
        bits = pigeonhole.to_bit_matrix(fingerprints).astype(float)
        return (bits.T @ bits).astype(np.int64)

    cooccurrences = _aggregate_counts(
        distinct_df, count_bit_cooccurrences, (N_BITS, N_BITS)
    )
    parts = pigeonhole.group_correlated_bits(cooccurrences, n_distinct, n_parts)
    blocks = [bits for part in parts for bits in pigeonhole.split_into_blocks(part)]

    def count_block_values(fingerprints: np.ndarray) -> np.ndarray:
        values = (pigeonhole.extract_bits(bits, fingerprints) for bits in blocks)
        return np.array(
            [np.bincount(column, minlength=1 << BLOCK_BITS) for column in values]
        )

    histograms = _aggregate_counts(
        distinct_df, count_block_values, (len(blocks), 1 << BLOCK_BITS)
    )
    return ProbePlanner(parts, dict(zip(blocks, histograms)), max_distance)


def _generate_bucket_entries(
    planner: Broadcast[ProbePlanner], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for buckets, fingerprints, is_probe in planner.value.entries(
            _to_uint64(batch["fingerprint"])
        ):
            probe_flags = np.full(len(fingerprints), is_probe)
            columns = [buckets.view(np.int64), fingerprints.view(np.int64), probe_flags]
            yield pa.record_batch(columns, ["bucket", "fingerprint", "is_probe"])


def _build_tiles(entries: DataFrame, tile_side: int) -> DataFrame:
    """Split each bucket into ``(probes, members)`` tiles covering every probe-member pair once."""
    grids = entries.groupBy("bucket").agg(
        expr(f"greatest(1, ceil(count_if(is_probe) / {tile_side})) AS n_rows"),
        expr(f"greatest(1, ceil(count_if(NOT is_probe) / {tile_side})) AS n_columns"),
    )
    row_start = "pmod(xxhash64(fingerprint), n_rows) * n_columns"
    tile_ids_sql = f"""CASE
        WHEN n_rows IS NULL THEN array(0L)
        WHEN is_probe THEN sequence({row_start}, {row_start} + n_columns - 1)
        ELSE sequence(pmod(xxhash64(fingerprint), n_columns), n_rows * n_columns - 1, n_columns)
    END"""
    return (
        Lookup(grids.filter("n_rows * n_columns > 1"), "bucket")
        .attach(entries, "bucket")
        .withColumn("tile", explode(expr(tile_ids_sql)))
        .repartition("bucket", "tile")
        .groupBy("bucket", "tile")
        .agg(
            expr("collect_list(if(is_probe, fingerprint, NULL)) AS probes"),
            expr("collect_list(if(is_probe, NULL, fingerprint)) AS members"),
        )
        # Matches are symmetric, so only pairs where probe > member need to be checked.
        .filter("array_max(probes) > array_min(members)")
        .select("probes", "members")
    )


def _verify_tiles(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_arrays(column: pa.ListArray) -> list[np.ndarray]:
        return np.split(column.values.to_numpy(), column.offsets.to_numpy())[1:-1]

    for batch in batches:
        forests = [np.empty((2, 0), np.int64)]
        for probes, members in zip(
            to_arrays(batch["probes"]), to_arrays(batch["members"])
        ):
            distances = np.bitwise_count((probes[:, None] ^ members).view(np.uint64))
            rows, columns = np.nonzero(
                (distances <= max_distance) & (probes[:, None] > members)
            )
            if len(rows):
                forests.append(
                    _spanning_forest(np.column_stack([probes[rows], members[columns]]))
                )
        yield pa.record_batch(list(np.hstack(forests)), ["src", "dst"])


def _spanning_forest(pairs: np.ndarray) -> np.ndarray:
    nodes, node_indices = np.unique(pairs, return_inverse=True)
    roots = nodes[find_component_roots(node_indices.reshape(-1, 2), len(nodes))]
    return np.array([nodes, roots])[:, nodes != roots]
