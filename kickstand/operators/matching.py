"""Greedily match supply with demand, nearest pair first, without a cross join."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from kickstand.functions.geo import z_order
from kickstand.operators.columns import union_all
from kickstand.operators.front import MOVES_SCHEMA, as_points, as_sites, settle_front
from kickstand.operators.lookup import Lookup
from kickstand.operators.nearest import compute_distance_to_quota, find_nearest_sites
from kickstand.shipping import ship_package
from kickstand.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

_PAIRS_PER_TASK = 250_000
_MIN_PARTIES_PER_TASK = 100
# A pass has stalled if its ratio of moves to open parties falls below this threshold.
_STALL_THRESHOLD = 0.1


def match_nearest_first(parties: DataFrame, list_length: int = 32) -> DataFrame:
    """Return the moves from greedily matching donor-recipient pairs in order of distance.

    ``parties`` has columns ``(party_id, amount, lat, lng)``: donors have a positive amount and
    recipients a negative one. Pairs are ordered by distance in whole metres, donor and recipient,
    and each transfers the smaller of the two remaining balances.

    Each pass finds every party's nearest candidates. Each task then takes a partition of nearby
    parties and matches the pairs whose outcome those candidate lists determine. The rest carry over
    to the next pass, where fewer parties get longer lists. The closest open pair is always matched,
    so the loop terminates, with exactly the result of the sequential algorithm.

    If a pass stalls, it also matches the front (the parties closest to the other side) of each
    connected component of the candidate graph. The front's depth scales with ``list_length`` times
    the square root of the party count, which keeps the work per pass linear.
    """
    spark = parties.sparkSession
    ship_package(spark)
    move_dfs = [spark.createDataFrame([], MOVES_SCHEMA).limit(0)]
    pair_budget = None
    while True:
        parties, metrics = materialize_with_metrics(
            parties.where("amount != 0"),
            n_open=count("*"),
            largest=expr("max(abs(amount))"),
            has_both_sides=expr("min(amount) < 0 AND max(amount) > 0"),
        )
        if not metrics["has_both_sides"]:
            return union_all(move_dfs)
        pair_budget = pair_budget or metrics["n_open"] * list_length
        k = min(
            pair_budget // metrics["n_open"], _PAIRS_PER_TASK // _MIN_PARTIES_PER_TASK
        )
        log.debug("%d open parties list %d partners each", metrics["n_open"], k)

        candidates = materialize(
            _find_candidates(parties, k, has_hubs=metrics["largest"] > k)
        )
        n_partitions = max(
            math.ceil(metrics["n_open"] * k / _PAIRS_PER_TASK),
            min(spark.sparkContext.defaultParallelism, metrics["n_open"] // (4 * k)),
        )
        pairs = _blocks(candidates, n_partitions)
        moves, n_moves = materialize_with_count(
            pairs.mapInPandas(_match_partition, MOVES_SCHEMA)
        )
        move_dfs.append(moves)
        parties = _apply_moves(parties, moves)
        if n_moves < _STALL_THRESHOLD * metrics["n_open"]:
            nearest = candidates.where("site_rank = 1").selectExpr(
                "party_id", "distance_m nearest_m"
            )
            depth = list_length * math.isqrt(pair_budget // list_length) // 2
            open_parties = parties.where("amount != 0").join(nearest, "party_id")
            top_candidates = candidates.where(col("site_rank") <= list_length)
            edges = top_candidates.selectExpr("party_id AS src", "site_id AS dst")
            move_dfs.append(materialize(settle_front(open_parties, edges, depth)))
            parties = _apply_moves(parties, move_dfs[-1])


def _apply_moves(parties: DataFrame, moves: DataFrame) -> DataFrame:
    deltas = (
        moves.selectExpr(
            "stack(2, donor_id, -amount, recipient_id, amount) AS (party_id, change)"
        )
        .groupBy("party_id")
        .agg(F.sum("change").alias("change"))
    )
    joined = parties.join(deltas, "party_id", "left")
    return joined.withColumn("amount", expr("amount + zeroifnull(change)")).drop(
        "change"
    )


def _find_candidates(parties: DataFrame, k: int, has_hubs: bool) -> DataFrame:
    """Find each party's ``k`` nearest partners, flagging those that cannot run out as ``is_ample``.

    A hub (a party whose absolute amount exceeds ``k``) may match more parties than fit in its
    candidate list. However, it cannot be exhausted before the distance at which the other side's
    cumulative amount reaches its own. Within that radius, any party that has the hub as a candidate
    can match with it without knowing its balance.
    """
    points = as_points(parties)
    sites = as_sites(parties)
    candidates = find_nearest_sites(points, sites, k, whole_metres=True)
    if not has_hubs:
        return candidates.withColumn("is_ample", lit(False))
    hubs = points.withColumn("quota", F.abs("amount")).where(col("quota") > k)
    hub_radii = hubs.join(
        compute_distance_to_quota(hubs, sites), "party_id", "left"
    ).selectExpr("party_id", "ifnull(distance_m, double('inf')) AS reach_m")
    is_ample = expr("(distance_m + 1 < reach_m) IS TRUE")
    return (
        Lookup(hub_radii, "party_id")
        .attach(candidates, "site_id")
        .withColumn("is_ample", is_ample)
    )


def _blocks(candidates: DataFrame, n_partitions: int) -> DataFrame:
    """Range-partition candidate pairs by location and sort each partition in matching order."""

    def build_pair_columns(partner_id: str) -> tuple[Column, Column]:
        return (
            expr(f"if(amount > 0, party_id, {partner_id}) AS donor_id"),
            expr(f"if(amount > 0, {partner_id}, party_id) AS recipient_id"),
        )

    partner = struct("distance_m", "site_id", "site_lat", "site_lng", "is_ample")
    candidate_lists = candidates.groupBy(
        "party_id", "amount", "lat", "lng", "layer"
    ).agg(sort_array(collect_list(partner)).alias("partners"))
    # Partition by the midpoint of each party's closest pair to co-locate mutual nearest neighbours.
    midpoint = (
        expr(f"({axis} + partners[0].site_{axis}) / 2") for axis in ("lat", "lng")
    )
    return (
        candidate_lists.repartitionByRange(
            n_partitions, z_order(*midpoint), *build_pair_columns("partners[0].site_id")
        )
        .select("party_id", "amount", inline("partners"))
        .select(
            "distance_m",
            *build_pair_columns("site_id"),
            "party_id",
            "amount",
            "is_ample",
        )
        .sortWithinPartitions("distance_m", "donor_id", "recipient_id")
    )


def _match_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    remaining, unresolved_ids, moves = {}, set(), []
    for (distance, donor, recipient), pair_rows in groupby(
        rows, key=lambda row: row[:3]
    ):
        if remaining.get(donor) == 0 or remaining.get(recipient) == 0:
            continue
        known_rows = [row for row in pair_rows if row.party_id not in unresolved_ids]
        balances = [
            remaining.setdefault(row.party_id, abs(row.amount)) for row in known_rows
        ]
        if len(known_rows) == 2 or any(row.is_ample for row in known_rows):
            moves.append((donor, recipient, min(balances), distance))
            for row in known_rows:
                remaining[row.party_id] -= min(balances)
        else:
            # One side's balance is unknown in this partition, so the other's becomes unknown too.
            unresolved_ids.update(row.party_id for row in known_rows)
    if moves:
        yield pd.DataFrame(moves)
