"""Nearest-first matching at the front between distant clusters of donors and recipients.

When two clusters are far apart, all parties share the same few nearest partners, so short candidate
lists resolve very few pairs. However, the next pairs to match all lie in the front: the parties
closest to the other side. Each task receives those parties, rather than their pairs, and finds the
mutual nearest neighbours. Each group of opposing clusters has its own front, and the fronts are
matched in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    pmod,
    sqrt,
    struct,
    xxhash64,
)

from kickstand.functions.geo import unit_vector
from kickstand.operators.components import connected_components
from kickstand.operators.nearest import find_nearest_sites
from kickstand.operators.ranking import with_row_number
from kickstand.rules import EARTH_RADIUS_METRES
from kickstand.storage.scratch import materialize, materialize_with_metrics

MOVES_SCHEMA = "donor_id string, recipient_id string, amount bigint, distance_m bigint"

_BUCKETS_PER_GROUP = 8
_TASKS_PER_CORE = 4


def as_points(parties: DataFrame) -> DataFrame:
    """Convert parties to query points for a nearest-neighbour search of the opposite side."""
    return parties.selectExpr("*", "if(amount > 0, 'recipients', 'donors') AS layer")


def as_sites(parties: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert parties to candidate sites for a nearest-neighbour search, weighted by amount."""
    layer_expr = "if(amount > 0, 'donors', 'recipients') AS layer"
    site_exprs = ("party_id AS site_id", "lat", "lng", "abs(amount) AS weight")
    return parties.selectExpr(layer_expr, *site_exprs, *extra_columns)


def settle_front(parties: DataFrame, edges: DataFrame, depth: int) -> DataFrame:
    """Return the moves that can be finalized among each group's parties with lowest ``nearest_m``.

    Groups are the connected components of the ``(src, dst)`` edges to candidate partners. With one
    group, the front has ``depth`` parties per side. Multiple groups split that work by size.
    """
    groups = connected_components(edges).toDF("party_id", "group_id")
    sort_keys = ["group_id", col("amount") > 0, "nearest_m", "party_id"]
    ranked = with_row_number(parties.join(groups, "party_id"), sort_keys, "position")
    group_stats, metrics = materialize_with_metrics(
        ranked.groupBy("group_id").agg(
            count("*").alias("n_parties"),
            expr("min(if(amount > 0, position, NULL)) AS first_donor"),
            expr("min(if(amount < 0, position, NULL)) AS first_recipient"),
        ),
        n_groups=count("*"),
        n_open=F.sum("n_parties"),
    )
    if not metrics["n_groups"]:
        return parties.sparkSession.createDataFrame([], MOVES_SCHEMA)
    # Groups that hash to the same bucket are matched together. This is rare and still exact.
    n_bits = (_BUCKETS_PER_GROUP * (metrics["n_groups"] - 1)).bit_length()
    side_rank = expr("position - if(amount > 0, first_donor, first_recipient)")
    front = materialize(
        ranked.join(group_stats, "group_id")
        .where(side_rank < depth * sqrt(col("n_parties") / metrics["n_open"]))
        .select(*parties.columns, pmod(xxhash64("group_id"), 2**n_bits).alias("bucket"))
    )
    external_partners = _find_best_external_partners(
        front, ranked.join(front, "party_id", "left_anti"), n_bits
    )
    n_cores = parties.sparkSession.sparkContext.defaultParallelism
    return (
        front.join(external_partners, "party_id", "left")
        .withColumns(unit_vector(("lat", "lng")))
        # Fronts are small but compute-heavy, so their partitions must not be coalesced by size.
        .repartition(min(2**n_bits, _TASKS_PER_CORE * n_cores), "bucket")
        .groupBy("bucket")
        .applyInPandas(_match_bucket, MOVES_SCHEMA)
    )


def _find_best_external_partners(
    front: DataFrame, non_front: DataFrame, n_bits: int
) -> DataFrame:
    """Find each front party's nearest partner in ``non_front`` or in another bucket.

    Any other bucket id differs in at least one bit, so one search per bit covers them all.
    """

    def explode_layers(df: DataFrame, *suffixes: str) -> DataFrame:
        layers = (expr(f"concat_ws(' ', layer, {suffix})") for suffix in suffixes)
        return df.withColumn("layer", explode(array(*layers)))

    bucket_bits = [
        f"concat({bit}, '=', getbit(bucket, {bit}))" for bit in range(n_bits)
    ]
    flipped_bits = [
        f"concat({bit}, '=', 1 - getbit(bucket, {bit}))" for bit in range(n_bits)
    ]
    points = explode_layers(as_points(front), "'behind'", *flipped_bits)
    sites = explode_layers(as_sites(non_front), "'behind'")
    if bucket_bits:
        sites = sites.unionByName(
            explode_layers(as_sites(front, "bucket"), *bucket_bits).drop("bucket")
        )
    return (
        find_nearest_sites(points, sites, whole_metres=True)
        .groupBy("party_id")
        .agg(F.min(struct("distance_m", "site_id")).alias("rival"))
        .select("party_id", "rival.*")
    )


def _match_bucket(front: pd.DataFrame) -> pd.DataFrame:
    parties = front.sort_values("party_id")
    return pd.DataFrame(
        _match_mutual_nearest(
            *(_MatchSide(parties[sign * parties["amount"] > 0]) for sign in (1, -1))
        )
    )


class _MatchSide:
    """Matching state for a front's donors or recipients, ordered by id."""

    def __init__(self, parties: pd.DataFrame) -> None:
        self.ids = parties["party_id"].tolist()
        self.left = parties["amount"].abs().to_numpy(copy=True)
        self.vectors = np.ascontiguousarray(parties[["x", "y", "z"]].to_numpy().T)
        # The distance and id of each party's nearest partner outside this front.
        self.rivals = list(
            zip(parties["distance_m"].fillna(math.inf), parties["site_id"])
        )
        self.is_unsure = np.zeros(len(parties), bool)

    def best_for(self, vector: np.ndarray) -> tuple[int, int]:
        """Return the index and distance (whole metres) of the nearest party with a balance left."""
        half_chords = np.minimum(
            np.linalg.norm(self.vectors - vector[:, None], axis=0) / 2, 1
        )
        distances_m = np.floor(2 * EARTH_RADIUS_METRES * np.arcsin(half_chords) + 0.5)
        nearest = np.where(self.left > 0, distances_m, np.inf).argmin()
        return nearest, int(distances_m[nearest])


def _match_mutual_nearest(
    donors: _MatchSide, recipients: _MatchSide
) -> Iterator[tuple[str, str, int, int]]:
    """Yield moves between mutual nearest neighbours, found with a nearest-neighbour chain.

    A mutual pair is final because no earlier pair involves either party. If the chain reaches a
    party with a better partner outside this front, the whole chain is marked as unresolved.
    """
    for start in range(len(donors.ids)):
        chain: list[int] = []
        while (
            donors.left[start] and not donors.is_unsure[start] and recipients.left.any()
        ):
            chain = chain or [start]
            side, opposite = (
                (donors, recipients) if len(chain) % 2 else (recipients, donors)
            )
            nearest, distance_m = opposite.best_for(side.vectors[:, chain[-1]])
            if (
                opposite.is_unsure[nearest]
                or (distance_m, opposite.ids[nearest]) > side.rivals[chain[-1]]
            ):
                donors.is_unsure[chain[::2]] = recipients.is_unsure[chain[1::2]] = True
            elif chain[-2:-1] == [nearest]:
                donor, recipient = (
                    (chain[-1], nearest) if side is donors else (nearest, chain[-1])
                )
                amount = min(donors.left[donor], recipients.left[recipient])
                donors.left[donor] -= amount
                recipients.left[recipient] -= amount
                yield donors.ids[donor], recipients.ids[recipient], amount, distance_m
                del chain[-2:]
            else:
                chain.append(nearest)
