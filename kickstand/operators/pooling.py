"""Match demand (needs) to the nearest supply (offers), across many markets in parallel."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    least,
    zeroifnull,
)

from kickstand.functions.geo import is_finite
from kickstand.operators.columns import union_all
from kickstand.operators.lookup import Lookup
from kickstand.operators.nearest import find_nearest_sites_local, find_nearest_sites
from kickstand.operators.running import preceding_window
from kickstand.shipping import ship_package
from kickstand.storage.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

_PARTY_KEY = ["market", "party_id"]
_INITIAL_CANDIDATE_COUNT = 16
_MAX_PARTIES_IN_ONE_TASK = 1_000_000
_MIN_PARTITION_ROWS = 10_000
_MAX_PARTITION_ROWS = 250_000


def serve_from_nearby(
    parties: DataFrame,
    max_metres: float,
    stop_metres: float = 0,
    max_parties: int = _MAX_PARTIES_IN_ONE_TASK,
) -> DataFrame:
    """Return ``(market, need_id, offer_id, amount)`` for each matched need and offer.

    ``parties`` has columns ``(market, party_id, is_need, amount, priority, lat, lng)``. In each
    pass, unmet needs take their nearest offers as candidates and request their remaining amount
    from the cheapest. Each offer grants requests in ascending ``priority`` order. A need stays
    unmet only if every offer within ``max_metres`` is exhausted.

    An offer's cost is its distance. ``stop_metres`` is a per-stop penalty expressed as driving
    distance. If set, the cost is distance plus penalty, divided by the units the offer can supply,
    so one large load is preferred to many small ones.

    Candidate lists are much larger than the resulting grants, and denser markets take more passes.
    A market with up to ``max_parties`` parties is therefore shuffled once and cached. Each of its
    passes runs in a single task, and only its grants and state are written to disk. Larger markets
    are distributed across the cluster, with the same result.
    """
    ship_package(parties.sparkSession)
    parties = parties.selectExpr(
        *_PARTY_KEY, "is_need", "bigint(amount) AS amount", "priority", "lat", "lng"
    ).filter("amount > 0")
    states, metrics = materialize_with_metrics(
        _init_market_states(parties), n_parties=F.sum("n_parties")
    )
    is_large = isnotnull("market") & (col("n_parties") > max_parties)
    large_markets = Lookup(
        states.filter(is_large).selectExpr("market", "true AS is_crowded"), "market"
    )
    parties = large_markets.attach(parties, "market")
    states = states.filter(~is_large)
    large_market_parties = parties.filter("is_crowded")
    matches = parties.selectExpr(
        "market", "party_id AS need_id", "party_id AS offer_id", "amount"
    )
    grant_dfs, n_pairs = [matches.limit(0)], 0
    with _partition_by_market(
        parties.filter("is_crowded IS NULL"), metrics["n_parties"] or 0
    ) as cached_df:
        while True:
            counts = _count_remaining(states, large_market_parties)
            if not 0 < counts["n_needs"] < counts["n_parties"]:
                return (
                    union_all(grant_dfs)
                    .groupBy("market", "need_id", "offer_id")
                    .agg(_sum_amount())
                )
            n_pairs = max(n_pairs, counts["n_needs"] * _INITIAL_CANDIDATE_COUNT)
            k = min(
                n_pairs // counts["n_needs"],
                max(counts["lacking"], _INITIAL_CANDIDATE_COUNT),
            )
            log.debug("%d open needs list %d offers each", counts["n_needs"], k)

            if counts["n_crowded"] < counts["n_parties"]:
                grants, states = _run_partitioned_pass(
                    cached_df, states, k, max_metres, stop_metres
                )
                grant_dfs.append(grants)
            if counts["n_crowded"]:
                grants, large_market_parties = _run_distributed_pass(
                    large_market_parties, k, max_metres, stop_metres
                )
                grant_dfs.append(grants)
            else:
                large_market_parties = large_market_parties.limit(0)
            # Candidate lists grow as fewer needs remain, while pairs per pass stay linear.
            n_pairs = max(n_pairs, counts["n_parties"])


def _init_market_states(parties: DataFrame) -> DataFrame:
    """Build one state row per active market, with its party and need counts and unmet demand.

    Later passes fill ``changed`` with the within-market indices of the parties whose amounts have
    changed since the start, and ``amounts`` with their remaining amounts.
    """
    return parties.groupBy("market").agg(
        expr("count(*) AS n_parties"),
        expr("count_if(is_need) AS n_needs"),
        expr("sum(if(is_need, amount, 0)) AS lacking"),
        *(array().cast("array<bigint>").alias(name) for name in ("changed", "amounts")),
    )


def _count_remaining(states: DataFrame, large_market_parties: DataFrame) -> Row:
    large_states = _init_market_states(large_market_parties).withColumn(
        "n_crowded", col("n_parties")
    )
    count_cols = ("n_parties", "n_crowded", "n_needs", "lacking")
    totals = (zeroifnull(F.sum(name)).alias(name) for name in count_cols)
    return (
        states.unionByName(large_states, allowMissingColumns=True)
        .select(*totals)
        .first()
    )


@contextmanager
def _partition_by_market(parties: DataFrame, n_rows: int) -> Iterator[DataFrame]:
    """Yield the parties with valid coordinates, cached so grouping by market needs no shuffle."""
    n_cores = parties.sparkSession.sparkContext.defaultParallelism
    # Use at least two partitions: Spark would reshuffle a single one to cogroup it with the states.
    n_partitions = max(
        n_rows // _MAX_PARTITION_ROWS, min(n_rows // _MIN_PARTITION_ROWS, n_cores), 2
    )
    valid_df = parties.filter(isnotnull("market") & is_finite(("lat", "lng"))).drop(
        "is_crowded"
    )
    cached_df = (
        valid_df.repartition(n_partitions, "market")
        .sortWithinPartitions("market")
        .persist()
    )
    try:
        # The planner only uses a cache's partitioning once the cache is materialized.
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def _run_partitioned_pass(
    cached_df: DataFrame,
    states: DataFrame,
    k: int,
    max_metres: float,
    stop_metres: float,
) -> tuple[DataFrame, DataFrame]:
    """Run one pass and return its grants and the active market states. Only states are shuffled."""

    def allocate(parties: pa.Table, state: pa.Table) -> pa.Table:
        return _allocate_market(parties, state, k, max_metres, stop_metres)

    grant_cols = ("party_id AS need_id", "party_id AS offer_id", "amount")
    schema = states.unionByName(
        cached_df.selectExpr(*grant_cols), allowMissingColumns=True
    ).schema
    markets = cached_df.join(states, "market", "left_semi").groupBy("market")
    result = materialize(
        markets.cogroup(states.groupBy("market")).applyInArrow(allocate, schema)
    )
    return (
        result.filter("amount IS NOT NULL").select(
            "market", "need_id", "offer_id", "amount"
        ),
        result.filter("amount IS NULL").select(states.columns),
    )


def _allocate_market(
    parties: pa.Table, state: pa.Table, k: int, max_metres: float, stop_metres: float
) -> pa.Table:
    """Run one pass for a market. Return a row per grant, plus its new state if any need remains."""
    # Each party's index must be stable across passes, even with duplicate ids.
    sort_cols = ("party_id", "amount", "lat", "lng")
    all_needs = _sort_table(parties.filter(parties["is_need"]), "priority", *sort_cols)
    all_offers = _sort_table(parties.filter(pc.invert(parties["is_need"])), *sort_cols)
    parties = pa.concat_tables([all_needs, all_offers])
    initial_amounts = parties["amount"].to_numpy()
    amounts = initial_amounts.copy()
    amounts[state["changed"][0].values.to_numpy()] = state["amounts"][
        0
    ].values.to_numpy()
    active = np.flatnonzero(amounts)
    needs = active[active < len(all_needs)]
    offers = active[active >= len(all_needs)]

    coords = np.column_stack([parties["lat"], parties["lng"]])
    candidates = (
        find_nearest_sites_local(coords[needs], coords[offers], k, max_metres)
        if len(offers)
        else ()
    )
    allocations, amounts[needs], amounts[offers] = _allocate_offers(
        candidates, amounts[needs], amounts[offers], stop_metres
    )
    need_indices, offer_indices, granted = allocations
    grants = {
        "market": state["market"].take(np.zeros_like(need_indices)),
        "need_id": parties["party_id"].take(needs[need_indices]),
        "offer_id": parties["party_id"].take(offers[offer_indices]),
        "amount": granted,
    }
    unmet = amounts[needs]
    changed = np.flatnonzero(amounts != initial_amounts)
    new_state = {
        "market": state["market"],
        "n_parties": [np.count_nonzero(amounts)],
        "n_needs": [np.count_nonzero(unmet)],
        "lacking": [unmet.sum()],
        "changed": [changed],
        "amounts": [amounts[changed]],
    }
    tables = [pa.table(new_state).filter([unmet.any()]), pa.table(grants)]
    return pa.concat_tables(tables, promote_options="default")


def _allocate_offers(
    candidates: Iterable[tuple[np.ndarray, np.ndarray]],
    demand: np.ndarray,
    supply: np.ndarray,
    stop_metres: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Allocate one market's offers to its needs, which must be sorted by priority.

    NumPy version of ``_build_requests`` and ``_grant_requests``. Returns the need, offer and amount
    of each grant, the unmet demand and the remaining supply. A need with no candidates is dropped
    by reporting its unmet demand as zero.
    """
    unmet = np.zeros_like(demand)
    remaining = supply.copy()
    queued = np.zeros_like(supply)
    allocations = [np.empty((3, 0), np.int64)]
    for need, (offers, distances) in enumerate(candidates):
        if not len(offers):
            continue
        amount, offset = demand[need], queued[offers[0]]
        queued[offers[0]] += amount
        load = np.minimum(amount, supply[offers]) if stop_metres else 1
        offers = offers[np.argsort((distances + stop_metres) / load, kind="stable")]
        end = supply[offers].cumsum() - offset
        requested = np.minimum(end, amount) - np.maximum(end - supply[offers], 0)
        granted = np.minimum(requested, remaining[offers])
        offers = offers[granted > 0]
        granted = granted[granted > 0]
        remaining[offers] -= granted
        unmet[need] = amount - granted.sum()
        allocations.append(np.array([np.full_like(offers, need), offers, granted]))
    return np.hstack(allocations), unmet, remaining


def _sort_table(parties: pa.Table, *columns: str) -> pa.Table:
    keys = parties.select(columns).flatten()
    order = [(name, "ascending") for name in keys.column_names]
    return parties.take(pc.sort_indices(keys, order, null_placement="at_start"))


def _run_distributed_pass(
    parties: DataFrame, k: int, max_metres: float, stop_metres: float
) -> tuple[DataFrame, DataFrame]:
    """Run one pass over markets of any size and return its grants and the remaining parties."""
    candidates = materialize(
        _find_candidates(parties, k).filter(col("distance_m") <= max_metres)
    )
    grants = materialize(_grant_requests(_build_requests(candidates, stop_metres)))
    reachable_needs = parties.join(candidates, _PARTY_KEY, "left_semi")
    remaining = _subtract_matched_amounts(
        reachable_needs.unionByName(parties.filter("NOT is_need")), grants
    )
    return grants, materialize(remaining.filter("amount > 0"))


def _sum_amount() -> Column:
    return F.sum("amount").alias("amount")


def _preceding_sum(amount_col: str, window: WindowSpec) -> Column:
    return zeroifnull(F.sum(amount_col).over(window))


def _find_candidates(parties: DataFrame, k: int) -> DataFrame:
    """Join each need to its ``k`` nearest offers, with their available supply as ``on_offer``."""
    layered = parties.withColumn("layer", col("market").cast("string"))
    offers = layered.filter("NOT is_need").withColumnRenamed("party_id", "site_id")
    supply = offers.selectExpr("layer", "site_id", "amount AS on_offer")
    return find_nearest_sites(layered.filter("is_need"), offers, k).join(
        supply, ["layer", "site_id"]
    )


def _build_requests(candidates: DataFrame, stop_metres: float) -> DataFrame:
    """Compute the amount that each need requests from each offer, as ``asked``.

    Needs with the same nearest offer have similar candidates. They are queued by priority, and each
    skips the supply that earlier needs will take, so they do not all request the same units.
    """
    queue_window = preceding_window(["market", "site_id"], "priority", "party_id")
    offset = _preceding_sum("amount", queue_window).alias("skipped")
    offsets = candidates.filter("site_rank = 1").select(*_PARTY_KEY, offset)
    load = least("amount", "on_offer") if stop_metres else 1
    cheaper_supply = _preceding_sum(
        "on_offer", preceding_window(_PARTY_KEY, "cost", "site_rank")
    )
    return (
        candidates.join(offsets, _PARTY_KEY)
        .withColumn("cost", (col("distance_m") + stop_metres) / load)
        .withColumn("start", cheaper_supply - col("skipped"))
        .withColumn(
            "asked", expr("least(start + on_offer, amount) - greatest(start, 0)")
        )
        .filter("asked > 0")
    )


def _grant_requests(requests: DataFrame) -> DataFrame:
    reserved = _preceding_sum(
        "asked", preceding_window(["market", "site_id"], "priority", "party_id")
    )
    return (
        requests.withColumn("amount", least("asked", col("on_offer") - reserved))
        .filter("amount > 0")
        .selectExpr("market", "party_id AS need_id", "site_id AS offer_id", "amount")
    )


def _subtract_matched_amounts(parties: DataFrame, matches: DataFrame) -> DataFrame:
    party_matches = matches.withColumn(
        "party_id", explode(array("need_id", "offer_id"))
    )
    totals = party_matches.groupBy(_PARTY_KEY).agg(F.sum("amount").alias("used"))
    remaining = expr("amount - zeroifnull(used)")
    return (
        parties.join(totals, _PARTY_KEY, "left")
        .withColumn("amount", remaining)
        .drop("used")
    )
