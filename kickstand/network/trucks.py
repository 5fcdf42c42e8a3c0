"""Same-day truck routes that keep watchlist stations from running empty or full.

The plan uses each day's trips as its demand. A station's opening stock is its observed midnight
stock if available, and half its capacity otherwise. Planning has four steps:

1. Requests. A watched station requests a truck in the time slot before the one in which it would
   lose its last bike or its last free dock.
2. Reservations. It reserves the day's bikes and docks at nearby unwatched stations. These partners
   only offer what they can spare all day, so a move never creates a shortage elsewhere.
3. Moves. Visits are recomputed within the reserved amounts, so that those after a partially
   fulfilled request start from the actual stock.
4. Routes. Each slot's moves are split into truckloads and chained into routes that fit the slot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    expr,
    floor,
    greatest,
    ifnull,
    isnull,
    lag,
    least,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from kickstand.analytics.capacity import has_breach
from kickstand.analytics.imbalance import is_on_watchlist
from kickstand.concurrency import map_concurrently
from kickstand.functions.geo import haversine_distance
from kickstand.models import swing
from kickstand.models.swing import (
    STATION_DAY_KEYS,
    compute_slice_ranges,
    station_instants,
)
from kickstand.network.routing import FleetConfig, build_truck_routes
from kickstand.operators.lookup import Lookup
from kickstand.operators.pooling import serve_from_nearby
from kickstand.operators.running import cumulative_window
from kickstand.operators.skew import prefilter_by_keys
from kickstand.storage.scratch import materialize

_STATION_DAY_WITH_COORDS = [*STATION_DAY_KEYS, "lat", "lng"]
_VISIT_GROUP_KEY = [*STATION_DAY_KEYS, "delivers"]
_HAS_DOCKS = "capacity >= 2"
_HAS_COORDINATES = "isnotnull(lat + lng)"
_IS_SERVICEABLE = f"{_HAS_DOCKS} AND {_HAS_COORDINATES}"
_UNLIMITED = 2**62


@dataclass(frozen=True)
class TruckPlan:
    """Planned route legs and the demand they leave unmet.

    ``unsafe_days`` lists every day on which a watched station still runs empty or full, with the
    ``reason``. ``short_calls`` lists the requests with too few bikes or docks within range.
    """

    routes: DataFrame
    short_calls: DataFrame
    unsafe_days: DataFrame


def _station_day_window() -> WindowSpec:
    return Window.partitionBy(STATION_DAY_KEYS).orderBy("slot")


def _split_by_watchlist(demand: DataFrame) -> list[DataFrame]:
    is_watched = is_on_watchlist() | has_breach()
    return [
        demand.filter(condition).select("station_id", "capacity", "lat", "lng")
        for condition in (is_watched, ~is_watched & expr(_IS_SERVICEABLE))
    ]


def _with_opening_stock(df: DataFrame, stocks: DataFrame | None) -> DataFrame:
    half_full = expr("capacity div 2")
    if stocks is None:
        return df.withColumn("stock", half_full)
    stock = when(isnull("bikes"), half_full).otherwise(least("bikes", "capacity"))
    return df.join(stocks, STATION_DAY_KEYS, "left").withColumn("stock", stock)


def compute_slot_bounds(
    events: DataFrame, watched: DataFrame, stocks: DataFrame | None, fleet: FleetConfig
) -> DataFrame:
    """Compute the delivery bounds that keep a bike and a dock available at each watched station.

    Returns one row per station and slot with events. ``at_least`` and ``at_most`` bound the net
    number of bikes delivered since the start of the day.
    """
    station_lookup = Lookup(watched, "station_id")
    watched_events = station_lookup.attach(events, "station_id").filter(
        "capacity IS NOT NULL"
    )
    slots = compute_slice_ranges(station_instants(watched_events), fleet.slot_minutes)
    if stocks is not None:
        stocks = prefilter_by_keys(stocks, watched.select("station_id"))
    return _with_opening_stock(
        station_lookup.attach(slots, "station_id"), stocks
    ).selectExpr(
        *_STATION_DAY_WITH_COORDS,
        "capacity",
        "slice AS slot",
        "1 - stock - least(low, opening) AS at_least",
        "capacity - 1 - stock - greatest(high, opening) AS at_most",
    )


def compute_partner_ranges(
    events: DataFrame, daily_flow: DataFrame, demand: DataFrame
) -> DataFrame:
    """Compute daily ranges for candidate partner stations only.

    Watched stations are processed per slot instead, so no event is shuffled for both computations.
    """
    _, unwatched = _split_by_watchlist(demand)
    keys = unwatched.select("station_id")
    return swing.compute_daily_ranges(
        prefilter_by_keys(events, keys), prefilter_by_keys(daily_flow, keys)
    )


def compute_partner_availability(
    daily_ranges: DataFrame, unwatched: DataFrame, stocks: DataFrame | None
) -> DataFrame:
    """Compute the bikes (``spare``) and docks (``room``) each station can offer for a whole day.

    Excludes days on which the station has no activity or would run empty or full on its own.
    """
    return (
        _with_opening_stock(daily_ranges.join(unwatched, "station_id"), stocks)
        .selectExpr(
            *_STATION_DAY_WITH_COORDS,
            "stock + least(low, 0) - 1 AS spare",
            "capacity - 1 - stock - greatest(high, 0) AS room",
        )
        .filter("spare >= 0 AND room >= 0")
    )


def with_rebalancing_amounts(
    slots: DataFrame, delivery_limit: Column, pickup_limit: Column
) -> DataFrame:
    """Add the ``bikes`` to deliver before each slot and their running total, ``brought``.

    Negative amounts are pickups. The truck may arrive at any time in the previous slot, so that
    slot's bounds also apply. If the two conflict, ``is_timed`` marks the visit as due exactly at
    the slot boundary. If demand overruns the station's capacity within one slot, the overrun is
    split evenly between the two bounds. Daily totals are capped at the given limits.
    """
    day_window = _station_day_window()
    two_slots = day_window.rangeBetween(-1, 0)
    rest_of_day = day_window.rowsBetween(0, Window.unboundedFollowing)
    at_least = col("at_least")
    at_most = col("at_most")
    lower_bound = F.max(at_least).over(two_slots)
    upper_bound = F.min(at_most).over(two_slots)
    is_timed = lower_bound > upper_bound
    lower_bound = when(is_timed, at_least).otherwise(lower_bound)
    upper_bound = when(is_timed, at_most).otherwise(upper_bound)
    midpoint = when(at_least > at_most, floor((at_least + at_most) / 2))
    # Each visit covers as much of the remaining day as it safely can, to reduce later visits.
    up_to = ifnull(midpoint, least(upper_bound, F.max(at_least).over(rest_of_day)))
    down_to = ifnull(midpoint, greatest(lower_bound, F.min(at_most).over(rest_of_day)))
    bounds = struct(at_least, at_most, up_to.alias("up_to"), down_to.alias("down_to"))

    def get_net_delivered(totals: Column) -> Column:
        return totals["added"] - totals["removed"]

    def update_totals(totals: Column, slot: Column) -> Column:
        net = get_net_delivered(totals)
        deficit = when(net < slot["at_least"], slot["up_to"] - net)
        surplus = when(net > slot["at_most"], net - slot["down_to"])
        return struct(
            least(totals["added"] + greatest(deficit, lit(0)), delivery_limit).alias(
                "added"
            ),
            least(totals["removed"] + greatest(surplus, lit(0)), pickup_limit).alias(
                "removed"
            ),
        )

    bounds_history = collect_list("bounds").over(
        cumulative_window(STATION_DAY_KEYS, "slot")
    )
    initial_totals = expr("(0L AS added, 0L AS removed)")
    net_delivered = aggregate(
        "so_far", initial_totals, update_totals, get_net_delivered
    )
    return (
        slots.withColumns({"bounds": bounds, "is_timed": is_timed})
        .withColumn("so_far", bounds_history)
        .withColumn("brought", net_delivered)
        .withColumn("bikes", col("brought") - lag("brought", 1, 0).over(day_window))
        .drop("bounds", "so_far")
    )


def _build_visits(rebalanced_slots: DataFrame) -> DataFrame:
    """Return visits with their ``amount`` and its daily running total per direction, ``ends_at``."""
    return (
        rebalanced_slots.filter("bikes != 0")
        .withColumns({"delivers": expr("bikes > 0"), "amount": F.abs("bikes")})
        .withColumn(
            "ends_at", F.sum("amount").over(cumulative_window(_VISIT_GROUP_KEY, "slot"))
        )
    )


def reserve_partner_capacity(
    requests: DataFrame, partners: DataFrame, fleet: FleetConfig
) -> DataFrame:
    """Allocate each station's daily deliveries and pickups, returning a ``share`` per ``partner``."""
    offers = partners.selectExpr(
        "*", "stack(2, true, spare, false, room) AS (delivers, amount)"
    )
    needs = requests.groupBy(*_STATION_DAY_WITH_COORDS, "delivers").agg(
        F.sum("amount").alias("amount"), F.min("slot").alias("priority")
    )
    parties = needs.unionByName(offers, allowMissingColumns=True).selectExpr(
        "(event_date, delivers) AS market",
        "(station_id, lat, lng) AS party_id",
        "priority IS NOT NULL AS is_need",
        *("priority", "amount", "lat", "lng"),
    )
    stop_cost_metres = 2 * fleet.seconds_per_stop * fleet.metres_per_second
    distance = haversine_distance(
        ("need_id.lat", "need_id.lng"), ("offer_id.lat", "offer_id.lng")
    )
    return serve_from_nearby(parties, fleet.max_leg_metres, stop_cost_metres).select(
        "need_id.station_id",
        "market.*",
        col("offer_id").alias("partner"),
        col("amount").alias("share"),
        F.round(distance).cast("long").alias("distance_m"),
    )


def build_truck_moves(visits: DataFrame, reservations: DataFrame) -> DataFrame:
    """Build one move per overlap between the cumulative ranges of visits and partner shares."""
    distance_window = cumulative_window(_VISIT_GROUP_KEY, "distance_m", "partner")
    overlap = (
        "least(ends_at, share_end) - greatest(ends_at - amount, share_end - share)"
    )
    return (
        visits.join(
            reservations.withColumn("share_end", F.sum("share").over(distance_window)),
            _VISIT_GROUP_KEY,
        )
        .selectExpr(
            *(*STATION_DAY_KEYS, "slot", "is_timed", "distance_m"),
            "if(delivers, partner, (station_id, lat, lng)) AS donor",
            "if(delivers, (station_id, lat, lng), partner) AS recipient",
            f"{overlap} AS amount",
        )
        .filter("amount > 0")
    )


def unsafe_days(rebalanced_slots: DataFrame) -> DataFrame:
    """Return station-days that violate a slot's bounds, with the reason for the first violation."""
    reason = f"""CASE
        WHEN NOT {_HAS_DOCKS} THEN 'too_few_docks'
        WHEN NOT {_HAS_COORDINATES} THEN 'no_position'
        WHEN at_least > at_most THEN 'overrun_within_a_slot'
        ELSE 'no_partner_in_reach'
    END"""
    return (
        rebalanced_slots.filter("brought NOT BETWEEN at_least AND at_most")
        .groupBy(STATION_DAY_KEYS)
        .agg(
            F.min("slot").alias("first_slot"),
            count("*").alias("n_slots"),
            min_by(expr(reason), "slot").alias("reason"),
        )
    )


def plan_trucks(
    events: DataFrame,
    daily_ranges: DataFrame,
    demand: DataFrame,
    fleet: FleetConfig,
    stocks: DataFrame | None = None,
) -> TruckPlan:
    """Plan every loaded day for stations with a persistent imbalance or a capacity breach.

    ``stocks`` holds the observed opening stock, ``bikes``, for the station-days where it is known.
    """
    watched, unwatched = _split_by_watchlist(demand)
    slots, partners = map_concurrently(
        demand.sparkSession,
        materialize,
        [
            compute_slot_bounds(events, watched, stocks, fleet),
            compute_partner_availability(daily_ranges, unwatched, stocks),
        ],
    )
    unlimited = lit(_UNLIMITED)
    requests = materialize(
        _build_visits(
            with_rebalancing_amounts(
                slots.filter(_IS_SERVICEABLE), unlimited, unlimited
            )
        )
    )
    reservations = materialize(reserve_partner_capacity(requests, partners, fleet))
    limits = reservations.groupBy(STATION_DAY_KEYS).agg(
        expr("sum(if(delivers, share, 0)) AS may_bring"),
        expr("sum(if(delivers, 0, share)) AS may_take"),
    )
    delivery_limit = zeroifnull("may_bring")
    pickup_limit = zeroifnull("may_take")
    rebalanced_slots = materialize(
        with_rebalancing_amounts(
            slots.join(limits, STATION_DAY_KEYS, "left"), delivery_limit, pickup_limit
        )
    )

    shortfall = col("ends_at") - when(col("delivers"), delivery_limit).otherwise(
        pickup_limit
    )
    unmet_requests = (
        requests.join(limits, STATION_DAY_KEYS, "left")
        .select(
            *STATION_DAY_KEYS,
            "slot",
            "bikes",
            least("amount", shortfall).alias("bikes_short"),
        )
        .filter("bikes_short > 0")
    )
    routes = build_truck_routes(
        build_truck_moves(_build_visits(rebalanced_slots), reservations), fleet
    )
    return TruckPlan(routes, unmet_requests, unsafe_days(rebalanced_slots))
