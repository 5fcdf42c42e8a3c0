"""Station inventory analytics based on status readings and trip data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    to_date,
    when,
)

from kickstand.analytics.capacity import has_breach
from kickstand.analytics.imbalance import is_on_watchlist
from kickstand.functions.clock import seconds_between
from kickstand.models.endpoints import activity, is_out_of_network, net_flow
from kickstand.models.status import READING_TTL, time_bucket
from kickstand.models.swing import STATION_DAY_KEYS
from kickstand.operators.lookup import Lookup
from kickstand.operators.running import cumulative_window, with_next_time
from kickstand.rules import MIN_FAILURE_SECONDS
from kickstand.storage.store import materialize_with_partitions

_SECONDS_PER_DAY = 24 * 3600


def find_service_failures(readings: DataFrame, demand: DataFrame) -> DataFrame:
    """Find long periods when a station was empty or full, and attach its trip-based risk flags.

    Adjacent readings in the same state cancel out at their shared boundary, leaving only each
    period's start and end. Only those boundaries are sorted, however many readings a period has.
    """
    state_sql = """CASE
        WHEN bikes_available = 0 AND docks_available > 0 THEN 'empty'
        WHEN docks_available = 0 AND bikes_available > 0 THEN 'full'
    END"""
    boundaries = (
        readings.withColumn("state", expr(state_sql))
        .filter(
            isnotnull("state")
            & isnotnull("valid_until")
            & ~is_out_of_network("station_id")
        )
        .selectExpr(
            "*", "stack(2, observed_at, 1, valid_until, -1) AS (failed_from, step)"
        )
        .groupBy("station_id", "state", "failed_from")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    failures = (
        with_next_time(
            boundaries, ["station_id", "state"], "failed_from", "failed_until"
        )
        .withColumn("failure_seconds", seconds_between("failed_from", "failed_until"))
        .filter(f"step > 0 AND failure_seconds >= {MIN_FAILURE_SECONDS}")
        .select("station_id", "failed_from", "failed_until", "state", "failure_seconds")
    )
    flags = {"on_watchlist": is_on_watchlist(), "has_breach": has_breach()}
    flag_lookup = Lookup(
        demand.withColumns(flags).select("station_id", *flags), "station_id"
    )
    return flag_lookup.attach(failures, "station_id").fillna(False, list(flags))


def infer_rebalancing(
    intervals: DataFrame, event_counts: DataFrame, stations: DataFrame
) -> DataFrame:
    """Infer the bikes added and removed per station and day from stock changes not due to rides.

    An interval spans at most two time buckets and is unioned with the events in each. An event is
    assigned to the latest interval that started before it, provided that interval has not ended.
    """
    buckets = sequence(time_bucket("observed_at"), time_bucket("valid_until"))
    interval_starts = intervals.filter("valid_until IS NOT NULL").select(
        "station_id",
        explode(buckets).alias("watch"),
        col("observed_at").alias("event_at"),
        expr("(valid_until, bigint(next_bikes) - bikes_available AS change) AS opens"),
    )
    rides = event_counts.select(
        "station_id",
        time_bucket("event_at").alias("watch"),
        "event_at",
        net_flow().alias("flow"),
    )
    # On timestamp ties, rides sort first because their ``opens`` is null.
    window = cumulative_window(["station_id", "watch"], "event_at", "opens")
    daily_totals = (
        interval_starts.unionByName(rides, allowMissingColumns=True)
        .withColumn("within", last("opens", ignorenulls=True).over(window))
        .filter("event_at <= within.valid_until")
        .select("station_id", "within.*", "flow")
        .groupBy("station_id", "valid_until", "change")
        .agg(expr("zeroifnull(sum(flow)) AS flow"))
        .groupBy("station_id", to_date("valid_until").alias("status_date"))
        .agg(
            expr("count(*) AS n_intervals"),
            expr("sum(change) AS stock_change"),
            expr("sum(flow) AS ride_flow"),
            expr("sum(greatest(change - flow, 0)) AS bikes_added"),
            expr("sum(greatest(flow - change, 0)) AS bikes_removed"),
        )
    )
    return daily_totals.join(stations, "station_id", "left_semi")


def get_opening_stocks(readings: DataFrame) -> DataFrame:
    """Return each station's ``bikes`` at the start of a day, if a recent enough reading exists."""
    day = expr(f"date(observed_at + {READING_TTL})")
    return (
        readings.filter(col("observed_at") <= day.cast("timestamp_ntz"))
        .groupBy("station_id", day.alias("event_date"))
        .agg(max_by("bikes_available", "observed_at").alias("bikes"))
    )


def daily_stock_replay(
    readings: DataFrame,
    event_counts: DataFrame,
    stations: DataFrame,
    daily_flow: DataFrame,
    events_per_slice: int = 20_000,
) -> DataFrame:
    """Replay each station-day from its midnight stock, counting missed departures and arrivals.

    To limit skew, a busy station's day is split into time slices. A slice's effect on any starting
    stock can be derived from its effect on an empty and on a full station, so slices are simulated
    in parallel and then folded in order.
    """
    slice_counts = daily_flow.groupBy("station_id").agg(
        ceil(F.max(activity()) / events_per_slice).alias("n_slices")
    )
    capacities = stations.filter("capacity > 0").select("station_id", "capacity")
    station_lookup = Lookup(capacities.join(slice_counts, "station_id"), "station_id")
    second_of_day = seconds_between("CAST(event_date AS timestamp_ntz)", "event_at")
    slices, dates = materialize_with_partitions(
        station_lookup.attach(event_counts, "station_id")
        .withColumn("slice", floor(second_of_day * col("n_slices") / _SECONDS_PER_DAY))
        .withColumn(
            "step", expr("if(capacity > 0, (event_at, departures, arrivals), NULL)")
        )
        .groupBy(*STATION_DAY_KEYS, "capacity", "slice")
        .agg(sort_array(collect_list("step")).alias("steps")),
        "event_date",
    )

    effect = struct(
        "slice",
        _simulate_slice(lit(0)).alias("if_empty"),
        _simulate_slice(col("capacity")).alias("if_full"),
    )
    effects = slices.groupBy(STATION_DAY_KEYS).agg(
        sort_array(collect_list(effect)).alias("effects")
    )
    station_days = (
        get_opening_stocks(readings)
        .filter(col("event_date").isin(dates))
        .join(station_lookup.table, "station_id")
        .join(effects, STATION_DAY_KEYS, "left")
        .withColumn("opening_stock", least("bikes", "capacity"))
        .select(
            *STATION_DAY_KEYS,
            "capacity",
            "opening_stock",
            inline(array(_fold_slice_effects())),
        )
    )
    return station_days.join(
        slices.drop("capacity"), [*STATION_DAY_KEYS, "slice"], "left"
    ).select(
        *STATION_DAY_KEYS,
        "capacity",
        "opening_stock",
        col("no_bike").alias("missed_departures"),
        col("no_dock").alias("missed_arrivals"),
        _simulate_slice(col("slice_stock"))["first_miss_at"].alias("first_miss_at"),
        col("stock").cast("int").alias("closing_stock"),
    )


def _simulate_slice(initial_stock: Column) -> Column:
    """Apply a slice's ``steps`` to ``initial_stock``. Departures come first on timestamp ties."""

    def apply_step(state: Column, step: Column) -> Column:
        no_bike = greatest(step["departures"] - state["stock"], lit(0))
        uncapped_stock = (
            state["stock"] - step["departures"] + no_bike + step["arrivals"]
        )
        no_dock = greatest(uncapped_stock - col("capacity"), lit(0))
        missed_at = when(no_bike + no_dock > 0, step["event_at"])
        return struct(
            (uncapped_stock - no_dock).alias("stock"),
            (state["no_bike"] + no_bike).alias("no_bike"),
            (state["no_dock"] + no_dock).alias("no_dock"),
            coalesce(state["first_miss_at"], missed_at).alias("first_miss_at"),
        )

    miss_fields = (
        "0L AS no_bike",
        "0L AS no_dock",
        "CAST(NULL AS timestamp_ntz) AS first_miss_at",
    )
    initial_state = struct(
        initial_stock.cast("long").alias("stock"), *map(expr, miss_fields)
    )
    return aggregate("steps", initial_state, apply_step)


def _fold_slice_effects() -> Column:
    """Fold a day's ``effects`` into its opening stock, tracking the first ``slice`` with a miss.

    Each extra bike at the start of a slice prevents one missed departure, down to the number that
    a full station would also miss. The same holds for free docks and missed arrivals.
    """

    def apply_effect(state: Column, effect: Column) -> Column:
        stock = state["stock"]
        if_empty = effect["if_empty"]
        if_full = effect["if_full"]
        no_bike = greatest(if_full["no_bike"], if_empty["no_bike"] - stock)
        no_dock = greatest(
            if_empty["no_dock"], if_full["no_dock"] - (col("capacity") - stock)
        )
        flow = if_empty["stock"] - if_empty["no_bike"] + if_empty["no_dock"]
        has_miss = no_bike + no_dock > 0
        return struct(
            (stock + flow + no_bike - no_dock).alias("stock"),
            (state["no_bike"] + no_bike).alias("no_bike"),
            (state["no_dock"] + no_dock).alias("no_dock"),
            coalesce(state["slice"], when(has_miss, effect["slice"])).alias("slice"),
            coalesce(state["slice_stock"], when(has_miss, stock)).alias("slice_stock"),
        )

    initial_state = """(
        bigint(opening_stock) AS stock, 0L AS no_bike, 0L AS no_dock,
        bigint(NULL) AS slice, bigint(NULL) AS slice_stock
    )"""
    return aggregate(coalesce("effects", array()), expr(initial_state), apply_effect)
