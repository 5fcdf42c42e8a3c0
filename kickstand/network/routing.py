"""Chain truckloads into routes that each fit one time slot."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    inline,
    last,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    timestamp_add,
    when,
)

from kickstand.functions.geo import haversine_distance, z_order
from kickstand.operators.lookup import Lookup
from kickstand.operators.ranking import with_row_number
from kickstand.operators.running import preceding_window
from kickstand.storage.scratch import materialize

_SLOT_KEY = ["event_date", "slot"]
_BLOCK_KEY = [*_SLOT_KEY, "block"]


@dataclass(frozen=True)
class FleetConfig:
    """Truck operating parameters and the maximum distance to a partner station."""

    slot_minutes: int = 30
    bikes_per_truck: int = 20
    metres_per_second: float = 4.0
    seconds_per_stop: int = 120
    max_leg_metres: float = 12_000

    @property
    def slot_seconds(self) -> int:
        """Time limit for one route, in seconds."""
        return self.slot_minutes * 60

    @property
    def max_legs(self) -> int:
        """Upper bound on legs per route, based on stop time alone."""
        return max(1, self.slot_seconds // (2 * self.seconds_per_stop))


def build_truck_routes(
    moves: DataFrame, fleet: FleetConfig, loads_per_block: int = 256
) -> DataFrame:
    """Build routes with one row per leg, each moving ``bikes`` from a donor to a recipient.

    Each slot's loads are sorted along a Z-order curve and greedily appended to a route while they
    can finish within the slot. Loads are processed in blocks, which does not affect the result:
    each block computes where its last route ends for every possible start offset of its first
    route, and these few offsets are then chained across blocks.
    """
    block_size = max(loads_per_block, fleet.max_legs)
    blocks = materialize(
        _blocks(_split_into_truckloads(moves, fleet), fleet, block_size)
    )

    def route_starts_sql(offset: str) -> str:
        """Build SQL for a block's route start offsets, ending with the first one past the block."""
        return f"""aggregate(
            sequence(0, size(finishes) - 1), array({offset}),
            (starts, at) -> if(
                element_at(starts, -1) = at, array_append(starts, at + size(finishes[at])), starts
            )
        )"""

    exit_offsets_sql = f"""transform(
        sequence(0, {fleet.max_legs - 1}), entry -> element_at({route_starts_sql("entry")}, -1) - {block_size}
    )"""
    entry_offsets = blocks.select(
        *_BLOCK_KEY,
        collect_list(expr(exit_offsets_sql))
        .over(preceding_window(_SLOT_KEY, "block"))
        .alias("earlier"),
    ).selectExpr(
        *_BLOCK_KEY, "aggregate(earlier, 0, (entry, exits) -> exits[entry]) AS entry"
    )
    legs_sql = f"""flatten(transform(
        filter({route_starts_sql("entry")}, at -> at < size(finishes)),
        at -> transform(finishes[at], (done, leg) -> named_struct(
            'route_id', loads[at].load_no, 'leg_no', leg + 1, 'done', done, 'load', loads[at + leg]
        ))
    ))"""

    def offset_to_timestamp(seconds: Column | int) -> Column:
        since_midnight = (col("slot") - 1) * fleet.slot_seconds + seconds
        return timestamp_add(
            "SECOND", since_midnight, col("event_date").cast("timestamp_ntz")
        )

    return (
        blocks.join(entry_offsets, _BLOCK_KEY)
        .select(*_SLOT_KEY, inline(expr(legs_sql)))
        .select(
            col("event_date").alias("service_date"),
            *("route_id", "leg_no", "load.donor_id", "load.recipient_id"),
            *("load.bikes", "load.distance_m"),
            offset_to_timestamp(col("done") - col("load.work")).alias("pickup_at"),
            offset_to_timestamp(col("done")).alias("dropoff_at"),
            "load.watched_station_id",
            offset_to_timestamp(fleet.slot_seconds).alias("due_at"),
        )
    )


def _split_into_truckloads(moves: DataFrame, fleet: FleetConfig) -> DataFrame:
    """Split moves into truckloads, each with a zero-based index (``place``) within its slot."""
    truck_capacity = lit(fleet.bikes_per_truck)
    loads = (
        moves.withColumn("n_left", explode(sequence("amount", lit(1), -truck_capacity)))
        .withColumn("bikes", least("n_left", truck_capacity))
        .withColumn("curve", z_order(col("donor.lat"), col("donor.lng")))
    )
    sort_keys = [
        *_SLOT_KEY,
        "is_timed",
        "curve",
        "donor.station_id",
        "recipient.station_id",
        "n_left",
    ]
    loads = with_row_number(loads, sort_keys, "load_no")
    slot_key = struct(*_SLOT_KEY)
    slot_offsets = loads.groupBy(slot_key.alias("of")).agg(
        F.min("load_no").alias("first_no")
    )
    index_in_slot = expr("load_no - first_no")
    return (
        Lookup(slot_offsets, "of")
        .attach(loads, slot_key)
        .withColumn("place", index_in_slot)
    )


def _blocks(loads: DataFrame, fleet: FleetConfig, block_size: int) -> DataFrame:
    """Group ``loads`` into blocks with lookahead into the next block, and compute finish times.

    ``finishes[i]`` holds each leg's finish time, in seconds, for a route starting at load ``i``.
    """
    block_ids_sql = f"""sequence(
        greatest(place - {fleet.max_legs - 1}, 0) DIV {block_size}, place DIV {block_size}
    )"""
    speed = fleet.metres_per_second
    slot_end = lit(fleet.slot_seconds)
    leg_seconds = ceil(col("distance_m") / speed) + 2 * fleet.seconds_per_stop
    deadhead_metres = haversine_distance(
        ("previous.lat", "previous.lng"), ("donor.lat", "donor.lng")
    )
    is_delivery = col("station_id") == col("recipient.station_id")
    is_timed = col("is_timed")
    # Timed loads reach the watch-list station exactly at slot end; other loads reach it by then.
    first_leg_finish = (
        when(is_timed, slot_end + when(is_delivery, 0).otherwise(leg_seconds))
        .when(is_delivery, least(leg_seconds, slot_end))
        .otherwise(leg_seconds)
    )
    load = struct(
        *("load_no", "bikes", "distance_m"),
        col("donor.station_id").alias("donor_id"),
        col("recipient.station_id").alias("recipient_id"),
        col("station_id").alias("watched_station_id"),
        leg_seconds.alias("work"),
        first_leg_finish.alias("done_if_first"),
        when(~is_timed, ceil(deadhead_metres / speed) + leg_seconds).alias(
            "added_if_next"
        ),
    )
    finish_times_sql = f"""transform(
        slice(loads, 1, {block_size}),
        (head, at) -> aggregate(
            slice(loads, at + 2, {fleet.max_legs - 1}), array(head.done_if_first),
            (times, next) -> if(
                next.load_no = head.load_no + size(times)
                    AND element_at(times, -1) + next.added_if_next <= {fleet.slot_seconds},
                array_append(times, element_at(times, -1) + next.added_if_next),
                times
            )
        )
    )"""
    return (
        loads.withColumn("block", explode(expr(block_ids_sql)))
        .withColumn(
            "previous", last("recipient").over(preceding_window(_BLOCK_KEY, "place"))
        )
        .groupBy(_BLOCK_KEY)
        .agg(sort_array(collect_list(load)).alias("loads"))
        .withColumn("finishes", expr(finish_times_sql))
    )
