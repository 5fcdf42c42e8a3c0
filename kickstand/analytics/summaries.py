"""Percentiles, distinct counts and heavy hitters computed from mergeable summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile,
    struct,
    when,
    xxhash64,
)

from kickstand.functions.clock import month_start
from kickstand.models.marts import ROUTE_KEYS, filter_station_to_station_trips
from kickstand.operators.lookup import Lookup
from kickstand.operators.skew import materialize_sized

# Sketches of 2**14 registers take about 16 KB and have a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_duration_percentiles(fact: DataFrame) -> DataFrame:
    """Compute duration percentiles per start station, plus a network-wide row with a null id.

    Uses a histogram with one-second bins. Like a quantile sketch it is small (at most 7,140 bins)
    and mergeable across tasks, but it has no rank error.
    """
    quantiles = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
    station = col("start_station_id")
    minutes = col("trip_duration_minutes")
    group_keys = when(station.isNull(), array(station)).otherwise(
        array(station, lit(None))
    )
    percentiles = percentile(minutes, list(quantiles.values()), col("count"))
    return (
        fact.select(explode(group_keys).alias("station_id"), minutes)
        .groupBy("station_id", minutes)
        .count()
        .groupBy("station_id")
        .agg(
            F.sum("count").alias("trip_count"),
            *(percentiles[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def daily_sketches(fact: DataFrame) -> DataFrame:
    """Return each day's trip count and bounded-size HyperLogLog sketches of rides and routes."""
    start, end = (col(name) for name in ROUTE_KEYS)
    route_hash = when(start.isNotNull() & end.isNotNull(), xxhash64(start, end))
    return fact.groupBy("trip_date").agg(
        count("*").alias("trip_count"),
        hll_sketch_agg("ride_id", _SKETCH_BITS).alias("rides"),
        hll_sketch_agg(route_hash, _SKETCH_BITS).alias("routes"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct rides and routes per day, per month and overall from daily sketches."""
    starts = {
        "day": col("trip_date"),
        "month": month_start("trip_date"),
        "all": lit(None),
    }
    periods = (
        struct(lit(period).alias("period"), start.cast("date").alias("period_start"))
        for period, start in starts.items()
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(f"distinct_{name}")
        for name in ("rides", "routes")
    )
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("period", "period_start")
        .agg(F.sum("trip_count").alias("trip_count"), *estimates)
    )


def find_top_destinations(fact: DataFrame, min_percent: int = 5) -> DataFrame:
    """Find the destinations that account for at least ``min_percent`` of a station's trips.

    Route counts are partially aggregated within each task, like a frequency sketch, and are exact.
    """
    route_counts, size = materialize_sized(
        filter_station_to_station_trips(fact)
        .groupBy(ROUTE_KEYS)
        .agg(count("*").alias("estimated_trips"))
    )
    totals = route_counts.groupBy("start_station_id").agg(
        F.sum("estimated_trips").alias("station_trips")
    )
    return (
        Lookup(totals, "start_station_id", size_bound=size)
        .attach(route_counts, "start_station_id")
        .filter(col("estimated_trips") * 100 >= col("station_trips") * min_percent)
        .select(*ROUTE_KEYS, "station_trips", "estimated_trips")
    )
