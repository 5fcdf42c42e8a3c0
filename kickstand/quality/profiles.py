"""Data profiling and reconciliation reports for loaded, excluded and merged records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from kickstand.functions.clock import seconds_between
from kickstand.functions.parsing import blank_to_null
from kickstand.models.endpoints import (
    activity,
    is_out_of_network,
    is_valid_trip,
    net_flow,
    explode_trip_ends,
)
from kickstand.models.staging import stage_trips
from kickstand.operators.columns import (
    prevent_filter_pushdown,
    fill_missing_labels,
    with_share,
)
from kickstand.operators.lookup import Lookup
from kickstand.rules import MAX_TRIP_MINUTES, MEMBER, MIN_TRIP_MINUTES
from kickstand.sources.tables import TRIP_FILE_COLUMNS
from kickstand.sources.trip_files import line_outcome

DURATION_BANDS = ("unknown", "negative", "too_short", "valid", "too_long")


def check_plausibility(trips: DataFrame) -> DataFrame:
    """Check that trips follow the usage patterns expected of a commuter network.

    Members must account for over half of all trips. On weekdays, each three-hour peak must have
    more trips per hour than the six hours between the peaks. A check with no baseline trips fails.
    """

    def weekday_count_sql(first_hour: int, last_hour: int) -> str:
        return f"count_if(NOT is_weekend AND trip_hour BETWEEN {first_hour} AND {last_hour})"

    # Each check is (trip count, baseline count, ratio of baseline to measured hours, threshold).
    checks = {
        "member_share": (f"count_if(user_type = '{MEMBER}')", "count(*)", "1", "0.5D"),
        "morning_peak": (weekday_count_sql(7, 9), weekday_count_sql(10, 15), "2", "1D"),
        "evening_peak": (
            weekday_count_sql(16, 18),
            weekday_count_sql(10, 15),
            "2",
            "1D",
        ),
    }
    structs = ", ".join(
        f"struct('{name}', {', '.join(exprs)})" for name, exprs in checks.items()
    )
    return (
        trips.agg(expr(f"array({structs}) AS lines"))
        .selectExpr(
            "inline(lines) AS (check_name, trip_count, base_count, scale, threshold)"
        )
        .withColumn("observed", expr("try_divide(trip_count * scale, base_count)"))
        .select("check_name", "trip_count", "base_count", "observed", "threshold")
        .withColumn("passed", expr("(observed > threshold) IS TRUE"))
    )


def check_network_conservation(demand: DataFrame, trips: DataFrame) -> DataFrame:
    """Return one row of network flow totals and whether null station ids explain the imbalance."""
    combined = trips.select(
        lit(1).alias("n_trips"),
        isnull("start_station_id").cast("int").alias("unknown_starts"),
        isnull("end_station_id").cast("int").alias("unknown_ends"),
    ).unionByName(
        demand.select("departures", "arrivals", "net_flow"), allowMissingColumns=True
    )
    metrics = (
        "n_trips",
        "departures",
        "arrivals",
        "net_flow",
        "unknown_starts",
        "unknown_ends",
    )
    totals = combined.agg(*(zeroifnull(F.sum(name)).alias(name) for name in metrics))
    return totals.selectExpr(
        "*",
        "try_divide(abs(net_flow), departures) AS imbalance_rate",
        "net_flow = unknown_starts - unknown_ends AS is_explained",
    )


def trip_reconciliation(trips_raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Reconcile each file's loaded, valid and excluded trip counts against the manifest."""
    loaded_counts = (
        prevent_filter_pushdown(
            stage_trips(trips_raw, "source_file"), "trip_duration_minutes"
        )
        .groupBy(col("source_file").alias("file_name"))
        .agg(
            count("*").alias("loaded_rows"),
            count_if(is_valid_trip()).alias("valid_trips"),
        )
    )
    expected_counts = manifest.select(
        "file_name", "stated_rows", lit(True).alias("is_listed")
    )
    n_loaded = col("loaded_rows")
    difference = n_loaded - col("stated_rows")
    status = (
        when(isnull("is_listed"), "unlisted")
        .when(n_loaded == 0, "not_loaded")
        .when(isnull("stated_rows"), "unstated")
        .when(difference < 0, "short")
        .when(difference > 0, "over")
        .otherwise("ok")
    )
    counts = expected_counts.join(loaded_counts, "file_name", "full").fillna(
        0, ["loaded_rows", "valid_trips"]
    )
    return counts.withColumns(
        {
            "excluded_trips": n_loaded - col("valid_trips"),
            "difference": difference,
            "status": status,
        }
    ).drop("is_listed")


def trip_file_audit(lines: DataFrame) -> DataFrame:
    """Count the lines that would be loaded, skipped and rejected in each trip file."""
    counts = (
        count_if(col("outcome") == outcome).alias(f"{outcome}_lines")
        for outcome in ("loaded", "skipped", "rejected")
    )
    classified_lines = lines.withColumn("outcome", line_outcome())
    return classified_lines.groupBy("file_name").agg(
        count("*").alias("n_lines"), *counts
    )


def feed_health(pulls: DataFrame) -> DataFrame:
    """Report each area's failed pulls by cause and its station list's lag behind the last pull."""
    failure_counts = (
        count_if(col("problem") == reason).alias(f"n_{reason}")
        for reason in ("request_failed", "unreadable", "no_stations")
    )
    area_stats = pulls.groupBy("area_id").agg(
        count("*").alias("n_pulls"),
        *failure_counts,
        F.max("fetched_at").alias("last_pull_at"),
        F.max(when(isnull("problem"), col("fetched_at"))).alias("last_good_at"),
    )
    return area_stats.withColumn(
        "lag_seconds", seconds_between("last_good_at", "last_pull_at")
    )


def duration_profile(staged_trips: DataFrame) -> DataFrame:
    """Count the trips that pass the duration filter and those excluded for each reason."""
    unknown, negative, too_short, valid, too_long = DURATION_BANDS
    minutes = col("trip_duration_minutes")
    band = (
        when(minutes.isNull(), unknown)
        .when(minutes < 0, negative)
        .when(minutes < MIN_TRIP_MINUTES, too_short)
        .when(minutes < MAX_TRIP_MINUTES, valid)
        .otherwise(too_long)
    )
    counts = staged_trips.groupBy(band.alias("band")).agg(
        count("*").alias("trip_count")
    )
    return with_share(
        fill_missing_labels(counts, "band", DURATION_BANDS), "trip_count", "share"
    )


def endpoint_profile(staged_trips: DataFrame) -> DataFrame:
    """Count station, dockless, out-of-network and missing endpoints by side and bike type."""
    side = when(col("is_arrival"), "end").otherwise("start")
    endpoint_type = (
        when(is_out_of_network("station_id"), "out_of_network")
        .when(isnotnull("station_id"), "station")
        .when(isnotnull("lat") & isnotnull("lng"), "dockless")
        .otherwise("missing")
    )
    group_total = F.sum("trip_count").over(Window.partitionBy("side", "rideable_type"))
    return (
        explode_trip_ends(staged_trips)
        .groupBy(side.alias("side"), "rideable_type", endpoint_type.alias("kind"))
        .agg(count("*").alias("trip_count"))
        .withColumn("share", col("trip_count") / group_total)
    )


def find_duplicate_rides(trips_raw: DataFrame) -> DataFrame:
    """Return duplicate ride ids with their row, distinct version and source file counts.

    Duplicates are first identified from the id column alone, so only the few affected rows are
    shuffled with all their columns.
    """
    rides = trips_raw.filter("ride_id != ''")
    duplicates = (
        rides.groupBy("ride_id").agg(count("*").alias("n_rows")).filter("n_rows > 1")
    )
    version = struct(*(blank_to_null(name) for name in TRIP_FILE_COLUMNS))
    return (
        Lookup(duplicates, "ride_id")
        .attach(rides, "ride_id")
        .filter("n_rows IS NOT NULL")
        .groupBy("ride_id", "n_rows")
        .agg(
            count_distinct(version).alias("n_versions"),
            count_distinct("source_file").alias("n_files"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def capacity_match_rate(usage: DataFrame, listed_stations: DataFrame) -> DataFrame:
    """Compute the share of station ids with a known capacity before and after id resolution."""
    stages = {"raw_station_id": "before", "station_id": "after"}
    counts = (
        usage.withColumnsRenamed(stages)
        .unpivot([], list(stages.values()), "stage", "station_id")
        .distinct()
        .join(listed_stations, "station_id", "left")
        .groupBy("stage")
        .agg(count("*").alias("n_stations"), count("capacity").alias("n_with_capacity"))
    )
    filled_counts = fill_missing_labels(counts, "stage", list(stages.values()))
    return filled_counts.withColumn(
        "match_rate", try_divide("n_with_capacity", "n_stations")
    )


def station_feed_coverage(stations: DataFrame, listed_stations: DataFrame) -> DataFrame:
    """Return the match status of every station found in the trips or the station list."""
    status = (
        when(isnull("list_rows"), "trips_only")
        .when(isnull("appearance_count"), "list_only")
        .when(isnull("capacity"), "no_capacity")
        .otherwise("matched")
    )
    return (
        stations.select("station_id", "appearance_count")
        .join(listed_stations, "station_id", "full")
        .select(
            "station_id",
            status.alias("status"),
            "appearance_count",
            "list_rows",
            "capacity",
        )
        .fillna(0, ["appearance_count", "list_rows"])
    )


def merge_impact(usage: DataFrame) -> DataFrame:
    """Compare net flow per raw id with the merged net flow for stations with split ids."""
    raw_totals = usage.groupBy("raw_station_id", "station_id").agg(
        F.sum(activity()).alias("raw_activity"), F.sum(net_flow()).alias("raw_net_flow")
    )
    merged = (
        raw_totals.groupBy("station_id")
        .agg(
            F.sum("raw_net_flow").alias("merged_net_flow"),
            bool_or(col("raw_station_id") != col("station_id")).alias("was_split"),
        )
        .filter("was_split")
    )
    return raw_totals.join(merged, "station_id").select(
        *raw_totals.columns, "merged_net_flow"
    )
