"""Maintain the current version of each ride by upserting revised trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from kickstand.functions.clock import month_start
from kickstand.functions.parsing import blank_to_null, parse_wall_clock
from kickstand.operators.skew import (
    broadcast_if_small,
    materialize_sized,
    prefilter_by_keys,
    split_by_keys,
    split_duplicate_candidates,
)
from kickstand.sources.tables import TRIP_FILE_COLUMNS
from kickstand.sources.trip_files import rejected_lines, parse_trip_records
from kickstand.storage.scratch import materialize
from kickstand.storage.store import Change, Store, append, replace, replace_partitions

RIDES_TABLE = "current_rides"
ROWS_WITHOUT_RIDE_ID_TABLE = "rows_without_ride_id"
REJECTED_CORRECTIONS_TABLE = "rejected_correction_lines"

# Partition column. Files are published and revised monthly, so a revision touches few partitions.
_MONTH_COLUMN = "ride_month"


def _get_latest_versions(trips: DataFrame, order_column: str) -> DataFrame:
    """Deduplicate by ``ride_id``, keeping the latest row by ``order_column``.

    Ties go to the row with the greatest field values. Most rides appear only once, so only
    duplicate candidates are shuffled.
    """
    value_columns = TRIP_FILE_COLUMNS[1:]
    fields = [blank_to_null(name).alias(name) for name in value_columns]
    candidates, unique_rows = split_duplicate_candidates(
        trips.filter("ride_id != ''"), "ride_id"
    )
    return (
        candidates.groupBy("ride_id")
        .agg(F.max(struct(order_column, *fields)).alias("version"))
        .selectExpr("ride_id", *(f"version.{name}" for name in value_columns))
        .unionByName(unique_rows.select("ride_id", *fields))
        .withColumn(_MONTH_COLUMN, month_start(parse_wall_clock("started_at")))
    )


def _filter_missing_ride_id(trips: DataFrame) -> DataFrame:
    return trips.filter(blank_to_null("ride_id").isNull()).select(
        *TRIP_FILE_COLUMNS, "source_file"
    )


def _quarantine(store: Store, table: str, df: DataFrame, file_column: str) -> Change:
    quarantined_files = (
        store.read(table, empty=df.schema).select(file_column).distinct()
    )
    return append(
        table, df.join(quarantined_files, file_column, "left_anti").select(df.columns)
    )


def store_current_rides(
    store: Store, trips_raw: DataFrame, version: str | None = None
) -> None:
    """Initialize the rides table with the most recently loaded record for each ride.

    The ``version`` of the source trips is recorded in the table's commit note.
    """
    store.commit(
        replace(
            RIDES_TABLE, _get_latest_versions(trips_raw, "loaded_at"), _MONTH_COLUMN
        ).unshuffled(),
        _quarantine(
            store,
            ROWS_WITHOUT_RIDE_ID_TABLE,
            _filter_missing_ride_id(trips_raw),
            "source_file",
        ),
        note=version,
    )


def merge_corrections(store: Store, lines: DataFrame) -> DataFrame:
    """Upsert trip files into the rides table, taking each ride's version from the latest file.

    Returns all rides after the merge, each with its ``outcome``. Only stored rows that match an
    incoming ride are compared, and only month partitions with an updated ride are rewritten.
    Readers see the previous table version until the merge commits.
    """
    records = materialize(parse_trip_records(lines))
    existing = prefilter_by_keys(
        store.read(RIDES_TABLE), records.select("ride_id")
    ).select(
        "ride_id",
        struct(*TRIP_FILE_COLUMNS).alias("stored"),
        col(_MONTH_COLUMN).alias("old_month"),
    )
    outcome = when(isnull("stored"), "inserted").otherwise("updated")
    upserts = materialize(
        _get_latest_versions(records, "source_file")
        .join(existing, "ride_id", "left")
        .filter(~struct(*TRIP_FILE_COLUMNS).eqNullSafe(col("stored")))
        .withColumn("outcome", outcome)
        .drop("stored")
    )
    updates = upserts.filter("outcome = 'updated'")
    months = [row.old_month for row in updates.select("old_month").distinct().collect()]
    candidates, unaffected = split_by_keys(
        store.read(RIDES_TABLE, months), updates.select("ride_id")
    )
    unchanged = unaffected.unionByName(candidates.join(updates, "ride_id", "left_anti"))
    merged = unchanged.unionByName(upserts.select(unchanged.columns))
    store.commit(
        replace_partitions(RIDES_TABLE, merged, _MONTH_COLUMN, months).unshuffled(),
        _quarantine(
            store,
            ROWS_WITHOUT_RIDE_ID_TABLE,
            _filter_missing_ride_id(records),
            "source_file",
        ),
        _quarantine(
            store, REJECTED_CORRECTIONS_TABLE, rejected_lines(lines), "file_name"
        ),
        note=store.note(RIDES_TABLE),
    )
    store.compact(RIDES_TABLE, ROWS_WITHOUT_RIDE_ID_TABLE, REJECTED_CORRECTIONS_TABLE)
    outcomes = broadcast_if_small(
        *materialize_sized(upserts.select("ride_id", "outcome"))
    )
    candidates, unaffected = split_by_keys(
        store.read(RIDES_TABLE), upserts.select("ride_id")
    )
    with_outcomes = candidates.join(outcomes, "ride_id", "left")
    rides = with_outcomes.unionByName(unaffected, allowMissingColumns=True)
    return rides.drop(_MONTH_COLUMN).fillna({"outcome": "unchanged"})
