"""Load trip files and station feed documents into a store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from kickstand.models.capacity_history import (
    HISTORY_SCHEMA,
    extract_capacity_pulls,
    extend_history,
)
from kickstand.operators.lookup import Lookup
from kickstand.sources.station_feed import (
    get_current_stations,
    failed_pulls,
    parse_pulls,
)
from kickstand.sources.trip_files import rejected_lines, parse_trip_records
from kickstand.storage.scratch import materialize
from kickstand.storage.store import Store, append, replace

RAW_TRIPS_TABLE = "trips_raw"
REJECTED_LINES_TABLE = "rejected_lines"
LOADED_FILES_TABLE = "loaded_files"
STATION_INFO_TABLE = "station_info"
FAILED_PULLS_TABLE = "failed_pulls"
MERGED_PULLS_TABLE = "merged_pulls"
CAPACITY_HISTORY_TABLE = "station_capacity_history"


def _exclude_loaded_files(store: Store, lines: DataFrame) -> DataFrame:
    if LOADED_FILES_TABLE not in store:
        return lines
    joined = Lookup(store.read(LOADED_FILES_TABLE), "file_name").attach(
        lines, "file_name"
    )
    return joined.filter("n_lines IS NULL").drop("n_lines")


def load_trip_files(store: Store, lines: DataFrame) -> DataFrame:
    """Append files that have not been loaded yet to the raw trips table, and return the table.

    Records, rejected lines and loaded file names are committed atomically, so each file is
    loaded exactly once even if the job is interrupted or the file is redelivered.
    """
    new_lines = _exclude_loaded_files(store, lines)
    if LOADED_FILES_TABLE not in store or not new_lines.isEmpty():
        store.commit(
            append(RAW_TRIPS_TABLE, parse_trip_records(new_lines)),
            append(REJECTED_LINES_TABLE, rejected_lines(new_lines)),
            append(
                LOADED_FILES_TABLE,
                new_lines.groupBy("file_name").agg(count("*").alias("n_lines")),
            ),
        )
        # Raw trips are not compacted, because builds identify loads by their folders.
        store.compact(REJECTED_LINES_TABLE, LOADED_FILES_TABLE)
    return store.read(RAW_TRIPS_TABLE)


def load_station_feed(store: Store, feed: DataFrame) -> DataFrame:
    """Rebuild and return the station list from the latest valid pulls, reporting failed pulls."""
    pulls = materialize(parse_pulls(feed))
    store.report(FAILED_PULLS_TABLE, failed_pulls(pulls))
    return store.save(STATION_INFO_TABLE, get_current_stations(pulls))


def merge_feed_pulls(store: Store, feed: DataFrame) -> DataFrame:
    """Merge pulls into the capacity history idempotently. Pulls may arrive out of order."""
    merged_ids = store.read(MERGED_PULLS_TABLE, empty="pull_id bigint").select(
        "pull_id"
    )
    new_pulls = materialize(
        extract_capacity_pulls(
            parse_pulls(feed.join(merged_ids, "pull_id", "left_anti"))
        )
    )
    history = store.read(CAPACITY_HISTORY_TABLE, empty=HISTORY_SCHEMA)
    updated_history = extend_history(
        history, store.read(MERGED_PULLS_TABLE, empty=new_pulls.schema), new_pulls
    )
    store.commit(
        replace(CAPACITY_HISTORY_TABLE, updated_history),
        append(MERGED_PULLS_TABLE, new_pulls),
    )
    store.compact(MERGED_PULLS_TABLE)
    return store.read(CAPACITY_HISTORY_TABLE)
