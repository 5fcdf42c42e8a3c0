"""Read and parse stored station feed responses. Each pull lists all stations in a service area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    from_json,
    inline,
    lit,
    max_by,
    regexp_replace,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from kickstand.operators.columns import prevent_filter_pushdown

# The feed's ``short_name`` is the join key to trips; its ``station_id`` is internal to the feed.
_ENTRY_SCHEMA = (
    "struct<short_name: string, name: string, capacity: int, lat: double, lon: double>"
)
_DOCUMENT_SCHEMA = f"struct<data: struct<stations: array<{_ENTRY_SCHEMA}>>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each JSON file as a pull, using its folder as the area and its mtime as fetch time."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            xxhash64("path", "modificationTime").alias("pull_id"),
            xxhash64(regexp_replace("path", "[^/]*$", "")).alias("area_id"),
            col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
            lit(200).alias("http_status"),
            col("content").cast("string").alias("body"),
        )
    )


def parse_pulls(feed: DataFrame) -> DataFrame:
    """Parse each pull into ``stations`` and set ``problem`` to its failure reason, if any."""
    # The JSON parser returns partial results for truncated documents and ignores trailing text.
    # Append a sentinel field, which is only parsed if the body is one complete JSON value.
    wrapped = concat(lit('{"document":'), "body", lit(',"is_complete":true}'))
    parsed = from_json(
        wrapped,
        f"document {_DOCUMENT_SCHEMA}, is_complete boolean",
        _STRICT_JSON_OPTIONS,
    )
    stations = col("parsed.document.data.stations")
    failure_reason = (
        when(~col("http_status").eqNullSafe(200), "request_failed")
        .when(col("parsed.is_complete").isNull(), "unreadable")
        .when(zeroifnull(array_size(stations)) == 0, "no_stations")
    )
    pulls = feed.withColumn("parsed", parsed).withColumns(
        {"stations": stations, "problem": failure_reason}
    )
    return prevent_filter_pushdown(pulls.drop("body", "parsed"), "stations", "problem")


def failed_pulls(pulls: DataFrame) -> DataFrame:
    """Return the failed pulls with their failure reasons."""
    return pulls.filter("problem IS NOT NULL").drop("stations")


def get_current_stations(pulls: DataFrame) -> DataFrame:
    """Return the stations from the latest successful pull for each area."""
    latest_stations = max_by("stations", struct("fetched_at", "pull_id"))
    return (
        pulls.filter("problem IS NULL")
        .groupBy("area_id")
        .agg(latest_stations.alias("stations"))
        .select(inline("stations"))
        .withColumnsRenamed(
            {"short_name": "station_id", "name": "station_name", "lon": "lng"}
        )
    )
