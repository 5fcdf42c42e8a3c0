"""Schemas and readers for the raw tables in a source folder."""

from __future__ import annotations

import posixpath
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

# The columns of a published trip file, in file order. All are loaded as strings.
TRIP_FILE_COLUMNS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)

RAW_TABLES = {
    "trips_raw": {
        **dict.fromkeys(TRIP_FILE_COLUMNS, "string"),
        "source_file": "string",
        "loaded_at": "timestamp_ntz",
    },
    "trip_csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "trip_manifest": {
        "file_name": "string",
        "published_at": "timestamp_ntz",
        "stated_rows": "bigint",
    },
    "station_info": {
        "station_id": "string",
        "station_name": "string",
        "capacity": "int",
        "lat": "double",
        "lng": "double",
    },
    "station_feed": {
        "pull_id": "bigint",
        "area_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    "station_status": {
        "station_id": "string",
        "observed_at": "timestamp_ntz",
        "bikes_available": "int",
        "docks_available": "int",
    },
    "borough_boundaries": {"borough": "string", "county_geom": "string"},
}


class SourceSchemaError(ValueError):
    """Raised when a raw table does not match its declared schema."""


def declared_schema(name: str) -> str:
    """Return a raw table's schema as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in RAW_TABLES[name].items())


def table_path(source_dir: str, name: str) -> str:
    """Return the path of a raw table's Parquet file or folder."""
    return posixpath.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw table and conform it to its declared schema."""
    return conform_to_schema(spark.read.parquet(table_path(source_dir, name)), name)


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match the schema of the raw table ``name``.

    Raises ``SourceSchemaError`` if a column is missing or a string column has another type.
    Casting to string is unsafe: a station id read as a number has lost its trailing zeros.
    """
    expected = RAW_TABLES[name]
    actual = dict(df.dtypes)
    missing = [column for column in expected if column not in actual]
    if missing:
        raise SourceSchemaError(
            f"{name} lacks the required columns: {', '.join(missing)}"
        )
    mistyped = [
        column
        for column, dtype in expected.items()
        if dtype == "string" != actual[column]
    ]
    if mistyped:
        raise SourceSchemaError(
            f"{name} must hold these columns as text: {', '.join(mistyped)}"
        )
    if df.dtypes == list(expected.items()):
        return df
    return df.select(*(col(column).cast(dtype) for column, dtype in expected.items()))


def list_file_versions(
    spark: SparkSession, source_dir: str, name: str
) -> dict[str, str]:
    """Return a table's file paths, keyed by a hash of path, size and modification time.

    Only file metadata is read. The collected listing has as many entries as the file index that
    Spark holds for any scan of the table.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table_path(source_dir, name))
    )
    version = F.hex(xxhash64("path", "length", "modificationTime"))
    return dict(sorted(listing.select(version, "_metadata.file_path").collect()))


def read_files(scan_df: DataFrame, name: str, paths: Collection[str]) -> DataFrame:
    """Prune a raw table scan to ``paths`` and conform its schema. No other files are opened."""
    return conform_to_schema(
        scan_df.filter(col("_metadata.file_path").isin(*paths)), name
    )
