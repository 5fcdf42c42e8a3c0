"""Test data builders for raw rows and tables. All rides, stations and locations are synthetic."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kickstand.sources.tables import (
    RAW_TABLES,
    TRIP_FILE_COLUMNS,
    declared_schema,
    table_path,
)

DEGREES_PER_METRE = 1 / 111_195.1

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_serial = count(1)


class Place(NamedTuple):
    """A trip's start or end location, as recorded in a trip file."""

    station_id: str | None
    station_name: str | None
    lat: float | str | None = 10.0
    lng: float | str | None = 20.0

    def north(self, metres: float) -> Place:
        return self._replace(lat=round(self.lat + metres * DEGREES_PER_METRE, 8))


ALDER = Place("1.10", "Alder St", 10.0, 20.0)
BIRCH = Place("2.01", "Birch St", 10.01, 20.01)
NULL_PLACE = Place(None, None, None, None)


def make_trip(
    start: Place = ALDER,
    end: Place = BIRCH,
    at: str | datetime = "2025-05-05 08:00:00",
    seconds: float = 600,
    **overrides: object,
) -> dict:
    """Build a raw trip row, with ``overrides`` replacing any column values."""
    started_at = datetime.fromisoformat(str(at))
    row = {
        "ride_id": f"R{next(_serial):07d}",
        "rideable_type": "classic_bike",
        "started_at": str(started_at),
        "ended_at": str(started_at + timedelta(seconds=seconds)),
        "member_casual": "member",
        "source_file": "trips-1.csv",
        "loaded_at": datetime(2025, 5, 12),
    }
    for prefix, place in (("start", start), ("end", end)):
        for field, value in place._asdict().items():
            row[f"{prefix}_{field}"] = None if value is None else str(value)
    return row | overrides


def make_station(place: Place, capacity: int | None = 10) -> dict:
    """Build a station list row."""
    return place._asdict() | {"capacity": capacity}


def reading(
    station_id: str | None, at: str | datetime, bikes: int | None, docks: int | None
) -> dict:
    """Build a ``station_status`` row."""
    values = (station_id, datetime.fromisoformat(str(at)), bikes, docks)
    return dict(zip(RAW_TABLES["station_status"], values))


def pull(
    at: str, capacities: dict[str, int | None], area_id: int = 1, **overrides: object
) -> dict:
    """Build a ``station_feed`` row for a successful pull."""
    entries = [
        {
            "station_id": "internal",
            "short_name": key,
            "name": f"{key} St",
            "capacity": capacity,
        }
        for key, capacity in capacities.items()
    ]
    row = {
        "pull_id": next(_serial),
        "area_id": area_id,
        "fetched_at": datetime.fromisoformat(at),
        "http_status": 200,
        "body": json.dumps({"data": {"stations": entries}}),
    }
    return row | overrides


def make_csv_line(row: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Serialize a raw trip row as a CSV line."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
        map(row.get, TRIP_FILE_COLUMNS)
    )
    return buffer.getvalue()


def make_csv_file(name: str, lines: Sequence[dict | str]) -> list[dict]:
    """Build ``trip_csv_lines`` rows for a file: a header, then the given trips or literal lines."""
    texts = [line if isinstance(line, str) else make_csv_line(line) for line in lines]
    numbered = enumerate([",".join(TRIP_FILE_COLUMNS), *texts], start=1)
    return [
        {"file_name": name, "line_no": number, "line_text": text}
        for number, text in numbered
    ]


def _make_arrow_table(column_types: dict[str, str], rows: Sequence[dict]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def raw(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with a raw table's declared schema."""
    return spark.createDataFrame(
        _make_arrow_table(RAW_TABLES[table], rows), declared_schema(table)
    )


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with a DDL ``schema`` such as "name string, docks int"."""
    column_types = dict(column.split() for column in schema.split(","))
    table = _make_arrow_table(
        column_types, [dict(zip(column_types, row)) for row in rows]
    )
    return spark.createDataFrame(table, schema)


def write_file(path: Path | str, table: str, rows: Sequence[dict]) -> None:
    """Write rows of a raw table as one Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(RAW_TABLES[table], rows), path)


def write_tables(source_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all raw tables to ``source_dir``. Omitted tables are written empty."""
    for name in RAW_TABLES:
        write_file(table_path(str(source_dir), name), name, tables.get(name, []))
    return str(source_dir)
