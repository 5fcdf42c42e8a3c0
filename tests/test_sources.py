"""Tests for reading raw tables, trip files and feed documents. Malformed inputs are synthetic."""

from __future__ import annotations

import csv
import gzip
import json
import os
import random

import pytest

from kickstand.sources.station_feed import (
    get_current_stations,
    parse_pulls,
    read_documents,
)
from kickstand.sources.tables import (
    TRIP_FILE_COLUMNS,
    SourceSchemaError,
    conform_to_schema,
)
from kickstand.sources.trip_files import read_lines, rejected_lines, parse_trip_records
from tests.builders import (
    ALDER,
    make_csv_file,
    make_csv_line,
    make_station,
    pull,
    raw,
    make_trip,
)
from tests.compare import assert_same_rows
from tests.settings import changed_settings


def test_conform_to_schema_rejects_missing_columns_and_numeric_ids(spark):
    stations = raw(spark, "station_info", [make_station(ALDER)])
    with pytest.raises(SourceSchemaError, match="station_info lacks .*capacity, lng"):
        conform_to_schema(stations.drop("capacity", "lng"), "station_info")
    with pytest.raises(SourceSchemaError, match="as text: station_id"):
        conform_to_schema(
            stations.withColumn("station_id", stations.lat), "station_info"
        )


def test_conform_to_schema_accepts_extra_columns_and_wider_numeric_types(spark):
    stations = raw(spark, "station_info", [make_station(ALDER)])
    widened_df = stations.selectExpr(
        "1 AS extra", "* EXCEPT (capacity)", "bigint(capacity) AS capacity"
    )
    assert conform_to_schema(widened_df, "station_info").dtypes == stations.dtypes


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_round_trip_preserves_arbitrary_field_text(spark, quoting):
    rng = random.Random(1)
    alphabet = [
        '"',
        '"',
        ",",
        " ",
        "\t",
        "\\",
        "#",
        "'",
        "a",
        "é",
        "🚲",
        "null",
        "\x00",
        "￿",
    ]
    rows = [
        {
            name: "".join(rng.choices(alphabet, k=rng.randrange(5)))
            for name in TRIP_FILE_COLUMNS
        }
        for _ in range(500)
    ]
    lines = raw(
        spark,
        "trip_csv_lines",
        make_csv_file("f", [make_csv_line(row, quoting) for row in rows]),
    )
    expected = [(*(text or None for text in row.values()), "f") for row in rows]
    assert_same_rows(parse_trip_records(lines), expected)


def test_every_line_is_loaded_skipped_or_rejected(spark):
    valid_line = make_csv_line(make_trip())
    skipped = ["", "ride_id", 'ride_id,"unclosed', '"ride_id",x']
    rejected = {
        valid_line + ",": "wrong_field_count",
        valid_line.partition(",")[2]: "wrong_field_count",
        valid_line * 2000: "wrong_field_count",
        " ": "wrong_field_count",
        '"' + valid_line: "bad_quoting",
        'a"b' + valid_line: "bad_quoting",
        '"a"' + valid_line: "bad_quoting",
        '"' + '""' * 50_000 + valid_line: "bad_quoting",
    }
    lines = raw(
        spark,
        "trip_csv_lines",
        make_csv_file("f", [valid_line, valid_line, *skipped, *rejected]),
    )
    assert parse_trip_records(lines).count() == 2
    assert {
        row.line_text: row.reason for row in rejected_lines(lines).collect()
    } == rejected


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    texts = [f"line {i}" if i % 7 else "" for i in range(1, 400)]
    (tmp_path / "plain.csv").write_text("\r\n".join(texts) + "\r\n")
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress("\n".join(texts).encode() + b"\n")
    )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = read_lines(spark, str(tmp_path))
    file_names = ("plain.csv", "packed.csv.gz")
    assert_same_rows(
        lines, [(name, *line) for name in file_names for line in enumerate(texts, 1)]
    )


def test_only_complete_documents_with_stations_are_valid(spark):
    body = '{"data": {"stations": [{"short_name": "1.10"}, {}]}, "ttl": 60}'
    invalid_bodies = [body[:length] for length in range(len(body))]
    invalid_bodies += [
        None,
        body + "x",
        body + "}",
        body * 2,
        f"[{body}]",
        body.replace('"', "'"),
        "null",
    ]
    invalid_bodies += [
        '{"data": {"stations": []}}',
        '{"data": {"stations": {}}}',
        body.replace("data", "Data"),
    ]
    valid_bodies = [body, f" \n{body}\n"]
    feed = [
        pull("2025-05-05", {}, body=text, pull_id=i)
        for i, text in enumerate(valid_bodies + invalid_bodies)
    ]
    feed += [
        pull("2025-05-05", {"1": 1}, http_status=code, pull_id=-1)
        for code in (None, 504)
    ]
    valid_pulls = parse_pulls(raw(spark, "station_feed", feed)).filter(
        "problem IS NULL"
    )
    assert sorted(row.pull_id for row in valid_pulls.collect()) == [0, 1]


def test_feed_parsing_preserves_field_values(spark):
    entries = [
        {
            "lon": 2,
            "lat": 1.5,
            "capacity": 0,
            "name": 'Île "x"',
            "short_name": "1.10",
            "other": [1],
        },
        {"station_id": "internal", "Name": "wrong case", "capacity": None},
    ]
    feed = [pull("2025-05-05", {}, body=json.dumps({"data": {"stations": entries}}))]
    stations = get_current_stations(parse_pulls(raw(spark, "station_feed", feed)))
    assert_same_rows(stations, [("1.10", 'Île "x"', 0, 1.5, 2.0), (None,) * 5])


def test_current_stations_use_latest_valid_file_per_folder(spark, tmp_path):
    bodies = {
        "north/old.json": pull("2025-05-05", {"1": 5})["body"],
        "south/only.json": pull("2025-05-05", {"2": 7})["body"],
        "north/new.json": pull("2025-05-05", {"1": 6})["body"],
        "north/newest.json": "<html>busy</html>",
    }
    for mtime, (name, body) in enumerate(bodies.items(), start=1_000_000):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(body)
        os.utime(tmp_path / name, (mtime, mtime))
    stations = get_current_stations(
        parse_pulls(read_documents(spark, f"{tmp_path}/*/*.json"))
    )
    assert_same_rows(stations.select("station_id", "capacity"), [("1", 6), ("2", 7)])
