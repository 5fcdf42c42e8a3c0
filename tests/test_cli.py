"""End-to-end CLI tests, from file ingestion to data quality checks on the marts."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from kickstand import cli
from kickstand.catalog import discover_queries
from kickstand.sources.tables import table_path
from kickstand.storage.store import Store
from tests.builders import (
    ALDER,
    BIRCH,
    make_csv_file,
    pull,
    make_trip,
    write_file,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_all_query_names(capsys):
    assert cli.main(["list"]) == cli.SUCCESS
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )


def test_ingests_files_and_validates_marts(spark, tmp_path, capsys):
    def write_and_load_trips(file_name, trips):
        (tmp_path / file_name).write_text(
            "\n".join(line["line_text"] for line in make_csv_file(file_name, trips))
        )
        assert cli.main(["load-trips", f"{tmp_path}/*.csv", *store_args]) == cli.SUCCESS

    source_args = ["--source", str(tmp_path)]
    store_args = ["--store", str(tmp_path / "store")]
    city_boundary = {
        "borough": "City",
        "county_geom": "POLYGON((19 9, 21 9, 21 11, 19 11, 19 9))",
    }
    write_file(
        table_path(str(tmp_path), "borough_boundaries"),
        "borough_boundaries",
        [city_boundary],
    )
    (tmp_path / "feed.json").write_text(pull("2025-05-05", {"1.10": 41})["body"])
    assert (
        cli.main(["load-feed", str(tmp_path / "feed.json"), *store_args]) == cli.SUCCESS
    )
    outbound_trip = make_trip(ALDER, BIRCH)
    write_and_load_trips("may.csv", [outbound_trip, make_trip(BIRCH, ALDER)])
    assert cli.main(["test", *source_args, *store_args]) == cli.SUCCESS

    statement = (
        "SELECT concat_ws('/', borough, capacity, departures) FROM agg_station_demand"
    )
    assert cli.main(["sql", statement, *source_args, *store_args]) == cli.SUCCESS
    assert "City/41/1" in capsys.readouterr().out

    write_and_load_trips("again.csv", [outbound_trip])
    assert cli.main(["test", *source_args, *store_args]) == cli.TESTS_FAILED

    previous_dirs = Store(spark, store_args[1]).folders("fct_trips")
    assert cli.main(["build", "--full", *source_args, *store_args]) == cli.SUCCESS
    assert set(Store(spark, store_args[1]).folders("fct_trips")).isdisjoint(
        previous_dirs
    )


def test_build_combines_loaded_files_with_source_tables(spark, tmp_path):
    source_args = ["--source", write_tables(tmp_path / "raw", trips_raw=[make_trip()])]
    store_args = ["--store", str(tmp_path / "store")]
    lines = make_csv_file("more.csv", [make_trip(), make_trip()])
    (tmp_path / "more.csv").write_text("\n".join(line["line_text"] for line in lines))
    assert (
        cli.main(["load-trips", str(tmp_path / "more.csv"), *store_args]) == cli.SUCCESS
    )
    for options, n_trips in (([], 3), (["--source-only"], 1)):
        assert (
            cli.main(["build", "--publish", *options, *source_args, *store_args])
            == cli.SUCCESS
        )
        assert (
            pq.read_table(tmp_path / "store" / "published" / "fct_trips").num_rows
            == n_trips
        )


def test_run_writes_query_result(messy_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            ["run", "duration_profile", "--source", messy_dir, "--write", output_path]
        )
        == 0
    )
    assert pq.read_table(output_path).num_rows == 5


def test_build_fails_on_missing_required_column(tmp_path, capsys):
    source = write_tables(tmp_path)
    path = table_path(source, "trips_raw")
    pq.write_table(pq.read_table(path).drop_columns("ended_at"), path)
    assert (
        cli.main(["build", "--source", source, "--store", f"{source}/store"])
        == cli.BAD_INPUT
    )
    assert "trips_raw lacks the required columns: ended_at" in capsys.readouterr().err
    assert not (tmp_path / "store").exists()


def test_missing_source_returns_bad_input_exit_code(tmp_path, capsys):
    arguments = [
        "test",
        "--source",
        f"{tmp_path}/nowhere",
        "--store",
        f"{tmp_path}/store",
    ]
    assert cli.main(arguments) == cli.BAD_INPUT
    assert "nowhere/trips_raw.parquet" in capsys.readouterr().err
