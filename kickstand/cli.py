"""Command-line interface. See ``python -m kickstand --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kickstand.catalog import discover_queries
from kickstand.models.project import Models
from kickstand.plans import loading
from kickstand.plans.inputs import inputs_with_loads, source_inputs
from kickstand.plans.publishing import publish
from kickstand.plans.validation import validate
from kickstand.plans.warehouse import Warehouse, register_views
from kickstand.quality.suite import SHARED_VIEWS
from kickstand.session import start_session
from kickstand.sources.station_feed import read_documents
from kickstand.sources.tables import SourceSchemaError
from kickstand.sources.trip_files import read_lines
from kickstand.storage.scratch import scratch_scope
from kickstand.storage.store import Store

SUCCESS, TESTS_FAILED, BAD_INPUT = 0, 1, 2

_MAX_DISPLAY_ROWS = 100


def _show(df: DataFrame) -> int:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)
    return SUCCESS


def _build_models(
    store: Store, options: argparse.Namespace, keep: Sequence[str] = ()
) -> Models:
    if options.source_only:
        return Warehouse(store).build(source_inputs(store.spark, options.source), keep)
    return Warehouse(store).build(inputs_with_loads(store, options.source), keep)


def _build(spark: SparkSession, options: argparse.Namespace) -> int:
    """Build or refresh the marts."""
    warehouse = Warehouse(Store(spark, options.store))
    if options.full:
        warehouse.invalidate()
    _build_models(warehouse.store, options)
    if options.publish:
        publish(warehouse.store)
    return _show(warehouse.control_totals())


def _test(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the data tests on up-to-date marts; exit with 1 if any fails."""
    store = Store(spark, options.store)
    result = validate(store, _build_models(store, options, keep=SHARED_VIEWS))
    _show(result.report.orderBy("passed", "test_kind", "test_name"))
    return SUCCESS if result.passed else TESTS_FAILED


def _sql(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a Spark SQL statement on the models and marts."""
    register_views(_build_models(Store(spark, options.store), options))
    return _show(spark.sql(options.statement))


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run one query by name."""
    query = discover_queries()[options.query]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result = query(
        spark, options.source, *([options.store] if accepts_output_dir else [])
    )
    if options.write:
        result.write.parquet(options.write)
        return SUCCESS
    return _show(result)


def _load_trips(spark: SparkSession, options: argparse.Namespace) -> int:
    """Incrementally load new CSV trip files into the store."""
    store = Store(spark, options.store)
    loading.load_trip_files(store, read_lines(spark, options.files))
    return _show(store.read(loading.LOADED_FILES_TABLE))


def _load_feed(spark: SparkSession, options: argparse.Namespace) -> int:
    """Replace the station list with the latest valid snapshot in the downloaded JSON documents."""
    feed = read_documents(spark, options.files)
    return _show(loading.load_station_feed(Store(spark, options.store), feed))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kickstand", description="Bike-share analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the queries.").set_defaults(action=None)

    sub = {}
    for action in (_load_trips, _load_feed, _build, _test, _sql, _run):
        name = action.__name__.strip("_").replace("_", "-")
        sub[name] = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        sub[name].set_defaults(action=action)
        sub[name].add_argument(
            "--store", required=name != "run", help="folder of stored tables"
        )
        if name.startswith("load"):
            sub[name].add_argument("files", help="a file, a folder or a glob")
        else:
            sub[name].add_argument(
                "--source", required=True, help="folder of raw Parquet tables"
            )
    for name in ("build", "test", "sql"):
        help_text = "leave out the trips and stations that were loaded into the store"
        sub[name].add_argument("--source-only", action="store_true", help=help_text)
    sub["build"].add_argument(
        "--publish", action="store_true", help="also publish plain Parquet"
    )
    sub["build"].add_argument(
        "--full", action="store_true", help="rebuild even what is current"
    )
    sub["sql"].add_argument("statement")
    sub["run"].add_argument("query", choices=discover_queries(), metavar="QUERY")
    sub["run"].add_argument(
        "--write", help="new folder to write the result to, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _parser().parse_args(argv)
    if options.action is None:
        summaries = {
            name: query.__doc__.splitlines()[0]
            for name, query in discover_queries().items()
        }
        sys.stdout.write(
            "".join(f"{name:34}{summary}\n" for name, summary in summaries.items())
        )
        return SUCCESS

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kickstand").setLevel(logging.INFO)
    spark = start_session(options.master)
    try:
        with scratch_scope(spark):
            return options.action(spark, options)
    except (SourceSchemaError, AnalysisException) as error:
        print(f"kickstand: {error}", file=sys.stderr)
        return BAD_INPUT
