"""Entry points that run a data quality check group or profile on the tables in ``source_dir``.

Each check group writes its failing rows to a ``<kind>_violations`` table in the store at
``output_dir``, or in a new store on shared storage if no ``output_dir`` is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kickstand.models.project import Models
from kickstand.quality import profiles, suite
from kickstand.quality.checks import Check, evaluate
from kickstand.sources.station_feed import parse_pulls
from kickstand.sources.tables import declared_schema, read_table, table_path
from kickstand.storage import files
from kickstand.storage.store import Store

_CHECK_REPORT_COLUMNS = ("model", "subject AS column_name", "n_checked", "n_violations")


def _prepare_models(spark: SparkSession, source_dir: str) -> Models:
    """Return the models with their shared upstream dependencies computed only once."""
    models = Models(spark, source_dir).keep("stage_trips")
    return models.prepare("station_balance", "borough_index").keep(*suite.SHARED_VIEWS)


def _run_checks(
    models: Models, checks: Sequence[Check], output_dir: str | None
) -> DataFrame:
    summary, _, violations = evaluate(models, checks)
    Store(models.spark, output_dir).report(f"{checks[0].kind}_violations", violations)
    return summary


def dq_unique(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count duplicate key values and surplus rows for each model."""
    summary = _run_checks(_prepare_models(spark, source_dir), suite.UNIQUE, output_dir)
    return summary.selectExpr(
        *_CHECK_REPORT_COLUMNS, "n_bad_rows - n_violations AS n_surplus_rows"
    )


def dq_not_null(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count nulls in each required column of each model."""
    summary = _run_checks(
        _prepare_models(spark, source_dir), suite.NOT_NULL, output_dir
    )
    return summary.selectExpr(*_CHECK_REPORT_COLUMNS)


def dq_accepted_values(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count unexpected rider and bike types and the rows that contain them."""
    models = Models(spark, source_dir).keep("stage_trips")
    summary = _run_checks(models, suite.ACCEPTED_VALUES, output_dir)
    return summary.selectExpr(*_CHECK_REPORT_COLUMNS, "n_bad_rows")


def dq_relationships(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count fact table trips that reference a station missing from the station dimension."""
    models = Models(spark, source_dir).prepare("endpoint_days")
    return _run_checks(models, suite.RELATIONSHIPS, output_dir).selectExpr(
        *_CHECK_REPORT_COLUMNS
    )


def dq_mart_assertions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the mart assertions: flow arithmetic, null ratios, durations, scope and daily grain."""
    models = Models(spark, source_dir).keep("stage_trips")
    # No assertion depends on boroughs, so the boundaries table is optional.
    if not files.exists(spark, table_path(source_dir, "borough_boundaries")):
        empty_boundaries = spark.createDataFrame(
            [], declared_schema("borough_boundaries")
        )
        models.use(borough_boundaries=empty_boundaries)
    summary = _run_checks(models, suite.MART_ASSERTIONS, output_dir)
    return summary.selectExpr("name AS check_name", "n_checked", "n_violations")


def dq_plausibility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that members account for most trips and that weekdays show both commute peaks."""
    return profiles.check_plausibility(
        Models(spark, source_dir).ignoring_station_identity().fct_trips
    )


def dq_conservation_by_bike_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that departures and arrivals balance within tolerance for each bike type."""
    return Models(spark, source_dir).ignoring_station_identity().bike_type_balance


def dq_network_conservation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that station net flows sum to zero after accounting for unknown trip endpoints."""
    models = Models(spark, source_dir)
    return profiles.check_network_conservation(
        models.station_balance, models.valid_trips
    )


def trip_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each file's loaded, valid and excluded trip counts against the manifest."""
    manifest = read_table(spark, source_dir, "trip_manifest")
    return profiles.trip_reconciliation(
        read_table(spark, source_dir, "trips_raw"), manifest
    )


def trip_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the lines that would be loaded, skipped and rejected in each pending trip file."""
    return profiles.trip_file_audit(read_table(spark, source_dir, "trip_csv_lines"))


def feed_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report feed failures by cause and station list staleness for each area."""
    return profiles.feed_health(
        parse_pulls(read_table(spark, source_dir, "station_feed"))
    )


def duration_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the trips that pass the duration filter and those excluded for each reason."""
    return profiles.duration_profile(Models(spark, source_dir).stage_trips)


def endpoint_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count station, dockless, out-of-network and missing endpoints by side and bike type."""
    return profiles.endpoint_profile(Models(spark, source_dir).stage_trips)


def repeated_ride_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicate rides, distinguishing exact duplicates from conflicting versions."""
    return profiles.find_duplicate_rides(read_table(spark, source_dir, "trips_raw"))


def capacity_match_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the share of stations with a known capacity before and after id resolution."""
    models = Models(spark, source_dir)
    return profiles.capacity_match_rate(models.station_usage, models.listed_stations)


def station_feed_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the match status of every station found in the trips or the station list."""
    models = Models(spark, source_dir)
    return profiles.station_feed_coverage(models.dim_stations, models.listed_stations)


def merge_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the spurious imbalances caused by split station ids with the merged net flow."""
    return profiles.merge_impact(Models(spark, source_dir).station_usage)
