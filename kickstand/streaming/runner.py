"""Stream files from an input directory into a store, applying each micro-batch exactly once."""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, isnull, to_date, xxhash64
from pyspark.sql.streaming import StreamingQuery

from kickstand.sources.tables import declared_schema, read_table
from kickstand.storage import files
from kickstand.storage.scratch import scratch_scope
from kickstand.storage.store import Change, Store, write_partitioned

_ARRIVAL_TIME_COLUMNS = {"trips_raw": "loaded_at", "station_feed": "fetched_at"}


class StreamJob(ABC):
    """Base class for jobs that update ``target`` from micro-batches of the raw table ``source``."""

    source: str = "trips_raw"
    target: str
    state: tuple[str, ...] = ()
    # Fingerprint of the job's static inputs and config. A change triggers full reprocessing.
    basis: str = ""

    @abstractmethod
    def changes(self, store: Store, batch_df: DataFrame) -> list[Change]:
        """Return one micro-batch's changes to ``target`` and any state tables."""

    def result(self, store: Store) -> DataFrame:
        """Read the job's output from the store."""
        return store.read(self.target)


def follow(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files under ``input_dir`` as a stream of the raw table ``table``."""
    reader = spark.readStream.schema(declared_schema(table))
    return reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    ).parquet(input_dir)


def start(
    job: StreamJob, stream_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Run a job on the available data, or indefinitely at an ``interval`` such as "1 minute".

    The batch ID is committed atomically with the batch's changes. If Spark retries a batch after a
    restart, that ID shows whether it has already been applied.
    """
    last_note = store.note(job.target) or {"basis": job.basis}
    run_metadata = {"basis": job.basis, "reading": last_note.get("reading", 0)}
    if last_note.get("basis") != job.basis:
        run_metadata["reading"] += 1
        store.truncate(job.target, *job.state, note=run_metadata)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        note = run_metadata | {"batch": batch_id}
        if store.note(job.target) != note:
            with scratch_scope(store.spark):
                store.commit(*job.changes(store, batch_df), note=note)
        store.compact(job.target, *job.state)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option(
            "checkpointLocation",
            store.path("_streams", f"{job.target}-{run_metadata['reading']}"),
        )
        .trigger(**trigger)
        .start()
    )


def replay(job: StreamJob, source_dir: str, store: Store) -> DataFrame:
    """Replay an archived raw table through a job, one arrival month at a time.

    The stream stops after each month and resumes from its checkpoint, like a scheduled job.
    Replaying into the same store again processes only the rows added to the archive since.
    """
    spark = store.spark
    source_df = read_table(spark, source_dir, job.source)
    input_dir = store.path("_inbox", job.target)
    arrival_date = to_date(_ARRIVAL_TIME_COLUMNS[job.source])

    def process_available() -> None:
        start(job, follow(spark, input_dir, job.source), store).awaitTermination()

    if files.exists(spark, input_dir):
        process_available()
        delivered_df = spark.read.schema(source_df.schema).parquet(
            input_dir, recursiveFileLookup=True
        )
        source_df = _find_undelivered_rows(source_df, delivered_df, arrival_date)
    staging_dir = files.ManagedFolder(spark, store.path("_inbox"), "delivery")
    write_partitioned(
        source_df.withColumn("day", arrival_date), "day", staging_dir.path
    )
    day_partitions = [
        name
        for name in files.list_names(spark, staging_dir.path)
        if name.startswith("day=")
    ]
    delivery_dir = posixpath.join(input_dir, posixpath.basename(staging_dir.path))
    for _, month_partitions in groupby(
        day_partitions, key=lambda name: name[: len("day=YYYY-MM")]
    ):
        for name in month_partitions:
            files.move(spark, f"{staging_dir.path}/{name}", f"{delivery_dir}/{name}")
        process_available()
    staging_dir.remove()
    if job.target not in store:
        store.commit(*job.changes(store, source_df.limit(0)))
    return job.result(store)


def content_digest(*columns: str) -> Column:
    """Return an order-independent checksum aggregate. Duplicate rows affect the result."""
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return concat_ws("/", count("*"), F.sum(row_hash.cast("decimal(28)")))


def _find_undelivered_rows(
    archive_df: DataFrame, delivered_df: DataFrame, arrival_date: Column
) -> DataFrame:
    """Find undelivered rows, comparing only dates whose digests differ (few enough to collect)."""
    digest = content_digest(*archive_df.columns)
    archive_digests_df, delivered_digests_df = (
        df.groupBy(arrival_date).agg(digest) for df in (archive_df, delivered_df)
    )
    has_changed = arrival_date.isin(
        [day for day, _ in archive_digests_df.subtract(delivered_digests_df).collect()]
    )
    return archive_df.filter(has_changed).exceptAll(delivered_df.filter(has_changed))
