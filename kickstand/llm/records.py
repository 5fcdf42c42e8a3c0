"""Write a corpus as shards of checksummed token records, and read it in order or shuffled.

    <folder>/shard-<task>-<serial>-<attempt>.records   one record per document
    <folder>/shard-<task>-<serial>-<attempt>.index     offset index of the records
    <folder>/manifest/                                 Parquet: shards and their global offsets

Each task attempt writes its own files. The manifest is written last and lists only files from
successful attempts, so executor loss cannot cause partial or duplicate records.
"""

from __future__ import annotations

import io
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from kickstand.llm.arrays import SLICE_BYTES, lengths_to_offsets
from kickstand.llm.record_format import (
    INDEX_ENTRY_DTYPE,
    CorruptRecordError,
    encode_record,
    read_record,
)
from kickstand.llm.texts import text_bytes, text_slices
from kickstand.llm.tokenizer import TOKEN_ID_DTYPE, TextEncoder, broadcast_encoder
from kickstand.operators.running import preceding_window
from kickstand.shipping import ship_package
from kickstand.storage import files
from kickstand.storage.scratch import shuffles_released

_MANIFEST = "manifest"
_BUFFER_BYTES = 1 << 20
_MAX_OPEN_SHARDS = 128

_MANIFEST_SCHEMA = pa.schema(
    {"shard": pa.string(), "n_records": pa.int64(), "n_tokens": pa.int64()}
)
_INDEX_SCHEMA = pa.schema(
    {"shard": pa.string()}
    | dict.fromkeys(("record", "start", "offset", "size"), pa.int64())
)
_RECORDS_SCHEMA = pa.schema(
    dict.fromkeys(("record", "doc_id", "start", "n_tokens"), pa.int64())
    | {"token_ids": pa.binary()}
)

Document = tuple[int | None, np.ndarray]


def write_records(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 256 << 20,
) -> None:
    """Tokenize each text, append ``end_id``, and write one record per row by ascending ``doc_id``.

    Null ids sort first, and ties are broken by a hash of the text. A null or empty text yields a
    record containing only ``end_id``. A shard is closed once it reaches ``shard_bytes``.
    ``folder`` must be accessible from all executors and must not already contain records.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path)
    write = partial(
        _write_shards, _resolve_uri(spark, folder), encoder, end_id, shard_bytes
    )
    # Order is irrelevant among duplicate rows, so use the source partition to spread them over tasks.
    sort_keys = ["doc_id", "text_hash", "origin"]
    shards = (
        docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write, from_arrow_schema(_MANIFEST_SCHEMA))
    )
    preceding_shards = preceding_window([], "shard")
    manifest = shards.select(
        "*",
        zeroifnull(F.sum("n_records").over(preceding_shards)).alias("first_record"),
        zeroifnull(F.sum("n_tokens").over(preceding_shards)).alias("first_token"),
    )
    with shuffles_released(spark):
        manifest.write.parquet(posixpath.join(folder, _MANIFEST))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records, shard by shard, as ``(record, doc_id, start, n_tokens, token_ids)``.

    ``record`` and ``start`` are the global record index and token offset. ``token_ids`` are binary
    little-endian 32-bit integers. A corrupt or missing record fails the job.
    """
    scan = partial(_scan_shards, _resolve_uri(spark, folder))
    return _read_manifest(spark, folder).mapInArrow(
        scan, from_arrow_schema(_RECORDS_SCHEMA)
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index as ``(shard, record, start, offset, size)`` without reading any records."""
    scan = partial(_scan_indexes, _resolve_uri(spark, folder))
    return _read_manifest(spark, folder).mapInArrow(
        scan, from_arrow_schema(_INDEX_SCHEMA)
    )


def fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for the given index entries in order, with one seek per record."""
    fetch = partial(_fetch_record_batches, _resolve_uri(entries.sparkSession, folder))
    return entries.select(_INDEX_SCHEMA.names).mapInArrow(
        fetch, from_arrow_schema(_RECORDS_SCHEMA)
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read all records in a seeded random order. Only the index is shuffled, not the tokens."""
    entries = read_index(spark, folder).orderBy(xxhash64(lit(seed), "record"), "record")
    return fetch_records(entries, folder)


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Convert ``folder`` to a URI supported by Arrow file systems."""
    return re.sub("^s3a:", "s3:", files.qualify_path(spark, folder))


def _open_folder(uri: str) -> fs.FileSystem:
    file_system, path = fs.FileSystem.from_uri(uri)
    return fs.SubTreeFileSystem(path, file_system)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest into as many partitions as there are shards."""
    ship_package(spark)
    manifest = spark.read.parquet(posixpath.join(folder, _MANIFEST))
    return manifest.repartition(max(1, manifest.count()))


def _tokenize_batches(
    encoder: TextEncoder, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Document]:
    for batch in batches:
        for rows in text_slices(batch["text"]):
            ids, offsets = encoder.encode(batch["text"][rows], end_id)
            yield from zip(
                batch["doc_id"][rows].to_pylist(), np.split(ids, offsets[1:-1])
            )


def _write_shards(
    uri: str,
    encoder: Broadcast[TextEncoder],
    end_id: int,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, path = fs.FileSystem.from_uri(uri)
    file_system.create_dir(path)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    documents = _tokenize_batches(encoder.value, end_id, batches)
    for shard_number, first_doc in enumerate(documents):
        shard = f"shard-{partition_id:08d}-{shard_number:06d}-{attempt_id}"
        index = _write_shard(
            _open_folder(uri), shard, chain([first_doc], documents), shard_bytes
        )
        yield pa.record_batch(
            [[shard], [len(index)], [int(index["n_tokens"].sum())]], _MANIFEST_SCHEMA
        )


def _write_shard(
    file_system: fs.FileSystem,
    shard: str,
    documents: Iterator[Document],
    shard_bytes: int,
) -> np.ndarray:
    """Write documents until the shard is full, and return its index."""
    entries, offset = [], 0
    with file_system.open_output_stream(
        f"{shard}.records", buffer_size=_BUFFER_BYTES
    ) as stream:
        for doc_id, ids in documents:
            size = stream.write(encode_record(doc_id, ids))
            entries.append((offset, size, len(ids)))
            offset += size
            if offset >= shard_bytes:
                break
    index = np.array(entries, INDEX_ENTRY_DTYPE)
    with file_system.open_output_stream(f"{shard}.index") as stream:
        stream.write(index.tobytes())
    return index


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _to_record_batches(
    records: Iterable[tuple[int, int, Document]],
) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for record_index, start, (doc_id, ids) in records:
        rows.append(
            (
                record_index,
                doc_id,
                start,
                len(ids),
                ids.astype(TOKEN_ID_DTYPE).tobytes(),
            )
        )
        size += len(ids) * TOKEN_ID_DTYPE.itemsize + INDEX_ENTRY_DTYPE.itemsize
        if size >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*rows)), _RECORDS_SCHEMA)
            rows, size = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _RECORDS_SCHEMA)


def _scan_shards(
    uri: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[tuple[int, int, Document]]:
        for shard in _iter_rows(manifest):
            filename = f"{shard['shard']}.records"
            start = shard["first_token"]
            with _open_folder(uri).open_input_stream(
                filename, buffer_size=_BUFFER_BYTES
            ) as stream:
                for i in range(shard["n_records"]):
                    doc_id, ids = read_record(stream)
                    yield shard["first_record"] + i, start, (doc_id, ids)
                    start += len(ids)

    return _to_record_batches(iter_records())


def _scan_indexes(
    uri: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_rows(manifest):
        with _open_folder(uri).open_input_stream(f"{shard['shard']}.index") as stream:
            data = stream.read()
        if len(data) != shard["n_records"] * INDEX_ENTRY_DTYPE.itemsize:
            raise CorruptRecordError(
                f"the index of {shard['shard']} has the wrong size"
            )
        index = np.frombuffer(data, INDEX_ENTRY_DTYPE)
        columns = [
            pa.repeat(shard["shard"], len(index)),
            shard["first_record"] + np.arange(len(index)),
            shard["first_token"] + lengths_to_offsets(index["n_tokens"])[:-1],
            index["offset"],
            index["size"],
        ]
        yield pa.record_batch(columns, _INDEX_SCHEMA)


def _fetch_record_batches(
    uri: str, entries: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    open_shard = lru_cache(_MAX_OPEN_SHARDS)(_open_folder(uri).open_input_file)

    def iter_records() -> Iterator[tuple[int, int, Document]]:
        for entry in _iter_rows(entries):
            shard = open_shard(f"{entry['shard']}.records")
            data = shard.read_at(entry["size"], entry["offset"])
            yield entry["record"], entry["start"], read_record(io.BytesIO(data))

    return _to_record_batches(iter_records())
