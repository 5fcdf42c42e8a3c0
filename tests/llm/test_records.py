"""Tests for token record round trips, shuffled reads and corruption detection."""

from __future__ import annotations

import io
import shutil
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException

from kickstand.llm import queries, records
from kickstand.llm.inputs import vocabulary_path
from kickstand.llm.queries import RECORD_VOCABULARY
from kickstand.llm.record_format import (
    CorruptRecordError,
    encode_record,
    masked_checksum,
    read_record,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    prose,
    with_conflicting_columns,
    write_corpus,
)

ROWS = [*((200 - n, prose(n)) for n in range(60)), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("records") / "with space"
    docs_df = with_conflicting_columns(documents(spark, ROWS), "text_hash shard start")
    records.write_records(
        docs_df, str(path), vocabulary_path(RECORD_VOCABULARY), 2, shard_bytes=4000
    )
    return path


def test_encoded_record_matches_documented_layout():
    length = struct.pack("<Q", 14)
    payload = struct.pack("<qBBHH", -3, 1, 2, 7, 65535)
    checksummed_parts = (
        part + struct.pack("<I", masked_checksum(part)) for part in (length, payload)
    )
    assert encode_record(-3, np.array([7, 65535])) == b"".join(checksummed_parts)
    assert masked_checksum(b"") == 0xA282EAD8
    doc_id, token_ids = read_record(
        io.BytesIO(encode_record(None, np.array([65536, 1])))
    )
    assert (doc_id, token_ids.tolist()) == (None, [65536, 1])


def test_read_record_detects_bit_flips_and_truncation():
    encoded = encode_record(5, np.arange(6))
    for offset in range(len(encoded)):
        head, tail = encoded[:offset], encoded[offset + 1 :]
        for corrupted in (
            head,
            *(head + bytes([encoded[offset] ^ 1 << bit]) + tail for bit in range(8)),
        ):
            with pytest.raises(CorruptRecordError):
                read_record(io.BytesIO(corrupted))


def test_edge_case_rows_round_trip_in_id_order_with_token_offsets(spark, folder):
    actual = sorted(records.read_records(spark, str(folder)).collect())
    token_ids_per_doc = reference_token_ids(
        RECORD_VOCABULARY, [text for _, text in ROWS], 2
    )
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in actual],
        [
            (doc_id, token_ids)
            for (doc_id, _), token_ids in zip(ROWS, token_ids_per_doc)
        ],
    )
    doc_ids = [doc_id for doc_id, _ in ROWS if doc_id is not None]
    assert [row.doc_id for row in actual] == [None, None, *sorted(doc_ids)]
    offsets = accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    assert [(row.record, row.start) for row in actual] == list(enumerate(offsets))
    assert len(list(folder.glob("*.records"))) > 5


def test_shuffled_read_is_a_deterministic_permutation(spark, folder):
    shuffled, same_seed_rows, other_seed_rows = (
        records.read_shuffled(spark, str(folder), seed).collect() for seed in (1, 1, 2)
    )
    ordered = sorted(records.read_records(spark, str(folder)).collect())
    assert ordered != shuffled == same_seed_rows != other_seed_rows
    assert sorted(shuffled) == sorted(other_seed_rows) == ordered


def test_read_ignores_orphaned_shards_and_fails_on_truncated_shards(
    spark, folder, tmp_path
):
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    shard = min(copy_dir.glob("*.records"))
    shutil.copy(shard, copy_dir / "shard-00000000-000000-lostattempt.records")
    assert records.read_records(spark, str(copy_dir)).count() == len(ROWS)
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="cut short"):
        records.read_records(spark, str(copy_dir)).collect()


def test_write_fails_if_output_already_exists(spark, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        records.write_records(
            documents(spark, ROWS), str(folder), vocabulary_path(RECORD_VOCABULARY), 2
        )


@pytest.mark.usefixtures("many_partitions")
def test_skewed_duplicate_rows_are_written_by_multiple_tasks(spark, tmp_path):
    docs_df = spark.range(0, 2400, 1, 24).selectExpr(
        "if(id % 2 = 0, 7, id) AS doc_id", "'a' AS text"
    )
    records.write_records(docs_df, str(tmp_path), vocabulary_path(RECORD_VOCABULARY), 2)
    record_counts = pq.read_table(tmp_path / "manifest")["n_records"].to_pylist()
    assert max(record_counts) < 600
    actual = sorted(records.read_records(spark, str(tmp_path)).collect())
    assert [row.doc_id for row in actual] == sorted(
        row.doc_id for row in docs_df.collect()
    )


def test_empty_table_returns_no_records(spark, tmp_path):
    assert queries.token_records(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.usefixtures("many_partitions")
def test_token_records_match_reference_on_sample_data(spark, sample_dir):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    token_ids_per_doc = reference_token_ids(RECORD_VOCABULARY, docs["text"], 2)
    offsets = accumulate(map(len, token_ids_per_doc), initial=0)
    expected = [
        (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, offset, token_ids in zip(docs["doc_id"], offsets, token_ids_per_doc)
    ]
    assert_same_rows(queries.token_records(spark, sample_dir), expected)
