"""Tests that each corpus pipeline stage filters out only the expected documents."""

from __future__ import annotations

import pytest

import corpus_pipeline
from kickstand.storage.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_noise_text,
    prose,
    symbol_junk,
    with_conflicting_columns,
    write_corpus,
)

CLEAN_DOCS = [(100 + n, prose(10 + 2 * n, 100 + 40 * n)) for n in range(40)]
JUNK_DOCS = [(200 + n, symbol_junk(n)) for n in range(20)]
DUPLICATE_DOCS = [(300, CLEAN_DOCS[0][1]), (301, CLEAN_DOCS[-1][1] + " more")]
LOW_QUALITY_DOCS = [(400, make_noise_text(1)), (401, "again and " * 90)]
LABELS = [(doc_id, 1) for doc_id, _ in CLEAN_DOCS[::2]] + [
    (doc_id, 0) for doc_id, _ in JUNK_DOCS[::2]
]


def test_each_stage_retains_expected_rows_unchanged(spark, tmp_path):
    source = write_corpus(tmp_path, labels=LABELS)
    valid_length_rows = [
        row for row in EDGE_CASE_ROWS if len((row[1] or "").split()) >= 50
    ]
    expected_by_stage = [
        CLEAN_DOCS + valid_length_rows + DUPLICATE_DOCS + JUNK_DOCS,
        CLEAN_DOCS + valid_length_rows + DUPLICATE_DOCS,
        CLEAN_DOCS + list(set(valid_length_rows)),
    ]
    docs_df = documents(
        spark,
        CLEAN_DOCS + EDGE_CASE_ROWS + DUPLICATE_DOCS + JUNK_DOCS + LOW_QUALITY_DOCS,
    )
    docs_df = with_conflicting_columns(docs_df, "kept score ratio fingerprint length")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected_docs in zip(filters, expected_by_stage, strict=True):
        filtered_df = materialize(stage(spark, docs_df, source))
        assert filtered_df.dtypes == docs_df.dtypes
        expected_rows = [(*row, "mine") for row in expected_docs]
        assert_same_rows(filtered_df.select("doc_id", "text", "kept"), expected_rows)
        docs_df = filtered_df
    first_chunks_df = pack(spark, docs_df, source).filter("start = 0")
    assert_same_rows(first_chunks_df.select("doc_id"), docs_df.select("doc_id"))


@pytest.mark.parametrize(
    "rows",
    [CLEAN_DOCS + JUNK_DOCS + DUPLICATE_DOCS + LOW_QUALITY_DOCS, []],
    ids=["mixed", "empty"],
)
def test_pipeline_packs_only_clean_documents(spark, tmp_path, rows):
    chunks_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=rows, labels=LABELS)
    )
    assert {chunk.doc_id for chunk in chunks_df.collect()} == {
        row[0] for row in rows if row in CLEAN_DOCS
    }
