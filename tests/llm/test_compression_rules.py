"""Test that compression ratio bands catch what word counts miss and accept prose of any length."""

from __future__ import annotations

import pytest
import zstandard

import corpus_pipeline
from kickstand.llm import queries
from kickstand.llm.compression_rules import (
    PROSE_BANDS,
    RatioBand,
    fit_bands,
    evaluate_documents,
)
from tests.compare import assert_same_rows, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_noise_text,
    prose,
    with_conflicting_columns,
    words,
    write_corpus,
)


def ratio(content):
    compressor = zstandard.ZstdCompressor(3, write_content_size=False)
    return len(compressor.compress(content)) / len(content)


def test_detects_compression_faults_missed_by_base_rules(spark):
    def make_padded_text(n_words):
        return " ".join(f"{'la' * 40}{n}" for n in range(n_words))

    cases = [(prose(n, n), None) for n in (50, 200, 3000, 150_000)]
    cases += [
        (make_padded_text(80), "repetitive"),
        (make_noise_text(1), "incompressible"),
    ]
    cases.append((f"{make_padded_text(60)} {make_noise_text(2, 200)}", "odd_chunks"))
    result_df = evaluate_documents(
        documents(spark, enumerate(text for text, _ in cases))
    )
    expected = [(n, False, fault, fault is None) for n, (_, fault) in enumerate(cases)]
    assert_same_rows(
        result_df.select("doc_id", "base_failed", "compression_fault", "kept"), expected
    )


def test_thresholds_are_inclusive_and_interpolated_by_length(spark):
    text = prose(3, 80)
    size = len(text.encode())
    text_ratio = ratio(text.encode())

    def get_fault(*bands):
        return (
            evaluate_documents(documents(spark, [(1, text)]), bands)
            .first()
            .compression_fault
        )

    assert get_fault(RatioBand(size, text_ratio, text_ratio)) is None
    assert get_fault(RatioBand(size + 1, 0.99, 1)) is None
    assert (
        get_fault(
            RatioBand(size // 4, text_ratio + 0.1, 1),
            RatioBand(size * 4, text_ratio - 0.12, 1),
        )
        is None
    )
    assert (
        get_fault(
            RatioBand(size // 4, text_ratio + 0.1, 1),
            RatioBand(size * 4, text_ratio - 0.08, 1),
        )
        == "repetitive"
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_ratios_cover_full_text_of_edge_case_rows(spark, rows):
    docs_df = with_conflicting_columns(
        documents(spark, rows), "Kept ratio n_words base_failed"
    )
    expected = []
    for doc_id, text in rows:
        content = (text or "").encode()
        chunks = [
            content[start : start + 1024]
            for start in range(0, len(content) - 1024, 1024)
        ]
        chunks += [content[-1024:]] * (len(content) >= 1024)
        text_ratio = ratio(content) if content else None
        expected.append(
            (doc_id, text_ratio, list(map(ratio, chunks)), len(content.split()) >= 50)
        )
    result_df = evaluate_documents(docs_df)
    assert_same_rows(
        result_df.select("doc_id", "ratio", "chunk_ratios", "kept"), expected
    )


def test_filter_evaluates_udf_once_without_shuffle(spark, sample_dir):
    plan = physical_plan(
        queries.quality_rule_verdicts(spark, sample_dir).filter("kept")
    )
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_high_quality_sample_documents_have_no_compression_faults(spark, sample_dir):
    high_quality_df = spark.read.parquet(f"{sample_dir}/labels.parquet").filter(
        "quality = 1"
    )
    verdicts_df = queries.quality_rule_verdicts(spark, sample_dir).join(
        high_quality_df, "doc_id"
    )
    assert verdicts_df.filter("compression_fault IS NOT NULL").isEmpty()


def test_fitted_bands_adapt_to_non_prose_corpus(spark):
    train_texts = [make_noise_text(seed, 50 + seed) for seed in range(300)]
    bands = fit_bands(documents(spark, enumerate(train_texts)))
    held_out_df = documents(
        spark,
        enumerate(
            [make_noise_text(1000, 200), make_noise_text(1001, 20_000), prose(1, 500)]
        ),
    )

    def collect_faults(*args):
        result_df = evaluate_documents(held_out_df, *args).orderBy("doc_id")
        return [row.compression_fault for row in result_df.collect()]

    assert collect_faults() == ["incompressible", "incompressible", None]
    assert collect_faults(bands) == [None, None, "repetitive"]


def test_query_and_pipeline_reject_corpus_outliers(spark, tmp_path):
    clean_rows = [(n, prose(n, 700 + 5 * n)) for n in range(60)]
    clean_rows += [(60, prose(60, 60)), (61, prose(61, 150_000))]
    # The padded text is synthetic test data.
    padded_row = (99, " ".join(f"{word}########" for word in words(1, 400)))
    docs_df = documents(spark, [*clean_rows, padded_row])
    assert evaluate_documents(docs_df).filter("NOT kept").isEmpty()
    source_dir = write_corpus(tmp_path, documents=[*clean_rows, padded_row])
    for filtered_df in (
        queries.quality_rule_verdicts(spark, source_dir).filter("kept"),
        corpus_pipeline.apply_quality_rules(spark, docs_df, source_dir),
    ):
        assert_same_rows(
            filtered_df.select("doc_id"), [(doc_id,) for doc_id, _ in clean_rows]
        )


def test_bands_fitted_on_long_texts_apply_to_short_texts_and_chunks(spark):
    texts = [
        *(prose(seed, 3000) for seed in range(40)),
        prose(50, 60),
        make_noise_text(1),
    ]
    docs_df = documents(spark, enumerate(texts))
    rejected_df = evaluate_documents(docs_df, fit_bands(docs_df)).filter("NOT kept")
    assert_same_rows(
        rejected_df.select("doc_id", "compression_fault"), [(41, "incompressible")]
    )


def test_duplicates_and_edge_case_rows_do_not_affect_fitted_bands(spark):
    rows = [(seed, prose(seed, 100 + seed)) for seed in range(200)]
    noisy_rows = [(None, rows[0][1])] * 500 + [
        (None, None),
        (1, ""),
        (2, "again and " * 100),
    ]
    bands = fit_bands(documents(spark, rows))
    assert (
        fit_bands(
            with_conflicting_columns(
                documents(spark, rows + noisy_rows), "n ratio n_bytes"
            )
        )
        == bands
    )
    long_docs_df = documents(spark, [(n, prose(n, n)) for n in (1000, 10_000, 150_000)])
    assert evaluate_documents(long_docs_df, bands).filter("NOT kept").isEmpty()


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_falls_back_to_prose_bands_with_too_few_documents(spark, rows):
    assert fit_bands(documents(spark, rows)) == PROSE_BANDS


@pytest.mark.parametrize(
    "bands", [[], [RatioBand(64, 0.1, 1), RatioBand(64, 0.2, 1)]], ids=["none", "tied"]
)
def test_rejects_empty_bands_or_duplicate_lengths(spark, bands):
    with pytest.raises(ValueError, match="a length of its own"):
        evaluate_documents(documents(spark, []), bands)
