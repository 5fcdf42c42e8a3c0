"""Test the co-trained quality classifier on documents with held-out labels."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pytest

from kickstand.llm import queries
from kickstand.llm.cotraining import (
    CoTrainingConfig,
    fit_quality_model,
    with_quality_scores,
)
from kickstand.llm.logistic import calibrate, fit_logistic, sigmoid
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    symbol_junk,
    table,
    with_conflicting_columns,
    write_corpus,
)


def labels(spark, rows):
    return spark.createDataFrame(table("labels", rows))


def test_held_out_scores_are_accurate_and_calibrated(spark, sample_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_dir}/{t}.parquet") for t in ("documents", "labels")
    )
    model = fit_quality_model(
        docs_df, labels_df.filter("doc_id % 3 > 0"), CoTrainingConfig(max_labelled=200)
    )
    held_out = (
        with_quality_scores(docs_df, model)
        .join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept == row.quality for row in held_out]) >= 0.97
    assert np.mean([(row.score - row.quality) ** 2 for row in held_out]) <= 0.03
    assert all(model.n_pseudo_labels.values())


def test_content_view_learns_unlabelled_junk_from_metadata_pseudo_labels(spark):
    def make_digit_junk(seed):
        rng = random.Random(seed)
        return " ".join(f"{word} {rng.randrange(99)}" for word in prose(seed).split())

    rows = [(n, prose(n), "en", "library") for n in range(200)]
    rows += [(n, symbol_junk(n), "en", "farm") for n in range(200, 260)]
    rows += [(n, make_digit_junk(n), "en", "farm") for n in range(260, 400)]
    labels_df = labels(
        spark, [(n, 1) for n in range(60)] + [(n, 0) for n in range(200, 260)]
    )
    held_out_df = documents(
        spark, [(n, make_digit_junk(n), "en", "library") for n in range(400, 430)]
    )

    def compute_mean_content_score(config):
        model = fit_quality_model(documents(spark, rows), labels_df, config)
        return np.mean(
            [
                row.content_score
                for row in with_quality_scores(held_out_df, model).collect()
            ]
        )

    config = CoTrainingConfig(exchanges=1)
    assert (
        compute_mean_content_score(config)
        < 0.2
        < 0.5
        < compute_mean_content_score(replace(config, exchanges=0))
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [(100 + n, (symbol_junk if n % 2 else prose)(n)) for n in range(40)]
    label_rows = [(100 + n, 1 - n % 2) for n in range(20)]
    label_rows += [
        *label_rows,
        (100, 0),
        (130, 0),
        (130, 1),
        (131, None),
        (None, 0),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows + EDGE_CASE_ROWS),
        "score kept label content draw metadata",
    )
    model = fit_quality_model(
        docs_df, labels(spark, label_rows), CoTrainingConfig(exchanges=1)
    )
    scored_rows = with_quality_scores(docs_df, model).collect()
    assert_same_rows(
        [(row.doc_id, row.text) for row in scored_rows], rows + EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 and row.label == "mine" for row in scored_rows)
    predictions = {row.doc_id: row.kept for row in scored_rows}
    assert [predictions[doc_id] for doc_id, _ in rows] == [True, False] * 20


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(1, 1), (4, 1)], 0.75)])
def test_missing_class_gives_constant_score_and_keeps_all_documents(
    spark, known, score
):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scored_df = with_quality_scores(
        docs_df, fit_quality_model(docs_df, labels(spark, known))
    )
    assert_same_rows(
        scored_df.select("score", "kept"), [(score, True)] * len(EDGE_CASE_ROWS)
    )


def test_empty_tables_produce_no_scores(spark, tmp_path):
    assert queries.quality_scores(spark, write_corpus(tmp_path)).collect() == []


def test_logistic_regression_recovers_coefficients_and_calibration_stays_finite():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    targets = rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5)
    model = fit_logistic(features, targets, np.ones(20_000), ridge=1e-3)
    assert [*model.slopes, model.intercept] == pytest.approx([2, -1, 0.5], abs=0.1)

    separable = np.array([[-1.0]] * 8 + [[1.0]] * 8)
    calibrator = calibrate(separable, (separable[:, 0] > 0).astype(int))
    assert sigmoid(calibrator(separable[[0, -1]])) == pytest.approx(
        [0.1, 0.9], abs=1e-3
    )
    assert calibrate(-separable, (separable[:, 0] > 0).astype(int)).slopes == 0
