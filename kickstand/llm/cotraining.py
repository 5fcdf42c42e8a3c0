"""Semi-supervised document quality classifier using co-training (Blum and Mitchell, 1998).

One classifier uses document content and the other uses page metadata. In each round, both score
every unlabelled document, and each one's high-confidence predictions become pseudo-labels for the
other. Calibration and ensemble weights use only out-of-fold predictions and ground-truth labels.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from kickstand.llm import quality_views as views
from kickstand.llm.logistic import LinearModel, calibrate, fit_logistic, sigmoid
from kickstand.llm.texts import map_texts, text_bytes, text_slices, with_struct_fields
from kickstand.operators.lookup import Lookup
from kickstand.shipping import ship_package
from kickstand.storage.scratch import materialize_with_metrics, scratch_scope

log = logging.getLogger(__name__)

_MATRIX_BUILDERS = {"content": views.content_matrix, "metadata": views.metadata_matrix}
_L2_PENALTIES = {"content": 0.02, "metadata": 2.0}
_N_FOLDS = 3
_SCORES_SCHEMA = "content_score double, metadata_score double, score double"


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    The classifiers are fitted on bounded samples, selected and deduplicated by text hash. They use
    at most ``max_labelled`` labelled documents, and each view's pseudo-label limit grows by
    ``pseudo_labels_per_exchange`` per round. Pseudo-labels are resampled every round to match the
    ground-truth class distribution. A document is eligible if one view's prediction reaches
    ``confidence``, unless the other view reaches it for the opposite class.
    """

    metadata_columns: Sequence[str] = ("source", "lang")
    exchanges: int = 3
    confidence: float = 0.95
    max_labelled: int = 10_000
    pseudo_labels_per_exchange: int = 1_000
    pseudo_label_weight: float = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Per-view and combined models that predict the calibrated log-odds of good quality."""

    content: LinearModel
    metadata: LinearModel
    combined: LinearModel
    metadata_columns: Sequence[str]
    n_pseudo_labels: dict[str, int]

    def scores(self, content: pa.Array, metadata: pa.Array) -> pa.StructArray:
        """Return the content, metadata and combined probabilities for the given feature columns."""
        view_log_odds = [
            self.content(views.content_matrix(content)),
            self.metadata(views.metadata_matrix(metadata)),
        ]
        log_odds = [*view_log_odds, self.combined(np.column_stack(view_log_odds))]
        names = ["content_score", "metadata_score", "score"]
        return pa.StructArray.from_arrays(
            [sigmoid(column) for column in log_odds], names
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig | None = None
) -> QualityModel:
    """Fit a model on ``docs`` and ``(doc_id, quality)`` labels, where 1 is good and 0 is bad.

    Multiple labels for a document are resolved by majority vote. A tie, null label or null id
    leaves it unlabelled. If either class has fewer than two examples, the result is a constant
    model that predicts the smoothed fraction of good labels, or 0.5 if there are no labels.
    """
    config = config or CoTrainingConfig()
    with scratch_scope(docs.sparkSession):
        features, metrics = materialize_with_metrics(
            _build_labelled_features(docs, labels, config), n_labelled=count("label")
        )
        labelled = _sample(
            features.filter("label IS NOT NULL"),
            lit(config.max_labelled / max(1, metrics["n_labelled"])),
            config.max_labelled,
        )
        n_bad, n_good = np.bincount(labelled["label"].to_numpy(), minlength=2).tolist()
        if min(n_bad, n_good) < 2:
            return _build_constant_model(
                labelled, math.log((n_good + 1) / (n_bad + 1)), config
            )

        model = _fit_model(
            labelled, dict.fromkeys(_MATRIX_BUILDERS, labelled[:0]), config
        )
        for round_number in range(1, config.exchanges + 1):
            pseudo_label_ratio = (
                round_number * config.pseudo_labels_per_exchange / len(labelled)
            )
            quotas = (n_bad * pseudo_label_ratio, n_good * pseudo_label_ratio)
            pseudo_labelled = _select_pseudo_labels(
                features.filter("label IS NULL"), model, quotas, config
            )
            model = _fit_model(labelled, pseudo_labelled, config)
            log.info(
                "exchange %d: pseudo-labels received %s",
                round_number,
                model.n_pseudo_labels,
            )
        return model


def with_quality_scores(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Add ``content_score``, ``metadata_score``, their combined ``score``, and ``kept``.

    Scores are probabilities of good quality, and ``min_score`` is inclusive. Null metadata is
    treated as a separate category, and null text is scored as empty. No shuffle is required.
    """

    @arrow_udf(_SCORES_SCHEMA)
    def score_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, metadata in batches:
            for row_slice in text_slices(texts):
                content = [
                    views.content_features(text)
                    for text in texts[row_slice].to_pylist()
                ]
                yield model.scores(pa.array(content), metadata[row_slice])

    ship_package(docs.sparkSession)
    metadata = views.metadata_features(model.metadata_columns)
    scored = with_struct_fields(docs, score_batches(text_bytes(), metadata))
    return scored.withColumn("kept", col("score") >= min_score)


def _build_labelled_features(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> DataFrame:
    vote_margin = count_if(expr("int(quality) = 1")) - count_if(
        expr("int(quality) = 0")
    )
    majority_label = when(vote_margin > 0, 1).when(vote_margin < 0, 0)
    features = docs.select(
        "doc_id",
        shiftrightunsigned(xxhash64(text_bytes()), 1).alias("draw"),
        map_texts(views.content_features, "binary", text_bytes()).alias("content"),
        views.metadata_features(config.metadata_columns).alias("metadata"),
    )
    label_lookup = Lookup(
        labels.groupBy("doc_id").agg(majority_label.alias("label")), "doc_id"
    )
    return label_lookup.attach(features, "doc_id").drop("doc_id")


def _is_sampled(rate: Column) -> Column:
    return col("draw") <= rate * 2.0**63


def _sample(features: DataFrame, rate: Column, limit: int) -> pa.Table:
    """Sample by text hash at ``rate``, deduplicate, and collect at most ``limit`` rows."""
    sampled = features.filter(_is_sampled(rate))
    example = F.min(struct("label", "metadata", "content")).alias("example")
    deduplicated = sampled.groupBy("draw").agg(example)
    return deduplicated.orderBy("draw").limit(limit).select("example.*").toArrow()


def _select_pseudo_labels(
    unlabelled: DataFrame,
    model: QualityModel,
    quotas: tuple[float, float],
    config: CoTrainingConfig,
) -> dict[str, pa.Table]:
    """Sample roughly ``quotas`` (bad, good) documents per view, labelled by the other view."""

    @arrow_udf(_SCORES_SCHEMA)
    def score_batch(content: pa.Array, metadata: pa.Array) -> pa.Array:
        return model.scores(content, metadata)

    def predict_label(view: str) -> Column:
        score = col(f"{view}_score")
        return when(score >= config.confidence, 1).when(
            1 - score >= config.confidence, 0
        )

    has_conflict = coalesce(
        predict_label("content") != predict_label("metadata"), lit(False)
    )
    scored = with_struct_fields(unlabelled, score_batch("content", "metadata")).filter(
        ~has_conflict
    )
    pseudo_labels = {
        "content": predict_label("metadata"),
        "metadata": predict_label("content"),
    }
    candidate_counts = scored.agg(
        *(
            array(count_if(label == 0), count_if(label == 1)).alias(view)
            for view, label in pseudo_labels.items()
        )
    ).first()

    def sample_for_view(view: str) -> pa.Table:
        rates = [
            quota / n if n else 0.0 for quota, n in zip(quotas, candidate_counts[view])
        ]
        # Spark pushes this filter down, so only documents that could be sampled are rescored.
        candidates = scored.filter(_is_sampled(lit(max(rates)))).withColumn(
            "label", pseudo_labels[view]
        )
        return _sample(candidates, get(lit(rates), "label"), round(sum(quotas)))

    return {view: sample_for_view(view) for view in pseudo_labels}


def _fit_model(
    labelled: pa.Table, pseudo_labelled: dict[str, pa.Table], config: CoTrainingConfig
) -> QualityModel:
    view_models, oof_log_odds = zip(
        *(
            _fit_view(view, labelled, pseudo_labelled[view], config)
            for view in _MATRIX_BUILDERS
        )
    )
    combined = calibrate(np.column_stack(oof_log_odds), labelled["label"].to_numpy())
    n_pseudo_labels = {
        view: len(examples) for view, examples in pseudo_labelled.items()
    }
    return QualityModel(
        *view_models, combined, config.metadata_columns, n_pseudo_labels
    )


def _fit_view(
    view: str, labelled: pa.Table, pseudo_labelled: pa.Table, config: CoTrainingConfig
) -> tuple[LinearModel, np.ndarray]:
    """Fit one classifier per fold and return their calibrated mean and out-of-fold log-odds."""
    features = np.vstack(
        [_MATRIX_BUILDERS[view](rows[view]) for rows in (labelled, pseudo_labelled)]
    )
    true_labels = labelled["label"].to_numpy()
    labels = np.concatenate([true_labels, pseudo_labelled["label"].to_numpy()])
    # Stratify with round-robin assignment to spread the minority class evenly across folds.
    folds = np.argsort(np.argsort(true_labels, kind="stable")) % _N_FOLDS

    oof_log_odds = np.empty(len(true_labels))
    classifiers = []
    for fold in range(_N_FOLDS):
        weights = np.append(
            folds != fold, np.full(len(pseudo_labelled), config.pseudo_label_weight)
        )
        is_train = weights > 0
        classifiers.append(
            fit_logistic(
                features[is_train],
                labels[is_train],
                weights[is_train],
                _L2_PENALTIES[view],
            )
        )
        oof_log_odds[folds == fold] = classifiers[-1](
            features[np.flatnonzero(folds == fold)]
        )

    calibrator = calibrate(oof_log_odds[:, None], true_labels)
    slopes, intercept = (np.mean(values, axis=0) for values in zip(*classifiers))
    (scale,) = calibrator.slopes
    calibrated = LinearModel(scale * slopes, scale * intercept + calibrator.intercept)
    return calibrated, calibrator(oof_log_odds[:, None])


def _build_constant_model(
    labelled: pa.Table, log_odds: float, config: CoTrainingConfig
) -> QualityModel:
    dims = [
        build_matrix(labelled[view]).shape[1]
        for view, build_matrix in _MATRIX_BUILDERS.items()
    ]
    models = (LinearModel(np.zeros(dim), log_odds) for dim in (*dims, len(dims)))
    return QualityModel(
        *models, config.metadata_columns, dict.fromkeys(_MATRIX_BUILDERS, 0)
    )
