"""Score documents with n-grams smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted mean of a uniform distribution and the maximum-likelihood
estimates for each n-gram order. Frequent contexts give more reliable estimates than rare ones, so
the weights are bucketed by the length of the longest observed context and the log2 of its count.
They are fitted by expectation-maximisation on tuning documents, whose own counts are excluded
during fitting and included again for scoring.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from kickstand.llm.ngram_counts import TokenBlock, NgramCounts, DocumentRole

MAX_ORDER = 5

# Counts stay below 2**64, so nonzero estimates stay above 2**-64.
_N_LOG2_BINS = 64
# Pseudo-count that smooths each bucket toward the previous one. Empty buckets inherit its weights.
_PRIOR_TOKENS = 10.0
_MIN_WEIGHT = 1e-6
_TOLERANCE = 1e-7

_SCORES_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double
"""


@dataclass(frozen=True)
class _CorpusStats:
    """Totals for the documents included in the n-gram counts."""

    n_docs: int
    n_tokens: int
    vocabulary_size: int

    @classmethod
    def of(cls, counts: NgramCounts, *roles: DocumentRole) -> _CorpusStats:
        n_docs = sum(counts.n_docs[role] for role in roles)
        return cls(
            n_docs, sum(counts.n_tokens[role] for role in roles), counts.vocabulary_size
        )


class InterpolatedModel:
    """An n-gram model trained on the rows of ``docs`` where ``is_training`` is true (not null).

    Text is split on ASCII whitespace, A to Z are lower-cased, and an end token is appended.
    ``is_tuning`` selects the training rows used to fit the weights: by default 10%, by id hash.
    ``weights[depth, log2_bin]`` mixes the uniform, unigram, bigram and higher-order estimates for a
    token with an observed context at ``depth`` orders, the longest of which occurs about
    ``2**log2_bin`` times.
    """

    def __init__(
        self,
        docs: DataFrame,
        is_training: Column,
        order: int = 3,
        is_tuning: Column | None = None,
    ) -> None:
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"order must be between 1 and {MAX_ORDER}")
        if is_tuning is None:
            is_tuning = expr("pmod(xxhash64(doc_id), 10) = 0")
        role = (
            when(is_training & is_tuning, DocumentRole.TUNING.value)
            .when(is_training, DocumentRole.RETAINED.value)
            .otherwise(DocumentRole.UNSEEN.value)
        )
        self._counts = NgramCounts(docs, role, order)
        self.weights = _fit_interpolation_weights(
            _build_tuning_histogram(self._counts, order), order
        )

    def scores(self) -> DataFrame:
        """Return one row per document, with the log10 probability of its text as ``score``.

        ``held_out`` marks rows excluded from training. ``n_known`` is how many of the ``n_tokens``
        occur in the training data, whose size is ``train_tokens``. ``base_score`` comes from an
        add-one unigram model. Null or empty text yields only the end token. Duplicate rows are each
        counted. With no training rows, every token maps to the single unknown word and scores are
        0. ``doc_id`` is the only input column returned.
        """
        corpus = _CorpusStats.of(
            self._counts, DocumentRole.RETAINED, DocumentRole.TUNING
        )
        return self._counts.map_blocks(
            partial(_score_block, corpus, self.weights), _SCORES_SCHEMA
        )


def _estimate_probabilities(
    corpus: _CorpusStats, block: TokenBlock, counts: list[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probability under each mixture component."""
    n_tokens = len(counts[0])
    # The context of an n-gram is the (n-1)-gram that ends one token earlier.
    context_counts = [np.full(n_tokens, corpus.n_tokens)]
    context_counts += [
        block.before(lower_order, corpus.n_docs) for lower_order in counts[:-1]
    ]
    buckets = np.zeros(n_tokens, np.int64)
    estimates = [np.full(n_tokens, 1 / (corpus.vocabulary_size + 1))]
    for depth, (count, context_count) in enumerate(zip(counts, context_counts), 1):
        np.copyto(
            buckets,
            depth * _N_LOG2_BINS + np.frexp(context_count)[1] - 1,
            where=context_count > 0,
        )
        estimates.append(count / np.maximum(context_count, 1))
    return buckets, estimates


def _build_tuning_histogram(counts: NgramCounts, order: int) -> pa.Table:
    """Aggregate all tuning tokens by bucket and by the log2 bin of each estimate.

    Binning bounds the number of cells regardless of corpus size, so expectation-maximisation can
    iterate without rescanning the corpus.
    """
    sum_columns = ["n_tokens", *(f"estimate_{n}" for n in range(order + 1))]
    schema = "cell long, bucket long, " + ", ".join(
        f"{name} double" for name in sum_columns
    )
    corpus = _CorpusStats.of(counts, DocumentRole.RETAINED)

    def aggregate_block(block: TokenBlock, block_counts: list[np.ndarray]) -> pa.Table:
        cells, estimates = _estimate_probabilities(corpus, block, block_counts)
        for estimate in estimates:
            cells = cells << 7 | np.where(estimate > 0, 2 - np.frexp(estimate)[1], 0)
        cells, cell_indices = np.unique(cells, return_inverse=True)
        sums = [
            np.bincount(cell_indices, values)
            for values in (np.ones(len(cell_indices)), *estimates)
        ]
        return pa.table(
            [cells, cells >> 7 * len(estimates), *sums],
            ["cell", "bucket", *sum_columns],
        )

    grouped = counts.map_blocks(aggregate_block, schema, tuning=True).groupBy(
        "cell", "bucket"
    )
    return (
        grouped.agg(*(F.sum(name).alias(name) for name in sum_columns))
        .toArrow()
        .sort_by("cell")
    )


def _fit_interpolation_weights(histogram: pa.Table, order: int) -> np.ndarray:
    buckets = histogram["bucket"].to_numpy()
    n_tokens = histogram["n_tokens"].to_numpy()
    sums = np.column_stack(
        [histogram[f"estimate_{n}"].to_numpy() for n in range(order + 1)]
    )
    means = sums / n_tokens[:, None]
    weights = np.zeros((order + 1, _N_LOG2_BINS, order + 1))
    for depth in range(order + 1):
        # Orders with an unseen context get zero weight, so that probabilities sum to 1.
        mixture = np.full(depth + 1, 1 / (depth + 1))
        for log2_bin in range(_N_LOG2_BINS):
            in_bucket = buckets == depth * _N_LOG2_BINS + log2_bin
            mixture = fit_mixture(
                means[in_bucket, : depth + 1], n_tokens[in_bucket], mixture
            )
            weights[depth, log2_bin, : depth + 1] = mixture
    return weights


def fit_mixture(
    estimates: np.ndarray, n_tokens: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit mixture weights for the ``estimates`` columns by EM, weighting rows by ``n_tokens``."""
    weights = np.full(len(prior), 1 / len(prior))
    while True:
        expected_counts = weights * ((n_tokens / (estimates @ weights)) @ estimates)
        new_weights = (expected_counts + _PRIOR_TOKENS * prior) / (
            n_tokens.sum() + _PRIOR_TOKENS
        )
        if np.abs(new_weights - weights).max() < _TOLERANCE:
            clipped = np.maximum(new_weights, _MIN_WEIGHT)
            return clipped / clipped.sum()
        weights = new_weights


def _score_block(
    corpus: _CorpusStats,
    weights: np.ndarray,
    block: TokenBlock,
    counts: list[np.ndarray],
) -> pa.Table:
    buckets, estimates = _estimate_probabilities(corpus, block, counts)
    bucket_weights = weights.reshape(-1, len(estimates)).T
    mixture_probs = sum(
        weight[buckets] * estimate
        for weight, estimate in zip(bucket_weights, estimates)
    )
    add_one_probs = (counts[0] + 1) / (corpus.n_tokens + corpus.vocabulary_size + 1)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": np.full(len(block.lengths), block.role == DocumentRole.UNSEEN),
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(counts[0] > 0, block.starts, dtype=np.int64),
            "train_tokens": np.full(len(block.lengths), corpus.n_tokens),
            "base_score": np.add.reduceat(np.log10(add_one_probs), block.starts),
            "score": np.add.reduceat(np.log10(mixture_probs), block.starts),
        }
    )
