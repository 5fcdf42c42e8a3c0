"""Filter out text whose compression ratio is outside the expected range for prose.

Repetitive text compresses far better than prose, and encoded or random data far worse. The ratio
for prose varies with length, so the thresholds do too. Fixed-size chunks are also checked, to
detect documents whose repetitive and random sections average out to a normal ratio.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    log,
    percentile,
    size,
    when,
    xxhash64,
)

from kickstand.llm.texts import map_texts, text_bytes, with_struct_fields


class RatioBand(NamedTuple):
    """Accepted range of compression ratios (compressed size / raw size) at a given length."""

    n_bytes: int
    lowest: float
    highest: float


# Wide bands around typical prose compression ratios at zstandard level 3.
PROSE_BANDS = (
    RatioBand(64, 0.36, 1.20),
    RatioBand(256, 0.30, 1.04),
    RatioBand(1_024, 0.24, 0.75),
    RatioBand(4_096, 0.20, 0.66),
    RatioBand(16_384, 0.16, 0.60),
    RatioBand(65_536, 0.13, 0.57),
    RatioBand(1_048_576, 0.10, 0.55),
)

_COMPRESSION_LEVEL = 3
_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes. Removing them leaves one byte per word character.
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_bytes long, ratio double, chunk_ratios array<double>
"""


def evaluate_documents(
    docs: DataFrame,
    bands: Sequence[RatioBand] = PROSE_BANDS,
    chunk_bytes: int = 1024,
    max_outlier_fraction: float = 0.4,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add text quality metrics and a ``kept`` flag in a single pass with no shuffle.

    Words are delimited by ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (total
    characters in words), ``n_symbols``, ``n_dup_lines`` (lines that duplicate an earlier line),
    ``n_repeat_words`` (words covered by a repeated trigram), ``n_bytes``, and the compression
    ``ratio`` and ``chunk_ratios``.

    ``base_failed`` flags documents with too few words or too many repeated words.
    ``compression_fault`` is ``repetitive``, ``incompressible``, ``odd_chunks`` or null. A document
    is kept if it passes both checks. Limits are inclusive and interpolated between ``bands``. Text
    shorter than the first band skips the compression check. Null or empty text has a null ratio
    and fails the minimum word count.
    """
    if not bands or len({band.n_bytes for band in bands}) < len(bands):
        raise ValueError("there must be bands, each for a length of its own")
    bands = sorted(bands)
    metrics = with_struct_fields(
        docs,
        map_texts(
            partial(_compute_text_metrics, chunk_bytes), _METRICS_SCHEMA, text_bytes()
        ),
    )
    n_words, ratio = col("n_words"), col("ratio")
    min_ratio, max_ratio = _interpolate_limits(bands, col("n_bytes"))
    chunk_limits = _interpolate_limits(bands, lit(chunk_bytes))
    outlier_chunks = F.filter(
        "chunk_ratios", lambda chunk: ~chunk.between(*chunk_limits)
    )
    failure_reason = (
        when(col("n_bytes") < bands[0].n_bytes, None)
        .when(ratio < min_ratio, "repetitive")
        .when(ratio > max_ratio, "incompressible")
        .when(
            size(outlier_chunks) > max_outlier_fraction * size("chunk_ratios"),
            "odd_chunks",
        )
    )
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * n_words
    return metrics.withColumns(
        {
            "base_failed": (n_words < min_words) | is_repetitive,
            "compression_fault": failure_reason,
        }
    ).withColumn("kept", expr("NOT base_failed AND compression_fault IS NULL"))


def judge_corpus(docs: DataFrame) -> DataFrame:
    """Run ``evaluate_documents`` with bands fitted to ``docs``, which requires an extra pass."""
    return evaluate_documents(docs, fit_bands(docs))


def fit_bands(
    docs: DataFrame,
    iqr_multiplier: float = 3.0,
    min_margin: float = 0.03,
    min_documents: int = 30,
) -> Sequence[RatioBand]:
    """Fit tight compression ratio bands that reflect the corpus's script and genre.

    Documents are bucketed by length to the nearest power of two, and each bucket with at least
    ``min_documents`` gets a band. The band extends beyond the quartiles by ``iqr_multiplier`` times
    the interquartile range, and by at least ``min_margin``. Fitting uses all texts that pass the
    word checks, after deduplication.

    Outside the fitted range, limits are extrapolated from ``PROSE_BANDS``: the lower limit falls
    for longer texts and the upper limit rises for shorter ones. Falls back to ``PROSE_BANDS`` if
    no bucket is large enough, for example on an empty table.
    """
    bucket_stats = (
        evaluate_documents(docs.select("text"))
        .filter("NOT base_failed")
        .select(xxhash64(text_bytes()), "n_bytes", "ratio")
        .distinct()
        .groupBy(expr("int(round(log2(n_bytes)))"))
        # Rounding keeps cardinality low, which bounds the aggregation state for exact quartiles.
        .agg(percentile(F.round("ratio", 3), [0.25, 0.75]), count("*").alias("n"))
        .filter(col("n") >= min_documents)
    )
    bands = []
    for log2_length, (q1, q3), _ in sorted(bucket_stats.collect()):
        margin = max(iqr_multiplier * (q3 - q1), min_margin)
        bands.append(RatioBand(2**log2_length, q1 - margin, q3 + margin))
    return (
        [
            *_extrapolate_shorter_bands(bands[0]),
            *bands,
            *_extrapolate_longer_bands(bands[-1]),
        ]
        if bands
        else PROSE_BANDS
    )


def _extrapolate_shorter_bands(first: RatioBand) -> list[RatioBand]:
    """Extrapolate the upper limit to shorter texts and chunks, which compress worse."""
    lengths, _, max_ratios = zip(*PROSE_BANDS)
    scale = first.highest / float(
        np.interp(math.log(first.n_bytes), np.log(lengths), max_ratios)
    )
    shorter = (band for band in PROSE_BANDS if band.n_bytes < first.n_bytes)
    # These lengths were not fitted, so never use a stricter limit than the prose default.
    return [
        RatioBand(band.n_bytes, first.lowest, max(scale, 1) * band.highest)
        for band in shorter
    ]


def _extrapolate_longer_bands(last: RatioBand) -> list[RatioBand]:
    """Extrapolate only the lower limit to longer texts, which compress better."""
    lengths, min_ratios, _ = zip(*PROSE_BANDS)
    scale = last.lowest / float(
        np.interp(math.log(last.n_bytes), np.log(lengths), min_ratios)
    )
    longer = (band for band in PROSE_BANDS if band.n_bytes > last.n_bytes)
    return [
        RatioBand(band.n_bytes, scale * band.lowest, last.highest) for band in longer
    ]


def _interpolate_limits(
    bands: Sequence[RatioBand], n_bytes: Column
) -> tuple[Column, Column]:
    """Interpolate ratio limits linearly in log length, clamping at the first and last bands."""
    min_ratio = lit(bands[0].lowest)
    max_ratio = lit(bands[0].highest)
    for left, right in pairwise(bands):
        clamped = least(greatest(n_bytes, lit(left.n_bytes)), lit(right.n_bytes))
        weight = log(clamped / left.n_bytes) / math.log(right.n_bytes / left.n_bytes)
        min_ratio += weight * (right.lowest - left.lowest)
        max_ratio += weight * (right.highest - left.highest)
    return min_ratio, max_ratio


def _compute_text_metrics(chunk_bytes: int, text: bytes) -> dict:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    # The last chunk overlaps the previous one so that all chunks have the same size.
    starts = [min(i, len(text) - chunk_bytes) for i in range(0, len(text), chunk_bytes)]
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, _UNCOUNTED_BYTES)),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_bytes": len(text),
        "ratio": _compression_ratio(text) if text else None,
        "chunk_ratios": [
            _compression_ratio(text[i : i + chunk_bytes]) for i in starts if i >= 0
        ],
    }


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return 3 + sum(min(3, current - previous) for previous, current in pairwise(starts))


@cache
def _get_compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, write_content_size=False)


def _compression_ratio(content: bytes) -> float:
    return len(_get_compressor().compress(content)) / len(content)
