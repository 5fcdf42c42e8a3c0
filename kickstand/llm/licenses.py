"""Detect license text in documents by diagonal voting.

Document k-grams are joined to template k-grams, with their hash as the join key. Each hit votes for
a diagonal: its document position minus its template position. An exact match puts all its votes on
one diagonal, while an inserted or deleted word shifts the remaining votes to a neighbouring one.
Neighbouring diagonals are therefore merged, and groups with enough votes are verified by word-level
alignment against all the text that a match on those diagonals could cover.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from kickstand.llm.license_templates import DEFAULT_TEMPLATES, Template
from kickstand.llm.texts import lower_ascii, text_or_empty
from kickstand.operators.skew import broadcast_if_small
from kickstand.shipping import ship_package
from kickstand.storage.scratch import materialize

# Matches a word in lower-cased text: anything but ASCII controls, whitespace and punctuation.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_PHRASE_NGRAM_SIZE = 2
_WORDS_PER_CHUNK = 256
_NGRAM_ROW_BYTES = 64
_SPAN_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "score": pa.float64(),
    }
)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    k: int = 4,
    max_drift: int = 16,
) -> DataFrame:
    """Return ``(doc_id, n_words, spans)`` for every row, with the verified spans in text order.

    Each span has zero-based ``first_word`` and ``last_word`` positions, the ``template`` index and
    ``label``, and a ``score``: the number of aligned words divided by the length of the span or
    template, whichever is longer. Case and punctuation are ignored, and spans may overlap.
    Templates shorter than ``3 * k`` words are matched on bigrams, and others on exact k-grams.
    Votes from diagonals up to ``max_drift`` words apart are combined.

    Null or empty text yields no words and no spans. The text is scanned once, and only the passages
    around hits are shuffled.
    """
    template_words = [
        re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        for template in templates
    ]
    if min(map(len, template_words), default=0) < _PHRASE_NGRAM_SIZE:
        raise ValueError(
            f"there must be templates, each of at least {_PHRASE_NGRAM_SIZE} words"
        )
    ngram_sizes = [
        k if len(words) >= 3 * k else _PHRASE_NGRAM_SIZE for words in template_words
    ]
    template_ngrams = _build_template_ngrams(
        docs.sparkSession, templates, template_words, ngram_sizes, max_drift
    )
    context_size = max(
        _max_span_length(words, template.min_score)
        for words, template in zip(template_words, templates)
    )
    hits = materialize(
        _match_ngrams(
            _build_document_ngrams(docs, sorted(set(ngram_sizes)), context_size),
            template_ngrams,
        )
    )

    @arrow_udf(from_arrow_type(pa.list_(_SPAN_TYPE)))
    def align_candidates(template_ids: pa.Array, excerpts: pa.Array) -> pa.Array:
        spans = (
            [
                span | {"template": i, "label": templates[i].label}
                for span in _align(
                    template_words[i], templates[i].min_score, row_excerpts.as_py()
                )
            ]
            for i, row_excerpts in zip(template_ids.to_pylist(), excerpts)
        )
        return pa.array(list(spans), pa.list_(_SPAN_TYPE))

    ship_package(docs.sparkSession)
    spans = (
        _merge_candidates(_find_candidates(hits))
        .select("row", inline(align_candidates("template", "excerpts")))
        .groupBy("row")
        .agg(array_sort(collect_set(struct(*_SPAN_TYPE.names))).alias("spans"))
    )
    return (
        hits.where("position = 0")
        .groupBy("row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_words").cast("long").alias("n_words"),
        )
        .join(spans, "row", "left")
        .select("doc_id", "n_words", coalesce("spans", array()).alias("spans"))
    )


def _max_span_length(template_words: list[str], min_score: float) -> int:
    """Return the maximum span length, in words, that can still reach ``min_score``."""
    n_words = round(len(template_words) / min_score)
    return n_words - (len(template_words) / n_words < min_score)


def _build_template_ngrams(
    spark: SparkSession,
    templates: Sequence[Template],
    template_words: list[list[str]],
    ngram_sizes: list[int],
    max_drift: int,
) -> DataFrame:
    """Build a lookup table of template k-grams with their hashes, offsets and match thresholds."""
    rows = []
    for template_id, (template, words, k) in enumerate(
        zip(templates, template_words, ngram_sizes)
    ):
        n_ngrams = len(words) - k + 1
        max_edits = _max_span_length(words, template.min_score) - len(words)
        # Allow max_edits deletions plus max_edits insertions, which break k and k - 1 k-grams each.
        min_votes = max(1, n_ngrams - (2 * k - 1) * max_edits)
        limits = (len(words), max_edits, min(max_edits, max_drift), min_votes)
        prev_words = [None, *words]
        rows += [
            (words[i : i + k], prev_words[i], template_id, i, *limits)
            for i in range(n_ngrams)
        ]
    ngrams = spark.createDataFrame(
        rows,
        "gram array<string>, word_before string, template int, place int, "
        "length int, n_edits int, drift int, min_votes int",
    )
    hashed_ngrams = ngrams.withColumn("gram", xxhash64(size("gram"), "gram"))
    return broadcast_if_small(hashed_ngrams, len(rows) * _NGRAM_ROW_BYTES)


def _build_document_ngrams(
    docs: DataFrame, ngram_sizes: list[int], context_size: int
) -> DataFrame:
    """Explode documents into one row per word position and n-gram size.

    Each row's ``chunk`` includes all words within ``context_size`` of its position. Position 0 is
    emitted even for text with no words, so that no document is dropped.
    """
    stride = max(_WORDS_PER_CHUNK, context_size)
    words = regexp_extract_all(lower_ascii(text_or_empty()), lit(WORD_PATTERN), 0)
    return (
        docs.select(
            monotonically_increasing_id().alias("row"), "doc_id", words.alias("words")
        )
        .withColumn("n_words", size("words"))
        .withColumn(
            "first", expr(f"explode(sequence(0, greatest(n_words - 1, 0), {stride}))")
        )
        .withColumn("last", expr(f"least(first + {stride}, greatest(n_words, 1)) - 1"))
        .withColumn("chunk_start", expr(f"greatest(first - {context_size}, 0)"))
        .withColumn(
            "chunk", expr(f"slice(words, chunk_start + 1, {stride + 2 * context_size})")
        )
        .withColumn("k", explode(lit(ngram_sizes)))
        .withColumn("position", expr("explode(sequence(first, last))"))
        .withColumn(
            "gram", expr("xxhash64(k, slice(chunk, position - chunk_start + 1, k))")
        )
    )


def _match_ngrams(doc_ngrams: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Return the n-grams that match a template, plus each document's rows at position 0.

    A hit's ``excerpt`` contains every word that a match through its diagonal could cover.
    Consecutive hits on a diagonal would have identical excerpts, so only the first stores one.
    """
    start_sql = "greatest(diagonal - n_edits, 0)"
    end_sql = "diagonal + length + n_edits"
    words_sql = f"slice(chunk, {start_sql} - chunk_start + 1, {end_sql} - {start_sql})"
    excerpt_sql = f"named_struct('start', {start_sql}, 'words', {words_sql})"
    follows_hit_sql = "get(chunk, position - chunk_start - 1) = word_before"
    return (
        doc_ngrams.join(template_ngrams, "gram", "left")
        .where("template IS NOT NULL OR position = 0")
        .withColumn("diagonal", expr("position - place"))
        .selectExpr(
            *("row", "doc_id", "n_words", "position", "template", "diagonal"),
            *("length", "n_edits", "drift", "min_votes"),
            f"if(template IS NULL OR {follows_hit_sql}, NULL, {excerpt_sql}) AS excerpt",
        )
    )


def _find_candidates(hits: DataFrame) -> DataFrame:
    """Return the excerpts and bounds of each run of neighbouring diagonals with enough votes."""
    group_keys = ["row", "template", "length", "n_edits", "drift", "min_votes"]
    window = Window.partitionBy("row", "template").orderBy("diagonal")
    starts_new_run = col("diagonal") - lag("diagonal").over(window) > col("drift")
    return (
        hits.where("template IS NOT NULL")
        .repartition("row", "template")
        .groupBy(*group_keys, "diagonal")
        .agg(
            count("*").alias("votes"),
            F.first("excerpt", ignorenulls=True).alias("excerpt"),
        )
        .withColumn("is_apart", starts_new_run)
        .withColumn("run", count_if("is_apart").over(window))
        .groupBy(*group_keys, "run")
        .agg(
            F.sum("votes").alias("votes"),
            expr("min(diagonal - n_edits) AS start"),
            expr("max(diagonal + length + n_edits) AS stop"),
            collect_list("excerpt").alias("excerpts"),
        )
        .where("votes >= min_votes")
    )


def _merge_candidates(candidates: DataFrame) -> DataFrame:
    """Merge a template's overlapping candidates to avoid reporting partial duplicates."""
    window = Window.partitionBy("row", "template").orderBy("start")
    return (
        candidates.withColumn("is_apart", col("start") >= lag("stop").over(window))
        .withColumn("passage", count_if("is_apart").over(window))
        .groupBy("row", "template", "passage")
        .agg(flatten(collect_list("excerpts")).alias("excerpts"))
    )


def _align(
    template_words: list[str], min_score: float, excerpts: list[dict]
) -> Iterator[dict]:
    """Yield a template's matches in a passage, ordered by highest score, then shortest span.

    An inexact span is dropped as a duplicate if higher-ranked matches cover at least half of it.
    """
    passage = {
        position: word
        for excerpt in excerpts
        for position, word in enumerate(excerpt["words"], excerpt["start"])
    }
    scored_spans = _score_spans(template_words, min_score, passage)
    covered_positions: set[int] = set()
    for score, span in sorted(scored_spans, key=lambda item: (-item[0], len(item[1]))):
        if score == 1 or 2 * len(covered_positions.intersection(span)) < len(span):
            covered_positions.update(span)
            yield {"first_word": span[0], "last_word": span[-1], "score": score}


def _score_spans(
    template_words: list[str], min_score: float, passage: dict[int, str]
) -> Iterator[tuple[float, range]]:
    """Yield spans whose longest common subsequence (LCS) with the template reaches ``min_score``.

    Uses bit-parallel LCS: each table row is one integer, with zero bits where the length increases.
    """
    n_words = len(template_words)
    max_length = _max_span_length(template_words, min_score)
    word_masks: dict[str, int] = defaultdict(int)
    for offset, word in enumerate(template_words):
        word_masks[word] |= 1 << offset
    match_positions = sorted(
        position for position, word in passage.items() if word in word_masks
    )
    for i, first in enumerate(match_positions):
        end_positions = match_positions[
            i : bisect_left(match_positions, first + max_length)
        ]
        if len(end_positions) / n_words < min_score:
            continue
        lcs_row = full_mask = (1 << n_words) - 1
        for last in end_positions:
            matches = lcs_row & word_masks[passage[last]]
            lcs_row = ((lcs_row + matches) | (lcs_row - matches)) & full_mask
            score = (n_words - lcs_row.bit_count()) / max(n_words, last + 1 - first)
            if score >= min_score:
                yield score, range(first, last + 1)
