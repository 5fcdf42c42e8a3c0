"""Test that exact and edited license notices match at any offset, without false positives."""

from __future__ import annotations

import random
import re

import pytest

from kickstand.llm.license_templates import NOTICES, Template
from kickstand.llm.licenses import WORD_PATTERN, find_licenses
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
    words,
)

MIT = re.findall(WORD_PATTERN, NOTICES[0].text.lower())
BSD = re.findall(WORD_PATTERN, NOTICES[3].text.lower())


def collect_spans(spark, passages, *args):
    result_df = find_licenses(
        documents(spark, enumerate(map(" ".join, passages))), *args
    )
    return [
        [
            (span.label, span.first_word, span.last_word, span.score)
            for span in row.spans
        ]
        for row in sorted(result_df.collect())
    ]


def test_merges_diagonals_shifted_by_edits_into_one_span(spark):
    n = len(MIT)
    prefix = words(1, 240)
    suffix = words(2, 30)
    inserted = [*MIT[:20], "really", "and", "truly", *MIT[20:45], "also", *MIT[45:]]
    deleted = [*MIT[:15], *MIT[18:40], *MIT[41:]]
    replaced = [MIT[0], "was", *MIT[2:-2], "next", MIT[-1]]
    passages = [
        prefix + notice + suffix for notice in (MIT, inserted, deleted, replaced)
    ]
    assert collect_spans(spark, [*passages, MIT + MIT]) == [
        [("mit", 240, 239 + n, 1.0)],
        [("mit", 240, 243 + n, n / (n + 4))],
        [("mit", 240, 235 + n, (n - 4) / n)],
        [("mit", 240, 239 + n, (n - 2) / n)],
        [("mit", 0, n - 1, 1.0), ("mit", n, 2 * n - 1, 1.0)],
    ]


def reference_best_span(template, passage):
    """Find the best match by aligning every span to the template with a full LCS table."""
    template_words = re.findall(WORD_PATTERN, template.text.lower())
    spans = []
    for first in range(len(passage)):
        row = [0] * (len(template_words) + 1)
        for last in range(first, len(passage)):
            prev_row, row = row, [0]
            for i, word in enumerate(template_words):
                row.append(
                    max(prev_row[i] + (word == passage[last]), prev_row[i + 1], row[-1])
                )
            score = row[-1] / max(len(template_words), last + 1 - first)
            spans.append((template.label, first, last, score))
    best = max(spans, key=lambda span: (span[3], span[1] - span[2]))
    return [best] if best[3] >= template.min_score else []


def test_span_extends_past_clustered_edits_at_any_chunk_offset(spark):
    # The substitutions are synthetic test data.
    edits = {3: "as", 7: "form", 11: "modifications"}
    start_edited = [edits.get(i, word) for i, word in enumerate(BSD)]
    end_edited = [edits.get(38 - i, word) for i, word in enumerate(BSD)]
    cases = [
        (offset, notice)
        for offset in (0, *range(215, 260))
        for notice in (start_edited, end_edited)
    ]
    actual = collect_spans(
        spark, [words(1, offset) + notice for offset, notice in cases]
    )
    assert actual == [[("bsd", offset, offset + 38, 36 / 39)] for offset, _ in cases]


@pytest.mark.parametrize("min_score", [0.8, 0.9])
def test_clustered_edit_scores_match_brute_force_alignment(spark, min_score):
    # The corrupted notices are synthetic test data.
    rng, passages = random.Random(2), []
    for seed in range(80):
        notice, start = list(BSD), rng.randrange(16)
        for i in sorted(
            rng.sample(range(start, start + 24), rng.randint(2, 12)), reverse=True
        ):
            new_word = rng.choice(["other", *BSD])
            notice[i : i + 1] = rng.choice([[], [new_word], [new_word, notice[i]]])
        passages.append(
            words(seed, 8) + rng.sample(BSD, 3) + notice + rng.sample(BSD, 3)
        )
    template = NOTICES[3]._replace(min_score=min_score)
    expected = [reference_best_span(template, passage) for passage in passages]
    assert any(expected) and not all(expected)
    assert collect_spans(spark, passages, [template]) == expected


def test_spurious_hits_do_not_duplicate_or_suppress_matches(spark):
    n = len(MIT)
    with_leading_fragment = MIT[:4] + words(1, 18) + MIT
    fragments = [
        word for start in (60, 48, 36, 24, 12, 0, 0) for word in MIT[start : start + 4]
    ]
    assert collect_spans(spark, [with_leading_fragment, MIT + fragments + MIT]) == [
        [("mit", 22, 21 + n, 1.0)],
        [("mit", 0, n - 1, 1.0), ("mit", n + 28, 2 * n + 27, 1.0)],
    ]


def test_fragments_and_reordered_words_do_not_match(spark):
    clauses = [MIT[start : start + 6] for start in range(0, len(MIT), 6)]
    reordered = [word for clause in reversed(clauses) for word in clause]
    interleaved = [word for clause in clauses for word in clause + words(3, 10)]
    assert (
        collect_spans(spark, [MIT[:30], reordered, interleaved, [prose(4, 2000)]])
        == [[]] * 4
    )


def test_every_default_notice_is_recognized(spark):
    actual = collect_spans(
        spark, [[prose(5), notice.text.upper(), prose(6)] for notice in NOTICES]
    )
    for notice, spans in zip(NOTICES, actual):
        assert any(span[0] == notice.label and span[2] - span[1] > 20 for span in spans)


@pytest.mark.usefixtures("no_broadcasts")
def test_finds_all_exact_phrase_matches_including_overlaps(spark):
    rng = random.Random(1)
    phrases = [["a", "a"], ["a", "b", "a"], rng.choices("ab", k=12)]
    passages = [
        rng.choices("ab", k=length) for length in (0, 1, 2, 255, 256, 257, 3000)
    ]
    passages.append(["b"] * 250 + phrases[2])
    expected = [
        sorted(
            (str(phrase), start, start + len(phrase) - 1, 1.0)
            for phrase in phrases
            for start in range(len(passage))
            if passage[start : start + len(phrase)] == phrase
        )
        for passage in passages
    ]
    templates = [Template(str(phrase), " ".join(phrase), 1.0) for phrase in phrases]
    assert list(map(sorted, collect_spans(spark, passages, templates))) == expected


def test_returns_one_result_per_edge_case_or_duplicate_row(spark):
    licensed_rows = [
        (None, "All rights reserved."),
        *[(5, f"{prose(7, 40_000)} CC BY-NC")] * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + licensed_rows),
        "words spans k position n_words",
    )
    result_df = find_licenses(docs_df).select(
        "doc_id", "spans.label", "spans.first_word"
    )
    expected = [
        (None, ["all-rights-reserved"], [0]),
        *[(5, ["cc-by-nc"], [40_000])] * 2,
    ]
    assert_same_rows(
        result_df, expected + [(doc_id, [], []) for doc_id, _ in EDGE_CASE_ROWS]
    )


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="at least 2 words"):
        find_licenses(documents(spark, []), [Template("short", "GPL")])
