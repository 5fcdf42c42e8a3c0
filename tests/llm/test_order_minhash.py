"""Test that Order MinHash is sensitive to edits, ordering and repetition."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from kickstand.llm.order_minhash import (
    OrderMinHash,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns

SKETCH = OrderMinHash(n_hashes=512)


def compare_signatures(sketch, *texts):
    left, right = (
        np.frombuffer(bytes.fromhex(sketch.fingerprint(t)), "u4") for t in texts
    )
    return left == right


def reference_tuples(sketch, text):
    """Yield the lowest-hashing k-mers for each hash function, in text order."""
    padded = [None] * sketch.k + list(text) + [None] * sketch.k
    kmers = [
        tuple(padded[pos : pos + sketch.k]) for pos in range(len(padded) - sketch.k + 1)
    ]
    keys, positions = (
        column.tolist() for column in sketch.numbered(sketch.kmers(text))
    )
    for multiplier in sketch.multipliers.tolist():
        sorted_hashes = sorted(
            (key * multiplier % 2**32, pos) for key, pos in zip(keys, positions)
        )
        yield [
            kmers[pos]
            for pos in sorted(pos for _, pos in sorted_hashes[: sketch.tuple_length])
        ]


def test_keys_uniquely_identify_kmer_occurrences():
    sketch, key_by_occurrence = OrderMinHash(k=2), {}
    for text in ("abababcab", "cababab", "漢😀漢😀"):
        keys, positions = sketch.numbered(sketch.kmers(text))
        padded, kmer_counts = f"__{text}__", Counter()
        for pos, key in enumerate(keys[np.argsort(positions)]):
            kmer = padded[pos : pos + 2]
            kmer_counts[kmer] += 1
            assert key_by_occurrence.setdefault((kmer, kmer_counts[kmer]), key) == key
    assert len(set(key_by_occurrence.values())) == len(key_by_occurrence)


@pytest.mark.parametrize("n_chars", [3, 2043, 2044, 6000])
def test_signature_entries_match_iff_ordered_tuples_match(n_chars):
    sketch = OrderMinHash(k=4, tuple_length=3)
    text = prose(1, 2000)[:n_chars]
    reordered = text[n_chars // 4 :] + text[: n_chars // 5]
    pairs = zip(reference_tuples(sketch, text), reference_tuples(sketch, reordered))
    assert compare_signatures(sketch, text, reordered).tolist() == [
        left == right for left, right in pairs
    ]


def test_similarity_decreases_with_edit_rate():
    text, rng = prose(2, 600), random.Random(1)
    similarities = []
    for edit_rate in (0, 0.003, 0.02, 0.06, 0.9):
        edited = "".join("#" if rng.random() < edit_rate else char for char in text)
        similarities.append(compare_signatures(SKETCH, text, edited).mean())
    assert similarities == sorted(set(similarities), reverse=True)
    assert similarities[0] == 1 and similarities[1] > 0.8 and similarities[-1] == 0


def test_reordering_and_repetition_reduce_similarity_despite_shared_kmers():
    paragraphs = [prose(seed, 200) for seed in range(0, 12, 2)]
    text = " ".join(paragraphs)
    reordered = " ".join(reversed(paragraphs))
    unordered_sketch = OrderMinHash(tuple_length=1, n_hashes=512)
    assert compare_signatures(unordered_sketch, text, reordered).mean() > 0.95
    assert compare_signatures(SKETCH, text, reordered).mean() < 0.35
    assert compare_signatures(unordered_sketch, text, text * 4).mean() == pytest.approx(
        0.25, abs=0.06
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_computes_fingerprints_for_edge_case_rows(spark, rows):
    docs_df = with_fingerprints(
        with_conflicting_columns(documents(spark, rows), "fingerprint of_null")
    )
    fingerprints_df = with_fingerprints(docs_df, {"lang": "of_null", "text": "again"})
    result_df = fingerprints_df.select(
        "doc_id", "fingerprint", fingerprint_similarity("again", "of_null")
    )
    sketch = OrderMinHash()
    expected = [
        (
            doc_id,
            sketch.fingerprint(text or ""),
            float(compare_signatures(sketch, text or "", "").mean()),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(result_df, expected)
