"""Test that sequence packing preserves all tokens, leaves no gaps and keeps padding low."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from kickstand.llm import packing, queries
from kickstand.llm.bin_slack import (
    solve_subset_sum,
    plan_packing_patterns,
    plan_windows,
)
from kickstand.llm.inputs import vocabulary_path
from kickstand.llm.queries import PACKING_VOCABULARY
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    with_conflicting_columns,
)


def total(length_counts):
    return sum(length * count for length, count in length_counts.items())


def reference_pieces(rows, capacity):
    all_ids = reference_token_ids(PACKING_VOCABULARY, [text for _, text in rows], 1)
    for (doc_id, _), ids in zip(rows, all_ids):
        for start in range(0, len(ids), capacity):
            piece = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, start, len(piece), len(ids), piece.tobytes()


def make_pieces_df(spark, tokenized_docs):
    rows = [
        (doc_id, 0, len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, ids in tokenized_docs
    ]
    return spark.createDataFrame(
        rows, "doc_id long, start long, length long, token_ids binary"
    )


def check_contiguous_sizes(packed_pieces):
    sequences = defaultdict(list)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        *offsets, size = accumulate((piece.length for piece in pieces), initial=0)
        assert offsets == [piece.offset for piece in pieces]
        yield size


def test_subset_sum_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        available = {rng.randint(1, 40): rng.randint(0, 6) for _ in range(4)}
        capacity = rng.randint(0, 90)
        candidates = product(*(range(count + 1) for count in available.values()))
        sums = (total(dict(zip(available, counts))) for counts in candidates)
        solution = solve_subset_sum(available, capacity)
        assert total(solution) == max(size for size in sums if size <= capacity)
        assert solution <= Counter(available)


def test_plan_outperforms_first_fit_decreasing():
    assert (
        sum(pattern.n_windows for pattern in plan_packing_patterns({3: 200, 2: 400}, 7))
        == 200
    )


def test_plan_for_trillions_of_pieces_is_compact_and_assigns_each_once():
    rng = random.Random(2)
    histogram = {length: rng.randrange(1, 10**10) for length in range(1, 513)}
    patterns = list(plan_packing_patterns(histogram, 512))
    assigned = Counter()
    for length_counts, n_windows in patterns:
        assert total(length_counts) <= 512
        assigned.update(
            {length: count * n_windows for length, count in length_counts.items()}
        )
    assert assigned == histogram and len(patterns) < 1024


@pytest.mark.parametrize("max_padding", [0, 0.01, 0.2])
def test_padding_is_bounded_for_any_length_distribution(max_padding):
    rng = random.Random(3)
    for _ in range(200):
        capacity = rng.choice([1, 7, 100, 2048])
        lengths = rng.choices(range(1, capacity + 1), k=rng.randint(1, 6))
        histogram = {length: rng.choice([1, 3, 10**9]) for length in lengths}
        plan, assigned = plan_windows(histogram, capacity, max_padding), Counter()
        for length_counts, n_windows in plan.fillings:
            assigned.update(
                {length: count * n_windows for length, count in length_counts.items()}
            )
        assert all(sum(parts) == length for length, parts in plan.parts.items())
        assert assigned == plan.histogram and total(assigned) == total(histogram)
        n_windows = sum(pattern.n_windows for pattern in plan.fillings)
        assert (n_windows - 1) * capacity * (1 - max_padding) < total(histogram)


def test_splits_only_lengths_that_cannot_be_packed_with_others():
    assert plan_windows({1100: 500, 948: 500}, 2048, 0.01).parts == {}
    assert plan_windows({1100: 500, 2000: 9, 48: 9}, 2048, 0.01).parts == {
        1100: [1024, 76]
    }
    assert plan_windows({1100: 500}, 2048, 1).parts == {}


@pytest.mark.usefixtures("many_partitions")
def test_splits_documents_just_over_half_capacity_without_token_loss(spark):
    tokens_by_doc = {
        doc_id: list(range(100 * doc_id, 100 * doc_id + 35 + doc_id % 2))
        for doc_id in range(200)
    }
    tokens_by_doc[200] = list(range(64))
    pieces_df = with_conflicting_columns(
        make_pieces_df(spark, tokens_by_doc.items()), "piece size skipped whole draw"
    )
    packed_pieces = packing.pack_pieces(pieces_df, capacity=64).collect()
    reconstructed = defaultdict(list)
    for piece in sorted(packed_pieces):
        assert (piece.start, piece.size) == (len(reconstructed[piece.doc_id]), "mine")
        assert len(piece.token_ids) == 4 * piece.length
        reconstructed[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert reconstructed == tokens_by_doc
    sizes = list(check_contiguous_sizes(packed_pieces))
    assert max(sizes) == 64 and 64 * len(sizes) - sum(sizes) < 64


@pytest.mark.usefixtures("many_partitions")
def test_duplicate_pieces_are_distributed_across_partitions(spark):
    piece_exprs = [
        "7 AS doc_id",
        "0 AS start",
        "1 AS length",
        "X'01000000' AS token_ids",
    ]
    packed_df = packing.pack_pieces(
        spark.range(0, 1600, 1, 16).selectExpr(*piece_exprs), 8
    )
    packed_pieces = packed_df.withColumn("task", spark_partition_id()).collect()
    assert list(check_contiguous_sizes(packed_pieces)) == [8] * 200
    assert max(Counter(piece.task for piece in packed_pieces).values()) < 800


def test_packing_is_independent_of_input_order_for_duplicate_ids(spark):
    tokenized_docs = [(None, [n] * 4) for n in range(40)]
    forward_df, reversed_df = (
        packing.pack_pieces(make_pieces_df(spark, rows), 8)
        for rows in (tokenized_docs, tokenized_docs[::-1])
    )
    assert_same_rows(forward_df, reversed_df)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + [(7, "a copy")] * 300, []], ids=["odd", "empty"]
)
def test_packs_and_assembles_edge_case_rows_without_token_loss(spark, rows):
    docs_df = with_conflicting_columns(
        documents(spark, rows), "ids start length token_ids"
    )
    pieces_df = packing.tokenize_into_pieces(
        docs_df, vocabulary_path(PACKING_VOCABULARY), 1, capacity=100
    )
    packed_df = packing.pack_pieces(
        with_conflicting_columns(pieces_df, "offset rank lane piece"), capacity=100
    )
    packed_pieces = packed_df.collect()
    assert_same_rows(
        [piece[:5] for piece in packed_pieces], list(reference_pieces(rows, 100))
    )
    assert all(size <= 100 for size in check_contiguous_sizes(packed_pieces))

    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 100).collect()
    }
    for piece in packed_pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.token_ids[4 * piece.offset :].startswith(piece.token_ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(n, n, 0, n, b"\x01\0\0\0" * n) for n in (3, 4, 8)]
    schema = "doc_id long, sequence_id long, offset long, length long, token_ids binary"
    sequences_df = packing.assemble_sequences(
        spark.createDataFrame(rows, schema), 8, pad_id=7
    )
    actual = [
        np.frombuffer(row.token_ids, "<u4").tolist() for row in sequences_df.collect()
    ]
    assert sorted(actual) == [[1] * 4, [1] * 8, [1, 1, 1, 7, 7, 7, 7, 7]]


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.pack_pieces(make_pieces_df(spark, [(1, range(9))]), 8)


def test_packs_sample_with_under_one_percent_padding(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected_pieces = reference_pieces(
        [(doc["doc_id"], doc["text"]) for doc in docs], 2048
    )
    packed_pieces = queries.packed_pieces(spark, sample_dir).collect()
    expected = [
        (*span, zlib.crc32(ids), doc_tokens)
        for *span, doc_tokens, ids in expected_pieces
    ]
    assert_same_rows([piece[:5] for piece in packed_pieces], expected)
    sizes = list(check_contiguous_sizes(packed_pieces))
    assert 0.99 * 2048 < np.mean(sizes) <= max(sizes) == 2048
