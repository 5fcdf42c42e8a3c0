"""Pipeline that turns raw documents into packed training sequences.

Cheap rule-based filters run first to reduce the input to classifier training and deduplication.
Each stage's output is materialized as Parquet on shared storage, so losing an executor only
requires recomputing its tasks for the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kickstand.llm import packing
from kickstand.llm.compression_rules import judge_corpus
from kickstand.llm.cotraining import fit_quality_model, with_quality_scores
from kickstand.llm.inputs import read_corpus_table, vocabulary_path
from kickstand.llm.queries import PACKING_END_ID, PACKING_VOCABULARY
from kickstand.llm.simhash import drop_near_duplicates
from kickstand.llm.texts import filter_documents
from kickstand.storage.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, repetitive or incompressible.

    The compression thresholds are fitted on the input documents.
    """
    return filter_documents(judge_corpus, docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Co-train a classifier on the input documents and drop those it scores as low quality.

    If no document is labelled, all are kept.
    """
    model = fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return filter_documents(lambda df: with_quality_scores(df, model), docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 3), keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a 2,048-token sequence.

    Use ``packing.assemble_sequences`` to combine the pieces into one padded row per sequence.
    """
    pieces = packing.tokenize_into_pieces(
        docs, vocabulary_path(PACKING_VOCABULARY), PACKING_END_ID
    )
    return packing.pack_pieces(pieces)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output.

    The first three stages only filter rows and preserve all input columns and values.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
