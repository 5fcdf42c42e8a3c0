"""Queries that run the text operators on full source tables with production settings."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    format_string,
    regexp_extract,
    sha2,
    size,
)

from kickstand.llm import byte_bpe, packing, records, urls
from kickstand.llm.compression_rules import judge_corpus
from kickstand.llm.cotraining import fit_quality_model, with_quality_scores
from kickstand.llm.host_reputation import classify_urls
from kickstand.llm.inputs import read_corpus_table, vocabulary_path
from kickstand.llm.interpolated_lm import InterpolatedModel
from kickstand.llm.license_templates import FAMILY_NAMES
from kickstand.llm.licenses import find_licenses
from kickstand.llm.simhash import find_near_duplicate_groups
from kickstand.operators.lookup import Lookup
from kickstand.storage.scratch import get_application_folder

PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
RECORD_VOCABULARY = "byte_bpe_50k.json"
RECORD_END_ID = 2
BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's probability of high quality from content, metadata and both."""
    docs = read_corpus_table(spark, source_dir, "documents")
    model = fit_quality_model(docs, read_corpus_table(spark, source_dir, "labels"))
    scored_df = with_quality_scores(docs, model)
    return scored_df.select(
        "doc_id", "score", "kept", "content_score", "metadata_score"
    )


def byte_bpe_digests(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    ranks = byte_bpe.read_ranks(vocabulary_path(BYTE_BPE_RANKS, tokenizer_dir))
    docs = read_corpus_table(spark, source_dir, "documents")
    return byte_bpe.round_trip(docs, byte_bpe.ByteBpe(ranks)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, compression ratio and filter result."""
    return judge_corpus(read_corpus_table(spark, source_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "ratio", "compression_fault"),
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    is_training = expr("crc32(string(doc_id)) % 7 IS DISTINCT FROM 2")
    docs = read_corpus_table(spark, source_dir, "documents")
    return InterpolatedModel(docs, is_training).scores()


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    docs = read_corpus_table(spark, source_dir, "documents")
    tokenizer_path = vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    pieces = packing.tokenize_into_pieces(docs, tokenizer_path, PACKING_END_ID)
    digest = crc32("token_ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces, columns=["doc_id", "start", "length", digest, "doc_tokens"]
    )


def token_records(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token records, then read them back and summarize each record.

    Without an ``output_dir``, the files last only as long as the Spark application.
    """
    folder = output_dir or posixpath.join(
        get_application_folder(spark), uuid.uuid4().hex
    )
    docs = read_corpus_table(spark, source_dir, "documents")
    tokenizer_path = vocabulary_path(RECORD_VOCABULARY, tokenizer_dir)
    records.write_records(docs, folder, tokenizer_path, RECORD_END_ID)
    digest = crc32("token_ids").alias("ids_crc32")
    return records.read_records(spark, folder).select(
        "doc_id", "start", "n_tokens", digest
    )


def license_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locate license family mentions in each document and list all licenses matched in its text."""
    matches_df = find_licenses(read_corpus_table(spark, source_dir, "documents"))
    family_spans = F.filter("spans", lambda span: span["template"] < len(FAMILY_NAMES))
    return matches_df.withColumn("names", family_spans).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(names)) AS n_base",
        "array_min(names.first_word) AS first_word",
        "array_max(names.first_word) AS last_word",
        "array_join(array_sort(array_distinct(names.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(spans.label)), ',') AS labels",
        "ifnull(array_max(spans.score), 0D) AS score",
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, source_dir, "documents")
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page using the explicit rules, falling back to host reputation.

    Pages are joined to labels on the document id at the end of the URL path. A page counts as good
    if its document is labelled high quality and non-toxic.
    """
    pages = read_corpus_table(spark, source_dir, "pages").select("page_id", "url")
    labels = read_corpus_table(spark, source_dir, "labels")
    is_good = expr("every(quality = 1 AND toxic = 0) AS is_good")
    doc_id = regexp_extract(urls.extract_path(), r"/(\d+)(?:\.html|/)?\z", 1).try_cast(
        "long"
    )
    labelled_df = Lookup(labels.groupBy("doc_id").agg(is_good), "doc_id").attach(
        pages, doc_id
    )
    return classify_urls(pages, labelled_df, URL_RULES).drop("url")
