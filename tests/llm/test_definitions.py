"""Test the text queries against their reference SQL, for the columns expressible in SQL."""

from __future__ import annotations

import zlib

import duckdb
import pytest

from kickstand.llm import definitions, queries
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, write_corpus

QUERY_DEFINITIONS = {
    queries.quality_rule_verdicts: definitions.TEXT_MEASURES,
    queries.language_model_scores: definitions.UNIGRAM_SCORES,
    queries.license_findings: definitions.LICENSE_FAMILY_NAMES,
    queries.url_verdicts: definitions.URL_RULE_MATCHES,
}

# Synthetic URLs covering edge cases in parsing and rule matching.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http://com/",
        "http://a.com",
        "http://a.com?x=/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/1",
        "http://m.www.example.com/en/",
        "http://example.com/EN/",
    ),
    *(
        "http://notexample.com/en/2",
        "http://example.com/en",
        "http://example.com:80/en/",
    ),
    *(
        "x://a.net/fr/b://c.com/",
        "http://a.net#/es/",
        "http://É.net/es/\n?q",
        "http://a.com./",
    ),
]


@pytest.fixture
def odd_corpus(tmp_path):
    license_names = "MIT license, mit\nLICENSE; submit license. GNU General-Public_License apache license"
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (100, license_names),
        (101, "mit licenses general public"),
        (102, "a a a a b"),
    ]
    return write_corpus(
        tmp_path, documents=docs, pages=enumerate(EDGE_CASE_URLS), labels=[(1, None, 0)]
    )


@pytest.fixture
def empty_corpus(tmp_path):
    return write_corpus(tmp_path)


@pytest.mark.parametrize("source", ["sample_dir", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", QUERY_DEFINITIONS)
def test_query_matches_reference_sql(request, spark, query, source):
    source_dir = request.getfixturevalue(source)
    conn = duckdb.connect()
    conn.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    for name in ("documents", "pages"):
        conn.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{source_dir}/{name}.parquet'"
        )
    expected = conn.sql(QUERY_DEFINITIONS[query])
    result_df = query(spark, source_dir)

    expected_types = [
        str(dtype).lower().replace("varchar", "string") for dtype in expected.types
    ]
    assert result_df.dtypes[: len(expected_types)] == list(
        zip(expected.columns, expected_types)
    )
    assert_same_rows(result_df.select(expected.columns), expected.fetchall())
