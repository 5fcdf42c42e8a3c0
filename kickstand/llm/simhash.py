"""Near-duplicate document detection using 64-bit SimHash (Charikar, 2002)."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, min_by, struct, xxhash64
from xxhash import xxh64_intdigest

from kickstand.llm.hamming import find_spanning_edges
from kickstand.llm.pigeonhole import N_BITS, to_bit_matrix
from kickstand.llm.texts import map_texts, text_bytes
from kickstand.operators.components import connected_components
from kickstand.operators.lookup import Lookup
from kickstand.storage.scratch import materialize

_SEED = 42
# Small enough that the per-bit counts of a batch cannot overflow 16-bit counters.
_SHINGLES_PER_STEP = 50_000


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash fingerprint of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes, counting repeated shingles.
    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(N_BITS, np.int64)
    for offset in range(0, len(hashes), _SHINGLES_PER_STEP):
        bit_counts += to_bit_matrix(hashes[offset : offset + _SHINGLES_PER_STEP]).sum(
            axis=0, dtype=np.uint16
        )
    majority_bits = np.packbits(2 * bit_counts > len(hashes), bitorder="little")
    return int.from_bytes(majority_bits.tobytes(), "little", signed=True)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, with the fingerprint as a long.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. Null and empty texts have fingerprint 0 and are matched like any other text.
    Identical fingerprints are deduplicated for the search.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    representatives = members.groupBy("group").agg(
        F.min("doc_id").alias("leader"), count("*").alias("n")
    )
    return (
        Lookup(representatives.filter("n > 1"), "group")
        .attach(members, "group")
        .select(
            "doc_id", "fingerprint", coalesce("leader", "doc_id").alias("component_id")
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the
    text, and arbitrarily among rows with the same id and text.
    """
    members = _assign_groups(
        docs, shingle_words, max_distance, _row_key().alias("identity")
    )
    sort_key = struct(col("doc_id").isNull(), "identity")
    representatives = members.groupBy("group").agg(
        min_by("identity", sort_key).alias("keeper"), count("*").alias("n")
    )
    dedup_lookup = Lookup(
        Lookup(representatives.filter("n > 1"), "group")
        .attach(members, "group")
        .filter("keeper IS NOT NULL")
        .groupBy("identity")
        .agg(expr("any(identity = keeper) AS stays"), count("*").alias("n"))
        .filter("NOT stays OR n > 1"),
        "identity",
    )
    keyed_rows = docs.select(struct("*").alias("row"), _row_key().alias("identity"))
    flagged_rows = dedup_lookup.attach(keyed_rows, "identity")
    deduplicated = flagged_rows.filter("stays IS NULL")
    if not dedup_lookup.table.filter("stays").isEmpty():
        deduplicated = deduplicated.union(
            flagged_rows.filter("stays").dropDuplicates(["identity"])
        )
    return deduplicated.select("row.*")


def _row_key() -> Column:
    return struct("doc_id", xxhash64(text_bytes()).alias("text_hash"))


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, *extra_columns: Column
) -> DataFrame:
    """Return each row's id, fingerprint and ``group`` (a representative fingerprint)."""
    fingerprint = map_texts(
        partial(simhash, shingle_words=shingle_words), "long", text_bytes()
    )
    members = materialize(
        docs.select("doc_id", fingerprint.alias("fingerprint"), *extra_columns)
    )
    edges = find_spanning_edges(members, max_distance).selectExpr(
        "string(src)", "string(dst)"
    )
    # Materialize first, or each task would hold two Python workers: for edges and for components.
    components = connected_components(materialize(edges))
    return (
        Lookup(components.selectExpr("bigint(node)", "bigint(component)"), "node")
        .attach(members, "fingerprint")
        .select(*members.columns, coalesce("component", "fingerprint").alias("group"))
    )
