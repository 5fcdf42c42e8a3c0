"""Tests for lookup, ranking and running total operators, including skewed keys."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from kickstand.operators.columns import (
    prevent_filter_pushdown,
    fill_missing_labels,
    with_share,
)
from kickstand.operators.lookup import Lookup
from kickstand.operators.ranking import top_n, with_row_number, with_rank
from kickstand.operators.running import summarize_slices, with_next_time
from kickstand.operators.skew import BROADCAST_LIMIT_SETTING, prefilter_by_keys
from tests.builders import make_df
from tests.compare import assert_same_rows, physical_plan
from tests.settings import changed_settings


def run_sample_lookup(spark):
    key_expr = "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN string(id % 100) ELSE 'hot' END AS key"
    skewed_df = spark.range(6000, numPartitions=16).selectExpr(key_expr)
    lookup_df = make_df(
        spark, "key string, value int", [("hot", 1), ("7", 2), ("unused", 3), (None, 4)]
    )
    return Lookup(lookup_df, "key").attach(skewed_df, "key", prefix="found_")


def test_small_lookup_avoids_shuffle(spark):
    result = run_sample_lookup(spark)
    assert "hashpartitioning" not in physical_plan(result)
    assert Counter(row.found_value for row in result.collect()) == {
        1: 4000,
        2: 20,
        None: 1980,
    }


@pytest.mark.usefixtures("no_broadcasts", "many_partitions")
def test_large_lookup_spreads_hot_key_across_partitions(spark):
    rows = run_sample_lookup(spark).withColumn("task", spark_partition_id()).collect()
    assert Counter(row.found_value for row in rows) == {1: 4000, 2: 20, None: 1980}
    assert max(Counter(row.task for row in rows if row.key == "hot").values()) <= 2000


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_and_ranks_are_global_across_range_partitions(spark):
    rng = random.Random(1)
    scores = {
        f"s{i:03d}": rng.choice((5.0, 5.0, rng.randrange(10) / 2 + 3))
        for i in range(300)
    }
    df = make_df(spark, "id string, score double", list(scores.items()))

    sorted_ids = sorted(scores, key=lambda key: (-scores[key], key))
    numbered_df = with_row_number(df, [desc("score"), "id"], "n").select("n", "id")
    assert_same_rows(numbered_df, list(enumerate(sorted_ids, start=1)))

    expected_ranks = [
        (key, 1 + sum(other > score for other in scores.values()))
        for key, score in scores.items()
    ]
    assert_same_rows(
        with_rank(df, "score", "id", "n").select("id", "n"), expected_ranks
    )

    top_df = top_n(df, [desc("score"), "id"], 3, "n").select("n", "id")
    assert_same_rows(top_df, list(enumerate(sorted_ids[:3], start=1)))


def test_sliced_running_total_matches_cumulative_sum(spark):
    rng = random.Random(2)
    deltas = [rng.randint(-3, 3) for _ in range(100)]
    rows = [("a", i // 10, i, delta) for i, delta in enumerate(deltas)] + [
        ("b", 4, 40, -2)
    ]
    df = make_df(spark, "key string, slice int, step int, delta int", rows)
    slices = summarize_slices(df, ["key"], "step", high=F.max("level"))
    running_totals = list(accumulate(deltas))
    expected = [
        ("a", i, max(running_totals[10 * i : 10 * i + 10])) for i in range(10)
    ] + [("b", 4, -2)]
    assert_same_rows(slices.selectExpr("key", "slice", "opening + high"), expected)


def test_next_timestamp_is_found_within_a_day_and_across_date_gaps(spark):
    times = [
        datetime(2025, 5, day, hour)
        for day, hour in ((1, 0), (1, 9), (2, 0), (9, 5), (9, 6))
    ]
    df = make_df(
        spark,
        "key string, at timestamp_ntz",
        [("b", times[1]), *(("a", t) for t in times)],
    )
    expected = [
        ("b", times[1], None),
        *(("a", *pair) for pair in pairwise([*times, None])),
    ]
    assert_same_rows(with_next_time(df, ["key"], "at", "next_at"), expected)


def test_prevent_filter_pushdown_avoids_recomputing_column(spark):
    df = prevent_filter_pushdown(spark.range(10).selectExpr("cbrt(id) AS root"), "root")
    assert physical_plan(df.filter("root > 1 AND root < 2")).count("CBRT") == 1


def test_missing_labels_are_zero_filled_and_zero_total_gives_null_share(spark):
    counts = fill_missing_labels(
        make_df(spark, "label string, n bigint", []), "label", ["a", "b"]
    )
    assert_same_rows(with_share(counts, "n", "share"), [("a", 0, None), ("b", 0, None)])


def test_prefilter_prunes_rows_when_keys_exceed_broadcast_limit(spark):
    with changed_settings(spark, {BROADCAST_LIMIT_SETTING: "20000"}):
        filtered_df = prefilter_by_keys(spark.range(50_000), spark.range(0, 50_000, 50))
    retained_ids = {row.id for row in filtered_df.collect()}
    assert retained_ids >= set(range(0, 50_000, 50)) and 1000 < len(retained_ids) < 2000
    assert "BroadcastHashJoin" in physical_plan(filtered_df)
