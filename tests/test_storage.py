"""Test that table commits are atomic and that scratch tables use shared storage."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from kickstand.storage import scratch
from kickstand.storage.store import Store, append, replace, replace_partitions
from tests.builders import make_df
from tests.compare import assert_same_rows, physical_plan

MONDAY = date(2025, 5, 5)
TUESDAY = date(2025, 5, 6)


def create_daily_df(spark, *rows):
    return make_df(spark, "day date, n int", rows)


def test_reopened_store_has_tables_and_notes_from_latest_commit(spark, store):
    store.commit(replace("t", create_daily_df(spark, (MONDAY, 1))), note="first")
    store.commit(
        append("t", create_daily_df(spark, (None, 2))),
        replace("u", create_daily_df(spark)),
        note={"batch": 2},
    )
    reopened = Store(spark, store.root)
    assert_same_rows(reopened.read("t"), [(MONDAY, 1), (None, 2)])
    assert reopened.read("u").dtypes == [("day", "date"), ("n", "int")]
    assert reopened.note("t") == {"batch": 2}


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_compaction_merges_folders_and_preserves_rows_and_notes(
    spark, store, partition_by
):
    n_folders = []
    for n in range(6):
        store.commit(
            append("t", create_daily_df(spark, (MONDAY, n)), partition_by), note=n
        )
        store.compact("t", fan_in=2)
        n_folders.append(len(store.folders("t")))
    assert n_folders == [1, 1, 2, 2, 2, 2]
    assert store.note("t") == 5
    assert_same_rows(store.read("t"), [(MONDAY, n) for n in range(6)])


def test_reading_missing_table_raises_without_fallback_schema(store):
    with pytest.raises(LookupError, match="no table t"):
        store.read("t")
    assert store.read("t", empty="n int").collect() == []


def test_replace_partitions_overwrites_only_listed_partitions(spark, store):
    store.save("t", create_daily_df(spark, (MONDAY, 1), (TUESDAY, 2), (None, 3)), "day")
    monday_files = store.read("t", [MONDAY]).inputFiles()
    store.commit(
        replace_partitions(
            "t", create_daily_df(spark, (TUESDAY, 4)), "day", [TUESDAY, None]
        )
    )
    assert_same_rows(store.read("t"), [(MONDAY, 1), (TUESDAY, 4)])
    assert store.read("t", [MONDAY]).inputFiles() == monday_files
    assert "PartitionFilters: [isnotnull(day" in physical_plan(
        store.read("t").filter("day = '2025-05-05'")
    )


def test_reader_keeps_snapshot_when_table_is_overwritten(spark, store):
    snapshot_df = store.save("t", create_daily_df(spark, (MONDAY, 1)))
    assert_same_rows(
        store.save("t", snapshot_df.selectExpr("day", "n + 1 AS n")), [(MONDAY, 2)]
    )
    assert_same_rows(snapshot_df, [(MONDAY, 1)])


def test_unused_paths_are_not_referenced_by_current_snapshot(spark, store):
    store.save("t", create_daily_df(spark, (MONDAY, 1)), "day")
    store.save("t", create_daily_df(spark, (MONDAY, 2), (TUESDAY, 3)), "day")
    store.commit(
        replace_partitions("t", create_daily_df(spark, (MONDAY, 4)), "day", [MONDAY])
    )
    store.write(replace("t", create_daily_df(spark, (MONDAY, 5)), "day"))
    unused_paths = store.unused_paths("t")
    assert len(unused_paths) == 2
    assert not any(
        path in file for path in unused_paths for file in store.read("t").inputFiles()
    )
    assert_same_rows(store.read("t"), [(MONDAY, 4), (TUESDAY, 3)])


def test_commit_is_atomic_when_one_write_fails(spark, store):
    store.save("t", create_daily_df(spark, (MONDAY, 1)))
    with pytest.raises(PySparkException):
        store.commit(
            replace("t", create_daily_df(spark)),
            replace("u", spark.range(1).selectExpr("1 / id")),
        )
    reopened = Store(spark, store.root)
    assert_same_rows(reopened.read("t"), [(MONDAY, 1)])
    assert "u" not in reopened


def test_stale_writer_cannot_commit(spark, store):
    Store(spark, store.root).save("t", create_daily_df(spark, (MONDAY, 1)))
    with pytest.raises(FileExistsError):
        store.save("t", create_daily_df(spark))


def test_scratch_scope_removes_only_its_own_tables(spark):
    def materialize_and_get_first_file(df):
        return Path(urlparse(scratch.materialize(df).inputFiles()[0]).path)

    unscoped_file = materialize_and_get_first_file(spark.range(1))
    with scratch.scratch_scope(spark):
        scoped_file = materialize_and_get_first_file(spark.range(1))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_and_uses_configured_shared_folder(master):
    session = MagicMock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf = {scratch.SHARED_FOLDER_SETTING: "hdfs://shared/tmp"}
    assert scratch.create_scratch_folder(session, "table").path.startswith(
        "hdfs://shared/tmp/"
    )
    session.conf = {}
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.create_scratch_folder(session, "table")
