"""Capture physical plans and shuffle metrics for all Spark jobs run by a block of code."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.compare import physical_plan
from tests.settings import changed_settings


@dataclass
class ExecutionMetrics:
    """The physical plan of each Parquet write and collect, plus total shuffle write bytes."""

    plans: list[str] = field(default_factory=list)
    shuffled_bytes: int = 0

    def scans_of(self, path: str) -> int:
        lines = (line for plan in self.plans for line in plan.splitlines())
        return sum("FileScan parquet" in line and path in line for line in lines)


@contextmanager
def recorded_work(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    metrics = ExecutionMetrics()
    df_class = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_collect = df_class.collect

    def spy_write(writer, *args):
        metrics.plans.append(physical_plan(writer._df))
        return original_write(writer, *args)

    def spy_collect(df):
        metrics.plans.append(physical_plan(df))
        return original_collect(df)

    def get_total_shuffle_bytes():
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).head().totalShuffleWrite()

    untruncated_paths_conf = changed_settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    )
    with pytest.MonkeyPatch.context() as patch, untruncated_paths_conf:
        patch.setattr(DataFrameWriter, "parquet", spy_write)
        patch.setattr(df_class, "collect", spy_collect)
        baseline_bytes = get_total_shuffle_bytes()
        yield metrics
        metrics.shuffled_bytes = get_total_shuffle_bytes() - baseline_bytes
