"""Split trips by date for evaluation, and save trained models and their holdout metrics."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from typing import TypeVar

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kickstand.storage.files import ManagedFolder
from kickstand.storage.store import Store, materialize_with_partitions, replace

log = logging.getLogger(__name__)

Trained = TypeVar("Trained", bound=Model)


@dataclass(frozen=True)
class Split:
    """A training set, a holdout set and the holdout dates."""

    training: DataFrame
    held_out: DataFrame
    held_out_dates: list[date]


def split_by_date(df: DataFrame, n_held_out: int) -> Split:
    """Hold out the rows with the latest ``n_held_out`` values of ``trip_date``."""
    df, dates = materialize_with_partitions(df, "trip_date")
    is_held_out = col("trip_date").isin(dates[-n_held_out:])
    return Split(df.filter(~is_held_out), df.filter(is_held_out), dates[-n_held_out:])


def save_model(store: Store, name: str, model: Trained) -> tuple[Trained, str]:
    """Save a new model version, keeping earlier ones. Return the reloaded model and its path."""
    path = ManagedFolder(store.spark, store.path("_models"), name).path
    model.save(path)
    return type(model).load(path), path


def report_metrics(
    store: Store, name: str, metrics: DataFrame, model_path: str | None
) -> None:
    """Save and log one row of holdout metrics, recording the model path in the commit note."""
    table = f"{name}_quality"
    store.commit(replace(table, metrics), note={"model": model_path})
    log.info("%s: %s", table, store.read(table).first().asDict())
