"""Publish the marts as plain Parquet tables for consumers that do not use the store API.

    <store>/published/<mart>/part-*.parquet

Each mart has a stable path that contains only current files. All outdated marts are fully written
to staging directories before being renamed into place, so an interrupted build or copy does not
affect readers. A mart is briefly unavailable between its two renames, but is never partially
visible.
"""

from __future__ import annotations

import json
import posixpath
import uuid

from kickstand.concurrency import map_concurrently
from kickstand.plans.warehouse import MARTS
from kickstand.storage import files
from kickstand.storage.store import Store

# Parquet readers ignore files whose names start with an underscore.
_VERSION_FILE = "_version.json"


def get_published_path(store: Store, mart: str) -> str:
    """Return the directory from which external tools read a mart."""
    return store.path("published", mart)


def publish(store: Store) -> list[str]:
    """Publish the marts that changed since they were last published, and return their names.

    Superseded versions are moved to ``_retired`` in the store.
    """
    spark, run_id = store.spark, uuid.uuid4().hex
    versions = {mart: json.dumps(store.folders(mart)) for mart in MARTS}
    outdated = [
        mart for mart in MARTS if _read_published_version(store, mart) != versions[mart]
    ]

    def stage_mart(mart: str) -> str:
        staging_path = store.path("_drafts", f"{mart}-{run_id}")
        store.read(mart).write.parquet(staging_path)
        files.create_text(
            spark, posixpath.join(staging_path, _VERSION_FILE), versions[mart]
        )
        return staging_path

    for mart, staging_path in zip(
        outdated, map_concurrently(spark, stage_mart, outdated)
    ):
        if files.exists(spark, get_published_path(store, mart)):
            files.move(
                spark,
                get_published_path(store, mart),
                store.path("_retired", f"{mart}-{run_id}"),
            )
        files.move(spark, staging_path, get_published_path(store, mart))
    return outdated


def _read_published_version(store: Store, mart: str) -> str | None:
    path = posixpath.join(get_published_path(store, mart), _VERSION_FILE)
    return (
        files.read_text(store.spark, path) if files.exists(store.spark, path) else None
    )
