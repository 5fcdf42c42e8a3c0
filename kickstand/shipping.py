"""Make this package importable in the executors' Python workers."""

from __future__ import annotations

import io
import posixpath
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from kickstand.storage import files
from kickstand.storage.scratch import get_application_folder

_PACKAGE = Path(__file__).parent

_shipped_applications: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package sources and distribute them to the executors, once per application.

    Does nothing if the package was imported from an archive, since ``--py-files`` already sent it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_applications or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(_PACKAGE.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(_PACKAGE.parent)), source.read_bytes()
                )
        path = posixpath.join(get_application_folder(spark), "kickstand-sources.zip")
        files.create_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, path))
        _shipped_applications.add(sc.applicationId)
