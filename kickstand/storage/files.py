"""File operations missing from Spark's API, for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves without the Hadoop configuration."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    create_bytes(spark, path, text.encode())


def create_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing to a temporary path and renaming it."""
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if ``target`` already exists."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


class ManagedFolder:
    """A uniquely named folder. These are the only paths that this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._path = posixpath.join(parent, f"{label}-{uuid.uuid4().hex}")
        self._file_system, self._location = _get_filesystem_and_path(spark, self._path)

    @property
    def path(self) -> str:
        """The folder's path. The folder is created on first write."""
        return self._path

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._file_system.delete(self._location, True)
