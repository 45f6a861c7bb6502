"""Folder listings and markers on whatever storage a path names (local, HDFS, object store)."""

from __future__ import annotations

import threading
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# A local folder, unlike a cluster's storage, looks for an existing file before it renames.
_publishing = threading.Lock()


def _open(spark: SparkSession, path: str):
    context = spark.sparkContext
    handle = context._jvm.org.apache.hadoop.fs.Path(path)
    return handle, handle.getFileSystem(context._jsc.hadoopConfiguration())


def children(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and time of change (milliseconds) of a folder's entries; none if it is missing."""
    handle, storage = _open(spark, path)
    if not storage.exists(handle):
        return []
    return [(s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in storage.listStatus(handle)]


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths that match a glob pattern, in order of their names."""
    handle, storage = _open(spark, pattern)
    return sorted(s.getPath().toString() for s in (storage.globStatus(handle) or []))


def make_folder(spark: SparkSession, path: str) -> None:
    handle, storage = _open(spark, path)
    storage.mkdirs(handle)


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; its appearance is a single step for every reader."""
    handle, storage = _open(spark, path)
    storage.create(handle, True).close()


def exists(spark: SparkSession, path: str) -> bool:
    handle, storage = _open(spark, path)
    return storage.exists(handle)


def read_text(spark: SparkSession, path: str) -> str:
    """A small file's text."""
    handle, storage = _open(spark, path)
    stream = storage.open(handle)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file that is complete as soon as it appears; False if ``path`` is taken."""
    draft, storage = _open(spark, f"{path}.{uuid4().hex}.draft")
    stream = storage.create(draft, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    context = spark.sparkContext
    hadoop = context._jvm.org.apache.hadoop.fs
    keep_existing = context._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    target = hadoop.Path(path)
    files = hadoop.FileContext.getFileContext(storage.getUri(), context._jsc.hadoopConfiguration())
    try:
        with _publishing:
            files.rename(draft, target, keep_existing)
    except Py4JJavaError:
        storage.delete(draft, False)
        if storage.exists(target):
            return False
        raise
    return True
