"""Looking at files and folders in whatever store Spark reads them from."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def _store(path: str):
    """The file system that holds a location, local or remote, and the location as it names it."""
    context = SparkSession.active().sparkContext
    location = context._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(context._jsc.hadoopConfiguration()), location


def exists(path: str) -> bool:
    store, location = _store(path)
    return store.exists(location)


def is_file(path: str) -> bool:
    store, location = _store(path)
    return store.exists(location) and store.getFileStatus(location).isFile()


def has_data(path: str) -> bool:
    """Whether a location holds anything that is not a marker or work in progress."""
    store, location = _store(path)
    if not store.exists(location):
        return False
    return is_file(path) or any(not f.getPath().getName().startswith(("_", ".")) for f in store.listStatus(location))


def subfolders(path: str) -> list[str]:
    """Names of the folders at a location, sorted; none if it doesn't exist."""
    store, location = _store(path)
    if not store.exists(location):
        return []
    return sorted(f.getPath().getName() for f in store.listStatus(location) if f.isDirectory())


def finished(path: str) -> bool:
    """Whether a write to this location has ended."""
    return exists(os.path.join(path, "_SUCCESS"))
