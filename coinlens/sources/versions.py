"""Stored tables that are replaced without disturbing their readers.

Every run writes a folder of its own under the table's folder. Readers take the
newest one that is complete, so a result read earlier stays valid while a later
run replaces it, also from another application.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

PREFIX = "run-"
#: Spark leaves this file in a folder when a write is complete.
COMPLETE = "_SUCCESS"


def new_version(folder: str) -> str:
    """The path for the next run's output; later runs sort after earlier ones."""
    return f"{folder.rstrip('/')}/{PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def complete_version(spark: SparkSession, version: str) -> None:
    """Mark a version that consists of several tables as complete."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{version}/{COMPLETE}")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True).close()


def newest_version(spark: SparkSession, folder: str) -> str | None:
    """The newest complete version, or None."""
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place):
        return None
    names = sorted((x.getPath().getName() for x in files.listStatus(place) if x.isDirectory()), reverse=True)
    for name in names:
        if name.startswith(PREFIX) and files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}/{COMPLETE}")):
            return f"{folder.rstrip('/')}/{name}"
    return None


def exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)
