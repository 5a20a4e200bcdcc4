"""Where running queries keep what they remember."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: State with several values a key needs the RocksDB store. A batch then saves what
#: it changed, not the whole state.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def managed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside use ``STATE_STORE``; the session's own settings are
    put back afterwards, as a query keeps those that it started with."""
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class OwnFolders:
    """Removes folders that this object was told of, but for the last ones.

    It is for what a query writes in every micro-batch and soon no longer needs.
    Folders of an earlier run are never touched."""

    def __init__(self, spark: SparkSession, keep: int):
        self.spark, self.keep, self.made = spark, keep, []

    def add(self, path: str) -> None:
        if path in self.made:
            return
        self.made.append(path)
        while len(self.made) > self.keep:
            place = self.spark._jvm.org.apache.hadoop.fs.Path(self.made.pop(0))
            place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True)
