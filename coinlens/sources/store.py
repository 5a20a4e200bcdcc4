"""Named result collections in a store.

A store is a Spark data source format plus its location: ``parquet`` or
``json`` under a folder, or a document database connector such as
``mongodb`` (``location`` is then the database name and ``options`` hold the
connection settings). Batch reports replace a collection whole; live queries
append micro-batches to one. In a folder, a replaced collection keeps its earlier
runs, since someone may still be reading them; remove old ones when none is.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from .versions import exists, new_version, newest_version

FILE_FORMATS = ("parquet", "json", "orc")


@dataclass(frozen=True)
class ResultStore:
    location: str
    format: str = "parquet"
    options: dict = field(default_factory=dict)

    def _target(self, name: str) -> dict:
        if self.format in FILE_FORMATS:
            return {"path": f"{self.location.rstrip('/')}/{name}"}
        return {"database": self.location, "collection": name}


def collection_overwrite(df: DataFrame, store: ResultStore, name: str) -> str | None:
    """Replace the named collection whole with ``df``. Returns the folder of the
    new version, if the store is one."""
    target = store._target(name)
    if "path" in target:
        version = new_version(target["path"])
        df.write.format(store.format).options(**store.options).save(version)
        return version
    df.write.format(store.format).mode("overwrite").options(**store.options).options(**target).save()
    return None


def collection_scan(spark: SparkSession, store: ResultStore, name: str,
                    schema: StructType) -> DataFrame:
    """Read a collection with a declared schema; a missing or empty
    collection gives zero rows of that schema instead of an error."""
    target = store._target(name)
    if "path" in target:
        target["path"] = newest_version(spark, target["path"]) or target["path"]
        if not exists(spark, target["path"]):
            return spark.createDataFrame([], schema)
    df = (spark.read.format(store.format).schema(schema).options(**store.options)
          .options(**target).load())
    return df.select(*schema.fieldNames())


def collection_append(stream: DataFrame, store: ResultStore, name: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append each micro-batch of ``stream`` to the collection. The file sink
    is exactly-once through its commit log; offsets and state live in
    ``checkpoint``. Returns the running query without blocking."""
    writer = (stream.writeStream.format(store.format).outputMode("append")
              .options(**store.options).options(**store._target(name))
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
