"""Live comparison that follows baseline refreshes.

A running stream must not read a baseline folder that is being overwritten.
Each baseline run is therefore published as a new version folder
(``version=<n>``) and never changed; every micro-batch resolves the newest
version inside ``foreachBatch`` and joins against it. Each batch's output is
written to its own ``batch_id=<id>`` folder with overwrite, so a batch that
is replayed after a failure replaces its earlier output instead of
duplicating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.ticks import decode_ticks
from ..plans.live import MATCH_FIELDS
from .live import live_vs_baseline


def publish_baseline_version(baseline: DataFrame, versions_path: str, version: int) -> None:
    """Write one immutable baseline version."""
    (baseline.select(*schemas.BASELINE.fieldNames()).write.mode("overwrite")
     .parquet(f"{versions_path.rstrip('/')}/version={version}"))


def newest_version(spark: SparkSession, versions_path: str) -> int:
    """The number of the newest published baseline version."""
    return spark.read.parquet(versions_path).agg(F.max("version")).first()[0]


def start_refreshing_comparison(spark: SparkSession, messages: DataFrame, versions_path: str,
                                sink_path: str, checkpoint: str, trigger: dict | None = None):
    """Start the live comparison over a message stream, joining each
    micro-batch with the newest baseline version. Output rows carry the
    version and run stamp of the baseline they were compared with."""

    def process(batch: DataFrame, batch_id: int) -> None:
        version = newest_version(spark, versions_path)
        baseline = spark.read.parquet(f"{versions_path.rstrip('/')}/version={version}")
        stamp = baseline.agg(F.max("date_time")).first()[0]
        matched = live_vs_baseline(decode_ticks(batch, keep=(), fields=MATCH_FIELDS), baseline)
        out = (matched.withColumn("baseline_version", F.lit(version))
               .withColumn("baseline_time", F.lit(stamp).cast("timestamp")))
        out.write.mode("overwrite").parquet(f"{sink_path.rstrip('/')}/batch_id={batch_id}")

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
