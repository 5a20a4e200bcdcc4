"""One alert for each stretch in which a coin's price moves strongly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.live import SWING_FIELDS
from . import live

ALERTS = "id string, started_at timestamp, ended_at timestamp, windows long, peak_pct double"
#: An alert is open as long as a later window could still belong to it.
_STORED = f"{ALERTS}, batch long, open boolean"


def joined_stretches(rows: DataFrame) -> DataFrame:
    """Put stretches of one id together if they overlap or touch."""
    order = Window.partitionBy("id").orderBy("started_at", "ended_at")
    apart = F.col("started_at") > F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
    return rows.withColumn("stretch", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "id", "stretch").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                             F.sum("windows").alias("windows"), F.max("peak_pct").alias("peak_pct")).drop("stretch")


def start_swing_alerts(messages: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None,
                       least_pct: float = 1.0) -> StreamingQuery:
    """Keep the alerts in ``folder`` up to date with the closed price-swing windows
    of a message stream. Resume with the same folder and checkpoint.

    Windows close in the order of their ends, so only the last alert of an id can
    still grow. A micro-batch writes those again under its own number, beside the
    alerts that it ended."""
    def process(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        hot = batch.where((F.col("price_change_pct") >= least_pct) & F.col("id").isNotNull()).groupBy(
            "id", F.col("window_start").alias("started_at"), F.col("window_end").alias("ended_at")).agg(
            F.lit(1).cast("long").alias("windows"), F.max("price_change_pct").alias("peak_pct"))
        if number:
            open_ = spark.read.schema(_STORED).parquet(f"{folder}/batch={number - 1}").where("open")
            hot = hot.unionByName(open_.select(*hot.columns))
        last = F.lead("started_at").over(Window.partitionBy("id").orderBy("started_at")).isNull()
        joined_stretches(hot).withColumn("open", last).write.mode("overwrite").partitionBy("open").parquet(
            f"{folder}/batch={number}")

    swings = live.price_swings(live.stream_ticks(messages, SWING_FIELDS))
    writer = swings.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def swing_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The stored alerts, those that still run as they stand."""
    rows = spark.read.schema(_STORED).parquet(folder)
    newest = rows.agg(F.max("batch")).first()[0]
    return rows.where(~F.col("open") | (F.col("batch") == F.lit(newest))).drop("batch", "open")
