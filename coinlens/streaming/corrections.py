"""Price swings that stay right when ticks arrive late.

Every micro-batch adds its ticks to the stored windows that they fall into. A
window's lowest and highest price and its counts can be put together from parts,
so no tick is kept, however long a window may still be corrected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import market_cap, range_pct
from ..functions.ticks import decode_ticks
from ..plans.live import SWING_FIELDS, SWING_SLIDE, SWING_WINDOW, WATERMARK_DELAY, with_latest_before
from ..schemas import CORRECTED_WINDOW
from ..sources.parts import current_parts, read_parts, replace_parts

#: Windows are stored in parts by the hour in which they start.
PART = "hour"
KEY = ("id", "name", "window_start", "window_end")


def _together(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY).agg(
        F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"),
        F.max("peak_supply").alias("peak_supply"), F.sum("late_ticks").alias("late_ticks"),
        F.max("last_tick").alias("last_tick"))


def _last_tick(spark: SparkSession, folder: str, before: int | None = None):
    """The latest event time so far, which is in the last hour's part."""
    last = max(current_parts(spark, folder, PART, before), key=int, default=None)
    return last and read_parts(spark, folder, PART, CORRECTED_WINDOW, [last], before).agg(F.max("last_tick")).first()[0]


def start_corrected_swings(messages: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None,
                           size: str = SWING_WINDOW, slide: str = SWING_SLIDE, delay: str = WATERMARK_DELAY) -> StreamingQuery:
    """Keep the windows in ``folder`` up to date with a message stream. Resume
    with the same folder and checkpoint."""
    def process(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        reached = F.lit(_last_tick(spark, folder, number)).cast("timestamp")
        ticks = decode_ticks(batch.withColumnRenamed("timestamp", "received"),
                             keep=("received", "partition", "offset"), fields=SWING_FIELDS).where("event_time is not null")
        ticks = with_latest_before(ticks).withColumn(
            "watermark", F.greatest("latest_before", reached) - F.expr(f"interval {delay}"))
        late = F.coalesce(F.col("watermark") >= F.col("window.end"), F.lit(False)).cast("long")
        new = _together(ticks.withColumn("window", F.window("event_time", size, slide)).select(
            "id", "name", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            F.col("current_price").alias("min_price"), F.col("current_price").alias("max_price"),
            F.col("circulating_supply").alias("peak_supply"), late.alias("late_ticks"), F.col("event_time").alias("last_tick")))
        hour = F.floor(F.unix_micros("window_start") / F.lit(3_600_000_000))
        new = new.withColumn(PART, hour).persist()
        try:
            hours = [str(row[0]) for row in new.select(PART).distinct().collect()]
            if hours:
                old = read_parts(spark, folder, PART, CORRECTED_WINDOW, hours, number)
                rows = _together(old.unionByName(new.drop(PART)))
                replace_parts(rows.withColumn(PART, hour), folder, PART, number)
        finally:
            new.unpersist()

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def corrected_swings(spark: SparkSession, folder: str, delay: str = WATERMARK_DELAY) -> DataFrame:
    """The published windows: those that end ``delay`` or more before the latest
    tick. ``late_ticks`` counts a window's ticks that came after it was published."""
    reached = F.lit(_last_tick(spark, folder)).cast("timestamp")
    rows = read_parts(spark, folder, PART, CORRECTED_WINDOW).where(F.col("window_end") <= reached - F.expr(f"interval {delay}"))
    return rows.select(*KEY, "min_price", "max_price", range_pct("min_price", "max_price").alias("price_change_pct"),
                       market_cap("max_price", "peak_supply").alias("market_cap"), "late_ticks")
