"""Batch analytics of the tick topic: decoding, quarantine, replays, late
arrivals, a coin catalogue, approximate statistics and windowed swings over
the whole history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import fold_case, market_cap, range_pct
from ..functions.ticks import decode_ticks

# Tick fields each live query reads.
SWING_FIELDS = ("timestamp", "id", "name", "current_price", "circulating_supply")
RATE_FIELDS = ("timestamp",)
RANGE_FIELDS = ("timestamp", "id", "name", "current_price")
MATCH_FIELDS = ("id", "name", "current_price", "circulating_supply", "total_volume")

# Sliding windows of the price-swing queries and the allowed lateness.
SWING_WINDOW = "5 minutes"
SWING_SLIDE = "1 minute"
WATERMARK_DELAY = "1 minute"


def decoded_ticks(messages: DataFrame) -> DataFrame:
    """One typed tick per message with its partition and offset."""
    return decode_ticks(messages)


def tick_quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot take part in live analytics, with the first
    failing check: invalid_json, missing_id, bad_timestamp."""
    decoded = decode_ticks(messages, keep=("partition", "offset", "value"),
                           fields=("timestamp", "id"), valid="_object")
    reason = (F.when(~F.col("_object"), F.lit("invalid_json"))
              .when(F.col("id").isNull(), F.lit("missing_id"))
              .when(F.col("event_time").isNull(), F.lit("bad_timestamp")))
    return (decoded.select("partition", "offset", reason.alias("reason"),
                           F.make_valid_utf8(F.col("value").cast("string")).alias("raw_value"))
            .where(F.col("reason").isNotNull()))


def replayed_messages(messages: DataFrame) -> DataFrame:
    """Groups of two or more messages with byte-identical key and value."""
    grouped = messages.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))
    return (grouped.where(F.col("copies") >= 2)
            .select(F.col("key").cast("string").alias("slug"),
                    F.col("value").cast("string").alias("value_text"),
                    "copies", "first_offset", "last_offset"))


def received_ticks(messages: DataFrame) -> DataFrame:
    """Decoded ticks with an event time, keyed by their receive order
    (``received`` broker time, partition, offset)."""
    received = messages.withColumnRenamed("timestamp", "received")
    ticks = decode_ticks(received, keep=("partition", "offset", "received"),
                         fields=("timestamp", "id"))
    return (ticks.where(F.col("event_time").isNotNull())
            .select("partition", "offset", "received", "id", "event_time"))


def late_tick_report(messages: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """Ticks whose event time is more than ``delay_seconds`` behind the
    largest event time of all messages received strictly before them (by
    broker time, partition, offset)."""
    return late_ticks(received_ticks(messages), delay_seconds)


# Lengths of the periods that with_latest_before compares, in microseconds.
_SECOND, _HOUR = 1_000_000, 3_600_000_000


def with_latest_before(ticks: DataFrame) -> DataFrame:
    """Add to each tick the largest event time of all received before it, by
    broker time (``received``), partition and offset, as ``latest_before``.

    No window holds the whole feed or a busy minute. The result is the largest of
    three: over the earlier ticks of the tick's second, the earlier seconds of its
    hour, and the earlier hours. Ticks are shuffled once, by second; the seconds'
    maxima are taken from structs of all columns so that both uses read that
    shuffle."""
    # Never NULL, or the joins below would add filters that keep Spark from
    # sharing the shuffle.
    start = lambda time, length: F.coalesce(F.floor(time / F.lit(length)) * F.lit(length), F.lit(0))
    columns = [c for c in ticks.columns if c != "event_time"]
    ticks = ticks.withColumn("_second", start(F.unix_micros("received"), _SECOND)).repartition("_second")

    def before(group: list[str], *order: str) -> Window:
        return Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    seconds = ticks.groupBy("_second").agg(F.max(F.struct("event_time", *columns))["event_time"].alias("_max"))
    seconds = seconds.withColumn("_hour", start(F.col("_second"), _HOUR))
    hours = seconds.groupBy("_hour").agg(F.max("_max").alias("_max")).select(
        "_hour", F.max("_max").over(before([], "_hour")).alias("_hours"))
    seconds = seconds.withColumn("_seconds", F.max("_max").over(before(["_hour"], "_second"))).join(hours, "_hour").select(
        "_second", F.greatest("_seconds", "_hours").alias("_earlier"))
    own = F.max("event_time").over(before(["_second"], "received", "partition", "offset"))
    return ticks.withColumn("_own", own).join(seconds, "_second").select(
        "event_time", *columns, F.greatest("_own", "_earlier").alias("latest_before"))


def late_ticks(ticks: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """The late-tick rule over ``received_ticks`` rows."""
    latest = F.col("latest_before")
    late = with_latest_before(ticks).where(
        F.col("event_time") < latest - F.make_dt_interval(secs=F.lit(delay_seconds)))
    return late.select("partition", "offset", "id", "event_time",
                       ((F.unix_micros(latest) - F.unix_micros("event_time")) / 1e6).alias("lateness_seconds"))


def live_coin_catalog(messages: DataFrame) -> DataFrame:
    """Per live coin: distinct names, ticks, first and last tick, and the
    price of its latest tick with a price (ties to the larger price)."""
    ticks = decode_ticks(messages, keep=(),
                         fields=("timestamp", "id", "name", "current_price")).where(
        F.col("id").isNotNull() & F.col("event_time").isNotNull())
    priced = F.when(F.col("current_price").isNotNull(),
                    F.struct("event_time", "current_price"))
    return ticks.groupBy("id").agg(
        F.count_distinct("name").alias("names"), F.count(F.lit(1)).alias("ticks"),
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.max(priced)["current_price"].alias("last_price"))


def unmatched_live_coins(messages: DataFrame, baseline: DataFrame) -> DataFrame:
    """Live ids whose lower-cased form matches no baseline name with a known
    mean. Ticks are counted per id before the anti join."""
    ticks = decode_ticks(messages, keep=(), fields=("id", "name")).where(F.col("id").isNotNull())
    per_id = ticks.groupBy("id").agg(F.count(F.lit(1)).alias("ticks"),
                                     F.min("name").alias("sample_name"))
    names = (baseline.where(F.col("average_price").isNotNull())
             .select(fold_case("name").alias("_key")).distinct())
    return (per_id.withColumn("_key", fold_case("id"))
            .join(names, "_key", "left_anti").select("id", "ticks", "sample_name"))


def approx_distinct_live_coins(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct coins per UTC hour (HyperLogLog++, mergeable)."""
    ticks = decode_ticks(messages, keep=(), fields=("timestamp", "id")).where(
        F.col("id").isNotNull() & F.col("event_time").isNotNull())
    hourly = ticks.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.approx_count_distinct("id", rsd).alias("coins"))
    return hourly.select(F.col("w.start").alias("window_start"), "coins")


def approx_live_price_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated 5th, 50th and 95th percentile live price per coin."""
    ticks = decode_ticks(messages, keep=(), fields=("id", "current_price")).where(
        F.col("id").isNotNull() & F.col("current_price").isNotNull())
    q = ticks.groupBy("id").agg(
        F.percentile_approx("current_price", [0.05, 0.5, 0.95], accuracy).alias("q"))
    return q.select("id", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p95"))


def price_swings(ticks: DataFrame, size: str = SWING_WINDOW, slide: str = SWING_SLIDE,
                 watermark: str | None = WATERMARK_DELAY) -> DataFrame:
    """Price range and peak market cap per (id, name, sliding window).

    Works on a batch or a streaming DataFrame of decoded ticks. With a
    watermark on a stream, append mode emits each window once, when its end
    is at or before the watermark; ticks without an event time join no
    window."""
    if watermark:
        ticks = ticks.withWatermark("event_time", watermark)
    grouped = ticks.groupBy("id", "name", F.window("event_time", size, slide).alias("window")).agg(
        F.min("current_price").alias("min_price"), F.max("current_price").alias("max_price"),
        F.max("circulating_supply").alias("_peak_supply"))
    return grouped.select(
        "id", "name", F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"), "min_price", "max_price",
        range_pct("min_price", "max_price").alias("price_change_pct"),
        market_cap("max_price", "_peak_supply").alias("market_cap"))


def ticks_behind(ticks: DataFrame, watermark: dt.datetime, size: str = SWING_WINDOW,
                 slide: str = SWING_SLIDE) -> DataFrame:
    """How many ticks come after windows of theirs were closed by a watermark:
    ``late`` ones miss at least one window, and ``lost`` ones miss all. ``size``
    is a multiple of ``slide``."""
    step = F.window("event_time", slide)
    rows = ticks.where(F.col("event_time").isNotNull()).select(
        step["end"].alias("first_end"), (step["start"] + F.expr(f"interval {size}")).alias("last_end"))
    closed = lambda end: F.count_if(F.col(end) <= F.lit(watermark).cast("timestamp"))
    return rows.agg(closed("first_end").alias("late"), closed("last_end").alias("lost"))


def price_swings_batch(messages: DataFrame) -> DataFrame:
    """Sliding-window swings over the whole tick history, with no watermark:
    every window holding a tick with an event time."""
    return price_swings(decode_ticks(messages, keep=(), fields=SWING_FIELDS), watermark=None)


def top_swings_per_window(swings: DataFrame, n: int = 5) -> DataFrame:
    """The n largest price swings of each window (by pct desc, id, name)."""
    ranked = swings.where(F.col("price_change_pct").isNotNull()).withColumn(
        "position", F.row_number().over(
            Window.partitionBy("window_start").orderBy(
                F.col("price_change_pct").desc(), F.col("id").asc(), F.col("name").asc())))
    return ranked.where(F.col("position") <= n).select(
        "window_start", "position", "id", "name", "price_change_pct")


def tick_rate(ticks: DataFrame, size: str = SWING_WINDOW, slide: str = SWING_SLIDE,
              watermark: str | None = WATERMARK_DELAY) -> DataFrame:
    """Ticks of all coins per sliding window (partial counts absorb a hot
    coin and the single group per window)."""
    ticks = ticks.where(F.col("event_time").isNotNull())
    if watermark:
        ticks = ticks.withWatermark("event_time", watermark)
    counted = ticks.groupBy(F.window("event_time", size, slide).alias("window")).agg(
        F.count(F.lit(1)).alias("ticks"))
    return counted.select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "ticks")


def hourly_price_range(ticks: DataFrame, watermark: str | None = WATERMARK_DELAY) -> DataFrame:
    """Low and high price and tick count per coin in tumbling UTC hours."""
    if watermark:
        ticks = ticks.withWatermark("event_time", watermark)
    grouped = ticks.groupBy("id", "name", F.window("event_time", "1 hour").alias("window")).agg(
        F.min("current_price").alias("min_price"), F.max("current_price").alias("max_price"),
        F.count(F.lit(1)).alias("ticks"))
    return grouped.select("id", "name", F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "min_price", "max_price",
                          "ticks")
