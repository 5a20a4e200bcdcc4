"""Trend signals from moving averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import deviation_pct
from .history import history_latest_rows, named_history

#: Days of the two moving averages.
FAST, SLOW = 50, 200


def daily_prices(history: DataFrame, coins: DataFrame) -> DataFrame:
    """One usable price per listed coin and day, from the latest written row."""
    rows = named_history(history_latest_rows(history), coins)
    return rows.where("price > 0 and price < double('infinity')").select("id", "name", "date", "price")


def trend_crossings(prices: DataFrame, fast: int = FAST, slow: int = SLOW) -> DataFrame:
    """The days on which a coin's mean price of the last ``fast`` days rises above
    that of the last ``slow`` days (``up``) or no longer lies above it (``down``).

    ``prices`` has one row per coin and day (``daily_prices``). Averages are over the
    prices of calendar days, so missing days count for nothing, and the first
    ``slow`` - 1 days of a coin only fill the longer one. ``gap_pct`` is how far the
    faster average lies from the slower one in percent. All windows are by coin and
    hold at most one row a day, so over a table in buckets by ``id`` nothing is
    shuffled."""
    coin = Window.partitionBy("id").orderBy("day")
    mean = lambda days: F.avg("price").over(coin.rangeBetween(1 - days, Window.currentRow))
    rows = prices.withColumn("day", F.unix_date("date")).select(
        "*", mean(fast).alias("fast_mean"), mean(slow).alias("slow_mean"), F.min("day").over(coin).alias("first"))
    rows = rows.where(F.col("day") - F.col("first") >= slow - 1).withColumn(
        "gap_pct", deviation_pct("fast_mean", "slow_mean", 4))
    above = F.col("gap_pct") > 0
    rows = rows.withColumn("before", F.lag(above).over(coin)).where(F.col("before") != above)
    return rows.select("id", "name", "date", "price", "fast_mean", "slow_mean", "gap_pct",
                       F.when(above, "up").otherwise("down").alias("direction"))
