"""Publishing the batch reports together from one shared read."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import ResultStore, collection_overwrite, collection_scan
from . import history as hist
from . import market


def refresh_reports(spark: SparkSession, history: DataFrame, coins: DataFrame,
                    store: ResultStore, start=market.DEFAULT_START, end=market.DEFAULT_END,
                    n: int = market.DEFAULT_TOP_N, year: int = hist.DEFAULT_YEAR,
                    at: dt.datetime | None = None) -> DataFrame:
    """Replace the mean-price, trend, share, race and monthly-volume
    collections from one read of the inputs.

    The five used history columns are read once and persisted (memory, then
    disk) before any report starts; the reports are then written as concurrent
    jobs of the session.
    Returns one row per collection with its stored row count."""
    shared = history.select("date", "coin_id", "price", "circulating_supply", "volume_24h") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    reports = {
        "average_prices": hist.mean_prices(shared, coins, at),
        "top_coins_trends": market.cap_trends(shared, coins, start, end, n),
        "market_cap_share": market.market_share(shared, coins, start, end, n),
        "coin_race": market.rank_race(shared, coins, start, end, n),
        "monthly_volume_for_year": hist.volume_by_month(shared, coins, year),
    }
    try:
        shared.count()
        with ThreadPoolExecutor(max_workers=len(reports)) as pool:
            futures = [pool.submit(collection_overwrite, df, store, name)
                       for name, df in reports.items()]
            for f in futures:
                f.result()
    finally:
        shared.unpersist()
    counts = [collection_scan(spark, store, name, df.schema)
              .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("collection"), "rows")
              for name, df in reports.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def publish_reports_for_range(spark: SparkSession, history: DataFrame, coins: DataFrame, store: ResultStore,
                              start, end, n: int, year: int) -> DataFrame:
    """Replace the trend, share, race and monthly-volume collections with those
    of the caller's range, and return what is then stored: a row per value with
    ``collection``, ``date``, ``series`` and ``value``."""
    month = F.make_date(F.lit(year), F.col("month"), F.lit(1))
    reports = {
        "top_coins_trends": (market.cap_trends(history, coins, start, end, n), F.col("date"), {"name": "mc"}),
        "market_cap_share": (market.market_share(history, coins, start, end, n), F.col("date"), {"label": "Percentage"}),
        "coin_race": (market.rank_race(history, coins, start, end, n), F.col("date"), {"name": "rank"}),
        "monthly_volume_for_year": (hist.volume_by_month(history, coins, year), month,
                                    {"'monthly_volume'": "monthly_volume", "'yearly_avg'": "yearly_avg"}),
    }
    parts = []
    for name, (report, date, values) in reports.items():
        collection_overwrite(report, store, name)
        stored = collection_scan(spark, store, name, report.schema)
        parts += [stored.select(F.lit(name).alias("collection"), date.alias("date"), F.expr(series).alias("series"),
                                F.col(value).cast("double").alias("value")) for series, value in values.items()]
    return reduce(DataFrame.unionByName, parts)
