"""Daily price series of single coins: filled gaps, and charts that keep their
shape."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .history import history_latest_rows
from .market import DEFAULT_CHART_POINTS


def _listed_rows(history: DataFrame, coins: DataFrame) -> DataFrame:
    """The latest-written row of each day of each listed coin."""
    return history_latest_rows(history).join(coins.select(F.col("id").alias("coin_id")), "coin_id", "left_semi")


def complete_history(history: DataFrame, coins: DataFrame) -> DataFrame:
    """One row for every day from a coin's first to its last.

    Missing prices and supplies are carried on from the latest earlier day that
    has one, each on its own; missing volume is 0. ``price_age_days`` says how old
    the price is. Windows hold one row per day of one coin, and each row then
    fills the gap behind it."""
    days = Window.partitionBy("coin_id").orderBy("date")
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)
    priced = F.when(F.col("price").isNotNull(), F.struct("price", "date"))
    rows = _listed_rows(history, coins).select(
        "coin_id", F.col("date").alias("own"), "volume_24h", F.last(priced, True).over(so_far).alias("priced"),
        F.last("circulating_supply", True).over(so_far).alias("circulating_supply"),
        F.coalesce(F.date_sub(F.lead("date").over(days), 1), "date").alias("until"))
    rows = rows.withColumn("date", F.explode(F.sequence("own", "until")))
    volume = F.when(F.col("date") == F.col("own"), F.col("volume_24h"))
    return rows.select("date", "coin_id", "priced.price", "circulating_supply",
                       F.coalesce(volume, F.lit(0.0)).alias("volume_24h"),
                       F.datediff("date", "priced.date").alias("price_age_days"))


def largest_triangles(days: np.ndarray, prices: np.ndarray, points: int) -> np.ndarray:
    """The positions of ``points`` values that keep the shape of a longer series.

    Between the first and the last, equal buckets give one value each: the one
    that spans the largest triangle with the value kept before it and the mean of
    the next bucket."""
    inner = points - 2
    edges = 1 + np.arange(inner + 1) * (len(days) - 2) // inner
    kept = [0]
    for bucket in range(inner):
        own = slice(edges[bucket], edges[bucket + 1])
        after = slice(edges[bucket + 1], edges[bucket + 2]) if bucket < inner - 1 else slice(-1, None)
        day, price = days[after].mean(), prices[after].mean()
        last = kept[-1]
        areas = np.abs((days[last] - day) * (prices[own] - prices[last]) - (days[last] - days[own]) * (price - prices[last]))
        kept.append(edges[bucket] + int(areas.argmax()))
    return np.array([*kept, len(days) - 1])


def price_chart_shape(history: DataFrame, coins: DataFrame, points: int = DEFAULT_CHART_POINTS) -> DataFrame:
    """Each coin's price series in up to ``points`` rows that keep its shape (see
    ``largest_triangles``), so that a spike of one day survives.

    Each choice depends on the one before, so a series is one group in Python; it
    has one row per day."""
    if points < 3:
        raise ValueError("a chart needs at least 3 points")
    rows = _listed_rows(history, coins).select("coin_id", "date", "price").where(
        "price > double('-infinity') and price < double('infinity')")

    def shape(series: pd.DataFrame) -> pd.DataFrame:
        if len(series) <= points:
            return series
        series = series.sort_values("date")
        days = pd.to_datetime(series["date"]).to_numpy().astype("datetime64[D]").astype(float)
        return series.iloc[largest_triangles(days, series["price"].to_numpy(), points)]

    return rows.groupBy("coin_id").applyInPandas(shape, rows.schema)
