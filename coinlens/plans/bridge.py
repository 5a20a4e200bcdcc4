"""Links between the live feed, which names coins by slug, and the history."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import deviation_pct
from ..functions.ticks import decode_ticks
from ..operators.as_of import join_run_in_force
from ..schemas import HISTORY
from .history import history_latest_rows


def name_slug(name: str | None) -> str | None:
    """A name without accents, in lower case, with a hyphen for every run of
    other characters than letters a-z and digits."""
    if name is None:
        return None
    plain = "".join(c for c in unicodedata.normalize("NFKD", name) if unicodedata.category(c) != "Mn")
    return re.sub("[^a-z0-9]+", "-", plain.lower()).strip("-") or None


def coin_crosswalk(messages: DataFrame, coins: DataFrame) -> DataFrame:
    """Every live id with the listed coins whose name gives that slug, and how
    many there are. Only the coin list goes through Python, since Spark has no
    function for Unicode decomposition."""
    def slugs(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for names in batches:
            yield names.map(name_slug)

    listed = coins.select(F.col("id").alias("coin_id"), "name",
                          F.pandas_udf(slugs, "string")("name").alias("slug")).where("slug is not null")
    live = decode_ticks(messages, keep=(), fields=("id",)).where("id is not null").distinct()
    counts = listed.groupBy("slug").agg(F.count("*").alias("coins"))
    return (live.withColumn("slug", F.lower("id")).join(listed, "slug").join(counts, "slug")
            .select("id", "coin_id", "name", "coins"))


def live_days_to_history(messages: DataFrame, coins: DataFrame) -> DataFrame:
    """One history row per coin and UTC day of the feed: the values of the last
    tick of that day. Ids that could be several coins are left out."""
    single = coin_crosswalk(messages, coins).where("coins = 1").select("id", "coin_id")
    ticks = decode_ticks(messages).where("id is not null and event_time is not null and current_price is not null")
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000)).cast("int"))
    last = (ticks.join(single, "id").groupBy(day.alias("date"), "coin_id").agg(F.max_by(
        F.struct("current_price", "circulating_supply", "total_volume"),
        F.struct("event_time", "offset", "partition")).alias("tick")))
    return last.select("date", "coin_id", F.col("tick.current_price").alias("price"),
                       "tick.circulating_supply", F.col("tick.total_volume").alias("volume_24h"))


def extended_history(history: DataFrame, days: DataFrame) -> DataFrame:
    """The history with new days, which replace rows of the same coin and day."""
    kept = history.select(*HISTORY.fieldNames()).join(days.select("coin_id", "date"), ["coin_id", "date"], "left_anti")
    return kept.select(*HISTORY.fieldNames()).unionByName(days)


def baseline_freshness(stored: DataFrame, history: DataFrame, coins: DataFrame) -> DataFrame:
    """For each coin with history, its newest day, the time of the newest stored
    baseline run if the coin is in it, and by how many days that run is older.

    ``stored`` may hold earlier runs, which are ignored."""
    current = stored.select("id", "date_time").join(
        stored.agg(F.max("date_time").alias("date_time")), "date_time").distinct()
    newest = history.where("coin_id is not null").groupBy(F.col("coin_id").alias("id")).agg(
        F.max("date").alias("newest_date"))
    day = F.floor(F.unix_micros("baseline_time") / F.lit(86_400_000_000))
    return (coins.select("id", "name").join(newest, "id")
            .join(current.withColumnRenamed("date_time", "baseline_time"), "id", "left")
            .select("id", "name", "newest_date", "baseline_time",
                    (F.unix_date("newest_date") - day).cast("int").alias("age_days")))


def prices_vs_baseline_in_force(stored: DataFrame, history: DataFrame, messages: DataFrame, coins: DataFrame) -> DataFrame:
    """Every daily and live price beside the mean of its coin in the baseline run
    that was in force when the price was seen.

    ``stored`` holds all runs. A daily price is seen when its day ends. Live ids
    are matched by slug, so coins of several words take part; ids that could be
    several coins do not."""
    midnight = F.timestamp_seconds((F.unix_date("date") + 1).cast("long") * 86_400)
    daily = history_latest_rows(history).select(F.lit("daily").alias("feed"), "coin_id", midnight.alias("seen_at"), "price")
    single = coin_crosswalk(messages, coins).where("coins = 1").select("id", "coin_id")
    ticks = decode_ticks(messages, keep=(), fields=("timestamp", "id", "current_price")).join(single, "id")
    live = ticks.select(F.lit("live").alias("feed"), "coin_id", F.col("event_time").alias("seen_at"),
                        F.col("current_price").alias("price"))
    prices = daily.unionByName(live).where("seen_at is not null and price is not null")
    means = stored.where("average_price is not null").select(
        F.col("id").alias("coin_id"), F.col("date_time").alias("baseline_time"), "average_price")
    runs = stored.select(F.col("date_time").alias("baseline_time"))
    return join_run_in_force(prices, runs, "seen_at", "baseline_time").join(means, ["coin_id", "baseline_time"]).select(
        "feed", "coin_id", "seen_at", "price", "baseline_time", "average_price",
        deviation_pct("price", "average_price").alias("deviation_pct"))
