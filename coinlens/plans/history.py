"""History reports: the mean-price baseline, traded volume, and checks of the
history and coin inputs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (EXCLUDED_FRAGMENTS, deviation_pct, eligible_name, exclusion_reason, round_half_up,
                                 stamp_run_time, zero_if_null)
from ..operators.filters import filter_year, project_columns
from ..operators.joins import join_history_coins

# Default year of the monthly volume report: the first year of the data set.
DEFAULT_YEAR = 2013


def named_history(history: DataFrame, coins: DataFrame) -> DataFrame:
    """History joined to coin names: one row per matching pair, no filter."""
    joined = join_history_coins(history, coins)
    return project_columns(joined, {"coin_id": "id", "name": "name", "date": "date",
                                    "price": "price", "circulating_supply": "circulating_supply",
                                    "volume_24h": "volume_24h"})


def mean_prices(history: DataFrame, coins: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """All-time unweighted mean price per (id, name), stamped with one run time.

    History is reduced to (sum, count) per coin before the join, so only one
    row per coin meets the coin table. A coin listed twice under one id and
    name gets the same mean as the row-level join would give."""
    per_coin = (history.where(F.col("coin_id").isNotNull())
                .groupBy("coin_id")
                .agg(F.sum("price").alias("_sum"), F.count("price").alias("_n")))
    named = per_coin.join(coins.select(F.col("id").alias("coin_id"), "name").distinct(),
                          "coin_id", "inner")
    means = named.select(F.col("coin_id").alias("id"), "name",
                         F.try_divide(F.col("_sum"), F.col("_n")).alias("average_price"))
    return stamp_run_time(means, at)


def eligible_volume_rows(history: DataFrame, coins: DataFrame,
                         exclude: Iterable[str] = EXCLUDED_FRAGMENTS) -> DataFrame:
    eligible = coins.select(F.col("id").alias("coin_id"), "name").where(eligible_name("name", exclude))
    return (history.select("coin_id", "date", "volume_24h").join(eligible, "coin_id", "inner")
            .select("date", zero_if_null("volume_24h").alias("volume")))


def daily_volume(history: DataFrame, coins: DataFrame) -> DataFrame:
    """Traded volume per date over eligible coins, NULL as 0."""
    return eligible_volume_rows(history, coins).groupBy("date").agg(F.sum("volume").alias("volume"))


def volume_by_month(history: DataFrame, coins: DataFrame, year: int = DEFAULT_YEAR,
                    exclude: Iterable[str] = EXCLUDED_FRAGMENTS) -> DataFrame:
    """Monthly volume of one year (rounded to 2 places) beside the mean of the
    rounded months that have data. The year is a pushed-down date range; the
    whole-frame window runs over at most 12 rows."""
    rows = eligible_volume_rows(filter_year(history, year), coins, exclude)
    months = rows.groupBy(F.month("date").alias("month")).agg(
        round_half_up(F.sum("volume"), 2).alias("monthly_volume"))
    return months.withColumn(
        "yearly_avg", round_half_up(F.avg("monthly_volume").over(Window.partitionBy()), 2))


def volume_by_year_month(history: DataFrame, coins: DataFrame) -> DataFrame:
    """The monthly volume report for every year at once."""
    rows = eligible_volume_rows(history, coins)
    months = rows.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        round_half_up(F.sum("volume"), 2).alias("monthly_volume"))
    return months.withColumn(
        "yearly_avg", round_half_up(F.avg("monthly_volume").over(Window.partitionBy("year")), 2))


def history_deviation_from_mean(history: DataFrame, coins: DataFrame) -> DataFrame:
    """Each joined history row's deviation from its coin's all-time mean.

    The baseline is one row per coin, joined back on the coin id; Spark
    broadcasts it while it is small and shuffles otherwise."""
    baseline = mean_prices(history, coins).select(F.col("id").alias("coin_id"), "average_price")
    rows = join_history_coins(history.select("coin_id", "date", "price"), coins)
    joined = rows.join(baseline, "coin_id", "inner")
    return (joined.where(F.col("price").isNotNull() & F.col("average_price").isNotNull())
            .select(F.col("coin_id").alias("id"), "name", "date", "price", "average_price",
                    deviation_pct("price", "average_price").alias("deviation_pct")))


def series_coverage(history: DataFrame, coins: DataFrame) -> DataFrame:
    """Rows, distinct days, first and last day and missing days per coin."""
    per_coin = (history.where(F.col("coin_id").isNotNull()).groupBy("coin_id")
                .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("date").alias("days"),
                     F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    joined = per_coin.join(coins.select(F.col("id").alias("coin_id"), "name"), "coin_id")
    return joined.select(
        F.col("coin_id").alias("id"), "name", "rows", "days", "first_date", "last_date",
        (F.datediff("last_date", "first_date") + 1 - F.col("days")).cast("long").alias("gap_days"))


def orphan_history(history: DataFrame, coins: DataFrame) -> DataFrame:
    """History coin ids that match no listed coin, with their row counts and
    date span. Aggregated per coin id before the anti join."""
    per_coin = (history.where(F.col("coin_id").isNotNull()).groupBy("coin_id")
                .agg(F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
                     F.max("date").alias("last_date")))
    return per_coin.join(coins.select(F.col("id").alias("coin_id")), "coin_id", "left_anti")


def excluded_coins(coins: DataFrame) -> DataFrame:
    """Listed coins the report eligibility rule drops, with the reason."""
    return (coins.select("id", "name", exclusion_reason("name").alias("reason"))
            .where(F.col("reason").isNotNull()))


def namesake_coins(coins: DataFrame) -> DataFrame:
    """Lower-cased names (untrimmed) held by two or more distinct ids."""
    keyed = coins.where(F.col("name").isNotNull()).select(F.lower("name").alias("name_key"), "id")
    grouped = keyed.groupBy("name_key").agg(F.count_distinct("id").alias("coins"),
                                            F.min("id").alias("smallest_id"))
    return grouped.where(F.col("coins") >= 2)


def history_key_violations(history: DataFrame) -> DataFrame:
    """(coin_id, date) pairs with more than one row: copies, and the number of
    distinct (price, supply, volume) triples (NULL equals NULL)."""
    rows = history.where(F.col("coin_id").isNotNull())
    # Grouping treats NULL as a value and normalises -0.0 and NaN, so a
    # struct of the three measures compares as the rule asks.
    triple = F.struct("price", "circulating_supply", "volume_24h")
    per_triple = rows.groupBy("coin_id", "date", triple.alias("_t")).agg(
        F.count(F.lit(1)).alias("_n"))
    per_pair = per_triple.groupBy("coin_id", "date").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("variants"))
    return per_pair.where(F.col("copies") > 1)


def history_latest_rows(history: DataFrame) -> DataFrame:
    """One row per (coin_id, date): the latest written, ties broken by the
    largest price, supply, volume and source (NULL lowest).

    ``max_by`` over a struct of the ordering columns is a partial aggregate,
    so a pair with many copies is reduced before the shuffle instead of being
    ranked in one window partition."""
    cols = ["date", "coin_id", "price", "circulating_supply", "volume_24h", "source",
            "last_updated"]
    order = F.struct(*[F.struct(F.col(c).isNotNull(), F.col(c)) for c in
                       ("last_updated", "price", "circulating_supply", "volume_24h", "source")])
    rows = history.where(F.col("coin_id").isNotNull())
    best = rows.groupBy("coin_id", "date").agg(
        F.max_by(F.struct(*cols), order).alias("_row"))
    return best.select(*[F.col("_row")[c].alias(c) for c in cols])


def approx_median_price(history: DataFrame, coins: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Each coin's median daily price within a rank error of 1/accuracy,
    from a mergeable quantile sketch (partial aggregate, no full sort)."""
    per_coin = (history.where(F.col("coin_id").isNotNull() & F.col("price").isNotNull())
                .groupBy("coin_id")
                .agg(F.percentile_approx("price", 0.5, accuracy).alias("median_price")))
    joined = per_coin.join(coins.select(F.col("id").alias("coin_id"), "name"), "coin_id")
    return joined.select(F.col("coin_id").alias("id"), "name", "median_price")


def coin_daily_returns(history: DataFrame, coins: DataFrame) -> DataFrame:
    """Day-over-day price change of every listed coin.

    History is first reduced to one row per (coin, day), the latest written
    (``history_latest_rows``), so restatements and repeats do not create
    zero-length steps. Each row is paired with the coin's previous day in
    that history: prev_date, prev_price, the gap in days and
    return_pct = round((price - prev_price) / prev_price * 100, 4), NULL
    when either price is NULL or the previous price is 0. The window runs per
    coin over at most one row per day."""
    latest = history_latest_rows(history).select("coin_id", "date", "price")
    named = latest.join(coins.select(F.col("id").alias("coin_id"), "name"), "coin_id")
    previous = Window.partitionBy("coin_id").orderBy("date")
    paired = (named.withColumn("prev_date", F.lag("date").over(previous))
              .withColumn("prev_price", F.lag("price").over(previous)))
    return paired.select(
        F.col("coin_id").alias("id"), "name", "date", "price", "prev_date", "prev_price",
        F.datediff("date", "prev_date").alias("gap_days"),
        deviation_pct("price", "prev_price", 4).alias("return_pct"))
