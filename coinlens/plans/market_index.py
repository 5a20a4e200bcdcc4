"""One index of the largest coins, and how many coins are traded at all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import eligible_name
from .history import history_latest_rows

#: Registers of a day's distinct-count sketch, as a power of two: the standard
#: error of an estimate is 0.8 percent.
SKETCH_BITS = 14
ACTIVE_RANGES = (7, 30, 365)


def market_index(history: DataFrame, coins: DataFrame, n: int = 30) -> DataFrame:
    """The daily level of an index of the ``n`` largest coins, 1000 on day one.

    The coins are chosen anew each month, by market cap on the last day before
    it. A day's step compares today's prices with yesterday's at yesterday's
    supply, over the coins with a row on both days, so joining or leaving coins
    and new supply don't move the index. ``members`` counts those coins."""
    eligible = coins.select(F.col("id").alias("coin_id"), "name").where(eligible_name("name"))
    sound = " and ".join(f"{c} > 0 and {c} < double('infinity')" for c in ("price", "circulating_supply"))
    rows = history_latest_rows(history).where(sound).join(eligible, "coin_id", "left_semi").select(
        "coin_id", "date", "price", "circulating_supply")

    # One row per day, so that a single window can hold them.
    in_order = Window.orderBy("date")
    month = Window.partitionBy("month").orderBy("date")
    calendar = rows.select("date").distinct().withColumn("before", F.lag("date").over(in_order))
    calendar = calendar.withColumn("month", F.trunc("date", "month")).withColumn(
        "chosen_on", F.first(F.coalesce("before", "date")).over(month)).drop("month")

    largest = Window.partitionBy("date").orderBy(F.desc(F.col("price") * F.col("circulating_supply")), "coin_id")
    members = (rows.join(calendar.select(F.col("chosen_on").alias("date")).distinct(), "date", "left_semi")
               .withColumn("place", F.row_number().over(largest)).where(F.col("place") <= n)
               .select(F.col("date").alias("chosen_on"), "coin_id"))
    today = rows.join(calendar, "date").join(members, ["chosen_on", "coin_id"]).select("coin_id", "date", "before", "price")
    yesterday = rows.select("coin_id", F.col("date").alias("before"), F.col("price").alias("old_price"), "circulating_supply")
    steps = today.join(yesterday, ["coin_id", "before"]).groupBy("date").agg(
        (F.sum(F.col("price") * F.col("circulating_supply")) /
         F.sum(F.col("old_price") * F.col("circulating_supply"))).alias("step"), F.count("*").cast("int").alias("members"))
    level = F.lit(1000.0) * F.exp(F.sum(F.coalesce(F.log("step"), F.lit(0.0))).over(in_order))
    return calendar.join(steps, "date", "left").select("date", level.alias("level"), F.coalesce("members", F.lit(0)).alias("members"))


def daily_coin_sketches(history: DataFrame) -> DataFrame:
    """For each day of the history, a sketch of the coins that were traded on it.
    It has the same size however many coins there are, and can be merged."""
    traded = F.col("coin_id").isNotNull() & (F.col("volume_24h") > 0) & (F.col("volume_24h") < float("inf"))
    return history.groupBy("date").agg(F.hll_sketch_agg(F.when(traded, F.col("coin_id")), F.lit(SKETCH_BITS)).alias("coins"))


def _merged(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def active_coins_over_time(sketches: DataFrame, ranges: tuple[int, ...] = ACTIVE_RANGES) -> DataFrame:
    """Estimated distinct coins traded in the days up to each day, from the days'
    sketches alone.

    Merging a sketch twice changes nothing, so any range is covered by two ranges
    of a power of two of days, and those grow by doubling. The window holds one
    row per calendar day."""
    in_order = Window.orderBy("date")
    ends = sketches.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    days = ends.select(F.explode(F.sequence("first", "last")).alias("date")).join(
        sketches.select("date", "coins", F.lit(True).alias("known")), "date", "left")
    power = 0
    for length in sorted(ranges):
        while 2 << power <= length:
            days = days.withColumn("coins", _merged(F.col("coins"), F.lag("coins", 1 << power).over(in_order)))
            power += 1
        rest = length - (1 << power)
        whole = _merged(F.col("coins"), F.lag("coins", rest).over(in_order)) if rest else F.col("coins")
        days = days.withColumn(f"coins_{length}d", F.hll_sketch_estimate(whole))
    return days.where("known").select("date", *(f"coins_{length}d" for length in ranges))
