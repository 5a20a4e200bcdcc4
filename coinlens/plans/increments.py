"""Stored results that follow new deliveries of history without a full run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import eligible_name, market_cap, stamp_run_time, zero_if_null
from ..sources.parts import current_parts, read_parts, replace_parts
from ..sources.store import ResultStore, collection_overwrite, collection_scan
from ..sources.versions import complete_version, new_version, newest_version
from .history import history_latest_rows

DAILY_TOTALS = "daily_totals"
MEASURES = ("price", "circulating_supply", "volume_24h")


def update_mean_prices(delivery: DataFrame, coins: DataFrame, state: str, at: dt.datetime | None = None) -> DataFrame:
    """The all-time mean price of each coin after a delivery of new history.

    The folder ``state`` keeps the sum and number of each coin's prices, and a
    digest of every delivery, which is added only once. So neither older history
    nor an earlier result is read. Beside the columns of the baseline there are
    ``prices``, their number, and ``new_prices``, how many this delivery had."""
    spark = delivery.sparkSession
    version, before = new_version(state), newest_version(spark, state)
    # The digest doesn't depend on the order of rows, and repeated rows count.
    code = F.xxhash64(*sorted(delivery.columns))
    own = delivery.groupBy("coin_id").agg(
        F.sum("price").alias("total"), F.count("price").alias("prices"), F.count("*").alias("rows"),
        F.bit_xor(code).alias("mixed"), F.sum(F.pmod(code, F.lit(1 << 31)).cast("decimal(20,0)")).alias("summed"))
    own.write.parquet(f"{version}/delivery")
    own = spark.read.parquet(f"{version}/delivery")
    digest = own.agg(F.concat_ws(":", F.sum("rows"), F.bit_xor("mixed"), F.sum("summed")).alias("digest"))

    sums = own.where("coin_id is not null").select("coin_id", "total", "prices")
    deliveries = digest
    if before:
        known = spark.read.parquet(f"{before}/deliveries")
        earlier = spark.read.parquet(f"{before}/sums")
        repeated = not known.join(digest, "digest").isEmpty()
        sums = earlier if repeated else earlier.unionByName(sums)
        deliveries = known if repeated else known.unionByName(digest)
    sums.groupBy("coin_id").agg(F.sum("total").alias("total"), F.sum("prices").alias("prices")).write.parquet(f"{version}/sums")
    deliveries.write.parquet(f"{version}/deliveries")
    complete_version(spark, version)

    new = own.select("coin_id", F.col("prices").alias("new_prices"))
    rows = spark.read.parquet(f"{version}/sums").join(new, "coin_id", "left").join(
        coins.select(F.col("id").alias("coin_id"), "name"), "coin_id")
    return stamp_run_time(rows.select(
        F.col("coin_id").alias("id"), "name", F.try_divide("total", "prices").alias("average_price"), "prices",
        F.coalesce("new_prices", F.lit(0)).alias("new_prices")), at)


def refresh_changed_days(delivery: DataFrame, coins: DataFrame, folder: str, store: ResultStore) -> DataFrame:
    """Bring the stored daily market totals up to date after a delivery of new
    and restated history, and return the days that changed with their old and new
    totals.

    ``folder`` keeps the latest-written row of each coin and day, in months. Only
    the months in the delivery are read and replaced, and only the totals of days
    on which an eligible coin's values differ are computed again."""
    spark = delivery.sparkSession
    month = F.date_format("date", "yyyy-MM")
    months = [row.month for row in delivery.select(month.alias("month")).distinct().collect()]
    run = 1 + max((int(path.split("/run=")[1].split("/")[0]) for path in current_parts(spark, folder, "month").values()), default=-1)
    new = history_latest_rows(delivery)
    old = read_parts(spark, folder, "month", new.schema, months)
    replace_parts(history_latest_rows(old.unionByName(new)).withColumn("month", month), folder, "month", run)
    eligible = coins.where(eligible_name("name")).select(F.col("id").alias("coin_id"))
    now = read_parts(spark, folder, "month", new.schema, months).join(eligible, "coin_id", "left_semi")

    before = old.select("coin_id", "date", F.struct(*MEASURES).alias("old"))
    changed = now.join(before, ["coin_id", "date"], "left").where(~F.col("old").eqNullSafe(F.struct(*MEASURES)))
    days = changed.groupBy("date").agg(F.count("*").alias("changed_coins"))
    totals = now.join(days, "date").groupBy("date", "changed_coins").agg(
        F.sum(zero_if_null(market_cap("price", "circulating_supply"))).alias("market_cap"),
        F.sum(zero_if_null("volume_24h")).alias("volume"))
    stored = collection_scan(spark, store, DAILY_TOTALS, totals.drop("changed_coins").schema)
    changes = totals.join(stored.select("date", F.col("market_cap").alias("old_market_cap"), F.col("volume").alias("old_volume")),
                          "date", "left").select("date", "changed_coins", "old_market_cap", "market_cap", "old_volume", "volume")
    collection_overwrite(changes, store, "changed_days")
    changes = collection_scan(spark, store, "changed_days", changes.schema)
    kept = stored.join(changes, "date", "left_anti")
    collection_overwrite(kept.unionByName(changes.select(*stored.columns)), store, DAILY_TOTALS)
    return changes
