"""Operators written for hot keys give the same rows as their plain forms.
All rows are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from coinlens import schemas
from coinlens.operators.joins import salted_equi_join
from coinlens.plans import history as hist
from coinlens.operators.series import rank_by_value_counts, rank_within
from coinlens.plans import market
from coinlens.plans.live import late_ticks
from support import spark_rows


def test_salted_join_equals_plain_join(spark):
    big = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("key"),
        (F.col("id") % 7).alias("v"))
    small = spark.createDataFrame([("HOT", 1.0), ("K1", 2.0), ("k2", 3.0), ("K1", 4.0), (None, 5.0)],
                                  "name string, w double")
    salted = salted_equi_join(big, small, F.lower("key"), F.lower("name"), salts=8)
    plain = big.join(small, F.lower(big.key) == F.lower(small.name))
    assert spark_rows(salted.select("key", "v", "name", "w")) == spark_rows(
        plain.select("key", "v", "name", "w"))


def test_hot_coin_day_with_many_copies(spark):
    day = dt.date(2020, 1, 1)
    rows = [(day, 1, 1.0, 1.0, 1.0, "daily-close", dt.datetime(2020, 1, 2))] * 3000
    rows += [(day, 1, 2.0, 1.0, 1.0, "restatement", dt.datetime(2020, 3, 1)),
             (day, 1, 3.0, None, 1.0, "backfill", None), (day, 2, 5.0, 1.0, 1.0, "x", None)]
    history = spark.createDataFrame(rows, "date date, coin_id bigint, price double, "
                                    "circulating_supply double, volume_24h double, "
                                    "source string, last_updated timestamp")
    latest = {r.coin_id: (r.price, r.source) for r in hist.history_latest_rows(history).collect()}
    assert latest == {1: (2.0, "restatement"), 2: (5.0, "x")}
    violations = hist.history_key_violations(history.select(*schemas.HISTORY.fieldNames())).collect()
    assert [(r.coin_id, r.copies, r.variants) for r in violations] == [(1, 3002, 3)]


def test_repeated_rows_downsample_like_numbered_rows(spark):
    day = dt.date(2020, 1, 1)
    coins = spark.createDataFrame([(1, "Hot"), (2, "Cold")], schemas.COINS)
    rows = [(day + dt.timedelta(days=i % 40), 1, 1.0, 10.0, 1.0) for i in range(4000)]
    rows += [(day + dt.timedelta(days=i), 2, 2.0, 1.0, 1.0) for i in range(40)]
    history = spark.createDataFrame(rows, schemas.HISTORY)
    end = day + dt.timedelta(days=39)
    got = market.cap_trends(history, coins, day, end, n=2, budget=20)
    c, span = 4000, 39
    target = round(20 / 2 * c / span)
    stride = max(round(c / target), 1)
    expected_hot = len(range(0, c, stride))
    counts = {r.name: r["count"] for r in got.groupBy("name").count().collect()}
    assert counts["Hot"] == expected_hot


def test_busy_day_is_ranked_in_ranges(spark):
    rows = spark.range(20_000).select(
        F.lit(dt.date(2020, 1, 1)).alias("day"),
        F.when(F.col("id") % 3 > 0, (F.col("id") * 7919 % 10_007).cast("double")).otherwise(0.0).alias("mc"))
    assert spark_rows(rank_by_value_counts(rows, "day", "mc")) == spark_rows(rank_within(rows, "day", "mc"))


def test_busy_minute_of_ticks(spark):
    start = dt.datetime(2026, 1, 1)
    ticks = [(i % 3, i, start + dt.timedelta(microseconds=i * 7919 % 40_000 * 500), f"c{i % 5}",
              start + dt.timedelta(seconds=i * 31 % 600)) for i in range(4000)]
    received = spark.createDataFrame(
        ticks, "partition int, offset long, received timestamp, id string, event_time timestamp")
    expected, latest = [], None
    for partition, offset, _, _, event in sorted(ticks, key=lambda t: (t[2], t[0], t[1])):
        if latest and event < latest - dt.timedelta(minutes=1):
            expected.append((partition, offset, (latest - event).total_seconds()))
        latest = max(latest or event, event)
    got = late_ticks(received).select("partition", "offset", "lateness_seconds")
    assert sorted(map(tuple, got.collect())) == sorted(expected)
