"""Results that follow deliveries of history equal full runs. The few rows
written here are made up for the test."""

import datetime as dt

from coinlens import tables
from coinlens.jobs import batch
from coinlens.plans import history as hist
from coinlens.plans.increments import refresh_changed_days, update_mean_prices
from coinlens.sources.store import ResultStore, collection_scan
from support import spark_rows

HISTORY = ("date date, coin_id long, price double, circulating_supply double, volume_24h double, source string, "
           "last_updated timestamp")


def day(number):
    return dt.date(2021, 1, 30) + dt.timedelta(days=number)


def row(number, coin, price, written, supply=1.0):
    return day(number), coin, price, supply, 10.0, "x", dt.datetime(2021, 3, written)


def test_means_equal_a_full_run(spark, data_root):
    for folder in ("sf0.01", "odd"):
        path = f"{data_root}/{folder}"
        found = batch.update_mean_prices_job(spark, path)
        full = hist.mean_prices(tables.history(spark, path), tables.coins(spark, path))
        assert spark_rows(found.select("id", "name", "average_price")) == spark_rows(full.drop("date_time"))
        assert found.select("date_time").distinct().count() == 1
        new = tables.read_table(spark, path, "price_history").where(
            "last_updated >= timestamp'2021-01-01 00:00:00Z' and price is not null")
        expected = new.join(tables.coins(spark, path).withColumnRenamed("id", "coin_id"), "coin_id").count()
        assert found.selectExpr("sum(new_prices)").first()[0] == expected


def test_a_repeated_delivery_counts_once(spark, tmp_path):
    coins = spark.createDataFrame([(1, "A"), (2, None), (3, "C")], "id long, name string")
    first = spark.createDataFrame([row(0, 1, 2.0, 1), row(0, 1, 2.0, 1), row(0, 2, None, 1), row(0, None, 9.0, 1)], HISTORY)
    second = spark.createDataFrame([row(1, 1, 5.0, 2), row(0, 9, 5.0, 2)], HISTORY)
    state = str(tmp_path / "state")
    run = lambda delivery: sorted(map(tuple, update_mean_prices(delivery, coins, state).drop("date_time").collect()))
    assert run(first) == [(1, "A", 2.0, 2, 2), (2, None, None, 0, 0)]
    assert run(second) == run(second.repartition(3)) == [(1, "A", 3.0, 3, 1), (2, None, None, 0, 0)]


def test_only_changed_days_are_replaced(spark, tmp_path):
    coins = spark.createDataFrame([(1, "A"), (2, "B"), (3, "Innovative")], "id long, name string")
    store = ResultStore(str(tmp_path / "store"))
    deliver = lambda *rows: sorted(map(tuple, refresh_changed_days(
        spark.createDataFrame(rows, HISTORY), coins, str(tmp_path / "latest"), store).collect()))
    first = [row(0, 1, 2.0, 1), row(0, 2, 3.0, 1), row(2, 1, 4.0, 1), row(0, 3, 9.0, 1)]
    assert deliver(*first) == [(day(0), 2, None, 5.0, None, 20.0), (day(2), 1, None, 4.0, None, 10.0)]
    # A restatement, an older copy, a repeated row, a new month and an excluded coin.
    again = [row(0, 1, 7.0, 2), row(0, 2, 8.0, 0 + 1)[:6] + (None,), row(2, 1, 4.0, 1), row(40, 2, 1.0, 2), row(2, 3, 5.0, 2)]
    assert deliver(*again) == [(day(0), 1, 5.0, 10.0, 20.0, 20.0), (day(40), 1, None, 1.0, None, 10.0)]
    assert deliver(*again) == []
    totals = collection_scan(spark, store, "daily_totals", spark.createDataFrame(
        [], "date date, market_cap double, volume double").schema)
    assert sorted(map(tuple, totals.collect())) == [(day(0), 10.0, 20.0), (day(2), 4.0, 10.0), (day(40), 1.0, 10.0)]
