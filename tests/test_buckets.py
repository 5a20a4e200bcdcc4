"""Tables in buckets: work per coin reads them in place."""

from pyspark.sql import functions as F

from coinlens import tables
from coinlens.plans import trends
from coinlens.sources.buckets import open_buckets, write_buckets
from support import spark_rows
from test_plans import plan_text


def test_work_per_coin_needs_no_shuffle(spark, small_dir, tmp_path):
    own = spark.newSession()
    own.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    history = tables.read_table(own, small_dir, tables.PRICE_HISTORY)
    prices = trends.daily_prices(history, tables.coins(own, small_dir))
    stored = write_buckets(prices, "test_prices", str(tmp_path / "prices"), "id", 4)
    assert len(list((tmp_path / "prices").glob("*.parquet"))) == 4
    crossings = trends.trend_crossings(stored)
    means = stored.groupBy("id").agg(F.avg("price").alias("mean"))
    joined = stored.join(means, "id")
    assert "Exchange" in plan_text(trends.trend_crossings(prices))
    assert not any("Exchange" in plan_text(df) for df in (crossings, means, joined))
    assert spark_rows(crossings) == spark_rows(trends.trend_crossings(prices)) != []
    # Another application finds the same buckets by their folder.
    again = open_buckets(own, "id long, name string, date date, price double", "test_prices_again",
                         str(tmp_path / "prices"), "id", 4)
    assert "Exchange" not in plan_text(trends.trend_crossings(again))
    assert spark_rows(again) == spark_rows(stored)


def test_crossings_of_a_made_up_coin(spark):
    """A price that steps up, then down, with a missing day; short averages."""
    steps = [1, 1, 1, 1, 3, 3, 3, None, 1, 1, 1]
    rows = [(7, "A", i, float(p)) for i, p in enumerate(steps) if p]
    prices = spark.createDataFrame(rows, "id long, name string, n int, price double").selectExpr(
        "id", "name", "date_add(date'2020-01-01', n) as date", "price")
    got = sorted((r.date.day - 1, r.direction) for r in trends.trend_crossings(prices, 2, 4).collect())
    expected, before = [], None
    for i, price in enumerate(steps):
        mean = lambda days: (lambda known: sum(known) / len(known))([p for p in steps[max(i + 1 - days, 0):i + 1] if p])
        if price and i >= 3:
            above = mean(2) > mean(4)
            if before is not None and above != before:
                expected.append((i, "up" if above else "down"))
            before = above
    assert got == expected == [(4, "up"), (8, "down")]
    assert trends.trend_crossings(prices.where("false")).collect() == []
