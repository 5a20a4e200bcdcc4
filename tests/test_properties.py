"""Properties of the reports on the sample tables."""

import collections

from pyspark.sql import functions as F

from coinlens import tables
from coinlens.jobs import live
from coinlens.plans import live as plans
from coinlens.plans import market
from support import spark_rows


def inputs(spark, tables_dir):
    return tables.history(spark, tables_dir), tables.coins(spark, tables_dir)


def test_daily_shares_add_up_to_100(spark, small_dir):
    per_day = collections.defaultdict(float)
    for r in market.daily_cap_share(*inputs(spark, small_dir)).collect():
        per_day[r.date] += r.share_pct
    assert all(abs(total - 100) < 0.01 or total == 0 for total in per_day.values())
    per_day = collections.defaultdict(float)
    for r in market.market_share(*inputs(spark, small_dir)).collect():
        per_day[r.date] += r.Percentage
    assert all(abs(total - 100) < 0.001 or total == 0 for total in per_day.values())


def test_market_share_is_rectangular(spark, odd_dir):
    rows = market.market_share(*inputs(spark, odd_dir)).collect()
    dates = {r.date for r in rows}
    labels = {r.label for r in rows}
    assert len(rows) == len(dates) * len(labels) == len({(r.date, r.label) for r in rows})


def test_downsampling_keeps_each_series_first_point(spark, odd_dir):
    h, c = inputs(spark, odd_dir)
    kept = market.price_chart_points(h, c)
    rows = h.join(c.select(F.col("id").alias("coin_id")), "coin_id") \
        .where("date between '2013-04-28' and '2021-07-31'")
    first = rows.groupBy("coin_id").agg(F.min("date").alias("d")).collect()
    kept_first = {(r.id, r.d) for r in kept.groupBy("id").agg(F.min("date").alias("d")).collect()}
    assert kept_first == {(r.coin_id, r.d) for r in first}
    assert kept.count() <= rows.count()


def test_input_order_does_not_matter(spark, odd_dir):
    h, c = inputs(spark, odd_dir)
    shuffled = h.orderBy(F.rand(7)).repartition(5)
    for report in (market.cap_trends, market.market_share, market.rank_race):
        assert spark_rows(report(shuffled, c)) == spark_rows(report(h, c))


def test_stream_equals_batch_on_closed_windows(spark, small_dir):
    streamed = live.price_swings_job(spark, small_dir)
    batch = plans.price_swings_batch(tables.messages(spark, small_dir))
    closed = streamed.agg(F.max("window_end")).first()[0]
    assert spark_rows(streamed) == spark_rows(batch.where(F.col("window_end") <= F.lit(closed)))
