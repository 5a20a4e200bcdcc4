"""Edge-case decisions, one test each. All rows are made up for the test."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from coinlens import schemas
from coinlens.functions.ticks import decode_ticks
from coinlens.operators.series import rank_by_value_counts
from coinlens.plans import market
from support import spark_rows

D = dt.date(2020, 1, 1)


def frames(spark, coins, history):
    return (spark.createDataFrame(history, schemas.HISTORY),
            spark.createDataFrame(coins, schemas.COINS))


def test_zero_day_total_gives_zero_share(spark):
    h, c = frames(spark, [(1, "A"), (2, "B")], [(D, 1, 0.0, 5.0, 1.0), (D, 2, None, 5.0, 1.0)])
    share = market.market_share(h, c, D, D, n=1).collect()
    assert {r.Percentage for r in share} == {0.0}
    daily = market.daily_cap_share(h, c, D, D).collect()
    assert {r.share_pct for r in daily} == {0.0}


def test_zero_span_or_short_series_uses_stride_one(spark):
    h, c = frames(spark, [(1, "A")], [(D, 1, 1.0, 1.0, 1.0), (D, 1, 2.0, 1.0, 1.0)])
    assert market.cap_trends(h, c, D, D, n=1).count() == 2
    rows = [(D + dt.timedelta(days=i), 1, 1.0, 1.0, 1.0) for i in range(3)]
    h, c = frames(spark, [(1, "A")], rows)
    # target = round(2000 / 5 * 3 / 3016) = 0, so the stride falls back to 1.
    assert market.cap_trends(h, c, D, D + dt.timedelta(days=3016)).count() == 3


def test_ties_at_the_boundary_go_to_the_lower_id(spark):
    h, c = frames(spark, [(7, "G"), (3, "C"), (5, "E")],
                  [(D, 7, 1.0, 2.0, 1.0), (D, 3, 2.0, 1.0, 1.0), (D, 5, 1.0, 1.0, 1.0)])
    top = market.top_coins_by_total_cap(h, c, D, D, n=1).collect()
    assert [(r.position, r.coin_id) for r in top] == [(1, 3)]
    on_day = market.top_coins_on_date(h, c, D, n=2).collect()
    assert [(r.position, r.coin_id) for r in on_day] == [(1, 3), (2, 7)]


def test_namesakes_merge_into_one_series(spark):
    h, c = frames(spark, [(1, "Twin"), (2, "Twin")],
                  [(D, 1, 1.0, 1.0, 1.0), (D, 2, 2.0, 1.0, 1.0),
                   (D + dt.timedelta(days=1), 1, 3.0, 1.0, 1.0)])
    got = market.cap_trends(h, c, D, D + dt.timedelta(days=1), n=2).collect()
    assert sorted((r.name, r.date, r.mc) for r in got) == [
        ("Twin", D, 1.0), ("Twin", D, 2.0), ("Twin", D + dt.timedelta(days=1), 3.0)]


def test_duplicate_start_rows_do_not_multiply_the_race(spark):
    h, c = frames(spark, [(1, "A"), (2, "B")],
                  [(D, 1, 5.0, 1.0, 1.0), (D, 1, 5.0, 1.0, 1.0), (D, 2, 1.0, 1.0, 1.0)])
    got = market.rank_race(h, c, D, D, n=2).collect()
    assert sorted((r.name, r.rank) for r in got) == [("A", 1), ("A", 1), ("B", 3)]


def test_malformed_json_and_timestamps_give_nulls(spark):
    # Made-up message values: truncated JSON, a bad time, a time without offset.
    values = ['{"timestamp": "2026-01-01T00:00:00Z", "id": "a", "current_price": 1',
              '{"timestamp": "not-a-time", "id": "b", "current_price": 2}',
              '{"timestamp": "2026-01-01 00:00:00", "id": "c"}',
              '{"timestamp": "2026-01-01T01:00:00+01:00", "id": "d", "extra": [1, 2]}']
    msgs = spark.createDataFrame([(i, 0, bytearray(v.encode())) for i, v in enumerate(values)],
                                 "offset bigint, partition int, value binary")
    got = {r.offset: r for r in decode_ticks(msgs).collect()}
    assert got[0].id is None and got[0].current_price is None and got[0].event_time is None
    assert got[1].id == "b" and got[1].event_time is None
    assert got[2].id == "c" and got[2].event_time is None
    assert got[3].event_time == dt.datetime(2026, 1, 1, 0, 0)


def test_rank_by_value_counts_equals_rank(spark):
    rows = [(d % 5, float(v % 13) if v % 17 else None) for d, v in
            zip(range(0, 4000, 3), range(0, 4000, 7))]
    df = spark.createDataFrame(rows, "day int, mc double")
    expected = df.withColumn("rank", F.rank().over(
        Window.partitionBy("day").orderBy(F.col("mc").desc())))
    assert spark_rows(rank_by_value_counts(df, "day", "mc")) == spark_rows(expected)
