"""Small hand-built inputs with known results: a mixed-case excluded name,
a NULL name, history without a coin, a late listing, a rank tie and a NULL
in each measure. All rows are made up for the test."""

import datetime as dt

import pytest

from coinlens import schemas
from coinlens.plans import history as hist
from coinlens.plans import live, market
from coinlens.streaming import live as streams

D = dt.date
START, END = D(2020, 1, 30), D(2020, 2, 1)

COINS = [(1, "Alpha"), (2, "Beta Cash"), (3, "Gamma"), (4, "InnoVative X"), (5, "Delta"), (6, None)]
HISTORY = [
    (D(2020, 1, 30), 1, 10.0, 10.0, 100.0), (D(2020, 1, 30), 2, 5.0, 10.0, 50.0),
    (D(2020, 1, 30), 3, 1.0, 10.0, None), (D(2020, 1, 30), 4, 1000.0, 1000.0, 999.0),
    (D(2020, 1, 30), 6, 7.0, 1.0, 7.0), (D(2020, 1, 30), 99, 3.0, 3.0, 3.0),
    (D(2020, 1, 31), 1, 8.0, 10.0, 80.0), (D(2020, 1, 31), 2, 8.0, 10.0, 40.0),
    (D(2020, 1, 31), 3, None, 10.0, 5.0), (D(2020, 2, 1), 1, 12.0, None, 60.0),
    (D(2020, 2, 1), 2, 11.0, 10.0, 30.0), (D(2020, 2, 1), 5, 20.0, 10.0, 10.0),
]


@pytest.fixture(scope="module")
def inputs(spark):
    return (spark.createDataFrame(HISTORY, schemas.HISTORY),
            spark.createDataFrame(COINS, schemas.COINS))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_mean_prices_keep_excluded_and_null_names(inputs):
    stamp = dt.datetime(2020, 2, 2)
    got = hist.mean_prices(*inputs, at=stamp)
    assert sorted((r.id, r.name, r.average_price) for r in got.collect()) == [
        (1, "Alpha", 10.0), (2, "Beta Cash", 8.0), (3, "Gamma", 1.0),
        (4, "InnoVative X", 1000.0), (5, "Delta", 20.0), (6, None, 7.0)]
    assert {r.date_time for r in got.collect()} == {stamp}


def test_cap_trends(inputs):
    got = market.cap_trends(*inputs, START, END, n=2)
    assert rows(got) == [("Beta Cash", D(2020, 1, 30), 50.0), ("Beta Cash", D(2020, 1, 31), 80.0),
                         ("Beta Cash", D(2020, 2, 1), 110.0), ("Delta", D(2020, 2, 1), 200.0)]


def test_market_share(inputs):
    got = market.market_share(*inputs, START, END, n=2)
    assert rows(got) == [
        (D(2020, 1, 30), "Beta Cash", 31.25), (D(2020, 1, 30), "Delta", 0.0),
        (D(2020, 1, 30), "Others", 68.75), (D(2020, 1, 31), "Beta Cash", 50.0),
        (D(2020, 1, 31), "Delta", 0.0), (D(2020, 1, 31), "Others", 50.0),
        (D(2020, 2, 1), "Beta Cash", 35.4839), (D(2020, 2, 1), "Delta", 64.5161),
        (D(2020, 2, 1), "Others", 0.0)]


def test_rank_race(inputs):
    got = market.rank_race(*inputs, START, END, n=2)
    assert rows(got) == [
        (D(2020, 1, 30), "Alpha", 100.0, 1), (D(2020, 1, 30), "Beta Cash", 50.0, 2),
        (D(2020, 1, 31), "Alpha", 80.0, 1), (D(2020, 1, 31), "Beta Cash", 80.0, 1),
        (D(2020, 2, 1), "Alpha", 0.0, 2), (D(2020, 2, 1), "Beta Cash", 110.0, 1)]


def test_volume_by_month(inputs):
    got = hist.volume_by_month(*inputs, year=2020)
    assert rows(got) == [(1, 275.0, 187.5), (2, 100.0, 187.5)]


def test_small_budget_drops_middle_dates(inputs):
    trends = market.cap_trends(*inputs, START, END, n=2, budget=3)
    assert D(2020, 1, 31) not in {r.date for r in trends.collect()}
    share = market.market_share(*inputs, START, END, n=2, budget=3)
    assert {r.date for r in share.collect()} == {D(2020, 1, 30)}
    race = market.rank_race(*inputs, START, END, n=2, budget=3)
    assert D(2020, 1, 31) not in {r.date for r in race.collect()}


def test_rank_race_is_empty_without_rows_on_start(inputs):
    assert market.rank_race(*inputs, D(2019, 1, 1), END, n=2).count() == 0


@pytest.mark.parametrize("n", [0, -1, 1.5, "2", True])
def test_invalid_number_of_coins_is_rejected(inputs, n):
    with pytest.raises(ValueError):
        market.cap_trends(*inputs, START, END, n=n)


def test_market_share_accepts_zero_coins(inputs):
    got = market.market_share(*inputs, START, END, n=0)
    assert {r.label for r in got.collect()} == {"Others"}


TICKS = [
    (dt.datetime(2026, 1, 1, 10, 0, 0), "alpha", "Alpha", 12.0, 100.0, 1.0),
    (dt.datetime(2026, 1, 1, 10, 0, 30), "alpha", "Alpha", 9.0, 110.0, 1.0),
    (dt.datetime(2026, 1, 1, 10, 1, 0), "alpha", "Alpha", 15.0, 90.0, 1.0),
    (dt.datetime(2026, 1, 1, 10, 1, 10), "gamma", "Gamma", 0.0, None, 1.0),
    (dt.datetime(2026, 1, 1, 10, 3, 0), "beta-cash", "Beta Cash", 8.0, 10.0, 1.0),
]


@pytest.fixture(scope="module")
def ticks(spark):
    df = spark.createDataFrame(TICKS, schemas.TICK)
    return df.withColumnRenamed("timestamp", "event_time")


def test_live_vs_baseline_matches_slug_to_name(spark, ticks, inputs):
    baseline = hist.mean_prices(*inputs)
    got = streams.live_vs_baseline(ticks, baseline)
    assert sorted((r.id, r.current_price, r.historical_avg_price, r.deviation_pct, r.market_cap)
                  for r in got.collect()) == [
        ("alpha", 9.0, 10.0, -10.0, 990.0), ("alpha", 12.0, 10.0, 20.0, 1200.0),
        ("alpha", 15.0, 10.0, 50.0, 1350.0), ("gamma", 0.0, 1.0, -100.0, None)]


def test_refresh_reports_publishes_each_report(spark, inputs, tmp_path):
    from coinlens.plans.refresh import refresh_reports
    from coinlens.sources.store import ResultStore
    store = ResultStore(str(tmp_path / "store"))
    counts = {r.collection: r.rows for r in
              refresh_reports(spark, *inputs, store, START, END, n=2, year=2020).collect()}
    assert counts == {"average_prices": 6, "top_coins_trends": 4, "market_cap_share": 9,
                      "coin_race": 6, "monthly_volume_for_year": 2}
