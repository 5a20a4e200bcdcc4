"""Chart shapes, activity estimates and as-of comparison against plain versions.
Rows written here are made up for the test."""

import datetime as dt
from bisect import bisect_right
from collections import defaultdict

import pytest

from coinlens import tables
from coinlens.jobs import batch, live
from coinlens.plans.series import price_chart_shape


def plain_triangles(rows, points):
    """The same choice, one value at a time."""
    if len(rows) <= points:
        return [day for day, _ in rows]
    edge = lambda i: 1 + i * (len(rows) - 2) // (points - 2)
    kept = [rows[0]]
    for i in range(points - 2):
        after = rows[edge(i + 1):edge(i + 2)] if i < points - 3 else rows[-1:]
        x, y = (sum(v) / len(after) for v in zip(*after))
        a, b = kept[-1]
        kept.append(max(rows[edge(i):edge(i + 1)], key=lambda r: abs((a - x) * (r[1] - b) - (a - r[0]) * (y - b))))
    return [day for day, _ in kept] + [rows[-1][0]]


def test_chart_keeps_a_spike(spark):
    start = dt.date(2020, 1, 1)
    series = {1: [1.0 + (n % 7) / 10 for n in range(900)], 2: [2.0] * 30, 3: [float(n * n % 101) for n in range(61)]}
    series[1][437] = 50.0
    rows = [(start + dt.timedelta(days=n), coin, price, 1.0, 1.0, "x", dt.datetime(2021, 1, 1))
            for coin, prices in series.items() for n, price in enumerate(prices)]
    rows += [(start, 9, 1.0, 1.0, 1.0, "x", None), (start + dt.timedelta(days=2000), 1, float("nan"), 1.0, 1.0, "x", None)]
    history = spark.createDataFrame(rows, "date date, coin_id long, price double, circulating_supply double, "
                                          "volume_24h double, source string, last_updated timestamp")
    coins = spark.createDataFrame([(n, "c") for n in series], "id long, name string")
    found = defaultdict(list)
    for row in price_chart_shape(history, coins, 60).orderBy("date").collect():
        found[row.coin_id].append((row.date - start).days)
    assert found == {coin: plain_triangles(list(enumerate(prices)), 60) for coin, prices in series.items()}
    assert 437 in found[1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_activity_is_close_to_exact_counts(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    active = defaultdict(set)
    for row in tables.history(spark, path).select("date", "coin_id", "volume_24h").distinct().collect():
        sound = row.coin_id is not None and row.volume_24h is not None and 0 < row.volume_24h < float("inf")
        active[row.date] |= {row.coin_id} if sound else set()
    rows = batch.active_coins_over_time_job(spark, path).collect()
    assert sorted(row.date for row in rows) == sorted(active)
    for row in rows[::17]:
        for length in (7, 30, 365):
            days = (row.date - dt.timedelta(days=back) for back in range(length))
            exact = len(set().union(*(active.get(day, ()) for day in days)))
            assert abs(row[f"coins_{length}d"] - exact) <= (0.05 * exact if exact >= 20 else 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_baseline_in_force(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    stored = tables.read_table(spark, path, "stored_baselines").collect()
    runs = sorted({row.date_time for row in stored})
    means = {(row.date_time, row.id): row.average_price for row in stored if row.average_price is not None}
    midnight = dt.datetime.min.time()
    prices = [("daily", r.coin_id, dt.datetime.combine(r.date + dt.timedelta(days=1), midnight), r.price)
              for r in batch.history_latest_rows_job(spark, path).collect()]
    linked = {row.id: row.coin_id for row in live.coin_crosswalk_job(spark, path).where("coins = 1").collect()}
    prices += [("live", linked[r.id], r.event_time, r.current_price)
               for r in live.decode_ticks_job(spark, path).collect() if r.id in linked and r.event_time]
    expected = []
    for feed, coin, seen_at, price in prices:
        at = bisect_right(runs, seen_at)
        if price is not None and at and (runs[at - 1], coin) in means:
            expected.append((feed, coin, seen_at, price, runs[at - 1], means[runs[at - 1], coin]))
    found = batch.prices_vs_baseline_in_force_job(spark, path).drop("deviation_pct").collect()
    assert expected and sorted(map(tuple, found)) == sorted(expected)


def test_excluded_name_fragments_are_an_argument(spark, small_dir):
    from coinlens import tables
    from coinlens.operators.filters import filter_name_exclusion
    from coinlens.plans import market
    names = spark.createDataFrame([("Innovative A",), ("B cash",), (None,), ("C",)], "name string")
    left = lambda **options: [r.name for r in filter_name_exclusion(names, **options).collect()]
    assert left() == ["B cash", "C"]
    assert left(exclude=["CASH", "innovative"]) == ["C"]
    assert left(exclude=[]) == ["Innovative A", "B cash", "C"]
    history, coins = tables.history(spark, small_dir), tables.coins(spark, small_dir)
    top = {r.name for r in market.cap_trends(history, coins).select("name").distinct().collect()}
    gone = sorted(top)[0]
    others = {r.name for r in market.cap_trends(history, coins, exclude=[gone]).select("name").distinct().collect()}
    assert gone not in others and len(others) == len(top)
