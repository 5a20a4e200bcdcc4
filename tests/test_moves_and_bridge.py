"""Reports over price moves and the live feed, against plain Python."""

import datetime as dt
from collections import defaultdict

import pytest
from coinlens import tables
from coinlens.jobs import batch, live
from coinlens.plans.bridge import name_slug
from coinlens.plans.history import history_latest_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def latest(spark, folder):
    rows = history_latest_rows(tables.read_table(spark, folder, tables.PRICE_HISTORY)).collect()
    series = defaultdict(list)
    for r in rows:
        if r.price is not None and 0 < r.price < float("inf"):
            series[r.coin_id].append((r.date, r.price, r.circulating_supply))
    return {i: sorted(x, key=lambda r: r[0]) for i, x in series.items()}


def test_drawdowns(spark, folder, latest):
    want = {}
    for coin in tables.coins(spark, folder).collect():
        if rows := latest.get(coin.id):
            best, top = (0.0, None, None, None), (0.0, None)
            for day, price, _ in rows:
                top = (price, day) if price > top[0] else top
                fall = (top[0] - price) / top[0] * 100
                if fall > best[0]:
                    best = (fall, top[1], day, top[0])
            back = next((d for d, p, _ in rows if best[2] and d > best[2] and p >= best[3]), None)
            want[coin.id] = (coin.name, best[0], best[1], best[2], back)
    assert {r.coin_id: tuple(r)[1:] for r in batch.coin_drawdowns_job(spark, folder).collect()} == want


def test_beta(spark, folder, latest):
    one = dt.timedelta(days=1)
    names = {r.id: r.name for r in tables.coins(spark, folder).collect() if r.name and "innovative" not in r.name.lower()}
    moves, weights = defaultdict(dict), defaultdict(dict)
    for coin in names.keys() & latest.keys():
        days = {d: (p, s) for d, p, s in latest[coin] if dt.date(2013, 4, 28) <= d <= dt.date(2021, 7, 31)}
        for d, (p, _) in days.items():
            if d - one in days:
                old, supply = days[d - one]
                moves[d][coin] = p / old - 1
                weights[d][coin] = old * supply if supply and supply > 0 else 0
    market = {d: sum(m[c] * weights[d][c] for c in m) / total for d, m in moves.items() if (total := sum(weights[d].values()))}
    got = {r.coin_id: r for r in batch.market_beta_job(spark, folder).collect()}
    for coin in names:
        pairs = [(moves[d][coin], m) for d, m in market.items() if coin in moves[d]]
        assert (coin in got) == (len(pairs) >= 2)
        if coin in got:
            a, b = (sum(x) / len(pairs) for x in zip(*pairs))
            spread = sum((y - b) ** 2 for _, y in pairs)
            assert got[coin].days == len(pairs)
            if spread > 1e-18:
                assert got[coin].beta == pytest.approx(sum((x - a) * (y - b) for x, y in pairs) / spread, rel=1e-6, abs=1e-9)


def test_freshness(spark, folder):
    stored = tables.read_table(spark, folder, tables.STORED_BASELINES).collect()
    last = max(r.date_time for r in stored)
    current = {r.id for r in stored if r.date_time == last}
    newest = defaultdict(list)
    for r in tables.history(spark, folder).collect():
        newest[r.coin_id].append(r.date)
    want = {c.id: (c.name, max(newest[c.id]), last if c.id in current else None,
                   (max(newest[c.id]) - last.date()).days if c.id in current else None)
            for c in tables.coins(spark, folder).collect() if newest[c.id]}
    assert {r.id: tuple(r)[1:] for r in batch.baseline_freshness_job(spark, folder).collect()} == want


def test_crosswalk_and_live_days(spark, folder):
    assert [name_slug(x) for x in (" Bèta  Cash!", "ﬁne", "", None, "--")] == ["beta-cash", "fine", None, None, None]
    ticks = [r for r in live.decode_ticks_job(spark, folder).collect() if r.id is not None]
    slugs = defaultdict(list)
    for c in tables.coins(spark, folder).collect():
        slugs[name_slug(c.name)].append((c.id, c.name))
    want = {(i, c, n, len(slugs[i.lower()])) for i in {t.id for t in ticks} for c, n in slugs.get(i.lower(), [])}
    assert {tuple(r) for r in live.coin_crosswalk_job(spark, folder).collect()} == want
    coin = {i: c for i, c, _, k in want if k == 1}
    days = {}
    for t in sorted((t for t in ticks if t.id in coin and t.event_time and t.current_price is not None),
                    key=lambda t: (t.event_time, t.offset, t.partition)):
        days[t.event_time.date(), coin[t.id]] = (t.current_price, t.circulating_supply, t.total_volume)
    got = live.live_days_to_history_job(spark, folder).collect()
    assert {(r.date, r.coin_id): tuple(r)[2:] for r in got} == days and len(got) == len(days)


def test_published_range_replaces_the_collections(spark, folder):
    from coinlens.plans import market
    first = batch.publish_reports_for_range_job(spark, folder)
    before = first.count()
    again = batch.publish_reports_for_range_job(spark, folder, "2020-01-01", "2020-12-31", 2, 2020)
    rows = again.where("collection = 'coin_race'").collect()
    want = market.rank_race(*batch._inputs(spark, folder), "2020-01-01", "2020-12-31", 2).collect()
    assert sorted((r.date, r.series, r.value) for r in rows) == sorted((r.date, r.name, float(r["rank"])) for r in want)
    assert first.count() == before and again.where("collection = 'monthly_volume_for_year'").count() <= 24
