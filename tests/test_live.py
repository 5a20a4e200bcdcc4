"""Live queries without a closed-form SQL: approximate statistics against
exact counts, restarts against single runs, and the topic round trip."""

import collections
import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinlens import tables
from coinlens.functions.ticks import decode_ticks
from coinlens.jobs import batch, live, snapshots
from coinlens.operators.quantiles import median_instant
from coinlens.plans import live as plans
from coinlens.sources.topic import tick_messages
from support import normalise, spark_rows


def ticks_of(spark, tables_dir):
    return decode_ticks(tables.messages(spark, tables_dir)).collect()


def test_approx_distinct_coins_per_hour(spark, small_dir):
    exact = collections.defaultdict(set)
    for r in ticks_of(spark, small_dir):
        if r.id is not None and r.event_time is not None:
            exact[r.event_time.replace(minute=0, second=0, microsecond=0)].add(r.id)
    got = {r.window_start: r.coins for r in live.approx_distinct_live_coins_job(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for hour, ids in exact.items():
        n = len(ids)
        assert abs(got[hour] - n) < (1 if n < 20 else 0.05 * n)


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in range(lo, hi + 1))


def test_approx_live_price_quantiles(spark, small_dir):
    prices = collections.defaultdict(list)
    for r in ticks_of(spark, small_dir):
        if r.id is not None and r.current_price is not None:
            prices[r.id].append(r.current_price)
    got = live.approx_live_price_quantiles_job(spark, small_dir).collect()
    assert {r.id for r in got} == set(prices)
    for r in got:
        assert r.p05 <= r.p50 <= r.p95
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert _rank_ok(prices[r.id], v, q)


def test_approx_median_price(spark, small_dir):
    h = tables.history(spark, small_dir).where("price is not null")
    ids = {r.id for r in tables.coins(spark, small_dir).collect()}
    prices = collections.defaultdict(list)
    for r in h.collect():
        if r.coin_id in ids:
            prices[r.coin_id].append(r.price)
    got = batch.approx_median_price_job(spark, small_dir).collect()
    assert {r.id for r in got} == set(prices)
    for r in got:
        assert _rank_ok(prices[r.id], r.median_price, 0.5)


def test_median_instant_is_exact(spark, small_dir):
    msgs = tables.messages(spark, small_dir)
    us = np.array(sorted(int(r.t) for r in msgs.select(F.unix_micros("timestamp").alias("t")).collect()))
    n = len(us)
    expected = (us[(n - 1) // 2] + us[n // 2] + 1) // 2
    got = median_instant(msgs, "timestamp")
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    assert int((got - epoch) / dt.timedelta(microseconds=1)) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_swings_restart_keeps_closed_windows_of_run_one(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    msgs = tables.messages(spark, tables_dir)
    result, behind = live.price_swings_in_two_runs(spark, msgs)
    rows = result.collect()
    keys = [(r.id, r.name, r.window_start) for r in rows]
    assert len(keys) == len(set(keys))
    first, _, _ = live.split_runs(msgs, None)
    w1 = decode_ticks(first).agg(F.max("event_time")).first()[0] - dt.timedelta(minutes=1)
    run_one = plans.price_swings(decode_ticks(first, keep=()), watermark=None) \
        .where(F.col("window_end") <= F.lit(w1))
    emitted_one = result.where(F.col("window_end") <= F.lit(w1))
    assert spark_rows(emitted_one) == spark_rows(run_one)
    # Windows still open after run one take every tick of both runs.
    _, second, _ = live.split_runs(msgs, None)
    w2 = max(w1, decode_ticks(second).agg(F.max("event_time")).first()[0] - dt.timedelta(minutes=1))
    run_two = plans.price_swings(decode_ticks(msgs, keep=()), watermark=None) \
        .where((F.col("window_end") > F.lit(w1)) & (F.col("window_end") <= F.lit(w2)))
    emitted_two = result.where(F.col("window_end") > F.lit(w1))
    assert spark_rows(emitted_two) == spark_rows(run_two)
    closed = lambda minutes: sum(
        r.event_time is not None and r.event_time.replace(second=0, microsecond=0) + dt.timedelta(minutes=minutes) <= w1
        for r in decode_ticks(second).collect())
    assert (behind.late, behind.lost) == (closed(1), closed(5))


def test_live_restart_equals_single_run(spark, small_dir):
    whole = live.live_vs_baseline_job(spark, small_dir)
    twice = live.live_vs_baseline_restart_job(spark, small_dir)
    assert spark_rows(twice) == spark_rows(whole)


def test_live_refresh_uses_each_baseline_version(spark, small_dir):
    got = live.live_vs_baseline_refresh_job(spark, small_dir)
    versions = {r.baseline_version for r in got.select("baseline_version").distinct().collect()}
    assert versions == {1, 2}
    base_cols = [c for c in got.columns if not c.startswith("baseline_")]
    assert spark_rows(got.select(*base_cols)) == spark_rows(live.live_vs_baseline_job(spark, small_dir))


def test_message_values_keep_nulls(spark):
    # Made-up tick with missing measures.
    ticks = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 0, 0, 0, 5), "x", None, None, None, None)],
        "timestamp timestamp, id string, name string, current_price double, "
        "circulating_supply double, total_volume double")
    value = bytes(tick_messages(ticks).first().value).decode()
    assert '"name":null' in value and '"total_volume":null' in value
    assert '"timestamp":"2026-01-01T00:00:00.000005+00:00"' in value


def test_snapshots_to_swings_equals_swings_of_published_topic(spark, small_dir):
    got = snapshots.snapshots_to_price_swings_job(spark, small_dir)
    published = snapshots.topic_publish_job(spark, small_dir)
    ticks = decode_ticks(published, keep=())
    closed = ticks.agg(F.max("event_time")).first()[0] - dt.timedelta(minutes=1)
    expected = plans.price_swings(ticks, watermark=None).where(F.col("window_end") <= F.lit(closed))
    assert normalise(got.collect()) == normalise(expected.collect())


def test_only_standard_json_is_decoded(spark):
    """Values made up for the test: one sound, the others not quite JSON."""
    values = ['{"id":"a","current_price":1}', "{'id':'a'}", "[{'id':'a'}]", '[{"id":"a"}]', '{"id":"a","current_price":NaN}',
              '{"id":"a"},{" end of value ":true}', '{"id":"a"},{" end of value ":true}]', '{"id":"a"} x', ""]
    rows = spark.createDataFrame([(n, value.encode()) for n, value in enumerate(values)], "offset long, value binary")
    found = {row.offset: (row.id, row.sound) for row in decode_ticks(rows, keep=("offset",), valid="sound").collect()}
    assert found == {n: ("a", True) if n == 0 else (None, False) for n in range(len(values))}
