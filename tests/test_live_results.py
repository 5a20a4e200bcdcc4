"""Corrected windows, alerts and lost ticks against plain versions, read at once
and in several runs on one checkpoint."""

import datetime as dt
import json
import re
from collections import defaultdict

import pytest

from coinlens import tables
from coinlens.functions.ticks import decode_ticks
from coinlens.jobs import live, snapshots

MINUTE = dt.timedelta(minutes=1)


def received(spark, path):
    """Decoded ticks with an event time, in the order in which they came."""
    ticks = decode_ticks(tables.messages(spark, path).withColumnRenamed("timestamp", "received"),
                         keep=("received", "partition", "offset"))
    return ticks.where("event_time is not null").orderBy("received", "partition", "offset").collect()


def plain_windows(ticks):
    """For each window its prices, and how many ticks came after it was published."""
    latest, found = None, defaultdict(lambda: [[], 0])
    for tick in ticks:
        first = tick.event_time.replace(second=0, microsecond=0)
        for back in range(5):
            start = first - back * MINUTE
            window = found[tick.id, tick.name, start]
            window[0].append(tick.current_price)
            window[1] += latest is not None and latest - MINUTE >= start + 5 * MINUTE
        latest = max(latest or tick.event_time, tick.event_time)
    return {(*key, min((p for p in prices if p is not None), default=None), late)
            for key, (prices, late) in found.items() if key[2] + 5 * MINUTE <= latest - MINUTE}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_windows_are_corrected(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = live.price_swings_corrected_job(spark, path)
    found = [(r.id, r.name, r.window_start, r.min_price, r.late_ticks) for r in rows.collect()]
    expected = plain_windows(received(spark, path))
    assert len(found) == len(expected) and set(found) == expected
    assert any(late for *_, late in found)
    batch = live.price_swings_batch_job(spark, path)
    assert rows.drop("late_ticks").exceptAll(batch).isEmpty()


def plain_alerts(swings):
    windows = defaultdict(dict)
    for row in swings:
        if row.id is not None and row.price_change_pct is not None and row.price_change_pct >= 1.0:
            own = windows[row.id]
            own[row.window_start] = max(own.get(row.window_start, 0), row.price_change_pct)
    found = []
    for coin, own in windows.items():
        for start in sorted(own):
            if found and found[-1][0] == coin and start <= found[-1][2]:
                _, first, _, count, peak = found.pop()
                found.append((coin, first, start + 5 * MINUTE, count + 1, max(peak, own[start])))
            else:
                found.append((coin, start, start + 5 * MINUTE, 1, own[start]))
    return sorted(found)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_alerts(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    expected = plain_alerts(live.price_swings_job(spark, path).collect())
    assert expected and sorted(map(tuple, live.swing_alerts_job(spark, path).collect())) == expected


def plain_losses(polled, ticks):
    heard = defaultdict(list)
    for tick in ticks:
        if tick.id is not None:
            heard[tick.id].append((tick.event_time, tick.received))
    last = max(time for own in heard.values() for _, time in own)
    return sorted((coin, at) for coin, at in polled if at + 5 * MINUTE <= last and not any(
        at <= event < at + MINUTE and time <= at + 5 * MINUTE for event, time in heard[coin]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lost_ticks(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    polled = {(row.id, row.timestamp) for row in snapshots.snapshot_to_ticks_job(spark, path).collect()}
    found = sorted(map(tuple, live.undelivered_ticks_job(spark, path).collect()))
    assert found == plain_losses(polled, received(spark, path)) and found
