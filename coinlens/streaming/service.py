"""Starting the live queries against a message stream.

``messages`` is any streaming DataFrame with the topic layout (binary
``value``; see ``sources.topic``): the Kafka source in a deployment, a file
stream in tests. Each function starts the query and returns it without
blocking; the checkpoint keeps offsets and window state, so restarting with
the same checkpoint resumes where the previous run stopped.

Window state has as many partitions as ``spark.sql.shuffle.partitions`` of the
session says when the checkpoint is first made, and keeps them. To size it apart
from batch work, read ``messages`` in a session of its own
(``spark.newSession()``) with its own setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..sources.store import ResultStore, collection_append
from ..plans.live import (MATCH_FIELDS, RANGE_FIELDS, RATE_FIELDS, SWING_FIELDS, SWING_SLIDE, SWING_WINDOW,
                          WATERMARK_DELAY)
from . import live

PRICE_CHANGE = "price_change"
STREAM_HISTORICAL_JOIN = "stream_historical_join"
TICK_RATE = "tick_rate"
HOURLY_PRICE_RANGE = "hourly_price_range"


def start_price_swings(messages: DataFrame, store: ResultStore, checkpoint: str,
                       trigger: dict | None = None, collection: str = PRICE_CHANGE, size: str = SWING_WINDOW,
                       slide: str = SWING_SLIDE, delay: str = WATERMARK_DELAY) -> StreamingQuery:
    """Append the price swing of each closed window to ``collection``: windows of
    length ``size`` that start every ``slide`` and wait ``delay`` for late ticks."""
    swings = live.price_swings(live.stream_ticks(messages, SWING_FIELDS), size, slide, delay)
    return collection_append(swings, store, collection, checkpoint, trigger)


def start_live_vs_baseline(messages: DataFrame, baseline: DataFrame, store: ResultStore,
                           checkpoint: str, trigger: dict | None = None,
                           collection: str = STREAM_HISTORICAL_JOIN) -> StreamingQuery:
    """Append every tick matched with the stored baseline to ``collection``.

    Spark re-reads the static ``baseline`` for every micro-batch, so it must
    not be a folder that another job overwrites while the query runs: pass
    an immutable baseline version, or use ``streaming.refresh`` to follow
    newer versions as they are published."""
    matched = live.live_vs_baseline(live.stream_ticks(messages, MATCH_FIELDS), baseline)
    return collection_append(matched, store, collection, checkpoint, trigger)


def start_tick_rate(messages: DataFrame, store: ResultStore, checkpoint: str,
                    trigger: dict | None = None, collection: str = TICK_RATE) -> StreamingQuery:
    """Append the tick count of each closed sliding window, all coins
    together, to ``collection``."""
    counts = live.tick_rate(live.stream_ticks(messages, RATE_FIELDS))
    return collection_append(counts, store, collection, checkpoint, trigger)


def start_hourly_price_range(messages: DataFrame, store: ResultStore, checkpoint: str,
                             trigger: dict | None = None, collection: str = HOURLY_PRICE_RANGE) -> StreamingQuery:
    """Append each coin's low, high and tick count per closed UTC hour to
    ``collection``."""
    ranges = live.hourly_price_range(live.stream_ticks(messages, RANGE_FIELDS))
    return collection_append(ranges, store, collection, checkpoint, trigger)
