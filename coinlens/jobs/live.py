"""Jobs over the tick topic table: batch analytics and streaming runs.

Streaming jobs read ``tick_messages`` with a file stream source in one
micro-batch, append to a collection in a fresh run folder under the shared
work folder, checkpoint there, and return the appended rows.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas, tables
from ..config import run_folder
from ..operators.quantiles import median_instant
from ..functions.ticks import decode_ticks
from ..plans import history as hist
from ..plans import bridge
from ..plans import live as plans
from ..sources.store import ResultStore, collection_overwrite, collection_scan
from ..sources.topic import file_topic_source
from ..streaming.alerts import start_swing_alerts, swing_alerts
from ..streaming.board import start_market_board
from ..streaming.corrections import corrected_swings, start_corrected_swings
from ..streaming.losses import start_undelivered_ticks
from ..streaming.refresh import publish_baseline_version, start_refreshing_comparison
from ..streaming.runner import AVAILABLE_NOW, reached_watermark, stage_messages, wait
from ..streaming.service import (start_hourly_price_range, start_live_vs_baseline,
                                 start_price_swings, start_tick_rate)
from .common import publish, store_for

log = logging.getLogger(__name__)


def _messages(spark, tables_dir):
    return tables.messages(spark, tables_dir)


def decode_ticks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages decoded into typed ticks with their event time."""
    return plans.decoded_ticks(_messages(spark, tables_dir))


def tick_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined messages, written to their own ``tick_quarantine`` sink."""
    return publish(spark, tables_dir, plans.tick_quarantine(_messages(spark, tables_dir)),
                   "tick_quarantine")


def replayed_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once with identical key and value."""
    return plans.replayed_messages(_messages(spark, tables_dir))


def late_tick_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks more than a minute behind the event time seen before them."""
    return plans.late_tick_report(_messages(spark, tables_dir))


def live_coin_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live coins with first and last tick and latest valid price."""
    return plans.live_coin_catalog(_messages(spark, tables_dir))


def approx_distinct_live_coins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct coins ticking in each UTC hour."""
    return plans.approx_distinct_live_coins(_messages(spark, tables_dir))


def approx_live_price_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated 5th, 50th and 95th percentile live price per coin."""
    return plans.approx_live_price_quantiles(_messages(spark, tables_dir))


def price_swings_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding five-minute swings over the whole tick history, open windows included."""
    return plans.price_swings_batch(_messages(spark, tables_dir))


def stored_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored mean-price baseline of this input folder; it is computed
    and stored first only when none exists yet."""
    store = store_for(spark, tables_dir)
    baseline = collection_scan(spark, store, "average_prices", schemas.BASELINE)
    if baseline.limit(1).count() == 0:
        means = hist.mean_prices(tables.history(spark, tables_dir), tables.coins(spark, tables_dir))
        collection_overwrite(means, store, "average_prices")
        baseline = collection_scan(spark, store, "average_prices", schemas.BASELINE)
    return baseline


def unmatched_live_coins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live ids that match no historical name with a known mean."""
    means = hist.mean_prices(tables.history(spark, tables_dir), tables.coins(spark, tables_dir))
    return plans.unmatched_live_coins(_messages(spark, tables_dir), means)


def price_swings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding five-minute swings of the tick stream, appended to ``price_change``."""
    run = run_folder(spark, "price-swings")
    store = ResultStore(f"{run}/store")
    wait(start_price_swings(tables.stream_messages(spark, tables_dir), store,
                            f"{run}/checkpoint", AVAILABLE_NOW))
    return collection_scan(spark, store, "price_change", schemas.PRICE_CHANGE)


def top_swings_per_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest price swings of each closed window."""
    return plans.top_swings_per_window(price_swings_job(spark, tables_dir))


def tick_rate_per_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks of all coins per closed sliding window, as a stream."""
    run = run_folder(spark, "tick-rate")
    store = ResultStore(f"{run}/store")
    wait(start_tick_rate(tables.stream_messages(spark, tables_dir), store, f"{run}/checkpoint",
                         AVAILABLE_NOW))
    return collection_scan(spark, store, "tick_rate", schemas.TICK_RATE)


def hourly_price_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low and high price and tick count per coin and closed UTC hour, as a stream."""
    run = run_folder(spark, "hourly-range")
    store = ResultStore(f"{run}/store")
    wait(start_hourly_price_range(tables.stream_messages(spark, tables_dir), store,
                                  f"{run}/checkpoint", AVAILABLE_NOW))
    return collection_scan(spark, store, "hourly_price_range", schemas.HOURLY_PRICE_RANGE)


def split_runs(messages: DataFrame, cut: dt.datetime | None):
    """Messages received before the cut and the rest; the default cut is
    the exact median broker timestamp."""
    if cut is None:
        cut = median_instant(messages, "timestamp")
    before = F.col("timestamp") < F.lit(cut).cast("timestamp")
    return messages.where(before), messages.where(~before), cut


def price_swings_in_two_runs(spark: SparkSession, messages: DataFrame,
                             cut: dt.datetime | None = None):
    """Run the swings stream twice on one checkpoint: first over the
    messages before the cut, then, resuming, over the rest. Returns all
    emitted windows, and how many ticks of the second run the watermark of the
    first kept out of some or all of their windows (see ``ticks_behind``)."""
    run = run_folder(spark, "price-swings-restart")
    topic, store, checkpoint = f"{run}/topic", ResultStore(f"{run}/store"), f"{run}/checkpoint"
    first, second, _ = split_runs(messages, cut)
    for part in (first, second):
        stage_messages(spark, part, topic)
        query = wait(start_price_swings(file_topic_source(spark, topic), store, checkpoint,
                                        AVAILABLE_NOW))
        if part is first:
            watermark = reached_watermark(query)
    behind = plans.ticks_behind(decode_ticks(second, keep=(), fields=("timestamp",)), watermark).first()
    return collection_scan(spark, store, "price_change", schemas.PRICE_CHANGE), behind


def price_swings_restart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The swing stream stopped at the median receive time and resumed; the
    numbers of ticks that the watermark dropped are logged."""
    result, behind = price_swings_in_two_runs(spark, _messages(spark, tables_dir))
    log.warning("price swings restart: the watermark dropped %d ticks from closed windows, %d of them from all",
                behind.late, behind.lost)
    return result


def live_vs_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks against the stored baseline, appended to ``stream_historical_join``."""
    baseline = stored_baseline(spark, tables_dir)
    run = run_folder(spark, "live-vs-baseline")
    store = ResultStore(f"{run}/store")
    wait(start_live_vs_baseline(tables.stream_messages(spark, tables_dir), baseline, store,
                                f"{run}/checkpoint", AVAILABLE_NOW))
    return collection_scan(spark, store, "stream_historical_join", schemas.LIVE_VS_BASELINE)


def live_vs_baseline_in_two_runs(spark: SparkSession, messages: DataFrame, baseline: DataFrame,
                                 cut: dt.datetime | None = None) -> DataFrame:
    """The live comparison stopped after the messages before the cut and
    resumed on the same checkpoint for the rest."""
    run = run_folder(spark, "live-vs-baseline-restart")
    topic, store, checkpoint = f"{run}/topic", ResultStore(f"{run}/store"), f"{run}/checkpoint"
    first, second, _ = split_runs(messages, cut)
    for part in (first, second):
        stage_messages(spark, part, topic)
        wait(start_live_vs_baseline(file_topic_source(spark, topic), baseline, store, checkpoint,
                                    AVAILABLE_NOW))
    return collection_scan(spark, store, "stream_historical_join", schemas.LIVE_VS_BASELINE)


def live_vs_baseline_restart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live comparison stopped at the median receive time and resumed."""
    return live_vs_baseline_in_two_runs(spark, _messages(spark, tables_dir),
                                        stored_baseline(spark, tables_dir))


def live_vs_baseline_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live comparison kept running across a baseline refresh: the
    messages before the median receive time are compared with baseline
    version 1; then a newer baseline run is published as version 2 and the
    resumed stream compares the rest with it."""
    run = run_folder(spark, "live-vs-baseline-refresh")
    topic, versions, sink = f"{run}/topic", f"{run}/baselines", f"{run}/sink"
    history, coins = tables.history(spark, tables_dir), tables.coins(spark, tables_dir)
    first, second, cut = split_runs(_messages(spark, tables_dir), None)
    for version, part in ((1, first), (2, second)):
        publish_baseline_version(hist.mean_prices(history, coins, at=cut + dt.timedelta(
            seconds=version)), versions, version)
        stage_messages(spark, part, topic)
        query = start_refreshing_comparison(spark, file_topic_source(spark, topic), versions,
                                            sink, f"{run}/checkpoint", {"availableNow": True})
        query.awaitTermination()
    return spark.read.parquet(sink).drop("batch_id")


def live_market_board_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The board of live coins after all messages of the topic."""
    run = run_folder(spark, "market-board")
    store = ResultStore(f"{run}/store")
    wait(start_market_board(tables.stream_messages(spark, tables_dir), store, f"{run}/state",
                            f"{run}/checkpoint", AVAILABLE_NOW))
    return collection_scan(spark, store, "live_market_board", schemas.LIVE_MARKET_BOARD)


def coin_crosswalk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live ids with the listed coins whose names give that slug."""
    return bridge.coin_crosswalk(_messages(spark, tables_dir), tables.coins(spark, tables_dir))


def live_days_to_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's days as history rows; the history extended by them is stored
    as ``price_history``, replacing the earlier one."""
    days = bridge.live_days_to_history(_messages(spark, tables_dir), tables.coins(spark, tables_dir))
    store = store_for(spark, tables_dir)
    collection_overwrite(days, store, "live_days")
    days = collection_scan(spark, store, "live_days", schemas.HISTORY)
    collection_overwrite(bridge.extended_history(tables.history(spark, tables_dir), days), store, "price_history")
    return days


def price_swings_corrected_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published price swings after all messages, late ticks included."""
    run = run_folder(spark, "corrected-swings")
    wait(start_corrected_swings(tables.stream_messages(spark, tables_dir), f"{run}/windows", f"{run}/checkpoint",
                                AVAILABLE_NOW))
    return corrected_swings(spark, f"{run}/windows")


def swing_alerts_job(spark: SparkSession, tables_dir: str, least_pct: float = 1.0) -> DataFrame:
    """One alert for each stretch of strong price swings."""
    run = run_folder(spark, "swing-alerts")
    wait(start_swing_alerts(tables.stream_messages(spark, tables_dir), f"{run}/alerts", f"{run}/checkpoint",
                            AVAILABLE_NOW, least_pct))
    return swing_alerts(spark, f"{run}/alerts")


def undelivered_ticks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polled coins whose tick did not reach the topic in time."""
    run = run_folder(spark, "undelivered-ticks")
    store = ResultStore(f"{run}/store")
    wait(start_undelivered_ticks(tables.stream_snapshots(spark, tables_dir), tables.stream_messages(spark, tables_dir),
                                 store, f"{run}/checkpoint", AVAILABLE_NOW))
    return collection_scan(spark, store, "undelivered_ticks", schemas.UNDELIVERED_TICKS)
