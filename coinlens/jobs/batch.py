"""Batch report jobs over coin_listing and price_history.

Jobs that publish a collection take the store to write to and the options of
their report, such as ``start``, ``end`` and ``n``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..config import run_folder
from ..plans import history as hist
from ..plans import increments, market_index, series
from ..plans import market
from ..plans import moves, trends
from ..plans.bridge import baseline_freshness, prices_vs_baseline_in_force
from ..plans.refresh import publish_reports_for_range, refresh_reports
from ..sources.store import ResultStore
from ..sources.buckets import write_buckets
from ..sources.versions import new_version
from .common import output_folder, publish, store_for


def _inputs(spark: SparkSession, tables_dir: str):
    return tables.history(spark, tables_dir), tables.coins(spark, tables_dir)


def _full_inputs(spark: SparkSession, tables_dir: str):
    """The history with all columns, and the coins."""
    return tables.read_table(spark, tables_dir, tables.PRICE_HISTORY), tables.coins(spark, tables_dir)


def mean_prices_job(spark: SparkSession, tables_dir: str, store: ResultStore | None = None,
                    **options) -> DataFrame:
    """All-time mean price per coin, published to ``average_prices``."""
    h, c = _inputs(spark, tables_dir)
    return publish(spark, tables_dir, hist.mean_prices(h, c, **options), "average_prices", store=store)


def market_cap_base_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible daily market-cap rows over the default range."""
    return market.market_cap_base(*_inputs(spark, tables_dir))


def total_cap_per_coin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed daily market cap and base row count per eligible coin."""
    return market.total_cap_per_coin(*_inputs(spark, tables_dir))


def top_coins_by_total_cap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five coins with the largest summed market cap."""
    return market.top_coins_by_total_cap(*_inputs(spark, tables_dir))


def top_coins_on_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest eligible coins on the first day of the range."""
    return market.top_coins_on_date(*_inputs(spark, tables_dir))


def daily_market_cap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total eligible market cap and distinct coins per day."""
    return market.daily_market_cap(*_inputs(spark, tables_dir))


def daily_cap_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each eligible coin's share of its day's total market cap."""
    return market.daily_cap_share(*_inputs(spark, tables_dir))


def daily_market_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every eligible row by market cap within its day."""
    return market.daily_market_rank(*_inputs(spark, tables_dir))


def cap_trends_job(spark: SparkSession, tables_dir: str, store: ResultStore | None = None,
                   **options) -> DataFrame:
    """Top-N cap trends, published to ``top_coins_trends``."""
    return publish(spark, tables_dir, market.cap_trends(*_inputs(spark, tables_dir), **options),
                   "top_coins_trends", ["date", "name"], store)


def market_share_job(spark: SparkSession, tables_dir: str, store: ResultStore | None = None,
                     **options) -> DataFrame:
    """Daily market share, published to ``market_cap_share``."""
    return publish(spark, tables_dir, market.market_share(*_inputs(spark, tables_dir), **options),
                   "market_cap_share", ["date", "label"], store)


def rank_race_job(spark: SparkSession, tables_dir: str, store: ResultStore | None = None,
                  **options) -> DataFrame:
    """Rank race of the start day's top N, published to ``coin_race``."""
    return publish(spark, tables_dir, market.rank_race(*_inputs(spark, tables_dir), **options), "coin_race",
                   ["date", "rank", "name"], store)


def market_cap_chart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily total market cap downsampled to the point budget."""
    return market.market_cap_chart(*_inputs(spark, tables_dir))


def price_chart_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every coin's price series downsampled to a chart budget."""
    return market.price_chart_points(*_inputs(spark, tables_dir))


def volume_by_month_job(spark: SparkSession, tables_dir: str, store: ResultStore | None = None,
                        **options) -> DataFrame:
    """Monthly volume of the default year, published to ``monthly_volume_for_year``."""
    return publish(spark, tables_dir, hist.volume_by_month(*_inputs(spark, tables_dir), **options),
                   "monthly_volume_for_year", ["month"], store)


def volume_by_year_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly volume and the yearly mean of months, for every year."""
    return hist.volume_by_year_month(*_inputs(spark, tables_dir))


def daily_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traded volume per day over eligible coins."""
    return hist.daily_volume(*_inputs(spark, tables_dir))


def history_deviation_from_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's price against its coin's all-time mean."""
    return hist.history_deviation_from_mean(*_inputs(spark, tables_dir))


def series_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct days, first and last day and gaps per coin."""
    return hist.series_coverage(*_inputs(spark, tables_dir))


def orphan_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History coin ids that match no listed coin."""
    return hist.orphan_history(*_inputs(spark, tables_dir))


def excluded_coins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed coins the report eligibility rule drops, with the reason."""
    return hist.excluded_coins(tables.coins(spark, tables_dir))


def namesake_coins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names shared by several coin ids (case-insensitive, untrimmed)."""
    return hist.namesake_coins(tables.coins(spark, tables_dir))


def history_key_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(coin, day) pairs with more than one history row."""
    return hist.history_key_violations(tables.history(spark, tables_dir))


def history_latest_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One history row per (coin, day): the latest written."""
    return hist.history_latest_rows(tables.read_table(spark, tables_dir, tables.PRICE_HISTORY))


def approx_median_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based median daily price per coin."""
    return hist.approx_median_price(*_inputs(spark, tables_dir))


def refresh_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the five reports together; one row per collection."""
    h, c = _inputs(spark, tables_dir)
    return refresh_reports(spark, h, c, store_for(spark, tables_dir))


def coin_daily_returns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day price change per coin over the latest-row history."""
    return hist.coin_daily_returns(tables.read_table(spark, tables_dir, tables.PRICE_HISTORY),
                                   tables.coins(spark, tables_dir))


def coin_drawdowns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coin's deepest fall from a peak, and when it recovered."""
    return moves.coin_drawdowns(tables.read_table(spark, tables_dir, tables.PRICE_HISTORY),
                                tables.coins(spark, tables_dir))


def market_beta_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each coin's daily returns go with the market's."""
    return moves.market_beta(tables.read_table(spark, tables_dir, tables.PRICE_HISTORY),
                             tables.coins(spark, tables_dir))


def baseline_freshness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the stored baseline lags behind each coin's newest day."""
    return baseline_freshness(tables.read_table(spark, tables_dir, tables.STORED_BASELINES),
                              *_inputs(spark, tables_dir))


def publish_reports_for_range_job(spark: SparkSession, tables_dir: str, start="2013-05-05",
                                  end="2021-06-30", n: int = 10, year: int = 2021) -> DataFrame:
    """Publish four reports for a range of dates and return the stored values."""
    return publish_reports_for_range(spark, *_inputs(spark, tables_dir), store_for(spark, tables_dir),
                                     start, end, n, year)


def complete_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history with every gap filled, stored as ``complete_history``."""
    return publish(spark, tables_dir, series.complete_history(*_full_inputs(spark, tables_dir)), "complete_history")


def price_chart_shape_job(spark: SparkSession, tables_dir: str, points: int = market.DEFAULT_CHART_POINTS) -> DataFrame:
    """Chart-sized price series that keep their shape."""
    return series.price_chart_shape(*_full_inputs(spark, tables_dir), points)


def market_index_job(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """The daily level of an index of the largest coins."""
    return market_index.market_index(*_full_inputs(spark, tables_dir), n)


def active_coins_over_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coins traded in the last 7, 30 and 365 days, estimated from the daily
    sketches that are stored as ``daily_coin_sketches``."""
    sketches = market_index.daily_coin_sketches(tables.history(spark, tables_dir))
    return market_index.active_coins_over_time(publish(spark, tables_dir, sketches, "daily_coin_sketches"))


def prices_vs_baseline_in_force_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and live prices against the stored baseline of their time."""
    history, coins = _full_inputs(spark, tables_dir)
    return prices_vs_baseline_in_force(tables.read_table(spark, tables_dir, tables.STORED_BASELINES), history,
                                       tables.messages(spark, tables_dir), coins)


def _deliveries(history: DataFrame, cut: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The rows written before a moment, or at an unknown time, and the rest."""
    new = F.coalesce(F.col("last_updated") >= F.lit(cut), F.lit(False))
    return history.where(~new), history.where(new)


FIRST_DELIVERY_ENDS = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)


def update_mean_prices_job(spark: SparkSession, tables_dir: str, cut: dt.datetime = FIRST_DELIVERY_ENDS) -> DataFrame:
    """Mean prices after two deliveries of history, the second of which is read
    alone; the result replaces ``average_prices``."""
    history, coins = _full_inputs(spark, tables_dir)
    state = run_folder(spark, "price-sums")
    for delivery in _deliveries(history, cut):
        baseline = publish(spark, tables_dir, increments.update_mean_prices(delivery, coins, state), "average_prices")
    return baseline


def refresh_changed_days_job(spark: SparkSession, tables_dir: str, cut: dt.datetime = FIRST_DELIVERY_ENDS) -> DataFrame:
    """The days whose market totals the second of two deliveries changes."""
    history, coins = _full_inputs(spark, tables_dir)
    run = run_folder(spark, "daily-totals")
    for delivery in _deliveries(history, cut):
        changes = increments.refresh_changed_days(delivery, coins, f"{run}/latest", ResultStore(f"{run}/store"))
    return changes


def trend_crossings_job(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """When coins' 50-day mean prices cross their 200-day means, from a daily price
    table stored in buckets by coin (default: as many as shuffle partitions)."""
    path = new_version(output_folder(spark, tables_dir, "daily-prices"))
    prices = write_buckets(trends.daily_prices(*_full_inputs(spark, tables_dir)),
                           path.rsplit("/", 1)[1].replace("-", "_"), path, "id",
                           buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return trends.trend_crossings(prices)
