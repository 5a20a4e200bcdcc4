"""Live queries over the tick topic, usable on a stream or a batch.

* price swings: sliding five-minute windows, watermarked, append mode
* tick rate and hourly price range: the same machinery, other windows
* live vs baseline: a stateless stream-static join against the stored
  mean-price baseline
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import deviation_pct, fold_case, market_cap
from ..functions.ticks import decode_ticks
from ..operators.joins import salted_equi_join
from ..functions.ticks import TICK_FIELDS
from ..plans.live import hourly_price_range, price_swings, tick_rate

__all__ = ["live_vs_baseline", "price_swings", "tick_rate", "hourly_price_range",
           "stream_ticks"]


def stream_ticks(messages: DataFrame, fields: tuple[str, ...] = TICK_FIELDS) -> DataFrame:
    """Decoded ticks of a message stream (or table), without topic columns."""
    return decode_ticks(messages, keep=(), fields=fields)


def live_vs_baseline(ticks: DataFrame, baseline: DataFrame, salts: int = 16) -> DataFrame:
    """Each tick beside every baseline row whose lower-cased name equals the
    lower-cased tick id, with its deviation from the mean and market cap.

    Baseline rows without a mean are dropped on the static side. The join is
    salted because one slug may carry a large share of the ticks; while the
    baseline is small Spark broadcasts it and the salt costs nothing."""
    known = (baseline.where(F.col("average_price").isNotNull())
             .select(F.col("name").alias("_baseline_name"),
                     F.col("average_price").alias("historical_avg_price")))
    ticks = ticks.select("id", "name", "current_price", "circulating_supply", "total_volume")
    joined = salted_equi_join(ticks, known, fold_case("id"), fold_case("_baseline_name"), salts)
    return joined.select(
        "id", "name", "current_price", "circulating_supply", "total_volume",
        "historical_avg_price",
        deviation_pct("current_price", "historical_avg_price").alias("deviation_pct"),
        market_cap("current_price", "circulating_supply").alias("market_cap"))
