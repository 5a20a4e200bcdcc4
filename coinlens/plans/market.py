"""Market-capitalisation reports: the eligible base rows, totals, top-N
choices, daily ranks and shares, and chart-sized downsampled series.

Every function takes DataFrames and returns a lazy DataFrame; nothing here
runs a Spark job.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (EXCLUDED_FRAGMENTS, eligible_name, market_cap, series_stride, share_pct,
                                 shared_stride, zero_if_null)
from ..operators.filters import as_date, filter_date_range, filter_on_date, label_top_or_others
from ..operators.joins import join_top_flag, join_top_members
from ..operators.series import (downsample_per_series, rank_by_value_counts, rank_within,
                                sample_shared_dates)
from ..operators.topk import top_by_total, top_on_date, validate_count

# Default report range: the full span of the historical data set.
DEFAULT_START = dt.date(2013, 4, 28)
DEFAULT_END = dt.date(2021, 7, 31)
# Default number of coins and chart point budget of the reports.
DEFAULT_TOP_N = 5
DEFAULT_BUDGET = 2000
# Points of a full-span price chart series.
DEFAULT_CHART_POINTS = 400
OTHERS = "Others"


def span_days(start, end) -> int:
    return (as_date(end) - as_date(start)).days


def market_cap_base(history: DataFrame, coins: DataFrame, start=DEFAULT_START,
                    end=DEFAULT_END, exclude: Iterable[str] = EXCLUDED_FRAGMENTS) -> DataFrame:
    """Eligible daily market-cap rows: history joined to coins, inside
    [start, end], without NULL names and names that hold a fragment of ``exclude``. mc = price x supply, NULL if
    either is NULL. Repeated rows stay."""
    rows = filter_date_range(history.select("coin_id", "date", "price", "circulating_supply"),
                             start, end)
    eligible = coins.select(F.col("id").alias("coin_id"), "name").where(eligible_name("name", exclude))
    return (rows.join(eligible, "coin_id", "inner")
            .select("coin_id", "name", "date",
                    market_cap("price", "circulating_supply").alias("mc")))


def zero_filled_base(history, coins, start, end, exclude: Iterable[str] = EXCLUDED_FRAGMENTS) -> DataFrame:
    return market_cap_base(history, coins, start, end, exclude).withColumn("mc", zero_if_null("mc"))


def total_cap_per_coin(history: DataFrame, coins: DataFrame, start=DEFAULT_START,
                       end=DEFAULT_END) -> DataFrame:
    """Sum of each eligible coin's non-NULL daily caps (NULL if all are NULL)
    and its number of base rows. A partial aggregate absorbs a hot coin."""
    base = market_cap_base(history, coins, start, end)
    return base.groupBy("coin_id", "name").agg(F.sum("mc").alias("mc_summed"),
                                               F.count(F.lit(1)).alias("days"))


def top_coins_by_total_cap(history: DataFrame, coins: DataFrame, start=DEFAULT_START,
                           end=DEFAULT_END, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The N coins with the largest summed cap, NULL last, ties to the lower id."""
    n = validate_count(n, 1)
    totals = total_cap_per_coin(history, coins, start, end)
    return top_by_total(totals, n).select("position", "coin_id", "name", "mc_summed")


def top_coins_on_date(history: DataFrame, coins: DataFrame, day=DEFAULT_START,
                      n: int = DEFAULT_TOP_N) -> DataFrame:
    """The N largest eligible coins on one day, each with its largest row."""
    n = validate_count(n, 1)
    base = zero_filled_base(history, coins, day, day)
    return top_on_date(base, n).select("position", "coin_id", "name", "mc")


def daily_totals(base: DataFrame) -> DataFrame:
    """Per date: total mc (repeats counted) and distinct coins. At most one
    row per day of the range."""
    return base.groupBy("date").agg(F.sum("mc").alias("total_mc"),
                                    F.count_distinct("coin_id").alias("coins"))


def daily_market_cap(history: DataFrame, coins: DataFrame, start=DEFAULT_START,
                     end=DEFAULT_END) -> DataFrame:
    return daily_totals(zero_filled_base(history, coins, start, end))


def daily_cap_share(history: DataFrame, coins: DataFrame, start=DEFAULT_START,
                    end=DEFAULT_END) -> DataFrame:
    """Each coin's share of its day's total cap, rounded to 4 places.

    Day totals have one row per day of the range, so they are broadcast to
    the per-coin rows instead of shuffling coins by date."""
    base = zero_filled_base(history, coins, start, end)
    per_coin = base.groupBy("date", "coin_id", "name").agg(F.sum("mc").alias("mc"))
    # Day totals come from the per-coin sums, so the history is read and
    # shuffled once; both branches reuse that exchange.
    totals = per_coin.groupBy("date").agg(F.sum("mc").alias("_day_total"))
    return (per_coin.join(F.broadcast(totals), "date")
            .select("date", "coin_id", "name", "mc",
                    share_pct("mc", "_day_total").alias("share_pct")))


def daily_market_rank(history: DataFrame, coins: DataFrame, start=DEFAULT_START,
                      end=DEFAULT_END) -> DataFrame:
    """Rank every base row by mc within its date (ties share, gaps follow).
    A day holds every listed coin, so ranks come from per-value counts
    instead of one window over the day's rows."""
    base = zero_filled_base(history, coins, start, end)
    return rank_by_value_counts(base, "date", "mc").select("date", "coin_id", "name", "mc", "rank")


def cap_trends(history: DataFrame, coins: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
               n: int = DEFAULT_TOP_N, budget: int = DEFAULT_BUDGET,
               exclude: Iterable[str] = EXCLUDED_FRAGMENTS) -> DataFrame:
    """Chart-sized cap series of the N coins with the largest summed cap.

    Coins sharing a name form one series ordered by (date, coin_id, mc with
    NULL first). A series of c rows keeps every k-th row with
    target = round(B / N * c / span) and k = max(round(c / target), 1)."""
    n = validate_count(n, 1)
    base = market_cap_base(history, coins, start, end, exclude)
    top = top_by_total(base.groupBy("coin_id", "name").agg(F.sum("mc").alias("mc_summed")),
                       n, position=None)
    members = join_top_members(base, top)
    points = float(budget) / n
    return downsample_per_series(
        members, "name", ["date", "coin_id", "mc"],
        lambda rows: series_stride(rows, points, span_days(start, end)),
        ["name", "date", "mc"])


def market_share(history: DataFrame, coins: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                 n: int = DEFAULT_TOP_N, budget: int = DEFAULT_BUDGET,
                 exclude: Iterable[str] = EXCLUDED_FRAGMENTS) -> DataFrame:
    """Daily share of the top N coins and of ``Others``, zero-filled over every
    (date, label) and downsampled to a shared set of dates.

    Plan: partial aggregates to (date, coin) and then (date, label);
    everything after works on one row per day, which holds the day's labels.
    A kept day is expanded to all labels, so there is no cross join."""
    n = validate_count(n, 0)
    base = zero_filled_base(history, coins, start, end, exclude)
    # One aggregate per (date, coin) feeds both the top-N totals and the
    # labelled daily sums; the two branches reuse its exchange, so the
    # history is read once.
    per_coin = base.groupBy("date", "coin_id", "name").agg(F.sum("mc").alias("mc"))
    if n > 0:
        top = top_by_total(per_coin.groupBy("coin_id", "name").agg(F.sum("mc").alias("mc_summed")),
                           n, position=None)
        flagged = join_top_flag(per_coin, top)
    else:
        flagged = per_coin.withColumn("is_top", F.lit(False))
    labelled = flagged.withColumn("label", label_top_or_others(F.col("is_top"), F.col("name"),
                                                               OTHERS))
    per_label = labelled.groupBy("date", "label").agg(F.sum("mc").alias("label_mc"))
    # The dates and labels that occur are one short row. It is made of all
    # columns, so that it reads the same shuffled rows as the rest.
    seen = per_label.agg(F.struct(
        F.array_sort(F.collect_set("date")).alias("dates"), F.collect_set("label").alias("labels"),
        F.sum("label_mc").alias("total")).alias("seen")).scalar()
    per_day = per_label.groupBy("date").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "label_mc"))).alias("_mc"),
        F.sum("label_mc").alias("_total"))
    stride = shared_stride(F.size(seen["dates"]), float(budget) / (n + 1))
    kept = (F.array_position(seen["dates"], F.col("date")) - 1) % stride == 0
    grid = per_day.select("date", "_mc", "_total", F.explode(F.when(kept, seen["labels"])).alias("label"))
    return grid.select("date", "label",
                       share_pct(F.element_at("_mc", F.col("label")), "_total").alias("Percentage"))


def rank_race(history: DataFrame, coins: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
              n: int = DEFAULT_TOP_N, budget: int = DEFAULT_BUDGET,
              exclude: Iterable[str] = EXCLUDED_FRAGMENTS) -> DataFrame:
    """Daily ranks within the cohort of the N largest coins on the start day.

    The cohort never changes; a member without a row on a date is absent.
    Dates are sampled with k = max(trunc(D / (B / N)), 1) over the cohort's
    D distinct dates."""
    n = validate_count(n, 1)
    base = zero_filled_base(history, coins, start, end, exclude)
    cohort = top_on_date(filter_on_date(base, start), n, position=None)
    members = join_top_members(base, cohort)
    copies = members.groupBy("date", "name", "mc").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    per_day = copies.groupBy("date").agg(F.collect_list(F.struct("name", "mc", "copies")).alias("rows"))
    kept = sample_shared_dates(per_day, float(budget) / n).select("date", F.inline("rows"))
    rows = kept.select("date", "name", "mc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rank_within(rows, "date", "mc").select("date", "name", "mc", "rank")


def market_cap_chart(history: DataFrame, coins: DataFrame, start=DEFAULT_START,
                     end=DEFAULT_END, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """Daily total cap downsampled with k = max(trunc(D / B), 1)."""
    totals = daily_market_cap(history, coins, start, end)
    return sample_shared_dates(totals, float(budget)).select("date", "total_mc")


def price_chart_points(history: DataFrame, coins: DataFrame, start=DEFAULT_START,
                       end=DEFAULT_END, points: int = DEFAULT_CHART_POINTS) -> DataFrame:
    """Every coin's price series in [start, end] downsampled per series with
    target = round(P * c / span) and k = max(round(c / target), 1)."""
    rows = filter_date_range(history.select("coin_id", "date", "price"), start, end)
    named = rows.join(coins.select(F.col("id").alias("coin_id")), "coin_id", "inner") \
        .withColumnRenamed("coin_id", "id")
    return downsample_per_series(
        named, "id", ["date", "price"],
        lambda c: series_stride(c, float(points), span_days(start, end)),
        ["id", "date", "price"])
