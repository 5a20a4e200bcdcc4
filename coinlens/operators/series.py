"""Ranking and chart downsampling over time series.

Downsampling never numbers raw rows inside one window partition. Rows are
first counted per distinct (series, ordering key) with a partial aggregate,
so repeated rows and a hot coin collapse before the shuffle; positions are
then running sums of those counts over a series' distinct keys, which are
bounded by its number of distinct days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import shared_stride


def _ceil_div(a: Column, b: Column) -> Column:
    return F.floor((a + b - F.lit(1)) / b).cast("long")


def downsample_per_series(rows: DataFrame, series: str, order: list[str],
                          stride_of_rows: Callable[[Column], Column],
                          output: list[str]) -> DataFrame:
    """Keep the rows at positions 0, k, 2k, ... of each series, ordered by
    ``order`` ascending (NULLs first), where k = ``stride_of_rows(c)`` for a
    series of c rows. Rows that are equal in every output and ordering column
    are indistinguishable, so each is emitted as often as its positions hit a
    multiple of k."""
    keys = [series, *order]
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    by_series = Window.partitionBy(series)
    running = by_series.orderBy(*[F.col(c).asc_nulls_first() for c in order]) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (counted
              .withColumn("_end", F.sum("_n").over(running))
              .withColumn("_rows", F.sum("_n").over(by_series)))
    stride = stride_of_rows(F.col("_rows"))
    start = F.col("_end") - F.col("_n")
    kept = placed.withColumn("_kept", _ceil_div(F.col("_end"), stride) - _ceil_div(start, stride))
    kept = kept.where(F.col("_kept") > 0)
    return (kept.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_kept").cast("int"))))
            .select(*output))


def sample_shared_dates(per_date: DataFrame, points: float, column: str = "date") -> DataFrame:
    """Keep the rows of every k-th date, from the first, with
    k = max(trunc(D / points), 1) for D dates.

    ``per_date`` holds one row per date of a bounded date range, so its dates
    can be numbered in place: the input is read once and nothing is joined."""
    ordered = per_date.withColumn("_pos", F.row_number().over(Window.orderBy(column)) - 1)
    counted = ordered.withColumn("_dates", F.count(F.lit(1)).over(Window.partitionBy()))
    return counted.where(F.col("_pos") % shared_stride(F.col("_dates"), points) == 0).drop("_pos", "_dates")


def rank_within(df: DataFrame, partition: str, value: str, name: str = "rank") -> DataFrame:
    """1 + the number of rows of the same partition with a larger value; ties
    share a rank and leave a gap."""
    w = Window.partitionBy(partition).orderBy(F.col(value).desc())
    return df.withColumn(name, F.rank().over(w))


def rank_by_value_counts(df: DataFrame, partition: str, value: str,
                         name: str = "rank", ranges: int = 100) -> DataFrame:
    """The same rank as ``rank_within``, for partitions that may be large.

    Rows are first counted per distinct (partition, value). A quantile sketch
    then cuts the values of each partition into ``ranges`` of about equal size.
    A rank is the number of rows in higher ranges plus those with larger values
    in its own, so a window never holds more than one range; ranks are joined
    back on (partition, value). NULL values come last."""
    counts = df.groupBy(partition, value).agg(F.count(F.lit(1)).alias("_n"))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = counts.groupBy(F.col(partition).alias("_c")).agg(F.percentile_approx(value, shares).alias("_cuts"))
    higher = F.size(F.filter("_cuts", lambda cut: cut > F.col(value)))
    placed = counts.join(cuts, F.col(partition) == F.col("_c")).select(
        F.col(partition).alias("_p"), F.col(value).alias("_v"), "_n",
        F.when(F.col(value).isNull(), ranges).otherwise(higher).alias("_range"))
    before = lambda window: F.coalesce(
        F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = placed.groupBy("_p", "_range").agg(F.sum("_n").alias("_n"))
    offsets = totals.select("_p", "_range", before(Window.partitionBy("_p").orderBy("_range")).alias("_offset"))
    within = placed.withColumn("_before", before(
        Window.partitionBy("_p", "_range").orderBy(F.col("_v").desc())))
    ranks = within.join(offsets, ["_p", "_range"]).select(
        "_p", "_v", (F.col("_offset") + F.col("_before") + 1).cast("int").alias(name))
    joined = df.join(ranks, (df[partition] == ranks["_p"]) & df[value].eqNullSafe(ranks["_v"]))
    return joined.drop("_p", "_v")
