"""Exact order statistics of a timestamp column without sorting the table.

The k-th smallest instant is found by narrowing a histogram: counts per
hour, then per second inside the chosen hour, then per millisecond, then per
microsecond. Each step is one aggregate over the rows of the current bucket
and returns at most a few thousand counts, so no task or the driver ever
holds more than one bucket's histogram.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bucket widths in microseconds, coarse to fine.
_LEVELS = (3_600_000_000, 1_000_000, 1_000, 1)
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def kth_smallest_micros(df: DataFrame, column: str, k: int) -> int:
    """The k-th smallest (1-based) value of a timestamp column, as
    microseconds since the epoch. NULLs are ignored."""
    micros = df.select(F.unix_micros(F.col(column)).alias("_us")).where(F.col("_us").isNotNull())
    low, high, rank = None, None, k
    for width in _LEVELS:
        scope = micros
        if low is not None:
            scope = scope.where((F.col("_us") >= F.lit(low)) & (F.col("_us") < F.lit(high)))
        counts = (scope.groupBy(F.floor(F.col("_us") / F.lit(width)).alias("_b"))
                  .agg(F.count(F.lit(1)).alias("_n")).orderBy("_b").collect())
        seen = 0
        for row in counts:
            if seen + row["_n"] >= rank:
                low, high = row["_b"] * width, (row["_b"] + 1) * width
                rank -= seen
                break
            seen += row["_n"]
        else:
            raise ValueError(f"rank {k} is beyond the {seen} values of {column}")
    return low


def median_instant(df: DataFrame, column: str) -> dt.datetime:
    """The exact median of a timestamp column: the middle value, or the
    midpoint of the two middle values for an even count (rounded up to the
    next microsecond, so that it lies above the lower middle value)."""
    n = df.where(F.col(column).isNotNull()).count()
    if n == 0:
        raise ValueError(f"{column} has no values")
    lo = kth_smallest_micros(df, column, (n + 1) // 2)
    hi = lo if n % 2 else kth_smallest_micros(df, column, n // 2 + 1)
    return _EPOCH + dt.timedelta(microseconds=(lo + hi + 1) // 2)
