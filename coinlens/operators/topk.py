"""Top-k selection. ``orderBy`` next to ``limit`` plans as a
TakeOrderedAndProject: each task keeps its best k rows, no full sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validate_count(n, minimum: int = 1) -> int:
    """N must be an integer of at least ``minimum``."""
    if isinstance(n, bool) or not isinstance(n, int):
        if isinstance(n, float) and n.is_integer():
            n = int(n)
        else:
            raise ValueError(f"number of coins must be an integer, got {n!r}")
    if n < minimum:
        raise ValueError(f"number of coins must be at least {minimum}, got {n}")
    return n


def top_n(df: DataFrame, n: int, order: list, position: str | None = "position") -> DataFrame:
    """The first n rows in ``order``, numbered 1..n when ``position`` is set."""
    top = df.orderBy(*order).limit(n)
    if position:
        # At most n rows: a single-partition window is bounded by n.
        top = top.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    return top


def top_by_total(totals: DataFrame, n: int, total: str = "mc_summed",
                 key: str = "coin_id", position: str | None = "position") -> DataFrame:
    """The n keys with the largest total, NULL totals last, ties to the lower key."""
    return top_n(totals, n, [F.col(total).desc_nulls_last(), F.col(key).asc()], position)


def top_on_date(day_values: DataFrame, n: int, value: str = "mc", key: str = "coin_id",
                position: str | None = "position") -> DataFrame:
    """The n keys with the largest value on one day; each key counts once
    with its largest value; ties to the lower key."""
    per_key = day_values.groupBy(key).agg(F.max(value).alias(value),
                                          F.max("name").alias("name"))
    return top_n(per_key, n, [F.col(value).desc_nulls_last(), F.col(key).asc()], position)
