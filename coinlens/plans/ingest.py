"""From landed raw tables to typed coins and history, and the named
history that the reports and the mean-price baseline read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import stamp_run_time
from .history import named_history

# A day as YYYY-MM-DD, optionally followed by a space and a time of day.
DAY_WITH_OPTIONAL_TIME = r"^(\d{4}-\d{2}-\d{2})( .*)?$"


def _text(df: DataFrame, column: str):
    return F.col(f"`{column}`") if column in df.columns else F.lit(None).cast("string")


def parse_coins(landed: DataFrame) -> DataFrame:
    """Typed coin rows bound by header name; unparseable values become NULL
    and text passes unchanged."""
    return landed.select(
        _text(landed, "id").try_cast("bigint").alias("id"),
        _text(landed, "name").alias("name"), _text(landed, "symbol").alias("symbol"),
        _text(landed, "slug").alias("slug"), _text(landed, "platform").alias("platform"),
        F.try_to_date(_text(landed, "date_added"), "yyyy-MM-dd").alias("date_added"))


def parse_history(landed: DataFrame) -> DataFrame:
    """The five typed history columns, bound by header name. Doubles are the
    nearest double to the decimal text; a day may carry a time part."""
    day = F.regexp_extract(_text(landed, "date"), DAY_WITH_OPTIONAL_TIME, 1)
    return landed.select(
        F.try_to_date(F.when(day != "", day), "yyyy-MM-dd").alias("date"),
        _text(landed, "coin_id").try_cast("bigint").alias("coin_id"),
        _text(landed, "price").try_cast("double").alias("price"),
        _text(landed, "circulating_supply").try_cast("double").alias("circulating_supply"),
        _text(landed, "volume_24h").try_cast("double").alias("volume_24h"))


def named_history_with_year(history: DataFrame, coins: DataFrame) -> DataFrame:
    """Named history plus its calendar year, the partition column of the
    stored copy."""
    return named_history(history, coins).withColumn("year", F.year("date").cast("int"))


def mean_prices_from_named(named: DataFrame, at=None) -> DataFrame:
    """Mean price per (id, name) of a stored named history: every joined row
    counts, NULL names form their own group."""
    means = named.groupBy("id", "name").agg(F.avg("price").alias("average_price"))
    return stamp_run_time(means, at)
