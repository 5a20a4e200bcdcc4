"""Row filters. Each is a plain predicate so that Catalyst can push it into
the Parquet scan (date ranges) or onto the small side of a join (names)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import EXCLUDED_FRAGMENTS, eligible_name


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def filter_date_range(df: DataFrame, start, end, column: str = "date") -> DataFrame:
    """Keep start <= date <= end, both ends inclusive, as typed date literals."""
    return df.where(F.col(column).between(F.lit(as_date(start)), F.lit(as_date(end))))


def filter_year(df: DataFrame, year: int, column: str = "date") -> DataFrame:
    """Keep one calendar year, written as a date range so that it is pushed down."""
    return filter_date_range(df, dt.date(year, 1, 1), dt.date(year, 12, 31), column)


def filter_on_date(df: DataFrame, day, column: str = "date") -> DataFrame:
    return df.where(F.col(column) == F.lit(as_date(day)))


def filter_name_exclusion(df: DataFrame, column: str = "name",
                          exclude: Iterable[str] = EXCLUDED_FRAGMENTS) -> DataFrame:
    """Drop NULL names and names containing an excluded fragment in any case."""
    return df.where(eligible_name(column, exclude))


def label_top_or_others(flag: Column, name: Column, other: str = "Others") -> Column:
    """The coin's name for flagged (top) coins, one shared label for the rest."""
    return F.when(flag, name).otherwise(F.lit(other))


def project_columns(df: DataFrame, columns: list[str] | dict[str, str]) -> DataFrame:
    """Keep, rename and reorder columns by name: a list keeps names, a dict
    maps each kept column to its output name, in the dict's order."""
    if isinstance(columns, dict):
        return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])
    return df.select(*columns)
