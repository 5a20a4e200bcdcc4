"""Scalar column expressions. All of them stay inside Spark's code generation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Name fragments that make a coin ineligible for the market reports by default,
# matched case-insensitively anywhere in the name.
EXCLUDED_FRAGMENTS = ("innovative",)

_MICROS_PER_DAY = 86_400_000_000

# ISO-8601 date and time with a UTC offset or Z; the fraction is optional.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def market_cap(price: Column | str, supply: Column | str) -> Column:
    """price x circulating supply; NULL when either side is NULL."""
    return _col(price) * _col(supply)


def zero_if_null(x: Column | str) -> Column:
    return F.coalesce(_col(x), F.lit(0.0))


def round_half_up(x: Column | str, places: int) -> Column:
    """Round half away from zero (Spark's ``round``, not banker's ``bround``)."""
    return F.round(_col(x), places)


def share_pct(part: Column | str, total: Column | str, places: int = 4) -> Column:
    """part / total * 100 rounded; 0.0 when the total is zero or missing."""
    return F.coalesce(round_half_up(F.try_divide(_col(part), _col(total)) * 100.0, places),
                      F.lit(0.0))


def deviation_pct(x: Column | str, base: Column | str, places: int = 2) -> Column:
    """Signed (x - base) / base * 100 rounded; NULL when base is zero."""
    return round_half_up(F.try_divide(_col(x) - _col(base), _col(base)) * 100.0, places)


def range_pct(low: Column | str, high: Column | str, places: int = 3) -> Column:
    """(high - low) / low * 100 rounded; NULL when low is zero or NULL."""
    return round_half_up(F.try_divide(_col(high) - _col(low), _col(low)) * 100.0, places)


def series_stride(rows: Column | str, points: float, span_days: int) -> Column:
    """Per-series stride: target = round(points * rows / span), stride =
    max(round(rows / target), 1); 1 when span or target is zero."""
    rows = _col(rows).cast("double")
    target = (round_half_up(F.lit(float(points)) * rows / F.lit(float(span_days)), 0)
              if span_days else F.lit(None).cast("double"))
    stride = round_half_up(F.try_divide(rows, target), 0)
    return F.greatest(F.coalesce(stride, F.lit(1.0)), F.lit(1.0)).cast("long")


def shared_stride(distinct_dates: Column | str, points: float) -> Column:
    """Shared-date stride: max(trunc(dates / points), 1), in doubles."""
    ratio = _col(distinct_dates).cast("double") / F.lit(float(points))
    return F.greatest(F.floor(ratio), F.lit(1)).cast("long")


def fold_case(text: Column | str) -> Column:
    """Lower-case for matching, without trimming or slugging."""
    return F.lower(_col(text))


def _holds_any(name: Column, fragments: Iterable[str]) -> Column:
    return reduce(Column.__or__, (F.lower(name).contains(part.lower()) for part in fragments), F.lit(False))


def eligible_name(name: Column | str = "name", exclude: Iterable[str] = EXCLUDED_FRAGMENTS) -> Column:
    """True for names the market reports keep: not NULL and free of the
    excluded fragments in any case."""
    name = _col(name)
    return name.isNotNull() & ~_holds_any(name, exclude)


def exclusion_reason(name: Column | str = "name") -> Column:
    """Why the report eligibility rule drops a name, NULL if it keeps it."""
    name = _col(name)
    return (F.when(name.isNull(), F.lit("null_name"))
            .when(_holds_any(name, EXCLUDED_FRAGMENTS), F.lit("excluded_fragment")))


def parse_event_time(text: Column | str) -> Column:
    """ISO-8601 instant with an offset or Z to a timestamp; NULL otherwise."""
    text = _col(text)
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text))


def iso_utc_text(ts: Column | str) -> Column:
    """A timestamp as ISO-8601 UTC text with microseconds and +00:00.

    The UTC fields are computed from epoch microseconds, so the text is the
    same under any session time zone (shifting the instant into the session
    zone would be ambiguous in the hour a daylight-saving change repeats)."""
    micros = F.unix_micros(_col(ts))
    day = F.floor(micros / F.lit(_MICROS_PER_DAY))
    of_day = micros - day * F.lit(_MICROS_PER_DAY)
    return F.format_string(
        "%sT%02d:%02d:%02d.%06d+00:00",
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
        F.floor(of_day / 3_600_000_000).cast("int"),
        F.floor(of_day % 3_600_000_000 / 60_000_000).cast("int"),
        F.floor(of_day % 60_000_000 / 1_000_000).cast("int"),
        (of_day % 1_000_000).cast("int"))


def stamp_run_time(df: DataFrame, at: dt.datetime | None = None,
                   column: str = "date_time") -> DataFrame:
    """Add one run timestamp to every row: the given instant, else the query's
    start time (``current_timestamp`` is constant within one query)."""
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn(column, stamp)
