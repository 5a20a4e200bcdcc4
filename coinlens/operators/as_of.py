"""Finding the run that was in force at a moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def utc_day(time: Column | str) -> Column:
    """The UTC day of a timestamp as a number of days, in any session zone."""
    return F.floor(F.unix_micros(time) / F.lit(86_400_000_000))


def join_run_in_force(events: DataFrame, runs: DataFrame, time: str, run_time: str) -> DataFrame:
    """Add to each event the latest ``run_time`` of ``runs`` at or before its
    ``time``; events before the first run are left out.

    Runs are listed per day that has events: those of that day, and the last one
    before it. The event then takes its own from this short list, so there is no
    join on a range of times."""
    runs = runs.select(F.col(run_time).alias("run")).where("run is not null").distinct()
    per_day = runs.groupBy(utc_day("run").alias("day")).agg(F.collect_set("run").alias("own"))
    days = events.select(utc_day(time).alias("day")).distinct().join(per_day, "day", "full")
    # One row per day, so that a single window can hold them.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    listed = F.concat(F.coalesce("own", F.array()), F.array(F.max(F.array_max("own")).over(earlier)))
    days = days.where("day is not null").select("day", listed.alias("runs"))
    in_force = F.array_max(F.filter("runs", lambda run: run <= F.col(time)))
    return events.withColumn("day", utc_day(time)).join(days, "day").withColumn(run_time, in_force).where(
        F.col(run_time).isNotNull()).drop("day", "runs")
