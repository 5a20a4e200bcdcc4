"""Plan properties: filters reach the Parquet scan, reports hold no Python
UDF, building a report runs no Spark job, and downsampling equals a direct
row numbering."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coinlens import tables
from coinlens.functions.columns import series_stride
from coinlens.operators.series import downsample_per_series
from coinlens.plans import history as hist
from coinlens.plans import market
from support import spark_rows


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def inputs(spark, tables_dir):
    return tables.history(spark, tables_dir), tables.coins(spark, tables_dir)


def test_date_range_reaches_the_scan(spark, small_dir):
    base = market.market_cap_base(*inputs(spark, small_dir), "2015-01-01", "2015-12-31")
    plan = plan_text(base)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2015-01-01)" in plan
    assert "ReadSchema: struct<date:date,coin_id:bigint,price:double,circulating_supply:double>" in plan


def test_year_is_a_pushed_range(spark, small_dir):
    plan = plan_text(hist.volume_by_month(*inputs(spark, small_dir), 2016))
    assert "LessThanOrEqual(date,2016-12-31)" in plan


@pytest.mark.parametrize("report", [market.cap_trends, market.market_share, market.rank_race,
                                    market.daily_cap_share, market.price_chart_points])
def test_reports_hold_no_python(spark, small_dir, report):
    plan = plan_text(report(*inputs(spark, small_dir)))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_building_a_report_runs_no_job(spark, small_dir):
    tracker = spark.sparkContext.statusTracker()
    h, c = inputs(spark, small_dir)
    before = set(tracker.getJobIdsForGroup(None))
    market.market_share(h, c)
    market.cap_trends(h, c)
    market.rank_race(h, c)
    assert set(tracker.getJobIdsForGroup(None)) == before


def test_downsampling_equals_row_numbering(spark, odd_dir):
    h, c = inputs(spark, odd_dir)
    rows = h.select("coin_id", "date", "price")
    stride = lambda n: series_stride(n, 400.0, 3016)
    got = downsample_per_series(rows, "coin_id", ["date", "price"], stride,
                                ["coin_id", "date", "price"])
    w = Window.partitionBy("coin_id").orderBy(F.col("date").asc(), F.col("price").asc_nulls_first())
    numbered = (rows.withColumn("_p", F.row_number().over(w) - 1)
                .withColumn("_c", F.count(F.lit(1)).over(Window.partitionBy("coin_id"))))
    expected = numbered.where(F.col("_p") % stride(F.col("_c")) == 0).select("coin_id", "date", "price")
    assert spark_rows(got) == spark_rows(expected)


def scans(df, column):
    """How many scans of the executed plan read a column."""
    df.collect()
    found, initial = 0, None
    for line in plan_text(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial is not None and depth >= initial:
            continue
        initial = depth if "== Initial Plan ==" in line else None
        found += "FileScan" in line and column in line
    return found


@pytest.mark.parametrize("report, expected", [
    (market.market_share, 1), (market.market_cap_chart, 1), (market.daily_cap_share, 1),
    (market.daily_market_rank, 1),
    # One more for the start day, which is pushed to the scan.
    (market.rank_race, 2)])
def test_reports_share_their_read_of_history(spark, small_dir, report, expected):
    own = spark.newSession()
    own.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert scans(report(*inputs(own, small_dir)), "circulating_supply") == expected


def test_late_ticks_are_decoded_once(spark, small_dir):
    from coinlens.plans import live as plans
    own = spark.newSession()
    own.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert scans(plans.late_tick_report(tables.messages(own, small_dir)), "value") == 1


def test_live_join_is_salted(spark, small_dir):
    from coinlens.streaming import live as streams
    ticks = streams.stream_ticks(tables.messages(spark, small_dir))
    baseline = hist.mean_prices(*inputs(spark, small_dir))
    plan = plan_text(streams.live_vs_baseline(ticks, baseline))
    assert "_salt" in plan and "xxhash64" in plan


def test_late_tick_bucket_maxima_are_partially_aggregated(spark, small_dir):
    from coinlens.plans import live as plans
    plan = plan_text(plans.late_tick_report(tables.messages(spark, small_dir)))
    assert "partial_max" in plan
