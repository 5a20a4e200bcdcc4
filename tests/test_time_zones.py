"""Jobs give the same instants whatever the session time zone."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from coinlens.jobs import live, snapshots
from support import spark_rows

JOBS = [live.decode_ticks_job, live.hourly_price_range_job, live.approx_distinct_live_coins_job,
        live.price_swings_batch_job, live.late_tick_report_job, snapshots.topic_publish_job,
        snapshots.snapshot_to_ticks_job]


def as_micros(df):
    return df.select(*[F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, TimestampType)
                       else F.col(f.name) for f in df.schema.fields])


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_instants_under_another_zone(spark, small_dir, job):
    utc = spark_rows(as_micros(job(spark, small_dir)))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = spark_rows(as_micros(job(spark, small_dir)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
