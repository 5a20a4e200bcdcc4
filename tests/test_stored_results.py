"""Stored results outlive the application that wrote them."""

import io
import os
import subprocess
import sys
import zipfile

import pytest
from coinlens import schemas
from coinlens.functions.ticks import decode_ticks
from coinlens.jobs import live
from coinlens.sources import archives
from coinlens.sources.store import ResultStore, collection_overwrite, collection_scan
from pyspark.sql import functions as F

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
MEANS = """
from coinlens.config import build_session
from coinlens.jobs.batch import mean_prices_job
spark = build_session("local[2]", 2, extra={"spark.coinlens.dir": %r, "spark.checkpoint.dir": %r})
print("STAMP", mean_prices_job(spark, %r).selectExpr("unix_micros(max(date_time))").first()[0])
"""


def test_a_later_application_reads_the_stored_baseline(spark, data_root, tmp_path):
    tables_dir = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.coinlens.dir", None)
    spark.conf.set("spark.coinlens.dir", str(tmp_path))
    try:
        for _ in range(2):
            done = subprocess.run([sys.executable, "-c", MEANS % (str(tmp_path), str(tmp_path / "c"), tables_dir)],
                                  cwd=ROOT, capture_output=True, text=True, timeout=200)
            stamp = int(done.stdout.rpartition("STAMP")[2])
            stored = live.stored_baseline(spark, tables_dir)
            assert stored.select(F.expr("unix_micros(max(date_time))")).first()[0] == stamp
    finally:
        spark.conf.unset("spark.coinlens.dir")
        if before:
            spark.conf.set("spark.coinlens.dir", before)


def test_a_rerun_leaves_earlier_results_readable(spark, tmp_path):
    store, schema = ResultStore(str(tmp_path)), spark.range(1).schema
    assert collection_scan(spark, store, "x", schema).count() == 0
    collection_overwrite(spark.range(3), store, "x")
    first = collection_scan(spark, store, "x", schema)
    collection_overwrite(spark.range(5), store, "x")
    assert (first.count(), collection_scan(spark, store, "x", schema).count()) == (3, 5)


def test_text_after_a_tick_makes_it_invalid(spark):
    values = ['{"id":"a"}', '{"id":"a"} tail', '{"id":"a"}]', '{"id":"a"},{"id":"b"}', '[{"id":"a"}]', '{"id":', ""]
    rows = spark.createDataFrame([(0, i, v.encode()) for i, v in enumerate(values)],
                                 "partition int, offset long, value binary")
    assert [r.id for r in decode_ticks(rows).orderBy("offset").collect()] == ["a"] + [None] * 6


def packed(text):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        archive.writestr("coins.csv", text)
    return data.getvalue()


@pytest.mark.parametrize("content, names", [
    (b"not a zip", []),
    (packed("\ufeffid,name\n1,a\rb\n2,\"c\r\nd\"\r\n3," + "x" * 200_000 + "\n"), ["a\rb", "c\r\nd", "x" * 200_000]),
])
def test_archives_land_whole_fields(spark, tmp_path, content, names):
    """Archives made up for the test: a broken one, and one with a byte-order
    mark, line breaks inside fields and a very long field."""
    rows = spark.createDataFrame([("a.zip", bytearray(content))], "path string, content binary")
    assert archives.land_archives(spark, rows, str(tmp_path)).count() == bool(names)
    table = archives.landed_table(spark, str(tmp_path), "coins")
    found = table.select("id", "name").collect()
    assert sorted((r.id, r.name) for r in found) == [(str(i + 1), n) for i, n in enumerate(names)]


def test_named_history_without_rows_is_read_back(spark, tmp_path):
    from coinlens.jobs.ingest import build_named_history_by_year, read_named_history
    history = spark.createDataFrame([], schemas.HISTORY)
    build_named_history_by_year(history, spark.createDataFrame([], schemas.COINS), str(tmp_path / "h"))
    assert read_named_history(spark, str(tmp_path / "h")).collect() == []
