"""The command-line runner finds jobs by name and writes their result."""

import pytest

from coinlens.__main__ import find_job, job_names, main


def test_job_names_cover_the_jobs():
    names = set(job_names())
    assert {"market_share", "price_swings", "archive_ingest", "snapshot_to_ticks"} <= names


def test_unknown_job_is_reported():
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_main_writes_the_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    main(["excluded_coins", small_dir, "--show", "0", "--out", out])
    assert spark.read.parquet(out).columns == ["id", "name", "reason"]


def test_report_parameters_reach_the_report(spark, small_dir, tmp_path):
    from coinlens import tables
    from coinlens.plans import market
    from support import spark_rows
    out = str(tmp_path / "trends")
    main(["cap_trends", small_dir, "--start", "2016-01-01", "--end", "2017-12-31", "--n", "3",
          "--show", "0", "--out", out])
    expected = market.cap_trends(tables.history(spark, small_dir), tables.coins(spark, small_dir),
                                 "2016-01-01", "2017-12-31", n=3)
    assert spark_rows(spark.read.parquet(out)) == spark_rows(expected)


def test_parameters_a_report_does_not_take_are_rejected(spark, small_dir):
    with pytest.raises(SystemExit):
        main(["volume_by_month", small_dir, "--n", "3", "--show", "0"])


def test_report_with_parameters_replaces_the_stored_collection(spark, small_dir, tmp_path):
    from coinlens import tables
    from coinlens.plans import market
    from coinlens.sources.store import ResultStore, collection_scan
    from support import spark_rows
    for n in ("2", "4"):
        main(["rank_race", small_dir, "--start", "2016-01-01", "--n", n, "--store", str(tmp_path), "--show", "0"])
    expected = market.rank_race(tables.history(spark, small_dir), tables.coins(spark, small_dir), "2016-01-01", n=4)
    stored = collection_scan(spark, ResultStore(str(tmp_path)), "coin_race", expected.schema)
    assert spark_rows(stored) == spark_rows(expected)


def test_live_queries_start_from_arguments(spark, small_dir, tmp_path):
    from coinlens import schemas, tables
    from coinlens.jobs import live
    from coinlens.sources.store import ResultStore, collection_scan
    from coinlens.streaming.__main__ import main as start
    from support import spark_rows
    topic, store = tables.table_path(small_dir, tables.TICK_MESSAGES), str(tmp_path / "store")
    main(["mean_prices", small_dir, "--store", store, "--show", "0"])
    for query in ("price_swings", "live_vs_baseline", "market_board"):
        for _ in range(2):
            start([query, "--folder", topic, "--store", store, "--checkpoint", str(tmp_path / query), "--once"])
    for collection, schema, job in (
            ("price_change", schemas.PRICE_CHANGE, live.price_swings_job),
            ("stream_historical_join", schemas.LIVE_VS_BASELINE, live.live_vs_baseline_job),
            ("live_market_board", schemas.LIVE_MARKET_BOARD, live.live_market_board_job)):
        stored = collection_scan(spark, ResultStore(store), collection, schema)
        assert spark_rows(stored) == spark_rows(job(spark, small_dir))
