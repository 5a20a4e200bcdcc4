"""Ingest: archive landing against a direct unpack, CSV round trips, the
year-partitioned named history and the stored baseline."""

import csv
import datetime as dt
import io
import os
import zipfile

import pyarrow.parquet as pq
import pytest

from coinlens import schemas, tables
from coinlens.jobs import ingest as jobs
from coinlens.plans import history as hist
from coinlens.plans import ingest
from coinlens.sources import archives as arch
from coinlens.sources.store import ResultStore, collection_overwrite, collection_scan


def direct_members(tables_dir):
    """Unpack the archives without Spark, as a cross-check."""
    out = {}
    t = pq.read_table(os.path.join(tables_dir, "raw_archives.parquet")).to_pylist()
    for row in t:
        try:
            z = zipfile.ZipFile(io.BytesIO(row["content"]))
        except zipfile.BadZipFile:
            continue
        for info in z.infolist():
            base = info.filename.split("/")[-1]
            if base in ("coins.csv", "historical.csv") and not any(
                    p.startswith("__MACOSX") for p in info.filename.split("/")):
                text = z.read(info).decode("utf-8")
                records = [r for r in csv.reader(io.StringIO(text, newline=""))][1:]
                out[(row["path"], info.filename)] = (info.file_size, [r for r in records if r])
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_ingest_matches_direct_unpack(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    expected = direct_members(tables_dir)
    got = jobs.archive_ingest_job(spark, tables_dir).collect()
    assert {(r.archive_path, r.member): (r.bytes, r.records) for r in got} == {
        k: (size, len(recs)) for k, (size, recs) in expected.items()}


def test_parsed_coins_bind_by_header_and_keep_text(spark, small_dir):
    expected = direct_members(small_dir)
    coins = jobs.parse_coins_csv_job(spark, small_dir).collect()
    raw = [rec for (path, member), (_, recs) in expected.items() if member.endswith("coins.csv")
           for rec in recs]
    assert sorted((r.name or "") for r in coins) == sorted(rec[1] for rec in raw)
    assert all(isinstance(r.id, int) for r in coins if r.id is not None)


def test_parse_history_types_and_bad_values(spark):
    # Made-up landed rows: a time part, n/a, an empty field and another column order.
    landed = spark.createDataFrame(
        [("7", "2020-01-02 10:00:00", "n/a", "1.5", None, "x"),
         ("8", "2020-01-03", "0.1", None, "12", None),
         ("x", "bad", "1e3", "2", "3", None)],
        "coin_id string, date string, price string, circulating_supply string, "
        "volume_24h string, note string")
    got = sorted(tuple(r) for r in ingest.parse_history(landed).collect()
                 if r.coin_id is not None)
    assert got == [(dt.date(2020, 1, 2), 7, None, 1.5, None),
                   (dt.date(2020, 1, 3), 8, 0.1, None, 12.0)]
    bad = [r for r in ingest.parse_history(landed).collect() if r.coin_id is None][0]
    assert (bad.date, bad.price) == (None, 1000.0)


def test_member_rules():
    assert arch.member_kind("coins.csv") == "coins"
    assert arch.member_kind("data/historical.csv") == "history"
    assert arch.member_kind("__MACOSX/._historical.csv") is None
    assert arch.member_kind("x/__MACOSX/coins.csv") is None
    assert arch.member_kind("coins.csv.bak") is None


def test_parse_member_quoting():
    # Made-up member text: quoted comma, doubled quotes, a line break, CRLF ends.
    text = 'id,name\r\n1,"A, ""B""\r\nC"\r\n2,\r\n'
    header, records = arch.parse_member(text)
    assert header == ["id", "name"]
    assert records == [{"id": "1", "name": 'A, "B"\r\nC'}, {"id": "2", "name": None}]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trim_raw_tables_round_trip(spark, data_root, folder, tmp_path):
    tables_dir = f"{data_root}/{folder}"
    zone = jobs.TrimmedZone(str(tmp_path / "trimmed"))
    raw_coins = tables.read_table(spark, tables_dir, tables.COIN_LISTING)
    raw_history = tables.read_table(spark, tables_dir, tables.PRICE_HISTORY)
    jobs.trim_raw_tables(raw_coins, raw_history, zone)
    jobs.trim_raw_tables(raw_coins, raw_history, zone)
    coins, history = jobs.read_trimmed(spark, zone)
    norm = lambda rows: sorted((tuple(r) for r in rows), key=repr)
    assert norm(coins.collect()) == norm(
        (r.id, r.name if r.name != "" else None) for r in raw_coins.select("id", "name").collect())
    assert norm(history.collect()) == norm(
        raw_history.select(*schemas.HISTORY.fieldNames()).collect())


def test_named_history_by_year_prunes_and_replaces(spark, small_dir, tmp_path):
    path = str(tmp_path / "by_year")
    h, c = tables.history(spark, small_dir), tables.coins(spark, small_dir)
    jobs.build_named_history_by_year(h, c, path)
    whole = jobs.read_named_history(spark, path)
    assert whole.count() == hist.named_history(h, c).count()
    ranged = jobs.read_named_history(spark, path, "2015-01-01", "2015-06-30")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    assert ranged.count() == hist.named_history(h, c).where(
        "date between '2015-01-01' and '2015-06-30'").count()
    jobs.build_named_history_by_year(h.where("date < '2014-01-01'"), c, path)
    assert {r.year for r in jobs.read_named_history(spark, path).select("year").collect()} == {2013}


def test_baseline_store_round_trip(spark, small_dir, tmp_path):
    store = ResultStore(str(tmp_path / "store"))
    empty = collection_scan(spark, store, "average_prices", schemas.BASELINE)
    assert empty.count() == 0 and empty.schema == schemas.BASELINE
    h, c = tables.history(spark, small_dir), tables.coins(spark, small_dir)
    first = dt.datetime(2026, 1, 1)
    second = dt.datetime(2026, 1, 2)
    collection_overwrite(hist.mean_prices(h, c, at=first), store, "average_prices")
    collection_overwrite(hist.mean_prices(h, c, at=second), store, "average_prices")
    back = collection_scan(spark, store, "average_prices", schemas.BASELINE).collect()
    assert {r.date_time for r in back} == {second}
    assert len(back) == hist.mean_prices(h, c).count()


def test_archive_to_mean_prices_matches_direct_join(spark, small_dir):
    expected = direct_members(small_dir)
    coins, hist_rows = [], []
    for (_, member), (_, recs) in expected.items():
        if member.endswith("coins.csv"):
            coins += [(int(r[0]), r[1] or None) for r in recs]
        else:
            hist_rows += [(int(r[0]), float(r[5]) if r[5] not in ("", "n/a") else None)
                          for r in recs if r[0].isdigit()]
    sums = {}
    for cid, name in coins:
        for hid, price in hist_rows:
            if hid == cid:
                s = sums.setdefault((cid, name), [0.0, 0])
                if price is not None:
                    s[0] += price
                    s[1] += 1
    got = {(r.id, r.name): r.average_price
           for r in jobs.archive_to_mean_prices_job(spark, small_dir).collect()}
    assert set(got) == set(sums)
    for key, (total, n) in sums.items():
        assert (got[key] is None) if n == 0 else got[key] == pytest.approx(total / n)


def _zip(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_land_archives_skips_junk_and_invalid_archives(spark, tmp_path):
    # Made-up archives: one valid, one that is not a zip, one with a nested member.
    good = _zip({"coins.csv": 'id,name\n1,"A, ""x"""\n2,\n',
                 "historical.csv": "coin_id,date,price\r\n1,2020-01-01,1.5\r\n",
                 "__MACOSX/._coins.csv": "junk", "readme.txt": "x"})
    nested = _zip({"data/coins.csv": "name,id\nB,3\n"})
    when = dt.datetime(2021, 1, 1)
    rows = [("a.zip", when, len(good), bytearray(good)),
            ("b.zip", when, 5, bytearray(b"nozip")),
            ("c.zip", when, len(nested), bytearray(nested))]
    archives = spark.createDataFrame(rows, "path string, modificationTime timestamp, "
                                           "length bigint, content binary")
    zone = str(tmp_path / "raw")
    report = sorted((r.archive_path, r.member, r.records)
                    for r in arch.land_archives(spark, archives, zone).collect())
    assert report == [("a.zip", "coins.csv", 2), ("a.zip", "historical.csv", 1),
                      ("c.zip", "data/coins.csv", 1)]
    coins = ingest.parse_coins(arch.landed_table(spark, zone, "coins")).collect()
    assert sorted((r.id, r.name) for r in coins) == [(1, 'A, "x"'), (2, None), (3, "B")]
    arch.land_archives(spark, archives.where("path = 'c.zip'"), zone)
    again = arch.landed_table(spark, zone, "coins").collect()
    assert [(r.id, r.name) for r in again] == [("3", "B")]


def test_members_of_one_archive_are_dealt_out(spark):
    """Made-up archive with several compressed, stored and damaged members after
    other bytes: several tasks unpack it, and the damaged member lands nothing."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for i in range(12):
            archive.writestr(f"päck{i}/coins.csv", f"id,name\n{i},coin{i}\n",
                             zipfile.ZIP_DEFLATED if i % 2 else zipfile.ZIP_STORED)
    content = b"before" + buffer.getvalue().replace(b"4,coin4", b"4,c0in4", 1)
    archives = spark.createDataFrame([("a.zip", bytearray(content))], "path string, content binary")
    rows = arch.unpack_archives(archives, 4).where("is_record").selectExpr(
        "member", "fields['name'] as name", "spark_partition_id() as task").collect()
    assert sorted((r.member, r.name) for r in rows) == sorted(
        (f"päck{i}/coins.csv", f"coin{i}") for i in range(12) if i != 4)
    assert len({r.task for r in rows}) == 4


def test_write_jobs_replace_their_previous_output(spark, small_dir):
    h, c = tables.history(spark, small_dir), tables.coins(spark, small_dir)
    expected = hist.named_history(h, c).count()
    jobs.build_named_history_job(spark, small_dir)
    assert jobs.build_named_history_job(spark, small_dir).count() == expected
    jobs.trim_raw_tables_job(spark, small_dir)
    assert jobs.trim_raw_tables_job(spark, small_dir).count() == h.count()
    first = {(r.archive_path, r.member) for r in jobs.archive_ingest_job(spark, small_dir).collect()}
    again = jobs.archive_ingest_job(spark, small_dir).collect()
    assert {(r.archive_path, r.member) for r in again} == first and len(again) == len(first)
