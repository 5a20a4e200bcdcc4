import gzip
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from coinlens.llm import warc
from coinlens.llm.shards import opened
from coinlens.llm.workspace import new_folder


@pytest.fixture(scope="module")
def pages(spark):
    """Pages made up for the test: copies, odd URLs, and one that holds a whole
    archive record of its own in its text."""
    inner = "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n" * 9
    same = "<p>é same</p>" * 20
    rows = [(5, "http://a/?q=ü b\r\nX: y", same), (3, None, same), (9, "http://c", same), (9, "http://c", same),
            (1, "http://d", "short"), (2, "http://e", "short"), (4, "", None), (6, "x", ""), (7, "x", inner),
            (None, "http://n", same), (8, "long", "".join(f"<i>{n * 7919 % 9973}</i>" for n in range(60_000)))]
    return spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, type string")


@pytest.mark.parametrize("split_bytes", [97, 1000, warc.SPLIT_BYTES])
def test_every_record_is_read_once(spark, pages, split_bytes):
    files = warc.write_warc(pages.coalesce(2), new_folder(spark, "w"))
    records = warc.read_warc(files, split_bytes).collect()
    want = Counter((warc.record_name(p.page_id), len((p.html or "").encode())) for p in pages.collect())
    assert Counter((r.record_id, r.payload_bytes) for r in records) == want
    kinds = {r.record_id: (r.type, r.refers_to) for r in records}
    name = warc.record_name
    assert {i: kinds[name(i)] for i in (5, 3, 9, None, 1, 2)} == {
        5: ("revisit", name(3)), 3: ("response", None), 9: ("revisit", name(3)), None: ("revisit", name(3)),
        1: ("response", None), 2: ("response", None)}
    assert {r.payload for r in records if r.record_id == name(7)} == {
        next(p.html for p in pages.collect() if p.page_id == 7).encode()}


def test_a_damaged_record_is_skipped(tmp_path):
    """Bytes inside one record are overwritten on purpose."""
    parts = [warc._member(i, "u", bytes(str(i), "ascii") * 5000, "d", None, "t") for i in range(5)]
    parts[2] = parts[2][:40] + b"\0" * 60 + parts[2][100:]
    path = tmp_path / "broken.warc.gz"
    path.write_bytes(b"".join(parts) + parts[0][:50])
    with opened(str(path)) as file:
        found = [warc._record(x)[1] for x in warc.members(file, 0, path.stat().st_size)]
    assert found == [warc.record_name(i) for i in (0, 1, 3, 4)]


def test_files_are_plain_gzip(spark, pages):
    for part in warc.write_warc(pages, new_folder(spark, "w")).collect():
        with opened(part.path) as file:
            assert gzip.decompress(file.read()).count(b"WARC-Record-ID") == part.records


def test_pages(spark, small_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    firsts = defaultdict(list)
    for i, html in pages.items():
        firsts[html].append(i)
    rows = warc.archived_pages_job(spark, small_dir).collect()
    want = set()
    for i, html in pages.items():
        first = min(firsts[html]) if len(html) >= 100 else i
        want.add((i, len(html), sha256(html).hexdigest(), "response" if first == i else "revisit",
                  None if first == i else first))
    assert len(rows) == len(pages) and {tuple(r) for r in rows} == want


def test_no_rows(spark, pages):
    files = warc.write_warc(pages.where("false"), new_folder(spark, "w"))
    assert warc.read_warc(files).collect() == []


def test_archives_are_read_about_once(tmp_path):
    """Small records made up for the test."""
    path = tmp_path / "a.warc.gz"
    path.write_bytes(b"".join(warc._member(n, None, f"page {n} {n ** 9}".encode() * 20, "x", None, "now") for n in range(20_000)))

    class Counted:
        read = 0

        def size(self):
            return path.stat().st_size

        def read_at(self, size, at):
            with path.open("rb") as file:
                file.seek(at)
                data = file.read(size)
            self.read += len(data)
            return data

    counted = Counted()
    assert sum(1 for _ in warc.members(warc.ReadAhead(counted), 0, path.stat().st_size)) == 20_000
    assert counted.read < 2 * path.stat().st_size
