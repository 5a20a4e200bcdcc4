"""Web archives (WARC) written and read by tasks, each over its own range."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .shards import opened, write_shards
from .workspace import new_folder

MAGIC = b"\x1f\x8b\x08"
#: Compressed bytes that are decoded to see whether a member starts here.
PROBE = 1 << 16
CHUNK = 1 << 20
AHEAD = 4 << 20
SPLIT_BYTES = 64 << 20
#: Payloads from this size on are stored once.
SHARED_BYTES = 100

RECORD = "type string, record_id string, uri string, refers_to string, payload_digest string, " \
         "payload_bytes long, payload binary"


def write_warc(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", shared_bytes: int = SHARED_BYTES) -> DataFrame:
    """Write a record for every page to compressed archives under ``folder``.

    Of pages with the same payload of at least ``shared_bytes`` bytes, the one
    with the smallest id becomes a ``response``, the others a ``revisit`` that
    refers to it and repeats only the HTTP header. Smaller payloads are always
    responses. A null page is an empty payload, a null URL is left out, and rows
    repeating the smallest id are responses too; where no copy has an id, all
    are. Each record is a gzip member of its own. Returns the list of files.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    firsts = (rows.where(F.octet_length("payload") >= shared_bytes).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    when = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(file: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> tuple[int, int]:
        count = size = 0
        for batch in batches:
            for values in zip(*batch.columns):
                file.write(_member(*(value.as_py() for value in values), when))
                count, size = count + 1, size + len(values[2].as_py())
        return count, size

    return write_shards(rows.join(firsts, "digest", "left").select("id", "url", "payload", "digest", "first"),
                        folder, ".warc.gz", write)


def record_name(number: int | None) -> str:
    return f"<urn:x-page:{'' if number is None else number}>"


def _member(number: int | None, url: str | None, payload: bytes, digest: str, first: int | None,
            when: str) -> bytes:
    """One record as a gzip member."""
    revisit = first is not None and number != first
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_name(number),
            "WARC-Date": when, "WARC-Payload-Digest": f"sha256:{digest}"}
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if revisit:
        head |= {"WARC-Refers-To": record_name(first),
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
    return pack.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


def read_warc(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of gzip archives, which have ``path`` and ``bytes``.

    Every file is cut into ranges of ``split_bytes``, which are read apart. A
    range owns the records that start inside it: its task looks for the gzip
    magic, accepts a place where a WARC header can be decoded, and reads from
    there to the end of the last record it owns. A damaged record is skipped by
    looking for the next such place.

    ``payload`` is null for revisits; ``payload_bytes`` is its length, or the
    one stated by the HTTP header of a revisit.
    """
    size = F.lit(split_bytes).cast("long")
    ranges = files.where("bytes > 0").select("path", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("bytes") - 1, size)).alias("start"))
    count = ranges.count()
    ranges = ranges.repartition(max(1, min(count, 10_000))).select("path", "start", (F.col("start") + size).alias("stop"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, stop in zip(*(column.to_pylist() for column in batch.columns)):
                with opened(path) as file:
                    yield from _batches(_record(data) for data in members(ReadAhead(file), start, stop))

    return ranges.mapInArrow(run, RECORD)


class ReadAhead:
    """Reads a file in large pieces, of which callers get overlapping parts."""

    def __init__(self, file: pa.NativeFile, ahead: int = AHEAD):
        self.file, self.ahead, self.start, self.data, self.length = file, ahead, 0, b"", file.size()

    def size(self) -> int:
        return self.length

    def read_at(self, size: int, at: int) -> bytes:
        end = min(at + size, self.length)
        if at < self.start or end > self.start + len(self.data):
            self.start, self.data = at, self.file.read_at(max(size, self.ahead), at)
        return self.data[at - self.start:end - self.start]


def members(file: pa.NativeFile | ReadAhead, start: int, stop: int) -> Iterator[bytes]:
    """The decoded records that start in a range of a file."""
    at = _next_member(file, start, stop)
    while at is not None and at < stop:
        try:
            data, at = _decoded(file, at)
            yield data
            if at < stop and not _starts(file.read_at(PROBE, at), 0):
                at = _next_member(file, at, stop)
        except (zlib.error, EOFError):
            at = _next_member(file, at + 1, stop)


def _next_member(file: pa.NativeFile, start: int, stop: int) -> int | None:
    """The first place in the range where a record starts."""
    size = file.size()
    while start < min(stop, size):
        data = file.read_at(CHUNK + PROBE, start)
        at = data.find(MAGIC)
        while 0 <= at < min(CHUNK, stop - start):
            if _starts(data, at):
                return start + at
            at = data.find(MAGIC, at + 1)
        start += CHUNK
    return None


def _starts(data: bytes, at: int) -> bool:
    """Whether a gzip member with a WARC header starts here."""
    try:
        return zlib.decompressobj(31).decompress(data[at:at + PROBE], 64).startswith(b"WARC/")
    except zlib.error:
        return False


def _decoded(file: pa.NativeFile, at: int) -> tuple[bytes, int]:
    """A member's content, and where the next one starts."""
    unpack, parts, size = zlib.decompressobj(31), [], PROBE
    while not unpack.eof:
        data = file.read_at(size, at)
        if not data:
            raise EOFError("the archive ends within a record")
        parts.append(unpack.decompress(data))
        at, size = at + len(data), CHUNK
    return b"".join(parts), at - len(unpack.unused_data)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _record(data: bytes) -> tuple:
    lines, _, rest = data.partition(b"\r\n\r\n")
    head = _fields(lines)
    block = rest[:int(head.get("content-length", 0))]
    payload, length = block, len(block)
    if head.get("content-type", "").startswith("application/http"):
        lines, _, payload = block.partition(b"\r\n\r\n")
        length = int(_fields(lines).get("content-length", len(payload)))
    revisit = head.get("warc-type") == "revisit"
    return (head.get("warc-type"), head.get("warc-record-id"), head.get("warc-target-uri"),
            head.get("warc-refers-to"), head.get("warc-payload-digest"),
            length if revisit else len(payload), None if revisit else payload)


def _batches(records: Iterator[tuple], limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``limit`` bytes of payload."""
    names = [part.split(" ")[0] for part in RECORD.split(", ")]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    rows, held = [], 0

    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for record in records:
        rows.append(record)
        held += len(record[-1] or b"")
        if held > limit or len(rows) == 10_000:
            yield flush()
            rows, held = [], 0
    if rows:
        yield flush()


def archived_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives and read back, per page, the size and digest
    of its payload, and whether it is a response or revisits another page."""
    records = read_warc(write_warc(read_table(spark, tables_dir, "pages"), new_folder(spark, "warc")))
    number = lambda name: F.regexp_extract(name, "<urn:x-page:(-?[0-9]+)>", 1).try_cast("long")
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), F.regexp_extract("payload_digest", "^sha256:(.*)$", 1)).alias("payload_digest"),
        F.col("type").alias("record_type"), number("refers_to").alias("refers_to"))
