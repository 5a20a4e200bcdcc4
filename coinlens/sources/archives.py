"""Landing zip archives of raw CSV files.

Archives arrive as rows of a binary-file scan (path, content). Their
``coins.csv`` and ``historical.csv`` members are cut out, still compressed, and
dealt out to tasks, so that one archive with many members is unpacked by several.
Members are parsed there with the standard CSV rules (double-quote quoting,
doubled quotes, quoted commas and line breaks, LF or CRLF record ends) and
emitted as header-keyed text records. Junk members (``__MACOSX/`` folders and
anything else) are skipped, and an archive that is not a valid zip lands
nothing.
"""

from __future__ import annotations

import csv
import io
import struct
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, LongType, MapType, StringType,
                               StructField, StructType)

# Member file names that land, and the raw table each lands in.
MEMBER_KINDS = {"coins.csv": "coins", "historical.csv": "history"}
# Header columns of each member kind; a landed table always has them, plus
# any other column a member's header names.
KNOWN_COLUMNS = {
    "coins": ["id", "name", "symbol", "slug", "platform", "date_added"],
    "history": ["coin_id", "date", "open", "high", "low", "price", "volume_24h",
                "circulating_supply", "total_supply", "note"],
}
JUNK_PREFIX = "__MACOSX"

# Ship this module's functions to executors by value, so that unpacking works
# without the package being installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNPACKED = StructType([
    StructField("archive_path", StringType()), StructField("member", StringType()),
    StructField("kind", StringType()), StructField("bytes", LongType()),
    StructField("records", LongType()), StructField("header", ArrayType(StringType())),
    StructField("is_record", BooleanType()),
    StructField("fields", MapType(StringType(), StringType())),
])

# What a zip directory says of a member, by the names of Python's ``ZipInfo``.
DIRECTORY_FACTS = ("flag_bits", "compress_type", "CRC", "compress_size", "file_size")
# A member cut out of its archive.
CUT = StructType([
    StructField("path", StringType()), StructField("name", StringType()),
    *(StructField(fact, LongType()) for fact in DIRECTORY_FACTS), StructField("data", BinaryType())])
# Bytes of the header before a member, without the names at its end.
LOCAL_HEADER = 30
# A zip directory without entries, which makes a member alone a readable archive.
EMPTY_ARCHIVE = b"PK\5\6" + bytes(18)


def member_kind(name: str) -> str | None:
    """The raw table a zip member lands in, or None to skip it."""
    parts = name.split("/")
    if any(p.startswith(JUNK_PREFIX) for p in parts):
        return None
    return MEMBER_KINDS.get(parts[-1])


# Rows per Arrow batch handed back to Spark, so that a large member is
# streamed through the task instead of held in memory whole.
BATCH_ROWS = 20_000

# Only a line feed ends a line. Other carriage returns pass the CSV reader as
# this character, which Unicode never assigns.
CARRIAGE_RETURN = "\ufdd0"
# A field may be as long as the reader can count.
FIELD_LIMIT = 2 ** 31 - 1


def _records(lines) -> tuple[list[str], Iterator[list[str | None]]]:
    """Header and the values of each record, in its order. Missing and empty
    fields are None, and blank lines are not records."""
    csv.field_size_limit(FIELD_LIMIT)
    rows = csv.reader(line[:-2].replace("\r", CARRIAGE_RETURN) + line[-2:] if line.endswith("\r\n")
                      else line.replace("\r", CARRIAGE_RETURN) for line in lines)
    header = next(rows, [])
    width = len(header)

    def records():
        for row in rows:
            if row:
                values = [value.replace(CARRIAGE_RETURN, "\r") or None for value in row[:width]]
                yield values + [None] * (width - len(values))
    return header, records()


def parse_member(text: str) -> tuple[list[str], list[dict]]:
    """Header and header-keyed records of one CSV member text."""
    header, records = _records(io.StringIO(text.removeprefix("\ufeff"), newline="\n"))
    return header, [dict(zip(header, values)) for values in records]


def _batch(about: tuple, header: list[str], rows: list[list[str | None]], count: int | None = None) -> pa.RecordBatch:
    """Records of one member as an Arrow batch, or with ``count`` its summary
    row. Of columns with the same name, the last one counts."""
    places = {name: place for place, name in enumerate(header)}
    size = len(rows) if count is None else 1
    width = len(places) if count is None else 0
    values = [row[place] for row in rows for place in places.values()] if width else []
    fields = pa.MapArray.from_arrays(
        pa.array([i * width if count is None else None for i in range(size)] + [size * width], pa.int32()),
        pa.array(list(places) * len(rows) if width else [], pa.string()), pa.array(values, pa.string()))
    columns = [pa.array([value] * size, kind) for value, kind in zip(
        (*about, count, header if count is not None else None, count is None),
        (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.bool_()))]
    return pa.RecordBatch.from_arrays([*columns, fields], UNPACKED.fieldNames())


def _member_batches(path: str, archive: zipfile.ZipFile, info: zipfile.ZipInfo, kind: str) -> Iterator[pa.RecordBatch]:
    """The records of a member, then its summary row (header, size and record
    count). The member is decompressed and parsed as a stream, after a first
    decompressing pass that checks its CRC, so a damaged member raises before
    any of its rows is emitted."""
    with archive.open(info) as raw:
        while raw.read(1 << 20):
            pass
    about, count = (path, info.filename, kind, info.file_size), 0
    with archive.open(info) as raw:
        lines = io.TextIOWrapper(raw, encoding="utf-8-sig", errors="replace", newline="\n")
        header, records = _records(lines)
        while rows := list(islice(records, BATCH_ROWS)):
            count += len(rows)
            yield _batch(about, header, rows)
    yield _batch(about, header, [], count)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members that land, as they lie in the archives, with what the
    archive's directory says of them."""
    for batch in batches:
        for path, content in zip(*batch.columns):
            content = content.as_py() or b""
            try:
                members = zipfile.ZipFile(io.BytesIO(content)).infolist()
            except (zipfile.BadZipFile, OSError, ValueError):
                continue
            for info in members:
                start = info.header_offset
                if member_kind(info.filename) is None or not 0 <= start <= len(content) - LOCAL_HEADER:
                    continue
                names = sum(struct.unpack_from("<HH", content, start + LOCAL_HEADER - 4))
                data = content[start:start + LOCAL_HEADER + names + info.compress_size]
                facts = (path.as_py(), info.orig_filename, *(getattr(info, fact) for fact in DIRECTORY_FACTS), data)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([value], kind) for value, kind in zip(facts, to_arrow_schema(CUT).types)], CUT.names)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*batch.columns):
            path, name, *facts, data = (value.as_py() for value in row)
            info = zipfile.ZipInfo(name)
            info.header_offset = 0
            for fact, value in zip(DIRECTORY_FACTS, facts):
                setattr(info, fact, value)
            try:
                archive = zipfile.ZipFile(io.BytesIO(data + EMPTY_ARCHIVE))
                yield from _member_batches(path, archive, info, member_kind(info.filename))
            except (zipfile.BadZipFile, OSError, ValueError, RuntimeError, EOFError, csv.Error):
                continue


def unpack_archives(archives: DataFrame, tasks: int | None = None) -> DataFrame:
    """One summary row per landed member (header, bytes, record count) and
    one row per CSV record. Members are dealt out in turn to ``tasks``
    partitions so that they unpack in parallel. By default there are as many as
    archives, or as cores if that is more."""
    if tasks is None:
        tasks = max(archives.count(), archives.sparkSession.sparkContext.defaultParallelism)
    members = archives.select("path", "content").mapInArrow(_cut, CUT)
    return members.repartition(tasks).mapInArrow(_unpack, UNPACKED)


def land_archives(spark: SparkSession, archives: DataFrame, raw_zone: str) -> DataFrame:
    """Land the archives' coins and history members as two raw text tables
    under ``raw_zone`` (``coins`` and ``history``), replacing the previous
    landing, and return one row per landed member.

    The archives are unpacked once into ``raw_zone/members``; the two tables
    take their columns from the members' headers."""
    members_path = f"{raw_zone.rstrip('/')}/members"
    unpack_archives(archives).write.mode("overwrite").partitionBy("kind").parquet(members_path)
    unpacked = spark.read.schema(UNPACKED).parquet(members_path)
    summaries = unpacked.where(~F.col("is_record"))
    headers = (summaries.select("kind", F.explode("header").alias("column"))
               .distinct().collect())
    for kind in sorted(set(MEMBER_KINDS.values())):
        extra = sorted({r["column"] for r in headers if r["kind"] == kind} - set(KNOWN_COLUMNS[kind]))
        columns = KNOWN_COLUMNS[kind] + extra
        records = unpacked.where(F.col("is_record") & (F.col("kind") == kind))
        table = records.select(*[F.col("fields")[c].alias(c) for c in columns])
        table.write.mode("overwrite").parquet(f"{raw_zone.rstrip('/')}/{kind}")
    return summaries.select("archive_path", "member", "bytes", "records")


def landed_table(spark: SparkSession, raw_zone: str, kind: str) -> DataFrame:
    """A landed raw table: the members' header columns as text."""
    return spark.read.parquet(f"{raw_zone.rstrip('/')}/{kind}")
