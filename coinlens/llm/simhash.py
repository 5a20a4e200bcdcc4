"""Near-duplicate texts by SimHash fingerprints and covering bit masks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..tables import read_table
from .components import components
from .words import shingle_hashes, word_blocks
from .workspace import settled

BITS = 64


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2,
                    id_col: str = "doc_id", text_col: str = "text",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of few changed bits.

    Returns one row per input row: the id (a long), ``fingerprint`` (a signed
    64-bit number), ``component_id``, the smallest id that is reachable over
    fingerprints differing in at most ``radius`` bits, itself included, and
    ``component_print``, the (smallest) fingerprint of that id in the group.
    Texts that share an id but no such link are in different groups.

    A null text counts as empty. Texts without words have fingerprint zero,
    which links like any other. Repeated rows stay repeated. Rows without an
    id get the component of rows with the same fingerprint, or null. The columns
    ``keep`` follow; others are ignored.

    Equal fingerprints are merged first, so copies cost one aggregation.
    The others are compared only where a covering mask puts two of them into
    one bucket (see ``links``).
    """
    prints = settled(fingerprints(docs, shingle, id_col, text_col, keep))
    distinct = settled(prints.groupBy("fingerprint").agg(F.min(id_col).alias("id")).select(
        "fingerprint", F.when(F.col("id").isNotNull(), F.struct("id", "fingerprint")).alias("first_id")))
    roots = components(links(distinct.where("first_id is not null"), radius))
    groups = distinct.join(roots, distinct.first_id == roots.node, "left").select(
        "fingerprint", F.coalesce("root", "first_id").alias("first"))
    return prints.join(groups, "fingerprint").select(
        id_col, "fingerprint", F.col("first.id").alias("component_id"),
        F.col("first.fingerprint").alias("component_print"), *keep)


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id",
                 text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The id and SimHash fingerprint of every row, and its columns ``keep``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(text.as_py() or b"", shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64)), *batch.columns[2:]],
                names)

    rows = docs.select(F.col(id_col).cast("long").alias(id_col),
                       F.col(text_col).cast("binary").alias("text"), *keep)
    names = [id_col, "fingerprint", *keep]
    kinds = StructType([StructField(id_col, LongType()), StructField("fingerprint", LongType()), *rows.schema[2:]])
    return rows.mapInArrow(run, kinds)


def simhash(data: bytes, shingle: int) -> int:
    """A bit is 1 if it is set in over half of the hashes of the shingles."""
    ones, total = np.zeros(BITS, np.int64), 0
    for hashes in shingle_hashes(word_blocks(data), shingle):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def covering_masks(radius: int) -> list[int]:
    """Masks such that any ``radius`` bits lie outside at least one of them.

    Bit i gets a non-zero vector of radius + 1 binary digits; the mask of a
    non-zero vector v holds the bits whose vector has an odd product with v.
    ``radius`` vectors never span all dimensions, so some v has even products
    with all of them, and its mask avoids those bits.
    """
    vectors = (1 << (radius + 1)) - 1
    return [sum(1 << bit for bit in range(BITS) if (1 + bit % vectors & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (``node``, ``other``) between ids that connect exactly the
    fingerprints at most ``radius`` bits apart.

    ``distinct`` has ``fingerprint`` and ``first_id``, which is of any type that
    has an order and differs between fingerprints. Each fingerprint goes
    into one bucket per covering mask, so every pair within the radius shares
    a bucket. A bucket may hold very many fingerprints, so its pairs are not
    listed. Instead, each fingerprint that shares a bucket names the points
    reached by changing up to half the radius of the bits outside the mask:
    two are within the radius just if they name a common point. A point is
    named by few fingerprints (65 for a radius of 2), which makes each such
    group small whatever the data.
    """
    if not 0 <= radius <= 4:
        raise ValueError("the radius must be 0 to 4 bits")
    masks = F.array(*(F.lit(_signed(mask)) for mask in covering_masks(radius)))
    tables = distinct.select("fingerprint", "first_id", F.explode(masks).alias("mask")).withColumn(
        "bucket", F.col("fingerprint").bitwiseAND(F.col("mask")))
    shared = tables.groupBy("mask", "bucket").agg(
        F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low <> high")
    points = (tables.join(shared, ["mask", "bucket"]).groupBy("fingerprint", "first_id")
              .agg(F.bit_or(F.bitwise_not("mask")).alias("free")))
    for step in range((radius + 1) // 2):
        flips = F.array(F.lit(0).cast("long"), *(F.lit(_signed(1 << bit)) for bit in range(BITS)))
        points = points.withColumn(f"flip{step}", F.explode(flips)).where(
            F.col(f"flip{step}").bitwiseAND(F.bitwise_not("free")) == 0)
    point, changed = F.col("fingerprint"), F.lit(0).cast("long")
    for step in range((radius + 1) // 2):
        point, changed = (x.bitwiseXOR(F.col(f"flip{step}")) for x in (point, changed))
    near = F.bit_count(changed) <= radius // 2
    cells = points.groupBy(point.alias("point")).agg(
        F.min(F.when(near, F.col("first_id"))).alias("other"),
        F.collect_set("first_id").alias("nodes")).where("other is not null and size(nodes) > 1")
    return cells.select(F.explode("nodes").alias("node"), "other").where("node <> other")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_duplicate_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint over three-word shingles (16
    hexadecimal digits) and the smallest id of its group of near copies, which
    are linked at two or fewer changed bits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")
