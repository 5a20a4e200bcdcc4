"""Exact search for the vectors with the largest inner product.

Vectors are put in an order in which similar ones are close, and cut into blocks.
A block holds its vectors as one matrix (its forward index) and the largest and
smallest value of every component. The sum of a query's products with these
bounds what the block can offer, so a query takes the blocks in the order of that
sum, and stops where it falls below the query's k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table
from .workspace import settled

#: Vectors in a block, and at most in the part of the blocks that a task holds.
BLOCK, PART = 256, 1 << 16
#: Vectors, chosen by a hash of their ids, to which similar ones are gathered.
PIVOTS = 64
#: Queries that a task answers together.
ASKED = 512
_NONE = np.iinfo(np.int64).min
_BLOCKS = "part int, kind int, ids binary, weights binary, least binary"


def whole_weights(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component x; null for a vector that is null or
    holds a null or a value that is not finite."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_products(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row that fulfils
    ``queries``, all if there are fewer: ``query_id``, ``rank`` from 1, the id and
    the ``score``. Of equal scores the smaller id comes first.

    Products are those of ``whole_weights`` and are exact as long as they fit a
    long. Short vectors count as if filled up with zeros. Vectors without an id
    or weights take no part, and of rows that repeat an id the one with the
    largest vector counts. Other columns are ignored.

    Every query meets every part of the blocks, since any could hold its best
    matches, but scores only blocks that still can. The k-th best score in its
    own block, which holds similar vectors, is where it starts.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), whole_weights(F.col(vector_col), scale).alias("weights"),
                          F.coalesce(queries, F.lit(False)).alias("query")).where("id is not null and weights is not null")
    rows = settled(rows.groupBy("id").agg(F.max("weights").alias("weights"), F.max("query").alias("query")))
    size = F.greatest(F.abs(F.array_max("weights")), F.abs(F.array_min("weights")))
    count, width, largest = rows.agg(F.count("*"), F.max(F.size("weights")), F.max(size)).first()
    kind = exact_type((width or 0) * (largest or 0) ** 2)
    pivots = [row.weights for row in rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()]
    pivots = matrix(pivots, width or 0, np.float64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = matrix(batch.column(1), width, np.float64)
            near = np.argmax(weights @ pivots.T - (pivots ** 2).sum(axis=1) / 2, axis=1)
            packed = [row.tobytes() for row in weights.astype(kind)]
            yield pa.RecordBatch.from_arrays([
                pa.array(near.astype(np.int32)), batch.column(0), pa.array(packed, pa.binary()), batch.column(2)],
                ["pivot", "id", "weights", "query"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rest = TaskContext.get().partitionId(), None
        for batch in batches:
            rest = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            while rest.num_rows >= BLOCK:
                yield _block(part, rest.slice(0, BLOCK), kind, k)
                rest = rest.slice(BLOCK)
        if rest is not None and rest.num_rows:
            yield _block(part, rest, kind, k)

    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = ceil(max(1, count) / min(PART, max(4 * BLOCK, count // parallel)))
    placed = rows.mapInArrow(place, "pivot int, id long, weights binary, query boolean")
    blocks = settled(placed.repartitionByRange(parts, "pivot", "id").sortWithinPartitions("pivot", "id")
                     .mapInArrow(build, _BLOCKS))
    parts = (blocks.agg(F.max("part")).first()[0] or 0) + 1
    everywhere = blocks.where("kind = 1").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    visits = blocks.where("kind = 0").unionByName(everywhere).repartitionById(parts, F.col("part"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, own in groupby(rows, lambda row: row["part"]):
            held, asks = Blocks(kind), []
            for row in own:
                ids = np.frombuffer(row["ids"], np.int64)
                weights = np.frombuffer(row["weights"], kind).reshape(len(ids), -1)
                if not row["kind"]:
                    held.add(ids, weights)
                    continue
                asks.append((ids, weights, np.frombuffer(row["least"], np.int64)))
                if sum(len(ids) for ids, *_ in asks) >= ASKED:
                    yield held.best(*map(np.concatenate, zip(*asks)), k)
                    asks = []
            if asks:
                yield held.best(*map(np.concatenate, zip(*asks)), k)

    found = visits.sortWithinPartitions("part", "kind").mapInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def exact_type(bound: int) -> np.dtype:
    """The fastest number type in which sums of up to ``bound`` are exact."""
    return np.dtype(np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64)


def matrix(vectors: pa.Array | list, width: int, kind: type) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, filled up with zeros."""
    vectors = vectors if isinstance(vectors, pa.Array) else pa.array(vectors, pa.list_(pa.int64()))
    sizes = np.asarray(vectors.value_lengths(), np.int64)
    out = np.zeros((len(sizes), width), kind)
    out[np.arange(width) < sizes[:, None]] = np.asarray(vectors.flatten())
    return out


def _block(part: int, rows: pa.Table, kind: np.dtype, k: int) -> pa.RecordBatch:
    """A block, and the queries in it with the k-th best score that each has in
    this block."""
    ids = np.asarray(rows["id"])
    weights = np.frombuffer(b"".join(rows["weights"].to_pylist()), kind).reshape(len(ids), -1)
    asks = np.flatnonzero(np.asarray(rows["query"]))
    least = np.full(len(asks), _NONE)
    if len(ids) > k:
        scores = weights[asks] @ weights.T
        scores[np.arange(len(asks)), asks] = scores.min(initial=0) - 1
        least = np.sort(scores, axis=1)[:, -k].astype(np.int64)
    rows = [(part, 0, ids.tobytes(), weights.tobytes(), None)]
    if len(asks):
        rows.append((part, 1, ids[asks].tobytes(), weights[asks].tobytes(), least.tobytes()))
    return pa.RecordBatch.from_arrays([
        pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int32(), pa.int32(), *[pa.binary()] * 3))],
        ["part", "kind", "ids", "weights", "least"])


class Blocks:
    """The blocks of one part, searched for many queries at a time."""

    def __init__(self, kind: np.dtype):
        self.kind, self.blocks, self.ends = kind, [], None

    def add(self, ids: np.ndarray, weights: np.ndarray) -> None:
        self.blocks.append((ids, weights))

    def bounds(self, weights: np.ndarray) -> np.ndarray:
        """The most that a vector of each block can score for each query."""
        if self.ends is None:
            self.ends = [np.array([end(block, axis=0) for _, block in self.blocks]).T for end in (np.max, np.min)]
        return np.maximum(weights, 0) @ self.ends[0] + np.minimum(weights, 0) @ self.ends[1]

    def best(self, asks: np.ndarray, weights: np.ndarray, least: np.ndarray, k: int) -> pa.RecordBatch:
        """The up to ``k`` best vectors of the part for each query, less those
        that score below ``least``."""
        bounds = self.bounds(weights)
        order = np.argsort(-bounds, axis=1)
        least = least.copy()
        ids, scores = np.zeros((len(asks), k), np.int64), np.full((len(asks), k), _NONE)
        for turn in order.T:
            open_ = bounds[np.arange(len(asks)), turn] >= least
            if not open_.any():
                break
            for block in np.unique(turn[open_]):
                own = np.flatnonzero(open_ & (turn == block))
                numbers, forward = self.blocks[block]
                found = (weights[own] @ forward.T).astype(np.int64)
                found[asks[own, None] == numbers] = _NONE
                better = (found >= least[own, None]).any(axis=1)
                own, found = own[better], found[better]
                both = np.hstack([scores[own], found])
                names = np.hstack([ids[own], np.broadcast_to(numbers, found.shape)])
                # Descending, without turning the sign of the smallest long.
                first = np.lexsort((names, ~both), axis=1)[:, :k]
                scores[own], ids[own] = np.take_along_axis(both, first, 1), np.take_along_axis(names, first, 1)
                least[own] = np.maximum(least[own], scores[own, -1])
        row, column = np.nonzero((scores != _NONE) & (scores >= least[:, None]))
        return pa.RecordBatch.from_arrays([pa.array(asks[row]), pa.array(ids[row, column]), pa.array(scores[row, column])],
                                          ["query_id", "id", "score"])


def top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
