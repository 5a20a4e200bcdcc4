"""Documents packed into training sequences of several lengths."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from heapq import heapify, heapreplace

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .tokens import encoder, shared_tokenizer, tokenizer_file

LONGEST = 4096
#: Tokens packed at a time, and tokens in one training step.
POOL = 256 * LONGEST
STEP = 16 * LONGEST
END = 2

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, " \
         "sequence_length int, step_id long"

#: A stretch of a document: length, number of the document in the pool, start.
Piece = tuple[int, int, int]


def pack_documents(docs: DataFrame, tokenizer: str, longest: int = LONGEST, end: int = END,
                   pool: int = POOL, step: int = STEP, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Encode every text, append the id ``end``, and pack the ids into sequences
    whose lengths are powers of two up to ``longest``, without any padding.

    Returns a row per piece of a document: the document's id; ``start``,
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers) of the piece;
    ``doc_tokens``, the length of the whole document; and its place: ``offset``
    in ``sequence_id``, of ``sequence_length`` tokens, in the training step
    ``step_id``. Every id lies in exactly one piece.

    A null or empty text has the end id alone. Repeated rows are packed each;
    other columns are ignored. Each task packs the documents it reads, ``pool``
    tokens at a time, so memory is bounded and nothing is shuffled.
    """
    content = shared_tokenizer(docs.sparkSession, tokenizer)
    rows = docs.select(F.col(id_col).cast("long").alias(id_col),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(longest, step, TaskContext.get().partitionId() << 33)
        for batch in batches:
            tokens = encoder(content).encode(text.as_py() for text in batch.column(1))
            for number, ids in zip(batch.column(0).to_pylist(), tokens):
                packer.add(number, ids + end.to_bytes(4, "little"))
                if packer.held >= pool:
                    yield packer.flush(id_col, False)
        if packer.held:
            yield packer.flush(id_col, True)

    return rows.mapInArrow(run, f"`{id_col}` long, {PIECES}")


def fill(shelf: list[Piece], longest: int, last: bool) -> Iterator[list[Piece]]:
    """Take pieces from ``shelf``, which is sorted, and give full sequences.

    The longest piece left opens a sequence of its tier, the smallest power of
    two that holds it. The gap is filled from shorter tiers: by the longest
    piece that fits, again and again, and at last by a part of the shortest one.
    When too little is left to fill the tier, the rest stays on the shelf, or if
    it is the last, goes into ever shorter full sequences.
    """
    left = sum(length for length, _, _ in shelf)
    while left:
        room = min(longest, 1 << (shelf[-1][0] - 1).bit_length())
        if left < room:
            if not last:
                return
            room = 1 << left.bit_length() - 1
        left -= room
        sequence, at = [], len(shelf) - 1
        while room:
            length, document, start = shelf.pop(at)
            if length > room:
                insort(shelf, (length - room, document, start + room))
                length = room
            sequence.append((length, document, start))
            room -= length
            at = max(0, bisect_right(shelf, (room, float("inf"), 0)) - 1)
        yield sequence


def balance(lengths: list[int], step: int) -> list[int]:
    """A group for each sequence, such that all groups have about equally many
    tokens, at most about ``step``: longest first, each to the lightest group."""
    groups = [(0, group) for group in range(max(1, -(-sum(lengths) // step)))]
    heapify(groups)
    chosen = [0] * len(lengths)
    for index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        tokens, chosen[index] = groups[0]
        heapreplace(groups, (tokens + lengths[index], chosen[index]))
    return chosen


class Packer:
    """Documents of one task that wait for a sequence."""

    def __init__(self, longest: int, step: int, first: int):
        self.longest, self.step = longest, step
        self.sequence = self.group = first
        self.documents: dict[int, tuple[int | None, bytes]] = {}
        self.shelf: list[Piece] = []
        self.added = self.held = 0

    def add(self, number: int | None, ids: bytes) -> None:
        self.documents[self.added] = number, ids
        self.shelf += [(min(self.longest, len(ids) // 4 - start), self.added, start)
                       for start in range(0, len(ids) // 4, self.longest)]
        self.added += 1
        self.held += len(ids) // 4

    def flush(self, id_col: str, last: bool) -> pa.RecordBatch:
        """Pack what is held; what fills no sequence stays, unless it is the last."""
        self.shelf.sort()
        sequences = list(fill(self.shelf, self.longest, last))
        lengths = [sum(length for length, _, _ in pieces) for pieces in sequences]
        groups = balance(lengths, self.step)
        rows = []
        for pieces, total, group in zip(sequences, lengths, groups):
            offset = 0
            for length, document, start in pieces:
                number, ids = self.documents[document]
                rows.append((number, start, length, ids[start * 4:(start + length) * 4], len(ids) // 4,
                             self.sequence, offset, total, self.group + group))
                offset += length
            self.sequence += 1
        self.group += max(groups, default=-1) + 1
        self.held = sum(length for length, _, _ in self.shelf)
        self.documents = {document: self.documents[document] for _, document, _ in self.shelf}
        kinds = [pa.int64()] * 9
        kinds[3], kinds[7] = pa.binary(), pa.int32()
        columns = zip(*rows) if rows else [[]] * 9
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, kinds)],
            [id_col, *(part.split(" ")[0] for part in PIECES.split(", "))])


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most
    4096 tokens, and the checksum of its ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "sequence_length", "step_id")
