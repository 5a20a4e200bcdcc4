"""Token ids of a corpus in binary files with compact document boundaries.

A file holds the ids of consecutive documents as one array, then two
Elias-Fano codes: where each document ends, and the documents' ids. A footer of
fixed size says where these parts are, so that a reader finds any document with
three small reads.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .elias_fano import EliasFano, encode
from .shards import opened, write_shards
from .tokens import Encoder, encoder, shared_tokenizer, tokenizer_file
from .workspace import new_folder

#: Magic, bytes per id, bytes of ids, of ends and of document ids, documents
#: without an id, and the smallest document id.
FOOTER = "<8sQQQQQq"
MAGIC = b"TOKENS01"
END = 1


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int = END,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append the id ``end`` to it and write all ids to files
    under ``folder``, in ascending order of the documents' ids over all files.

    Returns the list of files (see ``write_shards``), in the order of their
    ``shard``. A null or empty text has the end id alone. Documents without an
    id come first. Those with equal ids are ordered by a hash of the text, which
    also lets very many of them spread over several files. Other columns are
    ignored; without rows there are no files.
    """
    content = shared_tokenizer(docs.sparkSession, tokenizer)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("hash"),
                       text.cast("binary").alias("text"))
    rows = rows.repartitionByRange("id", "hash").sortWithinPartitions("id", "hash").select("id", "text")

    def write(file: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> tuple[int, int]:
        return _write(file, batches, encoder(content), end)

    return write_shards(rows, folder, ".tokens", write)


def _write(file: pa.NativeFile, batches: Iterator[pa.RecordBatch], encoding: Encoder, end: int) -> tuple[int, int]:
    largest = max(end, encoding.tokenizer.get_vocab_size() - 1)
    kind = np.dtype("<u2" if largest < 1 << 16 else "<u4")
    numbers, sizes, missing = [], [], 0
    for batch in batches:
        ids = batch.column(0)
        missing += ids.null_count
        numbers.append(ids.drop_null().to_numpy(zero_copy_only=False).astype(np.int64))
        for tokens in encoding.encode(text.as_py() for text in batch.column(1)):
            file.write(np.append(np.frombuffer(tokens, "<u4"), end).astype(kind).tobytes())
            sizes.append(len(tokens) // 4 + 1)
    numbers = np.concatenate(numbers)
    first = int(numbers[0]) if len(numbers) else 0
    parts = encode(np.cumsum(sizes)), encode(numbers.view(np.uint64) - np.uint64(first % (1 << 64)))
    for part in parts:
        file.write(part)
    file.write(struct.pack(FOOTER, MAGIC, kind.itemsize, sum(sizes) * kind.itemsize, *map(len, parts),
                           missing, first))
    return len(sizes), sum(sizes)


class TokenFile:
    """One file, read by document."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        magic, self.width, ids, ends, numbers, self.missing, self.first = struct.unpack(
            FOOTER, file.read_at(struct.calcsize(FOOTER), file.size() - struct.calcsize(FOOTER)))
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.length = ids // self.width
        self.ends = EliasFano(file.read_at(ends, ids))
        self.numbers = EliasFano(file.read_at(numbers, ids + ends))

    def __len__(self) -> int:
        return len(self.ends)

    def span(self, index: int) -> tuple[int, int]:
        """Where the ids of a document start and end in the file's array."""
        return self.ends.select(index - 1) if index else 0, self.ends.select(index)

    def number(self, index: int) -> int | None:
        """The document's own id."""
        return self.first + self.numbers.select(index - self.missing) if index >= self.missing else None

    def ids(self, start: int, end: int) -> np.ndarray:
        data = self.file.read_at((end - start) * self.width, start * self.width)
        return np.frombuffer(data, f"<u{self.width}")


def read_token_files(files: DataFrame, id_col: str = "doc_id", batch_ids: int = 2_000_000) -> DataFrame:
    """The documents of listed files: their id, ``start`` (the ids of all
    documents before it, over all files) and ``ids``, as little-endian unsigned
    32-bit integers.

    The driver holds the list of files. One task reads a file at a time, about
    ``batch_ids`` ids at once.
    """
    listed = sorted(files.collect(), key=lambda row: row.shard)
    starts = accumulate((row.units for row in listed), initial=0)
    rows = files.sparkSession.createDataFrame(
        [(row.path, start) for row, start in zip(listed, starts)], "path string, start long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns)):
                with opened(path) as file:
                    yield from _documents(TokenFile(file), start, id_col, batch_ids)

    return rows.mapInArrow(run, f"`{id_col}` long, start long, ids binary")


def _documents(tokens: TokenFile, start: int, id_col: str, batch_ids: int) -> Iterator[pa.RecordBatch]:
    spans: list[tuple[int, int]] = []
    for index in range(len(tokens)):
        spans.append(tokens.span(index))
        first, last = spans[0][0], spans[-1][1]
        if last - first >= batch_ids or index == len(tokens) - 1:
            ids = tokens.ids(first, last).astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array([tokens.number(i) for i in range(index + 1 - len(spans), index + 1)], pa.int64()),
                pa.array([start + a for a, _ in spans], pa.int64()),
                pa.array([ids[(a - first) * 4:(b - first) * 4] for a, b in spans], pa.binary())],
                [id_col, "start", "ids"])
            spans = []


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to files and read back, per document,
    where they start, how many there are and their checksum."""
    files = write_token_files(read_table(spark, tables_dir, "documents"), new_folder(spark, "tokens"),
                              tokenizer_file())
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
