"""Files that tasks write themselves, for formats Spark has no writer for."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .workspace import settled

LISTED = "shard int, path string, bytes long, records long, units long"


def write_shards(rows: DataFrame, folder: str, suffix: str,
                 write: Callable[[pa.NativeFile, Iterator[pa.RecordBatch]], tuple[int, int]]) -> DataFrame:
    """Write each non-empty partition of ``rows`` to a file of its own.

    ``write`` gets the open file and the partition's Arrow batches and returns
    how many records it wrote, and of how many units. The result lists the files:
    ``shard`` (the number of the partition), ``path``, ``bytes``, ``records`` and
    ``units``. It is kept
    in the shared folder, and only files in it count: a task that is run again
    writes a new file, so a lost or repeated task can't spoil the result.
    ``folder`` is any location that pyarrow can write to.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        first = next((batch for batch in batches if batch.num_rows), None)
        if first is None:
            return
        path = f"{folder}/part-{shard:05d}-{uuid.uuid4().hex}{suffix}"
        system, place = fs.FileSystem.from_uri(path)
        system.create_dir(place.rpartition("/")[0], recursive=True)
        try:
            with system.open_output_stream(place, compression=None) as file:
                records, units = write(file, _chain(first, batches))
        except BaseException:
            system.delete_file(place)
            raise
        yield pa.RecordBatch.from_pydict(
            {"shard": pa.array([shard], pa.int32()), "path": [path],
             "bytes": [system.get_file_info(place).size], "records": [records], "units": [units]})

    return settled(rows.mapInArrow(run, LISTED))


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


@contextmanager
def opened(path: str) -> Iterator[pa.NativeFile]:
    system, place = fs.FileSystem.from_uri(path)
    with system.open_input_file(place) as file:
        yield file
