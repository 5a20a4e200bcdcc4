"""Adding a column that Python computes from each text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType


def annotate(docs: DataFrame, name: str, kind: str, compute: Callable[[bytes], object],
             text_col: str = "text", keep: list[str] | None = None, together: bool = False) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) and ``name``, the result
    of ``compute`` for the UTF-8 bytes of each text; null counts as empty.

    ``kind`` is the type of the result as a DDL string. A column of that name
    is replaced. Texts go to Python in Arrow batches and are taken one by one, or,
    if ``together`` is set, ``compute`` gets the list of a batch's texts and gives
    the list of their results.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != name]
    result = DataType.fromDDL(kind)
    rows = docs.select(*(F.col(f"`{c}`") for c in kept),
                       F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).cast("binary")
                       .alias("annotated text"))
    schema = StructType([*rows.schema.fields[:-1], StructField(name, result)])
    arrow = to_arrow_type(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, texts = batch.columns
            found = pa.array(compute(texts.to_pylist()) if together else [compute(text.as_py()) for text in texts], arrow)
            yield pa.RecordBatch.from_arrays([*columns, found], [*kept, name])

    return rows.mapInArrow(run, schema)
