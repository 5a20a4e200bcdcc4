"""Tables stored in parts, such as months, of which a run replaces only some.

A run writes the parts that it changes under its own number. Readers take every
part from the last run that wrote it, so all other parts stay as they are, and a
run that is repeated after a failure replaces its own output.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .versions import COMPLETE, exists


def replace_parts(rows: DataFrame, folder: str, part: str, run: int) -> None:
    """Store the parts of which ``rows`` has all rows; the column ``part`` names
    them."""
    rows.write.mode("overwrite").partitionBy(part).parquet(f"{folder.rstrip('/')}/run={run}")


def read_parts(spark: SparkSession, folder: str, part: str, schema: StructType, only: Iterable[str] | None = None,
               before: int | None = None) -> DataFrame:
    """The current rows, of the parts named in ``only`` or of all. ``before``
    leaves out runs from that number on."""
    newest = current_parts(spark, folder, part, before)
    paths = [path for name, path in newest.items() if only is None or name in set(only)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths).select(*schema.fieldNames())


def current_parts(spark: SparkSession, folder: str, part: str, before: int | None = None) -> dict[str, str]:
    """The folder that holds each part's current rows."""
    folder = folder.rstrip("/")
    if not exists(spark, folder):
        return {}
    place = spark._jvm.org.apache.hadoop.fs.Path
    files = place(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    names = lambda path, start: [name.removeprefix(start) for x in files.listStatus(place(path))
                                 if (name := x.getPath().getName()).startswith(start)]
    runs = sorted(int(name) for name in names(folder, "run="))
    found = {}
    for run in runs:
        path = f"{folder}/run={run}"
        if (before is None or run < before) and files.exists(place(f"{path}/{COMPLETE}")):
            found |= {name: f"{path}/{part}={name}" for name in names(path, f"{part}=")}
    return found
