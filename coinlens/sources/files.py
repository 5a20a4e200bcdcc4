"""CSV and Parquet scans and sinks.

CSV is read by header name and then cast, never bound by position, so a
narrow declared schema cannot silently pick the wrong columns of a wide file.
Quotes are escaped by doubling, which is how the raw files quote names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"'}


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None,
             multi_line: bool = False, infer: bool = False) -> DataFrame:
    """Read a headed CSV file or folder. With ``schema``, columns are taken by
    header name and cast with ``try_cast`` (unparseable values become NULL);
    without it, columns stay text unless ``infer`` is set. ``multi_line``
    keeps quoted line breaks inside a field (files are then not split)."""
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
    if infer and schema is None:
        reader = reader.option("inferSchema", "true")
    raw = reader.csv(path)
    if schema is None:
        return raw
    return raw.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name)
                        for f in schema.fields])


def csv_sink(df: DataFrame, path: str) -> None:
    """Replace a CSV folder, with a header, quoting every text field so that
    commas, quotes, line breaks and edge spaces read back unchanged."""
    (df.write.mode("overwrite").options(**CSV_OPTIONS)
     .option("quoteAll", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a Parquet folder. With ``partition_by``, every partition is
    replaced, including values that no longer occur (static overwrite)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
