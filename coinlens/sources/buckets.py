"""Tables kept in buckets by a key, so that work per key needs no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_buckets(df: DataFrame, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` under ``path`` as the catalog table ``table``, with one file for
    each of ``buckets`` hash buckets of ``key``, and return it read back.

    Joins, aggregates and windows by ``key`` over such tables with equal numbers of
    buckets read them in place. A bucket is one task of theirs, so choose the number
    for a few hundred MB each; rows of one key are never split."""
    placed = df.repartition(buckets, key)
    placed.write.bucketBy(buckets, key).mode("overwrite").option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def open_buckets(spark: SparkSession, schema: str, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """A table that ``write_buckets`` stored, for a session whose catalog does not
    know it yet. ``schema`` lists its columns as DDL."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{table}` ({schema}) USING parquet "
              f"CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(table)
