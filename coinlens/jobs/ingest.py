"""Ingest jobs: trimming raw files, the named-history Parquet copies, the
stored baseline round trip and landing zip archives."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from .. import schemas, tables
from ..operators.filters import project_columns
from ..plans import history as hist
from ..plans import ingest
from ..sources import archives as arch
from ..sources.files import csv_scan, csv_sink, parquet_scan, parquet_sink
from ..sources.store import collection_overwrite, collection_scan
from ..sources.versions import complete_version, new_version
from .common import output_folder, store_for

# Run stamp the baseline round trip writes, fixed so that it can be checked.
BASELINE_STAMP = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class TrimmedZone:
    """Where trimmed raw files live; writers and readers share it."""
    root: str

    @property
    def coins(self) -> str:
        return f"{self.root.rstrip('/')}/coins"

    @property
    def history(self) -> str:
        return f"{self.root.rstrip('/')}/history"


def trim_raw_tables(coins_raw: DataFrame, history_raw: DataFrame, zone: TrimmedZone) -> None:
    """Cut the raw coins file to (id, name) and the raw history file to its
    five used columns, and store both as headed CSV, replacing earlier runs."""
    csv_sink(project_columns(coins_raw, ["id", "name"]), zone.coins)
    csv_sink(project_columns(history_raw, schemas.HISTORY.fieldNames()), zone.history)


def read_trimmed(spark: SparkSession, zone: TrimmedZone) -> tuple[DataFrame, DataFrame]:
    """The trimmed coins and history, read by header name with their types.
    The small coins file is read multi-line so quoted line breaks survive."""
    coins = csv_scan(spark, zone.coins, schemas.COINS, multi_line=True)
    history = csv_scan(spark, zone.history, schemas.HISTORY)
    return coins, history


def trim_raw_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trim the raw tables to their used columns as headed CSV; returns the trimmed history read back."""
    zone = TrimmedZone(new_version(output_folder(spark, tables_dir, "trimmed")))
    raw_coins = tables.read_table(spark, tables_dir, tables.COIN_LISTING)
    raw_history = tables.read_table(spark, tables_dir, tables.PRICE_HISTORY)
    trim_raw_tables(raw_coins, raw_history, zone)
    complete_version(spark, zone.root)
    return read_trimmed(spark, zone)[1]


def build_named_history(history: DataFrame, coins: DataFrame, path: str) -> None:
    parquet_sink(hist.named_history(history, coins), path)


def build_named_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the named history as Parquet and return the stored rows."""
    path = new_version(output_folder(spark, tables_dir, "named-history"))
    build_named_history(tables.history(spark, tables_dir), tables.coins(spark, tables_dir), path)
    return parquet_scan(spark, path)


def build_named_history_by_year(history: DataFrame, coins: DataFrame, path: str) -> None:
    """Store the named history partitioned by year; a rerun replaces every
    partition, including years that no longer occur.

    Rows are brought together by year, where Spark splits large years and joins
    small ones, so each year has few files. They are sorted by date inside
    each task: each file's date statistics are tight, and a date-range read also
    skips row groups inside the years it keeps."""
    named = ingest.named_history_with_year(history, coins).hint("rebalance", "year")
    named = named.sortWithinPartitions("year", "date")
    parquet_sink(named, path, partition_by=["year"])


def read_named_history(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Read the year-partitioned named history, optionally for a date range;
    the year predicate prunes partitions, the date predicate is pushed into
    the remaining files."""
    df = spark.read.schema(StructType([*schemas.NAMED_HISTORY, StructField("year", IntegerType())])).parquet(path)
    if start is not None and end is not None:
        start, end = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
        df = df.where(F.col("year").between(start.year, end.year)
                      & F.col("date").between(F.lit(start), F.lit(end)))
    return df.select(*schemas.NAMED_HISTORY.fieldNames(), F.col("year").cast("int"))


def build_named_history_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the named history partitioned by year and return it read back."""
    path = new_version(output_folder(spark, tables_dir, "named-history-by-year"))
    build_named_history_by_year(tables.history(spark, tables_dir),
                                tables.coins(spark, tables_dir), path)
    return read_named_history(spark, path)


def baseline_store_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the mean prices with a fixed run stamp, in a collection beside the
    live baseline, and read them back with the declared baseline schema."""
    store = store_for(spark, tables_dir)
    means = hist.mean_prices(tables.history(spark, tables_dir), tables.coins(spark, tables_dir),
                             at=BASELINE_STAMP)
    collection_overwrite(means, store, "average_prices_copy")
    return collection_scan(spark, store, "average_prices_copy", schemas.BASELINE)


def _landed(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    zone = new_version(output_folder(spark, tables_dir, "raw"))
    report = arch.land_archives(spark, tables.read_table(spark, tables_dir, tables.RAW_ARCHIVES),
                                zone)
    complete_version(spark, zone)
    return zone, report


def archive_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the archives' CSV members; one row per landed member."""
    return _landed(spark, tables_dir)[1]


def parse_coins_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed coin rows of every landed coins member."""
    zone, _ = _landed(spark, tables_dir)
    return ingest.parse_coins(arch.landed_table(spark, zone, "coins"))


def parse_history_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five typed history columns of every landed history member."""
    zone, _ = _landed(spark, tables_dir)
    return ingest.parse_history(arch.landed_table(spark, zone, "history"))


def archive_to_mean_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives to landed tables, typed coins and history, the named history
    in Parquet and the stored mean prices."""
    zone, _ = _landed(spark, tables_dir)
    coins = ingest.parse_coins(arch.landed_table(spark, zone, "coins"))
    history = ingest.parse_history(arch.landed_table(spark, zone, "history"))
    named_path = f"{zone}/named_history"
    build_named_history(history, coins.select("id", "name"), named_path)
    means = ingest.mean_prices_from_named(parquet_scan(spark, named_path))
    store = store_for(spark, f"{tables_dir}#archives")
    collection_overwrite(means, store, "average_prices")
    return collection_scan(spark, store, "average_prices", schemas.BASELINE) \
        .select("id", "name", "average_price")
