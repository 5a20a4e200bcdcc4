"""Reading the input tables from a folder of Parquet tables.

A table named ``t`` lives at ``<root>/t.parquet`` (one file or a folder of
part files). Readers select the columns a job needs so that the scan reads
only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import schemas

COIN_LISTING = "coin_listing"
PRICE_HISTORY = "price_history"
TICK_MESSAGES = "tick_messages"
MARKET_SNAPSHOTS = "market_snapshots"
RAW_ARCHIVES = "raw_archives"
STORED_BASELINES = "stored_baselines"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def coins(spark: SparkSession, root: str) -> DataFrame:
    """The coin dimension as (id, name)."""
    return read_table(spark, root, COIN_LISTING).select("id", "name")


def history(spark: SparkSession, root: str) -> DataFrame:
    """The five used history columns."""
    return read_table(spark, root, PRICE_HISTORY).select(*schemas.HISTORY.fieldNames())


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TICK_MESSAGES)


def stream_messages(spark: SparkSession, root: str) -> DataFrame:
    """The tick topic table read as a file stream.

    The file stream source wants a folder or a glob; turning the last
    character into a one-letter class makes a glob that matches exactly the
    table, whether it is a single file or a folder of parts.
    """
    path = table_path(root, TICK_MESSAGES)
    return spark.readStream.schema(schemas.MESSAGES).parquet(glob_of(path))


def stream_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The polls of the market read as a file stream, like the topic."""
    return spark.readStream.schema(schemas.SNAPSHOTS).parquet(glob_of(table_path(root, MARKET_SNAPSHOTS)))


def glob_of(path: str) -> str:
    return f"{path[:-1]}[{path[-1]}]"
