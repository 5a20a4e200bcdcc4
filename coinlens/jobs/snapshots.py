"""Jobs from raw market snapshots: ticks, rejects, publishing to the topic
and the end-to-end run into the price swings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas, tables
from ..config import run_folder
from ..sources.snapshots import snapshot_coverage, snapshot_rejects, snapshot_to_ticks
from ..sources.store import ResultStore, collection_scan
from ..sources.topic import file_topic_source, topic_publish
from ..streaming.runner import AVAILABLE_NOW, wait
from ..streaming.service import start_price_swings


def _snapshots(spark, tables_dir):
    return tables.read_table(spark, tables_dir, tables.MARKET_SNAPSHOTS)


def snapshot_to_ticks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tick per coin object of every well-formed snapshot."""
    return snapshot_to_ticks(_snapshots(spark, tables_dir))


def snapshot_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots that yield no tick, with the reason."""
    return snapshot_rejects(_snapshots(spark, tables_dir))


def topic_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish snapshot ticks to a file-backed topic and return the messages
    as written (key and value)."""
    topic = f"{run_folder(spark, 'topic')}"
    topic_publish(snapshot_to_ticks(_snapshots(spark, tables_dir)), topic)
    return spark.read.schema(schemas.MESSAGES).parquet(topic).select("key", "value")


def snapshots_to_price_swings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots to ticks, ticks to the topic, the topic through the price
    swing stream; returns the closed windows appended to ``price_change``."""
    run = run_folder(spark, "snapshot-swings")
    topic = f"{run}/topic"
    topic_publish(snapshot_to_ticks(_snapshots(spark, tables_dir)), topic)
    store = ResultStore(f"{run}/store")
    wait(start_price_swings(file_topic_source(spark, topic), store, f"{run}/checkpoint",
                            AVAILABLE_NOW))
    return collection_scan(spark, store, "price_change", schemas.PRICE_CHANGE)


def snapshot_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects, coins with an id, coins without a price and distinct coins per poll."""
    return snapshot_coverage(_snapshots(spark, tables_dir))
