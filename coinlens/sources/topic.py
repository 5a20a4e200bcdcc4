"""The tick topic: subscribing, and publishing ticks as keyed JSON.

A live deployment uses the Kafka source and sink (the ``spark-sql-kafka``
package must be on the classpath). The same message layout (binary ``key``
and ``value`` plus topic, partition, offset and timestamp) can be kept in a
folder of Parquet files, which a file stream source reads incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.columns import iso_utc_text
from ..tables import glob_of

TICK_TOPIC = "live_coin_ticks"


def topic_source(spark: SparkSession, bootstrap_servers: str, topic: str = TICK_TOPIC,
                 starting: str = "latest", options: dict | None = None) -> DataFrame:
    """Subscribe to a Kafka topic. A first run starts at the latest offsets,
    skipping the backlog; a restart resumes from its checkpoint."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic).option("startingOffsets", starting)
            .options(**(options or {})).load())


def file_topic_source(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder (or one file) of topic messages as a stream."""
    return spark.readStream.schema(schemas.MESSAGES).parquet(glob_of(path))


def tick_messages(ticks: DataFrame, topic: str = TICK_TOPIC, partitions: int = 2) -> DataFrame:
    """Ticks as topic messages: key = slug as UTF-8, value = UTF-8 JSON with
    all six fields (NULLs written as JSON null) and an ISO-8601 UTC
    timestamp with microseconds. The partition follows the key, as the
    Kafka producer's default partitioner keeps one slug in one partition."""
    value = F.to_json(F.struct(
        iso_utc_text("timestamp").alias("timestamp"), "id", "name", "current_price",
        "circulating_supply", "total_volume"), {"ignoreNullFields": "false"})
    return ticks.select(
        F.col("id").cast("binary").alias("key"), value.cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64("id"), F.lit(partitions)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def topic_publish(ticks: DataFrame, target: str, fmt: str = "parquet",
                  topic: str = TICK_TOPIC, options: dict | None = None) -> None:
    """Publish ticks to the topic: ``fmt='kafka'`` writes key and value to
    the topic named ``topic`` on the brokers in ``options``; a file format
    appends the full message layout to the folder ``target``."""
    messages = tick_messages(ticks, topic)
    if fmt == "kafka":
        (messages.select("key", "value").write.format("kafka").option("topic", topic)
         .options(**(options or {})).save())
    else:
        messages.write.mode("append").format(fmt).save(target)
