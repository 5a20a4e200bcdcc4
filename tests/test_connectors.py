"""The live connector paths ask Spark for the Kafka and MongoDB data sources.
Their packages are not installed here, so the lookup fails before any
connection is attempted; the same code runs against Parquet in other tests."""

import pytest
from pyspark.errors import AnalysisException, PySparkException
from py4j.protocol import Py4JJavaError

from coinlens.sources.store import ResultStore, collection_overwrite, collection_scan
from coinlens.sources.topic import topic_publish, topic_source
from coinlens import schemas

MISSING = (AnalysisException, PySparkException, Py4JJavaError)


def _missing(err) -> bool:
    text = str(err).lower()
    return "kafka" in text or "mongodb" in text or "data_source_not_found" in text


def test_topic_source_uses_the_kafka_format(spark):
    with pytest.raises(MISSING) as err:
        topic_source(spark, "broker.invalid:9092")
    assert _missing(err.value)


def test_topic_publish_uses_the_kafka_format(spark):
    ticks = spark.createDataFrame([], schemas.TICK)
    with pytest.raises(MISSING) as err:
        topic_publish(ticks, target="", fmt="kafka",
                      options={"kafka.bootstrap.servers": "broker.invalid:9092"})
    assert _missing(err.value)


def test_result_store_uses_the_mongodb_format(spark):
    store = ResultStore("crypto", "mongodb", {"connection.uri": "mongodb://db.invalid"})
    assert store._target("average_prices") == {"database": "crypto",
                                               "collection": "average_prices"}
    with pytest.raises(MISSING) as err:
        collection_overwrite(spark.createDataFrame([], schemas.BASELINE), store, "average_prices")
    assert _missing(err.value)


def test_file_store_targets_a_folder_per_collection(tmp_path):
    store = ResultStore(str(tmp_path), "json")
    assert store._target("coin_race") == {"path": f"{tmp_path}/coin_race"}


def test_json_store_round_trip(spark, tmp_path):
    import datetime as dt
    store = ResultStore(str(tmp_path), "json")
    rows = [(1, "A", 2.5, dt.datetime(2026, 1, 1))]
    collection_overwrite(spark.createDataFrame(rows, schemas.BASELINE), store, "average_prices")
    back = collection_scan(spark, store, "average_prices", schemas.BASELINE).collect()
    assert [tuple(r) for r in back] == rows
