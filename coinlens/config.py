"""Session settings and the shared work folder used for sinks and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Names the folder for everything that jobs store.
WORK_DIR = "spark.coinlens.dir"

# Settings every job relies on: UTC event times, adaptive execution with
# skew-join splitting, and Arrow for the few Python steps.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "coinlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The folder for written tables, stores and stream checkpoints.

    It is the one named by the setting ``spark.coinlens.dir``, else by
    ``spark.checkpoint.dir``, and is used as given, so that a later
    application finds what an earlier one stored. On a cluster every executor
    must reach it. Only a local session with neither setting gets a fresh
    folder, which lasts for the session.
    """
    root = spark.conf.get(WORK_DIR, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        context = spark_context(spark)
        if context is None or not context.master.startswith("local"):
            raise RuntimeError(f"set {WORK_DIR} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="coinlens-")
        spark.conf.set(WORK_DIR, root)
    return root


def spark_context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the work root for one run of one job."""
    return f"{work_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
