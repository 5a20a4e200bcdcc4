"""Shared helpers of the job entry points."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..config import work_root
from ..sources.store import ResultStore, collection_overwrite, collection_scan


def output_folder(spark: SparkSession, tables_dir: str, label: str) -> str:
    """A folder under the session's shared work folder for one kind of
    output of one input folder. It is the same on every run and in every
    application; each run writes a version of its own there."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark).rstrip('/')}/{label}-{digest}"


def store_for(spark: SparkSession, tables_dir: str) -> ResultStore:
    """The result store of one input folder: a Parquet store that each run
    replaces collection by collection."""
    return ResultStore(output_folder(spark, tables_dir, "store"), "parquet")


def publish(spark: SparkSession, tables_dir: str, df: DataFrame, collection: str,
            order: list[str] | None = None, store: ResultStore | None = None) -> DataFrame:
    """Replace ``collection`` with ``df`` and return the stored rows, sorted
    by ``order`` when given. The sort is the last step and runs on the
    report's own (budget-sized) rows only. The default store is the one of the
    input folder."""
    store = store or store_for(spark, tables_dir)
    collection_overwrite(df, store, collection)
    stored = collection_scan(spark, store, collection, df.schema)
    return sort_result(stored, order) if order else stored


def sort_result(df: DataFrame, keys: list[str]) -> DataFrame:
    """Ascending sort of a final result by its report keys."""
    return df.orderBy(*keys)
