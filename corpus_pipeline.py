"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and
gets what the one before kept; ``run`` applies them to the table ``documents``
and writes every result, so that a later failure repeats one stage only. All
stages but the last return the columns of ``documents``; others are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.llm import decontaminate, packing, quality, secrets, simhash
from coinlens.llm.tokens import tokenizer_file
from coinlens.llm.workspace import new_folder
from coinlens.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the latest quality policy rejects, which include
    those without a text."""
    rows = quality.ledger(docs, keep=COLUMNS)
    return rows.where(quality.passes(quality.LATEST_POLICY)).select(*COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Documents without an id stay, but of those that repeat a text one stays.
    Different texts under one id are different documents.
    """
    number, text_hash = F.coalesce("doc_id", F.lit(0)), F.xxhash64(F.col("doc_id").isNull(), "text")
    rows = docs.select(*COLUMNS, number.alias("number"), text_hash.alias("text_hash"))
    found = simhash.near_duplicates(rows, shingle=3, radius=2, keep=("number", "text_hash"))
    alike = F.when(F.col("doc_id").isNull(), F.col("text_hash")).otherwise(F.col("fingerprint"))
    first = "doc_id is null or (doc_id = component_id and fingerprint = component_print)"
    kept = found.where(first).groupBy("number", F.col("doc_id").isNull(), alike).agg(
        F.min("text_hash").alias("text_hash")).select("number", "text_hash")
    return rows.join(kept, ["number", "text_hash"], "left_semi").dropDuplicates(
        ["number", "text_hash"]).select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats the benchmark."""
    rows = decontaminate.contamination(docs, read_table(spark, tables_dir, "benchmark"), keep=COLUMNS)
    return rows.where(~decontaminate.contaminated()).select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials by a word that says whether they look live or are a
    widely copied example. All documents stay."""
    rows = secrets.find_secrets(docs.select(*COLUMNS))
    rows = rows.withColumn("masked", secrets.masked(F.col("text"), F.col("secrets")))
    changed = F.size("secrets") > 0
    return rows.select("doc_id", F.col("masked").alias("text"), "lang", "source", F.when(
        changed, F.length("masked").cast("long")).otherwise(F.col("n_chars")).alias("n_chars"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of up to 4096 (see
    ``pack_documents``)."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark passages", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
