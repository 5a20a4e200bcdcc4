"""License notices in texts, found by votes of word runs along diagonals."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ..tables import read_table
from .license_texts import NOTICES
from .words import PLAIN, shingle_hashes, word_blocks

#: Phrases that name a license wherever their words stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
GRAM = 4
#: Word runs sent on at once.
FLUSH = 500_000
#: Up to so many places in the notices are sent to every executor (about 50 MB);
#: more are joined by a shuffle.
SENT_PLACES = 1_000_000
#: The numbers below this stand for documents themselves among the hashes of word
#: runs. Documents take them in turn, so that no key of the join holds them all.
DOCUMENT_KEYS = 4096

FACTS = ("struct<n_words: bigint, n_base: bigint, first_word: bigint, last_word: bigint, "
         "base_labels: array<string>>")


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, gram: int = GRAM,
                  slack: int = 8, coverage: float = 0.75, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Find notices (label, text) and the base phrases in every text.

    Returns the id with ``facts`` (``n_words``; ``n_base``, ``first_word`` and
    ``last_word`` of the places of ``PHRASES``, null without one; and their
    ``base_labels``) and ``notices``, structs of ``label``, ``score``, and the
    first and last word, ``start`` and ``end``, of each verified notice.

    Every run of ``gram`` words is joined by its hash to the places in the
    notices where it stands. A match votes for its diagonal, the word in the
    text less the word in the notice. Diagonals at most ``slack`` apart are
    merged, as added or missing words shift them. The merged span counts if
    it holds at least the share ``coverage`` of the notice's runs and is not
    over twice as long; that share is the score. Copies of a short notice that
    follow each other lie as close; diagonals that hold enough of the notice by
    themselves count one by one if there are several, or if the span is too long.

    A null or empty text has no words and no license. Repeated rows and ids
    stay apart; other columns are ignored. The largest group at any step is
    the matches of one text with one notice.
    """
    facts = to_arrow_type(DataType.fromDDL(FACTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _gram_batches(batches, gram, id_col, facts)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias(id_col),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    grams = rows.mapInArrow(run, f"row long, `{id_col}` long, facts {FACTS}, first long, grams array<long>")
    places = _places(docs.sparkSession, notices, gram)
    votes = (grams.select("row", id_col, "facts", "first", F.posexplode("grams").alias("at", "gram"))
             .join(places, "gram")
             .withColumn("word", F.col("first") + F.col("at"))
             .groupBy("row", id_col, "notice", "label", "runs", (F.col("word") - F.col("place")).alias("diagonal"))
             .agg(F.max("facts").alias("facts"), F.min("word").alias("start"),
                  F.max("word").alias("end"), F.collect_set("place").alias("places")))
    one = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(one) > slack).cast("int"), F.lit(0))
    own = F.size("places") / F.col("runs")
    whole = F.when(own >= coverage, F.struct("label", own.alias("score"), "start", (F.col("end") + gram).alias("end")))
    merged = (votes.withColumn("whole", whole).withColumn("apart", apart).withColumn("span", F.sum("apart").over(one))
              .groupBy("row", id_col, "notice", "label", "runs", "span")
              .agg(F.max("facts").alias("facts"), F.min("start").alias("start"),
                   (F.max("end") + gram).alias("end"), F.collect_list("whole").alias("copies"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("held")))
    score = F.col("held") / F.col("runs")
    verified = (score >= coverage) & (F.col("end") - F.col("start") <= 2 * (F.col("runs") + gram))
    found = F.when(verified & (F.size("copies") < 2), F.array(F.struct("label", score.alias("score"), "start", "end")))
    return merged.groupBy("row", id_col).agg(
        F.max("facts").alias("facts"),
        F.flatten(F.collect_list(found.otherwise(F.col("copies")))).alias("notices")).drop("row")


def _places(spark: SparkSession, notices: list[tuple[str, str]], gram: int) -> DataFrame:
    """Where each run of words stands in the notices, and the rows that keep
    every document."""
    rows = [(key, None, None, None, 0) for key in range(DOCUMENT_KEYS)]
    for number, (label, text) in enumerate(notices):
        hashes = [int(x) for part in shingle_hashes(word_blocks(text.encode().translate(PLAIN)), gram)
                  for x in part.view(np.int64)]
        rows += [(h, number, label, len(hashes), place) for place, h in enumerate(hashes)]
    places = spark.createDataFrame(rows, "gram long, notice int, label string, runs int, place int")
    return F.broadcast(places) if len(rows) <= SENT_PLACES else places


def _gram_batches(batches: Iterator[pa.RecordBatch], gram: int, id_col: str,
                  kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Rows of hashes for each text, in parts, and a last one with its facts."""
    rows: list[tuple] = []
    held = 0

    def flush() -> pa.RecordBatch:
        row, ids, facts, first, grams = zip(*rows)
        ends = np.cumsum([0, *map(len, grams)], dtype=np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(row, pa.int64()), pa.array(ids, pa.int64()), pa.array(facts, kind),
             pa.array(first, pa.int64()), pa.ListArray.from_arrays(ends, np.concatenate(grams))],
            ["row", id_col, "facts", "first", "grams"])

    for batch in batches:
        for row, number, text in zip(*batch.columns):
            row, number, first = row.as_py(), number.as_py(), 0
            places: list[tuple[int, str]] = []
            counts = [0]
            blocks = _watched(word_blocks(text.as_py().translate(PLAIN)), places, counts)
            for hashes in shingle_hashes(blocks, gram, short=False):
                rows.append((row, number, None, first, hashes.view(np.int64)))
                first += len(hashes)
                held += len(hashes)
                if held > FLUSH:
                    yield flush()
                    rows, held = [], 0
            at = [place for place, _ in places]
            facts = (counts[0], len(at), min(at, default=None), max(at, default=None),
                     sorted({label for _, label in places}))
            rows.append((row, number, facts, 0, np.array([row % DOCUMENT_KEYS], np.int64)))
    if rows:
        yield flush()


def _watched(blocks: Iterator[list[bytes]], places: list[tuple[int, str]],
             counts: list[int]) -> Iterator[list[bytes]]:
    """Pass the words on; note the places of the base phrases and count words."""
    rest: list[bytes] = []
    for new in blocks:
        words = rest + new
        line = b" %s " % b" ".join(words)
        for phrase, label in PHRASES.items():
            find, size = f" {phrase} ".encode(), phrase.count(" ") + 1
            at, start, seen = line.find(find), 0, 0
            while at >= 0:
                start += line.count(b" ", seen, at)
                seen = at
                if start + size > len(rest):
                    places.append((counts[0] - len(rest) + start, label))
                at = line.find(find, at + 1)
        counts[0] += len(new)
        rest = words[-max(phrase.count(" ") for phrase in PHRASES):]
        yield new


def license_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the places of the base phrases, their labels, and
    all labels with the notices found. A base phrase scores 1."""
    found = find_licenses(read_table(spark, tables_dir, "documents"))
    facts, notices = F.col("facts"), F.col("notices")
    return found.select(
        "doc_id", *(facts[c].alias(c) for c in ("n_words", "n_base", "first_word", "last_word")),
        F.array_join(facts.base_labels, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(facts.base_labels, notices.label)), ",").alias("labels"),
        F.when(facts.n_base > 0, 1.0).otherwise(F.coalesce(F.array_max(notices.score), F.lit(0.0))).alias("score"))
