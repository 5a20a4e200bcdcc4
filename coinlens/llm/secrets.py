"""Credentials in texts, judged by how many owners share them."""

from __future__ import annotations

import re
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .annotate import annotate
from .workspace import settled

#: Kinds of candidates in the order of their spans: assigned values, cloud
#: access keys, hexadecimal strings, tokens of well-known services, and opaque
#: strings, which only count if the corpus shows that one owner uses them.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
    "service": re.compile(r"\b(?:gh[oprsu]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{20,}"
                          r"|eyJ[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]{10,})", re.ASCII),
    "opaque": re.compile(r"(?<![\w+/=.-])[A-Za-z0-9+/]{32,128}={0,2}(?![\w+/=.-])", re.ASCII),
}
KINDS = ("assign", *PATTERNS)
#: An opaque string mixes all of these.
MIXED = [re.compile(x) for x in ("[0-9]", "[A-Z]", "[a-z]")]

CANDIDATES = "array<struct<start: bigint, kind: int, end: bigint, value: bigint>>"


def candidates(text: bytes) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, hash of the secret value) of all candidates, in order;
    offsets are code points, end exclusive. Those of one kind don't overlap."""
    text = text.decode("utf-8", "replace")
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for kind, pattern in enumerate(PATTERNS.values(), 1):
        found += [(m.start(), kind, m.end(), m[0]) for m in pattern.finditer(text)
                  if KINDS[kind] != "opaque" or all(x.search(m[0]) for x in MIXED)]
    return sorted((start, kind, end, _digest(value)) for start, kind, end, value in found)


def _digest(value: str) -> int:
    return int.from_bytes(sha256(value.encode()).digest()[:8], "big", signed=True)


def find_secrets(docs: DataFrame, text_col: str = "text", repository_col: str = "doc_id",
                 owner_col: str = "source", example_owners: int = 3,
                 example_repositories: int = 5) -> DataFrame:
    """Add ``secrets`` to every row of ``docs``: an array of structs ``start``,
    ``kind`` (an index into ``KINDS``), ``end`` and ``live``, by start and kind.

    The hash of each candidate value is counted over the whole corpus, by
    distinct repositories and distinct owners. A value found in at least
    ``example_repositories`` of at least ``example_owners`` owners is a widely
    copied example; any other looks live. Opaque strings are listed only if
    they look live and one owner has them; the other kinds always.

    A null or empty text has no secrets. Null repositories or owners are not
    counted. Repeated rows count once and stay repeated. A column named
    ``secrets`` is replaced.

    Texts with candidates are known by their hash and length, and only those,
    with hashes of the values, go through the shuffles.
    """
    key = [F.xxhash64(F.col(text_col).cast("string")).alias("text_hash"),
           F.length(F.col(text_col).cast("string")).alias("text_length")]
    found = settled(annotate(
        docs.select(*key, F.col(repository_col).cast("string").alias("repository"),
                    F.col(owner_col).cast("string").alias("owner"), F.col(text_col).alias("text")),
        "found", CANDIDATES, candidates, keep=["text_hash", "text_length", "repository", "owner"])
        .where("size(found) > 0"))
    repositories, owners = (
        found.select(F.explode("found.value").alias("value"), name).distinct()
        .groupBy("value").agg(F.count(name).alias(count))
        for name, count in (("repository", "repositories"), ("owner", "owners")))
    spread = repositories.join(owners, "value")
    texts = (found.groupBy("text_hash", "text_length").agg(F.first("found").alias("found"))
             .select("text_hash", "text_length", F.inline("found")))
    example = (F.col("owners") >= example_owners) & (F.col("repositories") >= example_repositories)
    judged = texts.join(spread, "value").where(
        (F.col("kind") != KINDS.index("opaque")) | (F.col("owners") <= 1)).groupBy(
        "text_hash", "text_length").agg(F.sort_array(F.collect_list(F.struct(
            "start", "kind", "end", (~example).alias("live")))).alias("secrets"))
    rows = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c != "secrets"), F.struct(*key).alias("text key"))
    judged = judged.select(F.struct("text_hash", "text_length").alias("found key"), "secrets")
    joined = rows.join(judged, F.col("text key") == F.col("found key"), "left")
    none = F.array().cast(judged.schema["secrets"].dataType)
    return joined.drop("text key", "found key").withColumn("secrets", F.coalesce("secrets", none))


def masked(text: Column, secrets: Column, live: str = "[SECRET]", example: str = "[EXAMPLE KEY]") -> Column:
    """``text`` with each secret replaced by a word that says what it was.
    Overlapping secrets are replaced as one, named by the first."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def add(state: Column, secret: Column) -> Column:
        fresh = F.concat(state["done"], _part(text, state["at"], secret["start"]),
                         F.when(secret["live"], live).otherwise(example))
        return F.struct(F.when(secret["start"] >= state["at"], fresh).otherwise(state["done"]).alias("done"),
                        F.greatest(state["at"], secret["end"]).alias("at"))

    whole = F.aggregate(secrets, start, add, lambda state: F.concat(
        state["done"], _part(text, state["at"], F.length(text).cast("long"))))
    return F.when(F.size(secrets) > 0, whole).otherwise(text)


def _part(text: Column, start: Column, end: Column) -> Column:
    return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))


def secret_ownership_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its secrets. A document counts as a repository and
    its source as the owner. ``base_sha256`` covers the first three kinds."""
    rows = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    secrets = F.col("secrets")
    names = F.array(*map(F.lit, KINDS))
    spans = lambda chosen: F.array_join(F.transform(chosen, lambda x: F.concat_ws(
        ":", F.get(names, x.kind), x.start.cast("string"), x.end.cast("string"))), ",")
    count = lambda test: F.size(F.filter(secrets, test)).cast("long")
    of_kind = lambda k: count(lambda x: x.kind == k).alias(f"n_{KINDS[k]}")
    return rows.select(
        "doc_id", *map(of_kind, range(3)),
        F.sha2(spans(F.filter(secrets, lambda x: x.kind < 3)), 256).alias("base_sha256"),
        spans(secrets).alias("spans"), count(lambda x: x.live).alias("n_live"))
