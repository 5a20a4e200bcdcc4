"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .workspace import settled


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has the columns ``node`` and ``other``, in either direction and
    with repeats; self-links and nulls are ignored. Returns ``node`` and
    ``root`` for every node that is not itself the root of its component.

    Alternates two steps until nothing changes: link all larger neighbours of
    a node to its smallest one, then all smaller neighbours. Both need only
    minima per node and joins, so a node with very many links is pre-aggregated
    or split like any other skewed key. Every round is written to the shared
    folder.
    """
    links = settled(_downward(links.where("node <> other")))
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("other").alias("node"),
                                              F.col("node").alias("other")))
        large = _with_low(both).where("other > node").select(
            F.col("other").alias("node"), F.col("low").alias("other"))
        low = _with_low(_downward(large))
        links = settled(_downward(
            low.select("node", F.col("low").alias("other"))
            .unionByName(low.select(F.col("other").alias("node"), F.col("low").alias("other")))
            .where("node <> other")))
        before, state = state, _state(links)
        if state == before:
            break
    return links.select("node", F.col("other").alias("root"))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return links.select(F.greatest("node", "other").alias("node"),
                        F.least("node", "other").alias("other")).distinct()


def _with_low(links: DataFrame) -> DataFrame:
    """The links with the smallest of the node and its neighbours."""
    low = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(low, "node").withColumn("low", F.least("low", "node"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())
