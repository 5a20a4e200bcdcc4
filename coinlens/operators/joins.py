"""Joins used by the reports.

Dimension joins are written as plain equi-joins: Spark broadcasts the coin
side when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
and otherwise shuffles both sides, with adaptive skew-join splitting for a hot
coin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_history_coins(history: DataFrame, coins: DataFrame) -> DataFrame:
    """Inner join history to coins on coin_id = id; history without a coin
    (or with a NULL coin_id) is lost. Output keeps the coin id as ``coin_id``."""
    named = coins.select(F.col("id").alias("coin_id"), "name")
    return history.join(named, "coin_id", "inner")


def join_top_members(df: DataFrame, top: DataFrame, key: str = "coin_id") -> DataFrame:
    """Keep the rows of the chosen coins; a semi join never multiplies rows.
    Spark broadcasts ``top`` if it measures small."""
    return df.join(top.select(key), key, "left_semi")


def join_top_flag(df: DataFrame, top: DataFrame, key: str = "coin_id",
                  flag: str = "is_top") -> DataFrame:
    """Left join to the (at most N) top keys, adding a boolean flag column."""
    marked = top.select(key).distinct().withColumn(flag, F.lit(True))
    return (df.join(marked, key, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def salted_equi_join(big: DataFrame, small: DataFrame, big_key: Column, small_key: Column,
                     salts: int = 16, how: str = "inner") -> DataFrame:
    """Equi-join that spreads each key of ``big`` over ``salts`` partitions.

    Used where one key may carry a large share of the big side (a hot coin
    slug in the tick stream) and the join may be planned without adaptive
    skew handling (micro-batches). Each small row is replicated once per salt;
    each big row picks a salt from a hash of its own columns, so the result is
    the plain equi-join, row for row.
    """
    salt_of_row = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts))
    left = big.withColumn("_join_key", big_key).withColumn("_salt", salt_of_row)
    right = (small.withColumn("_join_key", small_key)
             .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    joined = left.join(right, ["_join_key", "_salt"], how)
    return joined.drop("_join_key", "_salt")
