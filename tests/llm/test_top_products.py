"""Exact search against scoring every pair, on vectors made up for the test."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from coinlens.llm.top_products import Blocks, exact_type, top_products

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def plainly(rows, k, every):
    sound = {}
    for key, vector, *_ in rows:
        if key is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            weights = [math.floor(256 * float(np.float32(x))) for x in vector]
            sound[key] = max(sound.get(key, weights), weights)
    found = []
    for ask in (key for key in sound if key % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(sound[ask], own)), key) for key, own in sound.items() if key != ask)
        found += [(ask, rank, key, -score) for rank, (score, key) in enumerate(scores[:k], 1)]
    return sorted(found)


def search(spark, rows, k=5, every=7):
    found = top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0, k)
    return sorted(map(tuple, found.collect()))


def test_equals_scoring_all(spark):
    random.seed(5)
    centres = [[random.gauss(0, 0.3) for _ in range(16)] for _ in range(9)]
    rows = [(n, [x + random.gauss(0, 0.05) for x in random.choice(centres)], 0, 0) for n in range(3000)]
    copies = [(n, [0.5] * 16, 0, 0) for n in range(3000, 3900)]
    odd = [(5000, None, 0, 0), (5001, [], 0, 0), (5002, [1.0], 0, 0), (5003, [None] * 16, 0, 0), (-7, [-0.5] * 16, 0, 0),
           (5005, [float("nan")] * 16, 0, 0), (5006, [float("inf")], 0, 0), (None, [1.0] * 16, 0, 0), rows[0],
           (7, [0.1] * 16, 0, 0)]
    rows += copies + odd
    assert search(spark, rows) == plainly(rows, 5, 7)


def test_large_values_stay_exact(spark):
    rows = [(n, [float(3 ** (n % 13)), -1.0 - n], 0, 0) for n in range(200)]
    assert search(spark, rows) == plainly(rows, 5, 7)


def test_few_or_no_vectors(spark):
    rows = [(0, [1.0], 0, 0), (1, [2.0], 0, 0)]
    assert search(spark, rows) == [(0, 1, 1, 256 * 512)]
    assert search(spark, rows[:1]) == search(spark, []) == []


def test_blocks_below_the_bound_are_not_scored():
    class Counted(np.ndarray):
        pass

    held = Blocks(exact_type(1))
    for level in (1, 2, 3):
        held.add(np.arange(10) + 10 * level, np.full((10, 4), level, np.float32))
    held.bounds(np.ones((1, 4), np.float32))
    held.blocks[0] = None  # would fail if it were opened
    batch = held.best(np.array([99]), np.ones((1, 4), np.float32), np.array([-100]), 5)
    assert batch.column(1).to_pylist() == [30, 31, 32, 33, 34]
