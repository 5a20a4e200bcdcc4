import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from coinlens.llm import class_model as cm
from pyspark.sql import functions as F


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def base(texts, training):
    """(tokens, known, base score) of each text, and the training tokens."""
    counts = Counter(t for text, use in zip(texts, training) if use for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    below = math.log10(total + 0.5 * (distinct + 1))
    return [(len(w := tokens(t)), sum(counts[x] > 0 for x in w),
             sum(math.log10(counts[x] + 0.5) - below for x in w)) for t in texts], total


def test_documents(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    held_out = {i: crc32(str(i).encode()) % 5 == 1 for i in texts}
    want, total = base(texts.values(), [not x for x in held_out.values()])
    rows = {r.doc_id: r for r in cm.text_probability_job(spark, small_dir).collect()}
    assert rows.keys() == texts.keys()
    for i, (count, known, score) in zip(texts, want):
        row = rows[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held_out[i], count, known, total)
        assert row.base_score == pytest.approx(score, rel=1e-9) and row.score < 0
    out = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in out) > 0.97 * sum(r.base_score for r in out)


def test_rare_words_are_joined(spark, docs, texts, monkeypatch):
    """With few common words, nearly all counts come from the join."""
    monkeypatch.setattr(cm, "COMMON", 20)
    monkeypatch.setattr(cm, "FLUSH", 100)
    for training in (F.lit(True), F.lit(False), F.col("doc_id") > 6):
        rows = cm.score_texts(docs, training).collect()
        use = [{"true": True, "false": False}.get(str(i), i is not None and i > 6) for i, _ in texts]
        if len({r.training for r in rows}) == 1:
            use = [rows[0].training] * len(texts)
        want, _ = base([t for _, t in texts], use)
        got = sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows)
        assert got == sorted((a, b, round(c, 6)) for a, b, c in want)
        assert all(math.isfinite(r.score) for r in rows)


def test_no_rows(no_docs):
    assert cm.score_texts(no_docs, F.lit(True)).collect() == []


def test_probabilities_of_all_next_words_add_up(spark):
    rows = spark.createDataFrame([(i, "a b a c " * (i + 1)) for i in range(9)], "id long, text string")
    docs = rows.select(F.col("text").cast("binary").alias("text"))
    counts = cm.count_words(docs)
    model = cm.train(docs, counts, 5)
    assert np.allclose((10 ** model.steps).sum(axis=1), 1)


def test_frequent_words_of_one_ending_get_their_own_classes(spark):
    """Made-up words of two kinds take turns. All end alike, and each is seen 20
    times or more but makes up less than a thousandth of the corpus."""
    chance = np.random.default_rng(7)
    rows = []
    for i in range(300):
        a, b = chance.integers(0, 700, (2, 100))
        rows.append((i, " ".join(f"p{x}end q{y}end" for x, y in zip(a, b))))
    got = cm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True)).collect()
    gain = sum(r.score - r.base_score for r in got) / sum(r.n_tokens for r in got)
    assert gain > 0.9 * math.log10(2)


def test_frequent_words_known_by_hash_have_units_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(cm, "COMMON", 4)
    rows = spark.createDataFrame([(" ".join(f"w{i}" for i in range(50)) + " once",)] * 30 + [("rare",)], "text string")
    docs = rows.select(F.col("text").cast("binary").alias("text"))
    units = cm.train(docs, cm.count_words(docs), 5).units
    (numbers, hashes, own), _ = cm._units(b"w1 w2 w49 rare", units)
    assert (numbers < 0).all() and len(hashes) == 4 and units.alone == 52
    assert len(set(own[1:4])) == 3 and max(own[1:4]) < units.alone <= own[4]


def test_exchange_finds_words_used_alike():
    """Units 1 to 10 and 11 to 20 take turns; each kind should share a class."""
    pairs = np.zeros((21, 21))
    chance = np.random.default_rng(3)
    for a in range(1, 11):
        for b in range(11, 21):
            pairs[a, b], pairs[b, a] = chance.integers(20, 40, 2)
    own = cm.exchange(pairs, 3)
    assert len(set(own[1:11])) == len(set(own[11:])) == 1 and own[1] != own[11]


def test_exchange_leaves_no_better_single_move():
    plus = lambda x: x * np.log(np.maximum(x, 1))
    pairs = np.random.default_rng(5).poisson(np.outer(range(1, 16), range(1, 16)) / 9).astype(float)

    def likelihood(own):
        table = np.eye(4)[own].T @ pairs @ np.eye(4)[own]
        return plus(table).sum() - plus(table.sum(axis=0)).sum() - plus(table.sum(axis=1)).sum()

    own = cm.exchange(pairs, 4, 50)
    for unit in range(1, 15):
        for other in (1, 2, 3):
            moved = own.copy()
            moved[unit] = other
            assert likelihood(moved) <= likelihood(own) + 1e-6
