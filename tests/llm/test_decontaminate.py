import re
from hashlib import sha256

import pytest
from coinlens.llm import decontaminate as dec

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute(text, items, size=13):
    words = WORD.findall(lower(text))
    at = {}
    for i in range(len(words)):
        for k in {min(size, len(x)) for _, x in items if x}:
            if i + k <= len(words):
                at.setdefault(tuple(words[i:i + k]), []).append(i)
    hit, found = set(), set()
    for item, own in items:
        k = min(size, len(own))
        for i in range(len(own) - k + 1 if own else 0):
            for start in at.get(tuple(own[i:i + k]), []):
                hit |= set(range(start, start + k))
                found.add(item)
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def tables(spark):
    """Passages of made-up items at many cuts, beside items that share words."""
    long = [f"q{i}" for i in range(60)]
    items = [("a", " ".join(long)), ("b", "Short ITEM, here!"), ("10", "x " * 20), ("9", " ".join(long[20:45])),
             (None, "no id but words"), ("c", None), ("d", "?!"), ("b", "Short ITEM, here!")]
    texts = [None, "", " ".join(long[5:17]), " ".join(long[5:18]), "é " + " ".join(long[7:40]) + " end",
             "a short item here", "short, item-here\nshort item", "x " * 12, "x " * 13, "y x " * 30,
             "\U0001f600 ß " + " ".join(long[:30]) + " no " + " ".join(long[30:]), "no id but words",
             " ".join(long[:13]).upper() + " gap" * 300]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_words long")
    return docs, benchmark, texts, [(i or "", WORD.findall(lower(t))) for i, t in items]


@pytest.mark.parametrize("block_bytes", [1, 300, dec.BLOCK_BYTES])
def test_passages_at_every_cut(tables, block_bytes):
    docs, benchmark, texts, items = tables
    rows = dec.contamination(docs, benchmark, block_bytes=block_bytes).collect()
    assert len(rows) == len(texts)
    for row in rows:
        got = row.contamination
        assert (got.n_words, got.n_hit, got["items"]) == brute(texts[row.doc_id], items), row
        parts = [texts[row.doc_id][s.start:s.end] for s in got.spans]
        assert sum(len(WORD.findall(lower(x))) for x in parts) == got.n_hit
        assert all(WORD.match(lower(x[0])) and WORD.match(lower(x[-1])) for x in parts)


def test_texts_longer_than_a_block(tables, monkeypatch):
    _, _, texts, items = tables
    monkeypatch.setattr(dec, "word_blocks", lambda x: __import__("coinlens.llm.words").llm.words.word_blocks(x, 40))

    class Held:
        value = [(i, " ".join(w).encode()) for (i, w) in items if w]

    for text in texts:
        (total, hit, found, _), = dec._scan([(text or "").encode()], [Held], 13)
        assert (total, hit, found) == brute(text, items)


def test_documents(spark, small_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    items = [(str(r.item_id), WORD.findall(lower(r.text)))
             for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()]
    rows = dec.benchmark_contamination_job(spark, small_dir).collect()
    assert len(rows) == len(docs) and any(r.contaminated for r in rows)
    for row in rows:
        words, hit, found = brute(docs[row.doc_id], items)
        assert (row.n_words, row.n_hit, row.n_items) == (words, hit, len(found))
        assert row.items_sha256 == sha256(",".join(found).encode()).hexdigest()
        assert row.contaminated == (hit > 0 and 20 * hit >= words)


def test_no_rows_and_odd_texts(docs, no_docs, tables, texts):
    benchmark = tables[1]
    assert dec.contamination(no_docs, benchmark).collect() == []
    rows = dec.contamination(docs, benchmark.where("false")).collect()
    assert sorted(r.contamination.n_words for r in rows) == sorted(len(WORD.findall(lower(t))) for _, t in texts)


def test_automata_are_built_once_for_a_few_blocks():
    class Held:
        def __init__(self, n):
            self.value = [(str(n), f"one{n} two three".encode())]

    blocks = list(map(Held, range(3)))
    dec._automaton.cache_clear()
    for _ in range(5):
        found = dec._scan([b"x one1 two three", b"one0 two", b"one2 TWO Three"], blocks, 3)
        assert [row[:3] for row in found] == [(4, 3, ["1"]), (2, 0, []), (3, 3, ["2"])]
    assert dec._automaton.cache_info().misses == 3
