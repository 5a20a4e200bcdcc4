from itertools import combinations

import pytest
import xxhash
from coinlens.llm import simhash
from pyspark.sql import functions as F


def brute_print(text, size=3):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or (
        [b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, radius):
    """The smallest id that each id reaches, by comparing all pairs."""
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius:
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return {i: top(i) for i in prints}


def test_odd_texts(docs, texts):
    got = simhash.near_duplicates(docs, 3, 2).collect()
    prints = {i: brute_print(t) for i, t in texts}
    groups = brute_groups({i: p for i, p in prints.items() if i is not None}, 2)
    assert len(got) == len(texts)
    for row in got:
        assert row.fingerprint % (1 << 64) == prints[row.doc_id]
        if row.doc_id is not None:
            assert row.component_id == groups[row.doc_id]


def test_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    got = simhash.near_duplicate_documents_job(spark, small_dir).collect()
    prints = {r.doc_id: brute_print(r.text) for r in docs.collect()}
    groups = brute_groups(prints, 2)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {
        (i, f"{p:016x}", groups[i]) for i, p in prints.items()}


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_links_connect_what_lies_within_the_radius(spark, radius):
    """Fingerprints made up by flipping bits of a few, so that chains form."""
    import random
    chance = random.Random(radius)
    prints = {}
    for i in range(0, 300, 30):
        value = chance.getrandbits(64)
        for j in range(30):
            prints[i + j] = value
            for _ in range(chance.randint(1, 3)):
                value ^= 1 << chance.randrange(64)
    prints = {i: p for p, i in {p: i for i, p in reversed(prints.items())}.items()}
    rows = spark.createDataFrame([(simhash._signed(p), i) for i, p in prints.items()],
                                 "fingerprint long, first_id long")
    roots = {r.node: r.root for r in simhash.components(simhash.links(rows, radius)).collect()}
    assert {i: roots.get(i, i) for i in prints} == brute_groups(prints, radius)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_every_choice_of_changed_bits_escapes_a_mask(radius):
    masks = simhash.covering_masks(radius)
    for bits in combinations(range(64), radius):
        changed = sum(1 << b for b in bits)
        assert any(not mask & changed for mask in masks)


def test_no_rows(no_docs):
    assert simhash.near_duplicates(no_docs).collect() == []


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 500).select(F.col("id").alias("node"), (F.col("id") - 1).alias("other"))
    assert {r.root for r in simhash.components(chain).collect()} == {0}
