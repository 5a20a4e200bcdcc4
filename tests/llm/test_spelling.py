"""Spelling variants against comparing every pair, on words made up for the test."""

import random
import re
from collections import Counter

import pytest

from coinlens.llm.spelling import document_variants, letter_words, one_letter_apart, spelling_variants


def apart(a, b):
    """Whether the words differ by one letter, by trying every change."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def plainly(counts, ratio=10):
    near = {word: [other for other in counts if apart(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((word, n, form[word], root(word), len(near[word]), counts.get(form[word])) for word, n in counts.items())


@pytest.fixture(scope="module")
def counts():
    random.seed(6)
    words = {"".join(random.choice(["an", "der", "é", "sch", "o", "t", "ß", "zz"]) for _ in range(random.randrange(1, 6)))
             for _ in range(500)}
    words |= {"a" * 300, "a" * 301, "a" * 299 + "b", "q" * 31, "q" * 32, "q" * 33, "q" * 34, "a", "b", "ab", "ba", "abc"}
    for word in sorted(words)[:250]:
        at = random.randrange(len(word))
        words.add(word[:at] + random.choice("xyÿe") * random.randrange(2) + word[at + random.randrange(2):])
    words.discard("")
    return {word: random.choice([1, 2, 3, 10, 25, 30, 300, 3000]) for word in words}


def test_equals_comparing_all(spark, counts):
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert sorted(map(tuple, found.collect())) == plainly(counts)


def test_search_in_small_steps_finds_the_same(spark, counts, monkeypatch):
    from coinlens.llm import spelling
    monkeypatch.setattr(spelling, "PAGE", 4)
    import pyarrow as pa
    words = spelling.Words(pa.array([word.encode("latin-1") for word in counts], pa.binary()))
    order = sorted(range(len(counts)), key=lambda i: words.groups[i].tolist())
    levels = words.groups[order].astype("int16")
    import numpy as np
    names = list(counts)
    pairs = set()
    for a, b in spelling._descend(levels, np.zeros(len(order), bool), 0, len(order), len(order)):
        pairs |= {frozenset((names[order[i]], names[order[j]])) for i, j in zip(a, b) if apart(names[order[i]], names[order[j]])}
    assert pairs == {frozenset((a, b)) for a in counts for b in counts if apart(a, b)}


def test_words_of_texts(spark, docs, texts, no_docs):
    found = document_variants(docs, shortest=3, fewest=2, ratio=2)
    words = Counter(word for _, text in texts for word in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))
    expected = plainly({word: n for word, n in words.items() if len(word) >= 3 and n >= 2}, 2)
    assert sorted(map(tuple, found.collect())) == expected
    assert document_variants(no_docs).collect() == []


def test_letter_words():
    text = "Straße×2 ÉTÉ, naïve—xĀy ’tis\x00Z 中ß中"
    assert [word.decode() for word in letter_words(text.encode())] == [
        "straße×", "ÉtÉ", "naïve", "x", "y", "tis", "z", "ß"]


def test_one_letter_apart():
    pairs = [(a, b) for a in ("", "a", "ab", "ba", "abc", "aab", "abb") for b in ("", "a", "aa", "ab", "abab")]
    assert [one_letter_apart(a.encode(), b.encode()) for a, b in pairs] == [apart(a, b) for a, b in pairs]
