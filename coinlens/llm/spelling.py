"""Grouping spelling variants: rare words one letter away from a frequent one.

Words are arranged in a trie by how often they hold each group of letters, one
group a level. A changed letter adds one to a group, takes one from another, or
both, so a search for near words descends the trie with one surplus and one
deficit to spend. Only the words it reaches are compared letter by letter.

The first levels deal the trie out over tasks. There a word stands in the subtree
of its own counts, and with one letter taken away in one subtree for each group it
holds: words that differ in the first levels meet where both, or one of them, lost
the letter that sets them apart.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .workspace import settled

#: The most frequent letters of European languages have a group each, which
#: spreads words evenly; all others share the rest by their code.
FREQUENT = "etaoinshrdlcum"
GROUPS = 24
#: Levels of the trie that choose the task.
DEALT = 9
#: A node of the trie is compared at once with those who reach it if that takes
#: at most so many comparisons.
PAGE = 1 << 13
#: Words up to this length are compared many at a time.
WIDTH = 32
#: Rows that a task searches at once, in whole subtrees.
SEARCHED = 100_000
#: Different words that a task counts before it passes their counts on.
COUNTED = 150_000

_GROUP = np.array([FREQUENT.find(chr(c)) if chr(c) in FREQUENT else len(FREQUENT) + c % (GROUPS - len(FREQUENT))
                   for c in range(256)])
#: Bytes that are no part of a word: characters of other letters, then all but
#: a-z and the two bytes of the letters from U+00C0 to U+00FF.
_OTHER = re.compile(rb"[\xc2\xc4-\xf4][\x80-\xbf]+")
_BLANKED = bytes(b if chr(b).isalpha() and b < 128 or 0x80 <= b < 0xC0 or b == 0xC3 else 0x20 for b in range(256))


def letter_words(data: bytes) -> list[bytes]:
    """The runs of A-Z, a-z and U+00C0 to U+00FF in a UTF-8 text, with A-Z in
    lower case."""
    return _OTHER.sub(b" ", data).translate(_BLANKED).lower().split()


def word_counts(docs: DataFrame, text_col: str = "text", shortest: int = 7) -> DataFrame:
    """How often each word of at least ``shortest`` letters occurs (``word``,
    ``n``). A null text has none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [(word, n) for key, n in found.items() if len(word := key.decode()) >= shortest]
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in words], pa.string()),
                                               pa.array([n for _, n in words], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                found.update(letter_words(text.as_py() or b""))
                if len(found) > COUNTED:
                    yield counted()
        yield counted()

    texts = docs.select(F.col(text_col).cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def document_variants(docs: DataFrame, text_col: str = "text", shortest: int = 7, fewest: int = 2,
                      ratio: int = 10) -> DataFrame:
    """``spelling_variants`` of all words of the texts that have at least
    ``shortest`` letters and occur at least ``fewest`` times."""
    return spelling_variants(word_counts(docs, text_col, shortest).where(F.col("n") >= fewest), ratio)


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word with its standard form, if it has one.

    ``words`` has different ``word``s of letters up to U+00FF and their counts
    ``n``. Near words differ by one inserted, deleted or replaced letter. A word's
    ``form`` is its most frequent near word (the first in code-point order, if
    several), if that is at least ``ratio`` times as frequent. ``root`` is where
    its forms lead to in the end, ``n_near`` the number of near words and
    ``form_n`` the count of the form.
    """
    if ratio < 2:
        raise ValueError("forms lead to an end only if each is more frequent than the last")
    words = settled(words.select("word", F.col("n").cast("long").alias("n")))
    near = near_words(words, ratio).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    rows = settled(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("best").isNotNull(), F.struct(
            F.col("best.near").alias("word"), (-F.col("best.minus_n")).alias("n"))).alias("form")))
    roots = _roots(rows.where("form is not null").select("word", F.col("form.word").alias("root")))
    return rows.join(roots, "word", "left").select(
        "word", "n", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"), "n_near",
        F.col("form.n").alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last; every round doubles the steps taken."""
    while True:
        then = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        forms = settled(forms.join(then, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if forms.where("moved").isEmpty():
            return forms.select("word", "root")
        forms = forms.select("word", "root")


def near_words(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The near words of each word that has some, in parts, one for each task
    that found any: their number ``n_near``, and of those at least ``ratio`` times
    as frequent the first by falling count, as ``best`` (its count, below zero,
    and the word)."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = pa.array([word.encode("latin-1") for word in batch.column(0).to_pylist()], pa.binary())
            counts = Words(names).groups[:, :DEALT]
            for lost in range(DEALT + 1):
                own = np.flatnonzero(counts[:, lost - 1]) if lost else np.arange(len(counts))
                keys = counts[own]
                if lost:
                    keys[:, lost - 1] -= 1
                at = pa.array(own)
                yield pa.RecordBatch.from_arrays([
                    pa.array([key.tobytes() for key in keys], pa.binary()), pa.array(np.full(len(own), lost, np.int32)),
                    names.take(at), batch.column(1).take(at)], ["subtree", "lost", "word", "n"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if rows is None else pa.concat_tables([rows, pa.Table.from_batches([batch])])
            if rows.num_rows >= SEARCHED:
                last = rows["subtree"][-1].as_py()
                whole = pc.index(rows["subtree"], last).as_py()
                if whole:
                    yield _near(rows.slice(0, whole), ratio)
                    rows = rows.slice(whole)
        if rows is not None:
            yield _near(rows, ratio)

    placed = words.mapInArrow(place, "subtree binary, lost int, word binary, n long")
    found = placed.repartition("subtree").sortWithinPartitions("subtree").mapInArrow(
        search, "word string, n_near long, minus_n long, near string")
    return found.select("word", "n_near", F.when(F.col("near").isNotNull(), F.struct("minus_n", "near")).alias("best"))


class Words:
    """Words as arrays: their letters from the front and from the back, and how
    often they hold each group of letters (255 stands for more, too)."""

    def __init__(self, names: pa.Array):
        self.names = names
        self.lengths = np.asarray(pc.binary_length(names), np.int64)
        letters = np.frombuffer(b"".join(names.to_pylist()), np.uint8)
        row = np.repeat(np.arange(len(names)), self.lengths)
        counts = np.bincount(row * GROUPS + _GROUP[letters], minlength=len(names) * GROUPS)
        self.groups = np.minimum(counts, 255).astype(np.uint8).reshape(-1, GROUPS)
        at = np.arange(len(letters)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        self.sides = []
        for place in (at, self.lengths[row] - 1 - at):
            side = np.zeros((len(names), WIDTH), np.uint8)
            fits = place < WIDTH
            side[row[fits], place[fits]] = letters[fits]
            self.sides.append(side)
        self.ends = [side[:, :4].copy().view(np.uint32)[:, 0] & 0xFFFFFF for side in self.sides]

    def one_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which of the pairs differ by exactly one letter. The lengths of a pair
        differ by one at most."""
        longest, shortest = np.maximum(self.lengths[a], self.lengths[b]), np.minimum(self.lengths[a], self.lengths[b])
        # One letter can't change both the first and the last three of six.
        likely = np.flatnonzero((self.ends[0][a] == self.ends[0][b]) | (self.ends[1][a] == self.ends[1][b]) | (shortest < 6))
        near = np.zeros(len(a), bool)
        for at in range(0, len(likely), 1 << 16):
            own = likely[at:at + (1 << 16)]
            front = self.sides[0][a[own]] != self.sides[0][b[own]]
            near[own] = front.sum(axis=1) == 1
            moved = longest[own] != shortest[own]
            other = own[moved]
            back = self.sides[1][a[other]] != self.sides[1][b[other]]
            near[other] = front[moved].argmax(axis=1) + back.argmax(axis=1) >= shortest[other]
        for pair in likely[longest[likely] > WIDTH]:
            near[pair] = one_letter_apart(self.names[a[pair]].as_py(), self.names[b[pair]].as_py())
        return near


def one_letter_apart(a: bytes, b: bytes) -> bool:
    """Whether one inserted, deleted or replaced letter turns one into the other."""
    short, long = sorted((a, b), key=len)
    start = len(os.path.commonprefix([short, long]))
    return a != b and len(long) - len(short) < 2 and short[start + (len(short) == len(long)):] == long[start + 1:]


def _near(rows: pa.Table, ratio: int) -> pa.RecordBatch:
    """Search whole subtrees (see ``near_words``)."""
    rows = rows.combine_chunks()
    subtree = rows["subtree"].dictionary_encode().combine_chunks()
    subtree = np.asarray((subtree.chunk(0) if isinstance(subtree, pa.ChunkedArray) else subtree).indices)
    lost, n = np.asarray(rows["lost"]), np.asarray(rows["n"])
    names = rows["word"].combine_chunks()
    words = Words(names.chunk(0) if isinstance(names, pa.ChunkedArray) else names)
    # In the order of the trie: by subtree, whole words first, then by the counts.
    levels = np.zeros((len(n), -(-(GROUPS - DEALT) // 8) * 8), np.uint8)
    levels[:, :GROUPS - DEALT] = words.groups[:, DEALT:]
    codes = levels.view(">u8")
    order = np.lexsort((*codes.T[::-1], lost > 0, subtree))
    levels, codes, subtree, lost = levels[order, :GROUPS - DEALT].astype(np.int16), codes[order], subtree[order], lost[order]
    pairs = []
    for a, b in _gathered(_candidates(levels, codes, subtree, lost)):
        a, b = order[a], order[b]
        near = words.one_apart(a, b)
        pairs.append((a[near], b[near]))
    one = np.concatenate([x for pair in pairs for x in pair] or [np.zeros(0, np.int64)])
    two = np.concatenate([x for pair in pairs for x in pair[::-1]] or [np.zeros(0, np.int64)])
    count = np.bincount(one, minlength=len(n))
    most = np.zeros(len(n), np.int64)
    np.maximum.at(most, one, n[two])
    best: dict[int, bytes] = {}
    for at in np.flatnonzero((n[two] == most[one]) & (n[two] >= ratio * n[one])):
        word, near = int(one[at]), words.names[int(two[at])].as_py()
        best[word] = min(near, best.get(word, near))
    own = np.flatnonzero(count).tolist()
    return pa.RecordBatch.from_pydict({
        "word": pa.array([words.names[i].as_py().decode("latin-1") for i in own], pa.string()),
        "n_near": pa.array(count[own], pa.int64()),
        "minus_n": pa.array([-int(most[i]) if i in best else None for i in own], pa.int64()),
        "near": pa.array([best[i].decode("latin-1") if i in best else None for i in own], pa.string())})


def _gathered(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same pairs in larger portions."""
    held, size = [], 0
    for pair in pairs:
        held.append(pair)
        size += len(pair[0])
        if size > SEARCHED:
            yield tuple(map(np.concatenate, zip(*held)))
            held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _candidates(levels: np.ndarray, codes: np.ndarray, subtree: np.ndarray,
                lost: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows, each once, whose words may be near by their letter counts."""
    # Two words that both lost a letter have spent all; the rest is equal.
    taken = np.flatnonzero(lost)
    other = (np.diff(codes[taken].astype(np.int64), axis=0) != 0).any(axis=1) | (np.diff(subtree[taken]) != 0)
    run = np.cumsum(np.append(0, other))
    at, step = np.arange(len(taken)), 1
    while len(at := at[:np.searchsorted(at, len(taken) - step)]) and len(at := at[run[at] == run[at + step]]):
        differ = at[lost[taken[at]] != lost[taken[at + step]]]
        yield taken[differ], taken[differ + step]
        step += 1
    edges = np.flatnonzero(np.diff(subtree, prepend=-1, append=-1))
    wholes = np.add.reduceat(lost == 0, edges[:-1]) if len(subtree) else []
    for start, end, whole in zip(edges[:-1].tolist(), edges[1:].tolist(), np.asarray(wholes).tolist()):
        if whole and end - start > 1:
            yield from _descend(levels, lost > 0, start, start + whole, end)


def _descend(levels: np.ndarray, spent: np.ndarray, start: int, cut: int, end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search the trie of the whole words of a subtree, the rows from ``start`` to
    ``cut``, depth first, for all rows up to ``end`` at once."""
    depth = levels.shape[1]
    seekers = np.arange(start, end)
    todo = [(0, start, cut, seekers, spent[start:end], np.zeros(end - start, bool))]
    while todo:
        level, low, high, seekers, surplus, deficit = todo.pop()
        if level == depth or (high - low) * len(seekers) <= PAGE:
            gap = levels[seekers, None, level:] - levels[None, low:high, level:]
            more = np.maximum(gap, 0).sum(axis=2) + surplus[:, None]
            less = more - surplus[:, None] - gap.sum(axis=2) + deficit[:, None]
            a, b = np.nonzero((more <= 1) & (less <= 1))
            a, b = seekers[a], b + low
            once = (a < b) | (a >= cut)
            yield a[once], b[once]
            continue
        counts = levels[low:high, level]
        edges = np.flatnonzero(np.diff(counts, prepend=-1, append=-1)).tolist()
        own = levels[seekers, level]
        for a, b in zip(edges, edges[1:]):
            gap = own - counts[a]
            keep = np.flatnonzero((gap == 0) | (gap == 1) & ~surplus | (gap == -1) & ~deficit)
            if len(keep):
                todo.append((level + 1, low + a, low + b, seekers[keep], surplus[keep] | (gap[keep] == 1),
                             deficit[keep] | (gap[keep] == -1)))
