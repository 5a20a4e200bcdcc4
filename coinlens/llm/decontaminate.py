"""Texts that repeat passages of benchmark questions and answers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import takewhile

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .annotate import annotate
from .words import PLAIN, word_blocks

WINDOW = 13
BLOCK_BYTES = 2 << 20
#: Automata that a Python process keeps; each takes about 50 times its text.
KEPT_BLOCKS = 4

RESULT = ("struct<n_words: bigint, n_hit: bigint, items: array<string>, "
          "spans: array<struct<start: bigint, end: bigint>>>")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
                  keep: list[str] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``contamination`` to every row of ``docs``.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z in
    lower case. A window is ``window`` consecutive words of an item, or all of
    a shorter item. The new struct holds ``n_words``; ``n_hit``, the words that
    lie in any occurrence of a window; ``items``, the sorted distinct ids, as
    strings, of the items with such a window; and ``spans``, the stretches hit
    as offsets in the original text (code points, end exclusive).

    A null or empty text has no words and no hits. Items without words match
    nothing, and items without an id are reported as an empty string. Repeated
    rows and items change nothing. A column named ``contamination`` is replaced.

    The items are held by an automaton in each Python process, so they are
    taken in blocks of at most ``block_bytes`` of text (or one item). Each batch of
    texts is scanned once for every block. Automata are built once per process,
    and once per batch if there are more than ``KEPT_BLOCKS``.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(block) for block in _blocks(benchmark, item_id, item_text, block_bytes)]

    def scan(texts: list[bytes]) -> list[tuple]:
        return _scan(texts, blocks, window)

    return annotate(docs, "contamination", RESULT, scan, text_col, keep, together=True)


def contaminated(share: int = 20):
    """Whether at least one word in ``share`` is hit, as a column."""
    found = F.col("contamination")
    return (found.n_hit > 0) & (share * found.n_hit >= found.n_words)


def _blocks(benchmark: DataFrame, item_id: str, item_text: str, limit: int) -> Iterator[list]:
    """The items as (id, UTF-8 text), read by the driver one block at a time."""
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"),
                             F.col(item_text).cast("string").cast("binary").alias("text"))
    block, size = [], 0
    for item in items.where("text is not null").distinct().toLocalIterator():
        if block and size + len(item.text) > limit:
            yield block
            block, size = [], 0
        block.append((item.id, bytes(item.text)))
        size += len(item.text)
    if block:
        yield block


@lru_cache(maxsize=KEPT_BLOCKS)
def _automaton(block: Broadcast, window: int) -> tuple[ahocorasick.Automaton, list[list[bytes]]]:
    """An automaton over the items' words, and those words.

    An item is cut into pieces of half a window, because any window of it holds
    a whole piece; so the automaton is no larger than the items' own text. A
    piece leads to the places (item, word) where it stands.
    """
    size = (window + 1) // 2
    items = [text.translate(PLAIN).split() for _, text in block.value]
    places: dict[str, list[tuple[int, int]]] = {}
    for number, words in enumerate(items):
        whole = len(words) < window
        for at in range(0, 1 if whole else len(words) - size + 1, size):
            if piece := words[at:None if whole else at + size]:
                places.setdefault(_line(piece), []).append((number, at))
    automaton = ahocorasick.Automaton()
    for piece, found in places.items():
        automaton.add_word(piece, (piece.count(" ") - 1, found))
    if places:
        automaton.make_automaton()
    return automaton, items


def _line(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode('latin-1')} "


def _scan(texts: list[bytes], blocks: list[Broadcast], window: int) -> list[tuple]:
    found: list[set[str]] = [set() for _ in texts]
    hits: list[list[tuple[int, int]]] = [[] for _ in texts]
    for block in blocks:
        automaton, items = _automaton(block, window)
        for text, own, places in zip(texts, found, hits):
            total, rest = 0, []
            for new in word_blocks(text.translate(PLAIN)):
                words = rest + new
                first = total - len(rest)
                for start, end, item in _runs(words, automaton, items, window):
                    places.append((first + start, first + end))
                    own.add(block.value[item][0])
                total += len(new)
                rest = words[-(window - 1):] if window > 1 else []
    return [_result(text, own, places) for text, own, places in zip(texts, found, hits)]


def _result(text: bytes, items: set[str], hits: list[tuple[int, int]]) -> tuple:
    plain, merged = text.translate(PLAIN), _merged(hits)
    return (sum(map(len, word_blocks(plain))), sum(end - start for start, end in merged), sorted(items),
            _offsets(text, plain, merged) if merged else [])


def _runs(words: list[bytes], automaton: ahocorasick.Automaton, items: list[list[bytes]],
          window: int) -> Iterator[tuple[int, int, int]]:
    """Stretches of ``words`` (start, end, item) that equal a stretch of an item
    of a window or more, or a whole shorter item."""
    if not len(automaton):
        return
    line = _line(words)
    before = seen = 0
    known: dict[tuple[int, int], int] = {}
    for stop, (size, places) in automaton.iter(line):
        before += line.count(" ", seen, stop)
        seen = stop
        for item, at in places:
            own, start = items[item], before - size
            if known.get((item, start - at), 0) >= before:
                continue
            right = sum(1 for _ in takewhile(lambda x: x[0] == x[1], _pairs(words, before, own, at + size, 1)))
            left = sum(1 for _ in takewhile(lambda x: x[0] == x[1], _pairs(words, start - 1, own, at - 1, -1)))
            known[item, start - at] = before + right
            if left + size + right >= min(window, len(own)):
                yield start - left, before + right, item


def _pairs(a: list[bytes], i: int, b: list[bytes], j: int, step: int) -> Iterator[tuple[bytes, bytes]]:
    while 0 <= i < len(a) and 0 <= j < len(b):
        yield a[i], b[j]
        i, j = i + step, j + step


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of spans, in order."""
    union: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if union and start <= union[-1][1]:
            union[-1] = union[-1][0], max(end, union[-1][1])
        else:
            union.append((start, end))
    return union


def _offsets(text: bytes, plain: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of words as spans of code points of the original text."""
    found, words = [], enumerate(re.finditer(rb"[^ ]+", plain))
    chars = at = 0
    for first, last in spans:
        start = next(word.start() for i, word in words if i == first) if last - first > 1 else None
        word = next(word for i, word in words if i == last - 1)
        start, end = word.start() if start is None else start, word.end()
        begin = chars + len(text[at:start].decode("utf-8", "replace"))
        chars = begin + len(text[start:end].decode("utf-8", "replace"))
        found.append((begin, chars))
        at = end
    return found


def benchmark_contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its words, those in benchmark passages, the items
    these come from, and whether they are a twentieth of the words or more."""
    found = contamination(read_table(spark, tables_dir, "documents"),
                          read_table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    result = F.col("contamination")
    return found.select(
        "doc_id", result.n_words.alias("n_words"), result.n_hit.alias("n_hit"),
        F.size(result["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(result["items"], ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"), result.spans.alias("spans"))
