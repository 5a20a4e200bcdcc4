"""Words and word shingles of UTF-8 texts, read a block at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

BLOCK_BYTES = 1 << 20
_SPACE = re.compile(rb"[ \t-\r]")

#: Every ASCII character but digits and letters becomes a space; A-Z become
#: lower case. Bytes of other characters stay, as parts of words.
PLAIN = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def word_blocks(data: bytes, block: int = BLOCK_BYTES, lower: bool = True) -> Iterator[list[bytes]]:
    """The words between white space, A-Z in lower case if ``lower`` is set, in
    lists of about ``block`` bytes of text each, so that memory does not grow
    with the text."""
    start = 0
    while start < len(data):
        end = len(data)
        if start + block < end and (gap := _SPACE.search(data, start + block)):
            end = gap.start()
        part = data[start:end]
        yield (part.lower() if lower else part).split()
        start = end


def shingle_hashes(blocks: Iterator[list[bytes]], size: int, seed: int = 42,
                   short: bool = True) -> Iterator[np.ndarray]:
    """XXH64 of each run of ``size`` consecutive words joined by one space.

    A text of fewer words has one shingle, all its words, if ``short`` is set,
    else none. A text without words has none.
    """
    rest: list[bytes] = []
    found = False
    for words in blocks:
        words = rest + words
        count = len(words) - size + 1
        if count > 0:
            grams = map(b" ".join, zip(*(words[i:] for i in range(size))))
            yield np.fromiter(map(xxh64_intdigest, grams, repeat(seed)), np.uint64, count)
            found = True
        rest = words[max(0, count):]
    if short and rest and not found:
        yield np.array([xxh64_intdigest(b" ".join(rest), seed)], np.uint64)
