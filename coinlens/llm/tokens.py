"""Token ids of texts by the tokenizers library, with words encoded once."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress, pairwise
from operator import not_

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from .words import word_blocks

#: Texts are split into words by about this many bytes at a time.
GROUP_BYTES = 4 << 20
#: Words kept per process, and pieces of words. Beyond that, those that the
#: latest texts don't hold go.
KNOWN_WORDS = 400_000
KNOWN_PIECES = 600_000

#: Settings of tokenizers that drop white space and never look across it, so
#: that a text's ids are those of its words in turn.
WORDWISE = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "},
        {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {
            "Regex": "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}
#: Words of these characters are split here as that pattern splits them.
_LETTERS = "a-zß-öø-ÿ"
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PIECES = re.compile(f"\n|'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^{_LETTERS}0-9\n]+")
#: A stop or comma at the end of a word is a piece of its own.
_STOPS = re.compile(rb"[.,](?=[ \n])(?<=[a-z0-9].)")
#: Stands between words while their ids are in one row; no id is as large.
_GAP = b"\xff" * 4


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The path of a tokenizer file, by default in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The content of a tokenizer file (a few MB) for all executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=1)
def encoder(tokenizer: Broadcast) -> Encoder:
    """The process's encoder for a tokenizer file's content."""
    return Encoder(tokenizer.value)


class Encoder:
    """Encodes UTF-8 texts as little-endian unsigned 32-bit ids, exactly as the
    tokenizer does without adding special tokens.

    Most words of a corpus repeat, and the tokenizer spends most of its time on
    finding words. With settings as in ``WORDWISE``, each different word is
    therefore encoded once, with the tokenizer's own model, and its ids are
    reused. Other tokenizers encode whole texts.
    """

    def __init__(self, content: str):
        settings = json.loads(content)
        self.tokenizer = Tokenizer.from_str(content)
        model = settings["model"]
        suffix = model.get("end_of_word_suffix")
        self.wordwise = bool(suffix) and all(settings[k] == v for k, v in WORDWISE.items())
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {"\n": _GAP}
        if self.wordwise:
            self.model = Tokenizer(self.tokenizer.model)
            self.model.pre_tokenizer = Sequence(
                [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
            self.last = np.zeros(max(model["vocab"].values()) + 1, bool)
            self.last[[i for token, i in model["vocab"].items() if token.endswith(suffix)]] = True

    def encode(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        if not self.wordwise:
            yield from map(self._whole, texts)
            return
        group, size = [], 0
        for text in texts:
            if len(text) > GROUP_BYTES:
                yield from self._ids(group)
                group, size = [], 0
                yield b"".join(ids for words in word_blocks(text, lower=False) for ids in self._ids([words]))
                continue
            group.append(_fewer_forms(text).split())
            size += len(text)
            if size > GROUP_BYTES:
                yield from self._ids(group)
                group, size = [], 0
        yield from self._ids(group)

    def _ids(self, texts: list[list[bytes]]) -> Iterator[bytes]:
        used = set().union(*texts)
        new = used.difference(self.words)
        if len(self.words) + len(new) > KNOWN_WORDS:
            self.words = {word: self.words[word] for word in used.difference(new)}
        self._learn(new)
        for words in texts:
            yield b"".join(map(self.words.__getitem__, words))

    def _whole(self, text: bytes) -> bytes:
        return np.array(self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids,
                        "<u4").tobytes()

    def _learn(self, new: set[bytes]) -> None:
        """Encode words: the plain ones by the model alone, others in full."""
        words, texts = list(new), b"\n".join(new).decode("utf-8", "replace").split("\n")
        plain = [_PLAIN.fullmatch(text) is not None and "<|" not in text for text in texts]
        for word in compress(words, map(not_, plain)):
            self.words[word] = self._whole(word)
        if not any(plain):
            return
        pieces = _PIECES.findall("\n".join(compress(texts, plain)).lower())
        used = set(pieces)
        missing = list(used.difference(self.pieces))
        if len(self.pieces) + len(missing) > KNOWN_PIECES:
            self.pieces = {piece: self.pieces[piece] for piece in used.difference(missing)} | {"\n": _GAP}
        for at in range(0, len(missing), 5000):
            part = missing[at:at + 5000]
            ids = np.array(self.model.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = [0, *((np.flatnonzero(self.last[ids]) + 1) * 4).tolist()]
            if len(ends) != len(part) + 1:
                raise ValueError("the tokenizer's model does not end every word")
            data = ids.tobytes()
            self.pieces.update(zip(part, (data[a:b] for a, b in pairwise(ends))))
        ids = b"".join(map(self.pieces.__getitem__, pieces)).split(_GAP)
        self.words.update(zip(compress(words, plain), ids, strict=True))


def _fewer_forms(text: bytes) -> bytes:
    """The text with the same ids but fewer different words. The tokenizer looks
    for its control tokens before it changes the case, so texts that may hold one
    stay as they are."""
    return text if b"<|" in text else _STOPS.sub(rb" \g<0>", text.lower())
