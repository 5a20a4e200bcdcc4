import os
from zlib import crc32

import numpy as np
import pytest
from coinlens.llm import elias_fano, token_files, tokens
from coinlens.llm.shards import opened
from coinlens.llm.workspace import new_folder
from tokenizers import Tokenizer

PATH = tokens.tokenizer_file()
WORDS = Tokenizer.from_file(PATH)


def plain_ids(text):
    return WORDS.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_tokenizer(spark, small_dir, texts, monkeypatch):
    """On documents, and on strings made up of signs that could be split or
    joined in other ways."""
    odd = ["Don't they'LL 'tis 've'd rock'n'roll ''s", "x² ½ 12a3b — “quoted” naïve Ærø ÞORN ßẞ", "ΑΣ ΟΔΟΣ. ΣΣ",
           "e\u0301 u\u0308ber \u0301lone", "a\u00a0b\u2003c\x1cd\x85e", "<|endoftext|> x<|endoftext|>y", "ſ K İ ŉ",
           "日本語 текст עברית \U0001f468\u200d\U0001f469", "\x00\x01\x7f ~!@#$%^&*()_+ [a]{b}|c", "ªº µ ×÷ ÀÖØöøÿ"]
    sample = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    encoder = tokens.Encoder(open(PATH, encoding="utf-8").read())
    assert encoder.wordwise
    for known in (tokens.KNOWN_WORDS, 50):
        monkeypatch.setattr(tokens, "KNOWN_WORDS", known)
        monkeypatch.setattr(tokens, "GROUP_BYTES", 4 << 20 if known > 50 else 3000)
        batch = odd + sample[:200] + [t or "" for _, t in texts]
        got = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(t.encode() for t in batch)]
        assert got == [plain_ids(t) for t in batch]


def test_other_tokenizers_encode_whole_texts():
    path = tokens.tokenizer_file("byte_bpe_50k.json")
    encoder = tokens.Encoder(open(path, encoding="utf-8").read())
    want = Tokenizer.from_file(path).encode(" two  spaces ", add_special_tokens=False).ids
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode([b" two  spaces "])] == [want]


@pytest.mark.parametrize("values", [
    [], [0], [5], [0] * 700, [3, 3, 3, 9], list(range(2000)), [i * i * 977 for i in range(3000)],
    [0, 2 ** 64 - 1], [7] * 300 + [2 ** 63] * 300])
def test_elias_fano_selects_every_number(values):
    code = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64)))
    assert [code.select(i) for i in range(len(code))] == values


def test_elias_fano_is_small():
    values = np.cumsum(np.random.default_rng(1).integers(0, 1000, 100_000))
    assert len(elias_fano.encode(values)) * 8 < 100_000 * (2.3 + np.log2(500) + 1)


def check(rows, texts):
    """Rows in the order of their start, against the texts in that order."""
    start = 0
    for row, text in zip(sorted(rows, key=lambda r: r.start), texts, strict=True):
        ids = [*plain_ids(text), 1]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.start == start
        start += len(ids)


def test_files_hold_all_documents_in_order(spark, docs, texts, no_docs):
    files = token_files.write_token_files(docs, new_folder(spark, "t"), PATH)
    rows = token_files.read_token_files(files, batch_ids=1000).collect()
    assert sorted(rows, key=lambda r: r.start)[0].doc_id is None
    by_id = {i: t for i, t in texts}
    order = sorted((i for i, _ in texts), key=lambda i: (i is not None, i or 0))
    check(rows, [by_id[i] for i in order])
    empty = token_files.write_token_files(no_docs, new_folder(spark, "t"), PATH)
    assert token_files.read_token_files(empty).collect() == []


def test_any_document_is_found_by_its_index(spark):
    rows = [(i * 3 - 50, f"text {i} " * (i % 7)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    for part in token_files.write_token_files(docs, new_folder(spark, "t"), PATH).collect():
        with opened(part.path) as file:
            found = token_files.TokenFile(file)
            for i in (len(found) - 1, 0, len(found) // 2):
                text = dict(rows)[found.number(i)]
                assert found.ids(*found.span(i)).tolist() == [*plain_ids(text), 1]


def test_documents(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    start = 0
    rows = sorted(token_files.token_files_job(spark, small_dir).collect())
    assert [r.doc_id for r in rows] == sorted(texts)
    for row in rows:
        ids = np.array([*plain_ids(texts[row.doc_id]), 1], "<u4")
        assert tuple(row) == (row.doc_id, start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
