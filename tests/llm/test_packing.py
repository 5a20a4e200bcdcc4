from collections import defaultdict

import numpy as np
from coinlens.llm import packing
from coinlens.llm.tokens import tokenizer_file
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

WORDS = Tokenizer.from_file(tokenizer_file())


def check(rows, texts, longest):
    """All ids lie in one piece, and all sequences are full powers of two."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert len(r.ids) == 4 * r.length > 0
    want = defaultdict(list)
    for i, text in texts:
        want[i].append([*WORDS.encode(text or "", add_special_tokens=False).ids, 2])
    assert documents.keys() == want.keys()
    for i, pieces in documents.items():
        assert sum(r.length for r in pieces) == sum(map(len, want[i]))
        if len(want[i]) == 1:
            pieces.sort(key=lambda r: r.start)
            assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == want[i][0]
            assert {r.doc_tokens for r in pieces} == {len(want[i][0])}
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        total = sum(r.length for r in pieces)
        assert total <= longest and total & (total - 1) == 0 and {r.sequence_length for r in pieces} == {total}


def test_odd_texts(docs, texts, no_docs):
    for pool in (100, packing.POOL):
        rows = packing.pack_documents(docs, tokenizer_file(), longest=64, pool=pool).collect()
        check(rows, texts, 64)
    assert packing.pack_documents(no_docs, tokenizer_file()).collect() == []


def test_documents_are_seldom_cut(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = packing.pack_documents(docs, tokenizer_file()).collect()
    check(rows, [(r.doc_id, r.text) for r in docs.collect()], 4096)
    needed = {r.doc_id: -(-r.doc_tokens // 4096) for r in rows}
    assert len(rows) < 1.35 * sum(needed.values())
    steps = defaultdict(int)
    for r in rows:
        steps[r.step_id] += r.length
    assert max(steps.values()) - sorted(steps.values())[1] <= packing.LONGEST


@given(st.lists(st.integers(1, 64), max_size=60), st.booleans())
def test_sequences_are_full(lengths, last):
    shelf = sorted((length, i, 0) for i, length in enumerate(lengths))
    sequences = list(packing.fill(shelf, 64, last))
    totals = [sum(x[0] for x in pieces) for pieces in sequences]
    assert all(t & (t - 1) == 0 for t in totals)
    assert sum(totals) + sum(x[0] for x in shelf) == sum(lengths)
    assert sum(x[0] for x in shelf) < (1 if last else 64)
