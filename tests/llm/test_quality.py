import re
from collections import Counter

from coinlens.llm import quality


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    hit = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1
           for k in range(3)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(hit)}


def test_odd_texts(docs, texts):
    rows = quality.ledger(docs).collect()
    assert "source" in rows[0].asDict() and "text" not in rows[0].asDict()
    got = sorted(((r.doc_id or 0), *(r.quality.measured[c] for c in brute(""))) for r in rows)
    assert got == sorted(((i or 0), *brute(t).values()) for i, t in texts)


def test_documents(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = quality.quality_ledger_job(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = brute(texts[row.doc_id])
        failed = want["n_words"] < 50 or 100 * want["n_repeat_words"] > 50 * want["n_words"]
        assert {k: row[k] for k in want} == want
        assert row.base_failed == failed and not (failed and row.kept)


def test_labelled_good_texts_are_kept(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").select("doc_id", "quality")
    rows = quality.quality_ledger_job(spark, small_dir).join(labels, "doc_id").collect()
    good = [r.kept or r.base_failed for r in rows if r["quality"] == 1]
    bad = [r.kept for r in rows if r["quality"] == 0]
    assert sum(good) >= 0.995 * len(good)
    assert sum(bad) <= 0.35 * len(bad)


def test_policies_and_ablations(docs):
    rows = quality.ledger(docs)
    for version, rules in quality.POLICIES.items():
        bits = [r.quality.failures & quality.policy_mask(version) for r in rows.collect()]
        assert rows.where(quality.passes(version)).count() == bits.count(0)
        got = {r.rule: r for r in quality.ablations(rows, version).collect()}
        for rule in rules:
            bit = 1 << list(quality.RULES).index(rule)
            assert tuple(got[rule])[1:] == (sum(b & bit > 0 for b in bits), bits.count(bit),
                                            sum(b & ~bit == 0 for b in bits))


def test_no_rows(no_docs):
    assert quality.ledger(no_docs).collect() == []
    assert {r.fails for r in quality.ablations(quality.ledger(no_docs), 2).collect()} == {0}
