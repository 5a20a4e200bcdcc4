import re

from coinlens.llm import licenses
from coinlens.llm.license_texts import NOTICES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
          if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in at]
    return (len(words), len(at), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in at})))


def test_documents(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = licenses.license_scan_job(spark, small_dir).collect()
    assert len(rows) == len(texts) and any(r.n_base for r in rows)
    for row in rows:
        assert tuple(row)[1:6] == brute(texts[row.doc_id])
        labels = set(row.labels.split(",")) - {""}
        assert set(row.base_labels.split(",")) - {""} <= labels and 0 <= row.score <= 1
        assert bool(labels) == ("licen" in texts[row.doc_id].lower()), row


def test_changed_notices_keep_their_label(spark):
    """Each notice inside other words, with a word added and one left out."""
    long = [(label, text) for label, text in NOTICES if len(text.split()) > 20]
    rows = []
    for i, (label, text) in enumerate(long):
        words = text.split()
        rows.append((i, "before " * 5 + " ".join(words[:9] + ["added"] + words[9:-3] + words[-2:]) + " after" * 9))
        rows.append((i + 100, " ".join(words[:len(words) // 3])))
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {r.doc_id: {n.label for n in r.notices} for r in found}
    assert all(label in got[i] for i, (label, _) in enumerate(long))
    assert all(label not in got[i + 100] for i, (label, text) in enumerate(long) if label != "apache-2")


def test_copies_of_a_short_notice_in_a_row(spark):
    rows = [(n, "Released under the MIT License. " * n) for n in range(1, 6)]
    notices = [("mit", "Released under the MIT License.")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices).collect()
    assert {r.doc_id: sorted((x.start, x.end, x.score) for x in r.notices) for r in found} == {
        n: [(5 * i, 5 * i + 5, 1.0) for i in range(n)] for n, _ in rows}


def test_many_notices_are_joined_by_a_shuffle(spark, small_dir, monkeypatch):
    """The same rows whether the notices' places are sent to all tasks or not,
    and without a key that all documents share."""
    rows = lambda: sorted(map(str, licenses.license_scan_job(spark, small_dir).collect()))
    sent = rows()
    monkeypatch.setattr(licenses, "SENT_PLACES", 0)
    assert rows() == sent
    places = licenses._places(spark, NOTICES, licenses.GRAM)
    assert places.where("notice is null").distinct().count() == licenses.DOCUMENT_KEYS


def test_odd_rows(docs, no_docs, texts):
    rows = licenses.find_licenses(docs).collect()
    assert sorted(r.facts.n_words for r in rows) == sorted(brute(t)[0] for _, t in texts)
    assert all(r.notices == [] for r in rows)
    assert licenses.find_licenses(no_docs).collect() == []


def test_phrases_across_blocks():
    text = "x cc by nc under the mit license y apache license version 2 cc by nc"
    blocks = [[w.encode() for w in text.split()][i:i + 2] for i in range(0, 18, 2)]
    places, counts = [], [0]
    assert list(licenses._watched(iter(blocks), places, counts)) == blocks
    assert sorted(p for p, _ in places) == [1, 4, 9, 13] and counts == [len(text.split())]
