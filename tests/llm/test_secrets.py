import re
from hashlib import sha256

import pytest
from coinlens.llm import secrets

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)


def base(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


@pytest.fixture(scope="module")
def keys(spark):
    """Credentials made up for the test: one copied by many owners, one of one
    owner's, and an opaque string seen at one and at two owners."""
    own, shared = "AKIA" + "OWN4" * 4, "AKIA" + "EXAMPLE7" * 2
    alone, twice = "Ab3" * 12, "Cd4" * 12
    rows = [(i, f"repo{i}", f"owner{i % 4}", f"é key {shared} end") for i in range(8)]
    rows += [(10, "r", "owner0", f"mine: {own}, Password = 'hunter-22' and {shared}"),
             (11, "r", "owner0", f"see {alone}"), (12, "r", "owner1", f"see {twice}"),
             (13, "s", "owner2", f"see {twice}"), (14, None, None, "token: 0123456789abcdef0123456789abcdef"),
             (15, "r", "owner0", None), (16, "r", "owner0", ""), (16, "r", "owner0", "")]
    return spark.createDataFrame(rows, "doc_id long, repo string, owner string, text string")


def test_shared_values_are_examples_and_own_ones_are_live(keys):
    found = secrets.find_secrets(keys, repository_col="repo", owner_col="owner")
    rows = {r.doc_id: r for r in found.withColumn("masked", secrets.masked(found.text, found.secrets)).collect()}
    assert all([s.live for s in rows[i].secrets] == [False] for i in range(8))
    assert rows[10].masked == "mine: [SECRET], [SECRET]' and [EXAMPLE KEY]"
    assert [secrets.KINDS[s.kind] for s in rows[11].secrets] == ["opaque"]
    assert rows[12].secrets == rows[13].secrets == rows[15].secrets == rows[16].secrets == []
    assert rows[14].masked == "[SECRET]" and rows[15].masked is None
    assert found.count() == keys.count()


def test_documents(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = secrets.secret_ownership_job(spark, small_dir).collect()
    assert len(rows) == len(texts) and any(r.n_assign for r in rows)
    for row in rows:
        spans = [f"{secrets.KINDS[k]}:{s}:{e}" for s, k, e in base(texts[row.doc_id])]
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(x.startswith(k) for x in spans) for k in ("assign", "access", "hex")]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(",")) | {""}


def test_odd_values_match_the_base_rules():
    """Made-up strings at the edges of the patterns."""
    for text in ("PASSWORD:: abcdef", "paſſword=abcdefgh", "toKen=abcdefgh", "api_key=short",
                 "secret=token=abcdefg", "apikey : \"a.b-c_d=\"", "AKIAAKIA" * 4, "AKIA" + "A" * 15,
                 "f" * 23, "f" * 24 + "g" + "0" * 30, "token=" + "a1" * 20, "\U0001f600secret='x12345'"):
        found = [(s, k, e) for s, k, e, _ in secrets.candidates(text.encode()) if k < 3]
        assert found == base(text), text


def test_odd_rows(docs, no_docs):
    assert all(r.secrets == [] for r in secrets.find_secrets(docs).collect())
    assert secrets.find_secrets(docs).count() == docs.count()
    assert secrets.find_secrets(no_docs).collect() == []
