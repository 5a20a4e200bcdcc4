import os

import pytest

import corpus_pipeline as cp


@pytest.fixture(scope="module")
def kept(spark, small_dir):
    """What each stage keeps of the documents."""
    docs, after = spark.read.parquet(f"{small_dir}/documents.parquet"), []
    for _, stage in cp.STAGES:
        after.append(docs := stage(spark, docs, small_dir).checkpoint())
    return after


def test_stages_keep_clean_documents(spark, small_dir, kept):
    start = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert all(part.columns == start.columns for part in kept[:-1])
    counts = [start.count(), *(part.count() for part in kept[:-1])]
    assert counts == sorted(counts, reverse=True) and counts[3] == counts[4] > 0.5 * counts[0]


def test_secrets_are_gone_and_all_ids_packed(kept):
    from coinlens.llm.secrets import candidates
    assert not any(kind < 3 for r in kept[3].collect() for _, kind, _, _ in candidates(r.text.encode()))
    assert ({r.doc_id for r in kept[4].select("doc_id").distinct().collect()}
            == {r.doc_id for r in kept[3].select("doc_id").collect()})


def test_odd_rows_pass_every_stage(spark, small_dir, docs, no_docs):
    from pyspark.sql import functions as F
    rows = docs.withColumn("n_chars", F.length("text").cast("long")).withColumn("masked", F.lit(1))
    for _, stage in cp.STAGES:
        assert stage(spark, rows.where("false"), small_dir).collect() == []
        stage(spark, rows, small_dir).collect()
    once = cp.keep_one_of_near_copies(spark, rows, small_dir).collect()
    assert sorted(r.doc_id or 0 for r in once).count(7) == 1 and 9 not in {r.doc_id for r in once}
    assert None in {r.doc_id for r in once}


def test_texts_that_share_an_id_are_kept_apart(spark, small_dir):
    a, b, c = (" ".join(f"{x}{i}" for i in range(200)) for x in "abc")
    rows = [(3, a), (5, a), (5, b), (5, b), (7, b), (5, c), (8, c), (9, a)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = cp.keep_one_of_near_copies(spark, docs, small_dir).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(3, a), (5, b), (5, c)]


def test_run_writes_all_stages(spark, data_root):
    assert cp.run(spark, os.path.join(data_root, "sf0.001")).count() > 0
