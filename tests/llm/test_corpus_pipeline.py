"""Copies in a corpus: one of them stays, with its text."""

import os
from collections import defaultdict

import corpus_pipeline


def made_up_text(start: int) -> str:
    return " ".join(f"word{i * i}" for i in range(start, start + 60))


def test_one_copy_stays_whatever_the_ids(spark):
    a, b, c, d = (made_up_text(n) for n in (0, 100, 200, 300))
    rows = [(1, a), (1, a), (None, b), (None, b), (5, c), (5, d), (9, d), (None, c), (3, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "cast(length(text) as long) n_chars")
    left = corpus_pipeline.distinct_documents(spark, docs, "")
    assert sorted((r.text, r.doc_id) for r in left.collect()) == sorted([(a, 1), (b, None), (c, 5), (d, 5)])
    left = corpus_pipeline.unrepeated_documents(spark, left, "")
    assert sorted(r.text for r in left.collect()) == sorted([a, b, c, d])


def test_further_columns_pass_through(spark, tmp_path):
    names = ["n_words", "log_odds", "kept", "base_failed", "row", "n_bytes", "component_id"]
    text = [made_up_text(n) for n in (0, 100)]
    docs = spark.createDataFrame([(i, t, len(t), *(f"{n} {i}" for n in names)) for i, t in enumerate(text)],
                                 "doc_id long, text string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, str(tmp_path))
    assert left.columns == docs.columns and sorted(left.collect()) == sorted(docs.collect())


def test_a_corpus_given_twice_leaves_once(spark, tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    docs.unionByName(docs).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{data}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    found, whole = defaultdict(int), {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        found[r.doc_id] += r.length
        whole[r.doc_id] = r.doc_tokens
    assert found == whole
    # A document without text is its end-of-text id alone.
    assert sum(n > 1 for n in whole.values()) > 0.9 * len(whole) > 100
