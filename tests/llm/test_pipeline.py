"""The corpus pipeline on the smallest tables."""

import os

import pytest

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001).checkpoint()
        assert kept.columns == docs.columns, name
        assert 0.6 * docs.count() < kept.count() <= docs.count(), name
        docs = kept
    tokens = corpus_pipeline.run(spark, sf001)
    assert tokens.count() == docs.count() and tokens.where("n_tokens <> size(token_ids)").count() == 0


def test_rows_without_an_id_of_their_own(spark, tmp_path):
    notice = "Subscribe to our letter to read more of this"
    texts = [" ".join(w + c for c in "abcdefghijklmnopqrstuvwxyz") for w in ("sun", "road", "milk", "tree")]
    question = "how many red apples are left in the old basket when two of them were eaten by the brown horse"
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[2]), (5, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted({*rows}, key=str)
    leaky = docs.union(spark.createDataFrame([(None, question)], docs.schema))
    assert sorted(corpus_pipeline.drop_benchmark_leaks(spark, leaky, str(tmp_path)).collect(), key=str) == sorted(rows, key=str)
    noted = spark.createDataFrame([(i, f"{t}\n{notice}", 0) for i, t in rows], "doc_id long, text string, n_chars int")
    cut = corpus_pipeline.drop_boilerplate(spark, noted, str(tmp_path)).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in cut), key=str) == sorted(rows, key=str)
