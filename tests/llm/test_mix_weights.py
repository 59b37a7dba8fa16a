"""The source mix on documents without text."""

from __future__ import annotations

import corpus_pipeline
from clusterflow.llm.queries import document_mix


def test_empty_and_null_texts_are_mixed(spark, scratch_dir):
    rows = [(1, "some words", "en", "a", 10), (2, "", "en", "a", 0), (3, None, "en", "a", None), (4, "more words here", "en", "b", 15)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    taken = {r["doc_id"]: r["taken"] for r in document_mix(spark, scratch_dir).collect()}
    assert taken[1] > 0 and not taken.get(2) and not taken.get(3)
    assert {1, 4} <= {r["doc_id"] for r in corpus_pipeline.mix(spark, docs, scratch_dir).collect()}
