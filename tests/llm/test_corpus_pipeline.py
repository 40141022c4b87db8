"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import corpus_pipeline

DOCS = "doc_id bigint, text string"
WORDS = [f"w{i}" for i in range(90)]


def test_texts_that_differ_in_two_distant_words_both_stay(spark):
    other = " ".join({30: "x", 60: "y"}.get(i, w) for i, w in enumerate(WORDS))
    docs = spark.createDataFrame([(1, " ".join(WORDS)), (2, other), (3, other + " z")], DOCS)
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()) == [1, 2]
