"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(3000)}" for _ in range(words))


def test_documents_without_an_id_stay(spark):
    texts = [prose(i, 60) for i in range(6)]
    rows = [(i if i < 2 else None, t, "en", "a", len(t)) for i, t in enumerate([*texts, texts[5]])]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r.text for r in left.collect()) == sorted(texts)
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == [0, 1]
    mixed = corpus_pipeline.mixed_sources(spark, left, "").collect()
    assert {r.text for r in mixed} == set(texts)
    assert {r.doc_id for r in mixed} == {0, 1, None}


def test_documents_stay_when_no_language_is_known(spark):
    texts = ["some words", "12 34", None, "", "über"]
    docs = spark.createDataFrame([(i, t, None, "a", None) for i, t in enumerate(texts)], SCHEMA)
    left = corpus_pipeline.known_language(spark, docs, "").collect()
    assert {(r.doc_id, r.lang) for r in left} == {(0, "und"), (4, "und")}


def test_the_language_of_a_text_is_told_once(spark):
    docs = spark.createDataFrame([(i, f"some words {i}", "en", "a", None) for i in range(9)], SCHEMA)
    plan = corpus_pipeline.known_language(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
