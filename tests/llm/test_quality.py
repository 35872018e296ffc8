"""Quality scores: held-out accuracy, and documents and labels that say little."""

from __future__ import annotations

import os
import random
import zlib

from claimwise.llm import quality, queries

DOCS, LABELS = "doc_id long, text string, score string, predicted string", "doc_id long, quality int"


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = queries.document_quality(spark, folder).collect()
    assert len(rows) == spark.read.parquet(os.path.join(folder, "documents.parquet")).count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    truth = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()}
    for label in (0, 1):
        mine = [r.predicted == label for r in rows if r.held_out and truth.get(r.doc_id) == label]
        assert sum(mine) >= 0.95 * len(mine) > 0


def corpus():
    """Made-up prose, and the same kind of prose as shouted, broken text."""
    r = random.Random(4)
    prose = lambda n: " ".join(r.choice(["the", "river", "ran", "by", "an", "old", "mill", "and", "stone"]) for _ in range(n)) + "."
    good = [prose(r.randrange(5, 90)) for _ in range(120)]
    return good, [t.upper().replace(" ", "%% ") for t in good[:40]]


def test_odd_texts_and_labels(spark):
    good, bad = corpus()
    texts = [*good, *bad, None, "", " \n ", "the river ran by. " * 20000, "%%% " * 20000, good[0], "😀 漢字"]
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)] + [(None, good[0], None, None)], DOCS)
    labels = [(i, 1) for i in range(120)] + [(120 + i, 0) for i in range(40)] + [(5, None), (None, 0), (7, 1), (10**9, 0)]
    model = quality.train(docs, spark.createDataFrame(labels, LABELS))
    rows = quality.scored(docs, model).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts) + 1 and docs.columns == quality.scored(docs, model).columns
    assert all(got[i].predicted == 1 for i in range(120)) and all(got[i].predicted == 0 for i in range(120, 160))
    assert got[160].score == got[161].score
    assert got[165].score == got[0].score == got[None].score
    again = quality.train(docs.repartition(7), spark.createDataFrame(labels[::-1], LABELS))
    assert (again.weights == model.weights).all() and again.cut == model.cut


def test_without_both_labels_nothing_is_preferred(spark):
    docs = spark.createDataFrame([(1, "a text", None, None), (2, "", None, None)], DOCS)
    for labels, side in (([], 1), ([(1, 1)], 1), ([(2, 0)], 0)):
        model = quality.train(docs, spark.createDataFrame(labels, LABELS))
        assert {r.predicted for r in quality.scored(docs, model).collect()} == {side}
    assert quality.scored(docs.limit(0), model).collect() == []


def test_every_label_counts(spark):
    # Made-up texts whose labels say nothing: the threshold alone gives as many low scores as there are bad labels.
    r = random.Random(6)
    texts = [" ".join(r.choice(["old", "mill", "river", "Stone", "by", "the", "1,200"]) for _ in range(12)) for _ in range(4600)]
    bad = [r.random() < 0.3 for _ in texts]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    model = quality.train(docs, spark.createDataFrame([(i, int(not b)) for i, b in enumerate(bad)], LABELS))
    assert quality.scored(docs, model).filter("predicted = 0").count() == sum(bad)


def test_a_rare_label_meets_all_groups(spark):
    good, bad = corpus()
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate([*good, *bad])], DOCS)
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(123)], LABELS)
    rows = quality.scored(docs, quality.train(docs, labels, together=15)).collect()
    assert all(r.predicted == (r.doc_id < 120) for r in rows)
