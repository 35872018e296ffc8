"""Vector codes against Lloyd's algorithm in plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import random

import pytest

from claimwise.llm import queries, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def brute_codes(rows):
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label, *_ in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0], r[1]))
    if not kept:
        return []
    w = len(kept[0][1]) // 4
    parts = [[v[p * w:(p + 1) * w] for _, v, _ in kept] for p in range(4)]
    books = [part[:256] for part in parts]

    def near(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))

    for _ in range(4):
        for p in range(4):
            members = {}
            for x in parts[p]:
                members.setdefault(near(x, books[p])[1], []).append(x)
            books[p] = [[sum(c) // len(c) for c in zip(*members[k])] if k in members else e for k, e in enumerate(books[p])]
    last = [[near(x, books[p]) for x in parts[p]] for p in range(4)]
    code = ["".join(f"{last[p][i][1]:02x}" for p in range(4)) for i in range(len(kept))]
    error = [sum(last[p][i][0] for p in range(4)) for i in range(len(kept))]
    by_label = {}
    for (_, _, label), e in zip(kept, error):
        by_label[label] = by_label.get(label, 0) + e
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    return [(i, code[k], error[k], by_label[label], digest) for k, (i, _, label) in enumerate(kept)]


def found(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = queries.compressed_vectors(spark, str(tmp_path))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    return sorted((tuple(r) for r in got.collect()), key=str)


def test_codes_match_plain_python_with_a_third_of_copies(spark, tmp_path):
    r = random.Random(2)
    rows = [(i, [r.gauss(0, 1) for _ in range(8)], r.choice([1, 2, None]), "clash", None) for i in range(0, 800, 2)]
    rows += [(1001 + i, [0.5] * 8, 1, None, None) for i in range(250)]
    rows += [(2001, None, 1, None, None), (2002, [], 1, None, None), (2003, [float("nan")] + [0.0] * 7, 1, None, None),
             (2004, [None] + [0.0] * 7, 1, None, None), (2005, [float("-inf")] + [0.0] * 7, 1, None, None),
             (2006, [0.0] * 8, 2, None, None), (None, [0.25] * 8, 2, None, None), rows[3]]
    # Single precision holds the components that Spark reads.
    import numpy as np
    rows = [(i, v and [None if x is None else float(np.float32(x)) for x in v], *rest) for i, v, *rest in rows]
    assert found(spark, rows, tmp_path) == sorted(brute_codes(rows), key=str)


def test_few_large_vectors_are_their_own_entries(spark, tmp_path):
    rows = [(i, [i * 1e5, -1.0, 0.5, 2.0 ** 15], None, None, None) for i in range(5)]
    got = found(spark, rows, tmp_path)
    assert got == sorted(brute_codes(rows), key=str)
    assert {g[2] for g in got} == {0}


def test_no_vectors_no_codes(spark, tmp_path):
    assert found(spark, [(1, None, 1, None, None)], tmp_path) == []


def test_codes_of_given_vectors_lose_little(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    vectors = vector_codes.usable(spark.read.parquet(os.path.join(folder, "embeddings.parquet")))
    books = vector_codes.train_codebooks(vectors)
    rows = vector_codes.encode(vectors, books).limit(50).collect()
    for r in rows:
        there = vector_codes.decode(r.code, books)
        apart = sum((math.floor(1024 * x) - round(1024 * y)) ** 2 for x, y in zip(r.embedding, there))
        assert apart == r.error


def test_lengths_must_agree(spark):
    vectors = spark.createDataFrame([(1, [1.0] * 6)], "vec_id long, embedding array<float>")
    with pytest.raises(ValueError, match="one length"):
        vector_codes.train_codebooks(vectors)
