"""Nearest neighbours through randomly rotated one-bit codes with error bounds."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.llm.groups import saved
from claimwise.llm.vectors import usable

#: Vectors and queries that meet in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024
#: Standard errors of an estimated inner product that the bounds allow.
ERRORS = 2.5
#: Rows from which the common centre is taken.
CENTRE_ROWS = 4096


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same on every machine."""
    q, r = np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated directions from ``centre``, the distances from it, and the correction scalars.

    The correction is the inner product of a direction with its own one-bit
    code; dividing by it makes estimates unbiased.
    """
    off = vectors - centre
    length = np.sqrt((off * off).sum(1))
    turned = off @ rotation(off.shape[1]) / np.maximum(length, 1e-300)[:, None]
    return np.packbits(turned > 0, axis=1), length, np.abs(turned).sum(1) / np.sqrt(off.shape[1])


def nearest(vectors: np.ndarray, ids: np.ndarray, codes: np.ndarray, length: np.ndarray, correction: np.ndarray,
            queries: np.ndarray, query_ids: np.ndarray, centre: np.ndarray, k: int) -> Iterator[tuple]:
    """For each query its ``k`` nearest vectors: (query id, vector ids, distances).

    Inner products are estimated from the codes.  The best estimates are
    measured exactly first; then every vector is that could, by the error
    bound, still be nearer than the k-th of these.
    """
    size = vectors.shape[1]
    off = queries - centre
    far = np.sqrt((off * off).sum(1))
    turned = off @ rotation(size) / np.maximum(far, 1e-300)[:, None]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    correction = np.maximum(correction, 1e-6)
    guess = (turned.astype(np.float32) @ signs.T) / np.float32(np.sqrt(size)) / correction
    error = ERRORS * np.sqrt(np.maximum(1 - correction**2, 0)) / correction / np.sqrt(max(size - 1, 1))
    measure = lambda rows, q: np.sqrt(((vectors[rows] - q) ** 2).sum(1))
    for i, q in enumerate(queries):
        least = length**2 + far[i] ** 2 - 2 * length * far[i] * np.minimum(guess[i] + error, 1)
        own = ids == query_ids[i]
        least[own] = np.inf
        count = min(k, len(ids) - int(own.sum()))
        if count < 1:
            continue
        middle = least + 2 * length * far[i] * error
        sure = measure(np.argpartition(middle, count - 1)[:count], q).max()
        rows = np.flatnonzero(least <= sure**2 * (1 + 1e-9) + 1e-12)
        rows = rows[~own[rows]]
        exact = measure(rows, q)
        best = np.lexsort((ids[rows], exact))[:k]
        yield query_ids[i], ids[rows][best], exact[best]


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (vec_id, embedding) for each row of ``queries``, itself left out.

    Returns query_id, rank (from 1), vec_id and score, the exact Euclidean
    distance, ties by vec_id.  Vectors that are null or zero or hold null or
    non-finite components take no part, nor do vectors of another length than
    the query's.  Every row is encoded; blocks of queries meet blocks of rows,
    each of bounded size, and only the k best of a block go on.
    """
    vectors, queries = usable(vectors), usable(queries)
    near = vectors.withColumn("n", F.size("embedding"))
    sample = near.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CENTRE_ROWS).toPandas()
    centres = {n: np.stack(list(g["embedding"])).mean(0) for n, g in sample.groupby("n")}

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n, rows in batch.groupby("n"):
                codes, length, correction = encode(np.stack(list(rows["embedding"])), centres.get(n, np.zeros(n)))
                yield rows.assign(code=[c.tobytes() for c in codes], length=length, correction=correction)

    index = saved(near.mapInPandas(coded, "vec_id long, embedding array<double>, n int, code binary, "
                                          "length double, correction double"), "one-bit-codes")
    asked = saved(queries.withColumn("n", F.size("embedding")), "queries")
    blocks, parts = index.count() // BLOCK_VECTORS + 1, asked.count() // BLOCK_QUERIES + 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = index.withColumn("block", deal(blocks)).withColumn("part", every(parts))
    asked = asked.withColumn("part", deal(parts)).withColumn("block", every(blocks))

    def meet(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        found = [(0, np.zeros(0, np.int64), np.zeros(0))]
        if len(rows) and len(own):
            n = int(rows["n"].iloc[0])
            found += nearest(np.stack(list(rows["embedding"])), rows["vec_id"].to_numpy(),
                             np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1),
                             rows["length"].to_numpy(), rows["correction"].to_numpy(), np.stack(list(own["embedding"])),
                             own["vec_id"].to_numpy(), centres.get(n, np.zeros(n)), k)
        return pd.DataFrame({"query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
                             "vec_id": np.concatenate([f[1] for f in found]),
                             "score": np.concatenate([f[2] for f in found])})

    keys = ("n", "block", "part")
    found = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        meet, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
