"""Vector code compression: each vector part becomes the number of its nearest codebook entry."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components are kept as whole multiples of 1/SCALE.
SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Products of values up to this sum without rounding in double precision, for parts of up to 2,048 components.
EXACT = 2**20
#: Distances that one step computes in whole numbers at once, where values are larger.
BATCH = 1_000_000


def scaled(embedding: str = "embedding") -> Column:
    """floor(SCALE * x) of every component."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE))


def usable(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors`` whose embedding isn't null or empty and holds finite components only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest row of ``entries`` for each row of ``parts``, and its squared distance, both exact.

    Ties go to the lower index.
    """
    if max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)) <= EXACT:
        a, b = parts.astype(np.float64), entries.astype(np.float64)
        apart = (b * b).sum(1) - 2 * (a @ b.T)
        best = apart.argmin(1)
        return best, (apart[np.arange(len(a)), best] + (a * a).sum(1)).astype(np.int64)
    step = max(1, BATCH // entries.size)
    found = [((parts[i:i + step, None] - entries) ** 2).sum(2) for i in range(0, len(parts), step)]
    apart = np.concatenate(found)
    return apart.argmin(1), apart.min(1)


def _first_codebooks(vectors: DataFrame) -> list[np.ndarray]:
    """Each part of the vectors with the smallest ids, ascending: at most ENTRIES rows reach the driver."""
    rows = vectors.select("vec_id", scaled().alias("v")).orderBy(F.col("vec_id").asc_nulls_last(), "v").limit(ENTRIES).collect()
    if not rows:
        return [np.zeros((0, 0), np.int64)] * PARTS
    if len({len(r.v) for r in rows}) > 1 or len(rows[0].v) % PARTS:
        raise ValueError(f"embeddings must all have one length that {PARTS} divides")
    return np.split(np.array([r.v for r in rows], np.int64), PARTS, axis=1)


def train_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook per part position, by ``rounds`` of Lloyd's algorithm over all ``vectors`` (vec_id, embedding).

    Every part lives in the partition of its (position, entry, salt), where
    the entry is the one nearest to it.  An entry's new value is summed up
    where its members live; members then look for their nearest entry, and
    only those that change it move in the next shuffle, fewer in each round.
    The salt spreads an entry that most parts choose over a quarter of all
    partitions.  Only codebooks, at most 1,024 rows, pass through the driver.
    Means are rounded down; entries without members stay.
    """
    spark = vectors.sparkSession
    books = _first_codebooks(vectors)
    width = books[0].shape[1]
    if not width:
        return books
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    home = ["position", "entry", "salt"]

    def chosen(residents: DataFrame) -> DataFrame:
        current = list(books)

        @F.pandas_udf("int")
        def entry(position: pd.Series, part: pd.Series) -> pd.Series:
            out, where = np.zeros(len(part), np.int32), position.to_numpy()
            for p in np.unique(where):
                mine = np.flatnonzero(where == p)
                out[mine] = nearest(np.stack(part.iloc[mine].tolist()), current[p])[0]
            return pd.Series(out)

        return residents.withColumn("next", entry("position", "part")).persist()

    cut = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.struct(
        p.alias("position"), F.slice("v", p * width + 1, F.lit(width)).alias("part")))
    salt = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, partitions // PARTS))).cast("int").alias("salt")
    moving = chosen(vectors.select(salt, scaled().alias("v")).select("salt", F.inline(cut)))
    residents, held = None, [moving]
    for turn in range(rounds):
        arriving = moving.select("position", F.col("next").alias("entry"), "salt", "part").repartition(partitions, *home)
        residents = arriving if residents is None else residents.unionByName(arriving)
        residents = residents.persist()
        sums = residents.groupBy("position", "entry").agg(
            F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col("part")[i]) for i in range(width)]).alias("total")).collect()
        books = [b.copy() for b in books]
        for r in sums:
            books[r.position][r.entry] = np.array(r.total, np.int64) // r.n
        for df in held:
            df.unpersist()
        held = [residents]
        if turn < rounds - 1:
            settled = chosen(residents)
            moving = settled.filter("next <> entry")
            residents = settled.filter("next = entry").select(*home, "part")
            held.append(settled)
    for df in held:
        df.unpersist()
    return books


def encode(vectors: DataFrame, books: Sequence[np.ndarray]) -> DataFrame:
    """``vectors`` with code (two hex digits per part) and error (squared distance, summed over the parts).

    Columns of these names are replaced.  Distances are between scaled components.
    """
    @F.pandas_udf("code string, error long")
    def coded(rows: pd.Series) -> pd.DataFrame:
        whole = np.stack(rows.tolist()) if len(rows) else np.zeros((0, 0), np.int64)
        found = [nearest(part, book) for part, book in zip(np.split(whole, PARTS, axis=1), books)]
        text = np.stack([best for best, _ in found], 1).astype(np.uint8)
        return pd.DataFrame({"code": [row.tobytes().hex() for row in text], "error": sum(far for _, far in found)})

    out = vectors.withColumn("__coded", coded(scaled()))
    return out.withColumns({"code": F.col("__coded.code"), "error": F.col("__coded.error")}).drop("__coded")


def decode(code: str, books: Sequence[np.ndarray]) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[entry] for book, entry in zip(books, bytes.fromhex(code))]) / SCALE


def codebooks_digest(books: Sequence[np.ndarray]) -> str:
    """SHA-256 (hex) of all components of all entries, in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
