"""Near-equal embeddings by counting collisions on sorted one-dimensional projections."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.groups import components, saved
from claimwise.llm.vectors import usable

COSINE = 0.95
#: Chance that a pair of cosine 0.95 is compared; closer pairs have a higher one.
RECALL = 0.99
#: Collisions that a pair needs.
COUNT = 2
#: Projections that one task computes at once.
CHUNK = 2048


@dataclass(frozen=True)
class Plan:
    """How many projections there are, from which value on they count, and how far apart values may be."""

    projections: int
    edge: float
    window: float


def plan(rows: int, cosine: float = COSINE, recall: float = RECALL) -> Plan:
    """Projections for ``rows`` unit vectors, calibrated so that pairs at ``cosine`` reach COUNT with ``recall``.

    Only the outer end of each projection counts, a share of the vectors that
    falls with the square root of their number.  The number of collisions of
    a pair is nearly Poisson distributed; its mean is the number of
    projections times the chance that both values lie in the outer end and
    within the window.
    """
    share = min(0.05, 0.16 / math.sqrt(max(rows, 1)))
    low, high = 0.0, 10.0
    for _ in range(60):
        edge = (low + high) / 2
        low, high = (edge, high) if math.erfc(edge / math.sqrt(2)) / 2 > share else (low, edge)
    apart = math.sqrt(2 - 2 * cosine)
    window = 2.5 * apart
    x = edge + (np.arange(4000) + 0.5) * 0.001
    spread = math.sqrt(1 - cosine**2)
    above = lambda t: np.array([math.erfc(v / math.sqrt(2)) / 2 for v in t])
    inside = above((np.maximum(edge, x - window) - cosine * x) / spread) - above((x + window - cosine * x) / spread)
    chance = float((np.exp(-x * x / 2) / math.sqrt(2 * math.pi) * inside).sum() * 0.001)
    mean = 1.0
    while 1 - sum(math.exp(-mean) * mean**i / math.factorial(i) for i in range(COUNT)) < recall:
        mean += 0.05
    return Plan(math.ceil(mean / chance), edge, window)


def near_copies(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between the rows of ``vectors`` (vec_id, embedding) whose cosine is at least ``cosine``.

    Returns for every row vec_id, n_links (other rows linked to it),
    component_id (the smallest vec_id that links reach) and kept (whether it
    is that one).  Vectors that are null or zero or hold null or non-finite
    components link with nothing.

    Equal vectors are merged first.  The others are projected on many random
    directions; on each, the sorted outer values within a window around a
    vector's own collide with it.  Pairs with enough collisions are verified
    in double precision.
    """
    good = usable(vectors).withColumns({"h": F.xxhash64("embedding"), "g": F.xxhash64(F.lit("v"), "embedding")})
    alike = saved(good.groupBy("h", "g").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n"),
                                             F.first("embedding").alias("embedding")), "vectors")
    how = plan(alike.count(), cosine)

    def outer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["embedding"].map(len)):
                unit = np.stack(list(rows["embedding"]))
                unit = unit / np.abs(unit).max(1, keepdims=True)
                unit = (unit / np.sqrt((unit * unit).sum(1, keepdims=True))).astype(np.float32)
                ids = rows["id"].to_numpy()
                # A direction and its opposite are two projections.
                for first in range(0, how.projections, 2 * CHUNK):
                    number = min(CHUNK, (how.projections - first + 1) // 2)
                    toward = np.random.default_rng([size, first]).standard_normal((size, CHUNK), np.float32)[:, :number]
                    for start in range(0, len(unit), 2048):
                        value = unit[start:start + 2048] @ toward
                        row, column = np.nonzero(np.abs(value) >= how.edge)
                        own = value[row, column]
                        yield pd.DataFrame({"id": ids[start + row], "value": np.abs(own),
                                            "line": first + 2 * column + (own < 0), "size": size})

    points = alike.select("id", "embedding").mapInPandas(outer, "id long, value float, line long, size int")
    points = saved(points, "projections")
    other = points.select("size", "line", F.col("id").alias("b"), F.col("value").alias("there"))
    near = F.abs(F.col("value") - F.col("there")) <= how.window
    pairs = points.withColumnRenamed("id", "a").join(other, ["size", "line"]).filter((F.col("a") > F.col("b")) & near)
    pairs = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("hits")).filter(F.col("hits") >= COUNT)

    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)
    top = F.array_max(F.transform("embedding", F.abs))
    scaled = F.transform("embedding", lambda x: x / top)
    unit = alike.select("id", scaled.alias("v")).withColumn("length", F.sqrt(dot(F.col("v"), F.col("v"))))
    one = unit.select(F.col("id").alias("a"), F.col("v").alias("x"), F.col("length").alias("p"))
    two = unit.select(F.col("id").alias("b"), F.col("v").alias("y"), F.col("length").alias("q"))
    sides = pairs.join(one, "a").join(two, "b")
    links = saved(sides.filter(dot(F.col("x"), F.col("y")) / (F.col("p") * F.col("q")) >= cosine).select("a", "b"),
                  "vector-links")

    both = links.union(links.select("b", "a")).withColumnRenamed("a", "id")
    linked = both.join(alike.select(F.col("id").alias("b"), "n"), "b").groupBy("id").agg(F.sum("n").alias("others"))
    classes = alike.select("h", "g", "id", "n").join(linked, "id", "left").join(components(links), "id", "left")
    classes = classes.select("h", "g", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("links"),
                             F.coalesce("component", "id").alias("component"))
    found = good.select("vec_id", "h", "g").join(classes, ["h", "g"]).groupBy("vec_id").agg(
        F.max("links").alias("links"), F.min("component").alias("component"))
    return vectors.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("component_id") == F.col("vec_id"))
