"""Document quality learned from preferences: the better text of a pair shall score higher (Bradley-Terry)."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.llm.groups import saved
from claimwise.llm.text_arrays import mixed, slices, words
from claimwise.operators.relational import broadcast_if_small
from claimwise.operators.stats import exact_quantiles

#: About so many labelled documents are compared with each other, and pairs drawn for each of them.
TOGETHER, PAIRS = 4000, 16
#: Documents of the rarer label go to several such groups, so that each has about so many of them at least.
LEAST = 40
#: Texts of one label score above this, of the other below.
CUT = 0.3
#: Character pairs are told apart by so many bits of their hash.
BITS = 9
RIDGE, STEPS = 1e-3, 400
BATCH_CHARS = 500_000
LOWER, UPPER, DIGIT, SPACE, MARK, SYMBOL = range(6)
STATISTICS = 14


@cache
def kinds() -> np.ndarray:
    """The kind of every character of the basic plane: lower or other letter, upper, digit, space, mark, symbol."""
    names = {"Lu": UPPER, "Lt": UPPER, "Nd": DIGIT, "Zs": SPACE, "Cc": SPACE, "Po": MARK, "Pd": MARK, "Pi": MARK, "Pf": MARK}
    start = {"L": LOWER, "M": LOWER, "N": DIGIT, "Z": SPACE}
    found = [unicodedata.category(chr(c)) for c in range(2**16)]
    table = np.array([names.get(f, start.get(f[0], SYMBOL)) for f in found], np.uint8)
    # These marks stand in prose seldom, and in runs of junk often.
    table[[ord(c) for c in "#%&*@\\/"]] = SYMBOL
    return table


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def features(texts: Sequence[str]) -> np.ndarray:
    """One row per text: shares of kinds of characters, word lengths, repetition, and hashed pairs of characters."""
    out = np.zeros((len(texts), STATISTICS + (1 << BITS)), np.float32)
    for part in slices(texts, BATCH_CHARS):
        own = [t + "\n" for t in texts[part]]
        code = np.frombuffer("".join(own).encode("utf-32-le", "replace"), np.uint32)
        size = np.array([len(t) for t in own])
        owner = np.repeat(np.arange(len(own)), size)
        kind = kinds()[np.minimum(code, 2**16 - 1)]
        count = np.stack([np.bincount(owner[kind == k], minlength=len(own)) for k in range(6)], 1).astype(float)
        word, number = words(own)
        of = np.repeat(np.arange(len(own), dtype=np.uint64), number)
        different = np.unique(word ^ mixed(of, 9), return_index=True)[1]
        different = np.bincount(of[different].astype(np.int64), minlength=len(own))
        # The same word twice running.
        again = np.bincount(of[1:][(word[1:] == word[:-1]) & (of[1:] == of[:-1])].astype(np.int64), minlength=len(own))
        lines = np.bincount(owner[code == 10], minlength=len(own))
        ends = np.bincount(owner[1:][(kind[:-1] >= MARK) & (code[1:] <= 32)], minlength=len(own))
        symbols = np.bincount(owner[1:][(kind[:-1] == SYMBOL) & (code[1:] <= 32)], minlength=len(own))
        letters = count[:, LOWER] + count[:, UPPER]
        rows = out[part]
        rows[:, :6] = count / size[:, None]
        rows[:, 6:STATISTICS] = np.stack([
            _share(count[:, UPPER], letters), np.log1p(number) / 10, _share(letters, number) / 10, _share(different, number),
            _share(again, number), _share(lines, number), _share(ends, number), _share(symbols, number)], 1)
        pair = mixed((code[:-1].astype(np.uint64) << np.uint64(32)) | code[1:], 11) >> np.uint64(64 - BITS)
        bins = ((owner[:-1] << BITS) + pair.astype(np.int64))[owner[1:] == owner[:-1]]
        grams = np.bincount(bins, minlength=len(own) << BITS).reshape(len(own), -1)
        rows[:, STATISTICS:] = np.sqrt(grams / size[:, None])
    return out


def values(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weighted sum of each row of features.  It doesn't depend on the rows around it, as that of ``@`` can."""
    return (rows * weights).sum(1)


@dataclass
class QualityModel:
    """The weight of each feature, and the score that separates the labels."""

    weights: np.ndarray
    cut: float
    scale: float

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Score of each text, from 0 to 1; CUT is the quantile of scores that the label's share gives."""
        value = (values(features(texts), self.weights) - self.cut) / self.scale
        return 1 / (1 + np.exp(-np.clip(value + np.log(CUT / (1 - CUT)), -30, 30)))


def fit(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of the features, from pairs of a good and a bad document; there is at least one of both.

    The chance that one text is preferred to another is the logistic function
    of the difference of their scores, which are linear in the features.  The
    weights minimise the logistic loss over all pairs, with a ridge.
    """
    up, down = np.flatnonzero(good), np.flatnonzero(~good)
    mean, spread = rows.mean(0), rows.std(0) + 1e-3
    x = ((rows - mean) / spread).astype(np.float64)
    random = np.random.default_rng(0)
    pairs = PAIRS * len(rows)
    better, worse = up[random.integers(len(up), size=pairs)], down[random.integers(len(down), size=pairs)]
    weights, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    step = 1 / (np.square(x).sum(1).mean() / 2 + RIDGE)
    for turn in range(STEPS):
        ahead = weights + turn / (turn + 3) * speed
        score = x @ ahead
        doubt = 1 / (1 + np.exp(np.clip(score[better] - score[worse], -50, 50)))
        pull = np.bincount(better, doubt, len(x)) - np.bincount(worse, doubt, len(x))
        new = ahead + step * (x.T @ pull / pairs - RIDGE * ahead)
        weights, speed = new, new - weights
    return weights / spread


def mean_weights(rows: DataFrame, count: dict[bool, int], together: int) -> np.ndarray:
    """The mean of the weights fitted to groups of about ``together`` of ``rows``, each row in one group at least."""
    groups = -(-sum(count.values()) // together)
    copies = {label: min(groups, -(-LEAST * groups // n)) for label, n in count.items()}
    copy = F.explode(F.sequence(F.lit(1), F.when(F.col("good"), copies[True]).otherwise(copies[False])))
    dealt = rows.withColumn("copy", copy).withColumn("part", F.pmod(F.xxhash64("doc_id") + F.col("copy"), F.lit(groups)))

    def fitted(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "good", "h"])
        good = part["good"].to_numpy(bool)
        found = [fit(np.stack(part["features"]), good)] if 0 < good.sum() < len(good) else []
        return pd.DataFrame({"weights": found})

    each = dealt.groupBy("part").applyInPandas(fitted, "weights array<double>").select(F.posexplode("weights").alias("n", "w"))
    # Sums of decimals don't depend on their order, so every run gives the same weights.
    mean = each.groupBy("n").agg(F.avg(F.col("w").cast("decimal(28,12)")).alias("w")).orderBy("n").collect()
    return np.array([float(r.w) for r in mean])


def train(docs: DataFrame, labels: DataFrame, together: int = TOGETHER) -> QualityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 1 is good, 0 is not, null doesn't count).

    Every labelled document is learned from.  They are dealt by the hash of
    their doc_id to groups of about ``together``, weights are fitted to each
    group where it lies, and the model has their mean.  The threshold is the
    quantile of all labelled documents' scores with as many of them below as
    are bad.
    """
    @F.pandas_udf("array<float>")
    def described(text: pd.Series) -> pd.Series:
        return pd.Series(list(features(text.tolist())))

    known = labels.filter("quality is not null and doc_id is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select("doc_id", text.alias("text")).join(broadcast_if_small(known), "doc_id").select(
        "doc_id", "good", F.xxhash64("text").alias("h"), described("text").alias("features")), "labelled-features")
    count = {r.good: r.n for r in rows.groupBy("good").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(count) < 2:
        # Nothing to prefer: all texts score alike, on the side of the only label, and as good ones without any.
        return QualityModel(np.zeros(STATISTICS + (1 << BITS)), 1.0 if False in count else -1.0, 1.0)
    weights = mean_weights(rows, count, together)

    @F.pandas_udf("double")
    def value(features: pd.Series) -> pd.Series:
        return pd.Series(values(np.stack(features), weights) if len(features) else [], dtype=float)

    found = saved(rows.select(F.lit(0).alias("all"), value("features").alias("value")), "labelled-scores")
    # Halfway between the last score of as many as are bad and the next one.
    share = (count[False] - 0.5) / (sum(count.values()) - 1)
    cut = exact_quantiles(found, "all", "value", [share]).first()["quantile"]
    exact = F.col("value").cast("decimal(18,9)")
    mean, square = map(float, found.agg(F.avg(exact), F.avg(exact * exact)).first())
    return QualityModel(weights, cut, (max(square - mean**2, 0) ** 0.5 + 1e-9) / 4)


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with score (0 to 1) of every whole text, null as empty, and predicted: 1 from CUT on, else 0.

    Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(text.tolist()))

    return docs.withColumn("score", score(F.coalesce("text", F.lit("")))).withColumn(
        "predicted", (F.col("score") >= CUT).cast("int"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: 5 divides the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))
