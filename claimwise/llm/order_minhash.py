"""Near-duplicate documents by order MinHash, verified by banded alignment."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.llm.groups import linked_components, saved
from claimwise.llm.text_arrays import mixed, shingles, slices, span_hashes

WORDS, SIMILARITY = 5, 0.8
SKETCHES, PICK = 32, 8
#: Of few runs, the 8 smallest are seldom the same in two near-equal texts.  Texts of up to so many runs have
#: more sketches, of fewer runs each: (runs, sketches, pick).  Longer texts than both of a pair don't need them.
SHORT = [(48, 12, 4), (12, 8, 2)]
#: Two bits of each order's smallest run; of 32 such pairs of bits, texts at similarity 0.8 differ in 5 on average,
#: and in more than 12 once in 2,000 times.
MOST_APART = 12
#: Each run turns one of 64 * WORDS_KEPT bits of its text over.
WORDS_KEPT = 16
#: Characters that one task turns into arrays at once.
BATCH_CHARS = 1_000_000


def order_sketches(runs: np.ndarray, count: np.ndarray, sketches: int = SKETCHES,
                   pick: int = PICK) -> tuple[np.ndarray, np.ndarray]:
    """``sketches`` hashes for each text that has runs of words (``count`` of them, all above 0).

    For each of ``sketches`` orders, the ``pick`` smallest runs of a text are
    taken and hashed together in the order in which they stand in the text.
    The second array holds two bits of each order's smallest run, packed.
    """
    first = np.cumsum(count) - count
    out, bits = np.empty((len(count), sketches), np.uint64), np.zeros(len(count), np.uint64)
    # Only values below a bound that a text's smallest runs all but surely keep are sorted.
    share = np.minimum(1.0, (pick + 4 * np.sqrt(pick) + 8) / count)
    bound = (np.minimum(share, 0.999999) * 2.0**64).astype(np.uint64)
    bound[share >= 1] = np.uint64(2**64 - 1)
    each = np.repeat(bound, count)
    owner = np.repeat(np.arange(len(count)), count)
    for k in range(sketches):
        value = mixed(runs, 10 + k)
        low = np.flatnonzero(value <= each)
        have = np.bincount(owner[low], minlength=len(count))
        if (short := have < np.minimum(count, pick)).any():
            low = np.flatnonzero((value <= each) | short[owner])
            have = np.bincount(owner[low], minlength=len(count))
        ranked = low[np.lexsort((value[low], owner[low]))]
        start = np.cumsum(have) - have
        bits = (bits << np.uint64(2)) | (value[ranked[start]] & np.uint64(3))
        chosen = np.sort(ranked[np.arange(len(ranked)) - np.repeat(start, have) < pick])
        place = np.arange(len(chosen))
        taken = np.minimum(have, pick)
        place = place - np.repeat(np.cumsum(taken) - taken, taken)
        term = mixed(value[chosen] + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 7)
        out[:, k] = mixed(np.add.reduceat(term, np.cumsum(taken) - taken), 100 + k)
    return out, bits


def all_sketches(runs: np.ndarray, count: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The sketches of each text, for short texts those of few runs too, and the packed bits."""
    own, bits = order_sketches(runs, count)
    found = list(own.view(np.int64))
    for most, sketches, pick in SHORT:
        short = count <= most
        if short.any():
            more = mixed(order_sketches(runs[np.repeat(short, count)], count[short], sketches, pick)[0], 8 + pick)
            for i, own in zip(np.flatnonzero(short), more.view(np.int64)):
                found[i] = np.concatenate([found[i], own])
    return found, bits


def odd_sketches(runs: np.ndarray, count: np.ndarray) -> np.ndarray:
    """For each text, 64 * WORDS_KEPT bits: whether an odd number of its runs falls on each of them.

    A run that only one of two texts has changes one bit at most, so the
    texts have at least as many such runs as their bits differ.
    """
    place = mixed(runs, 6) % np.uint64(64 * WORDS_KEPT)
    out = np.zeros((len(count), WORDS_KEPT), np.uint64)
    word = np.repeat(np.arange(len(count)) * WORDS_KEPT, count) + (place >> np.uint64(6)).astype(np.int64)
    np.bitwise_xor.at(out.reshape(-1), word, np.uint64(1) << (place & np.uint64(63)))
    return out.view(np.int64)


def can_be_near(x: Column, y: Column) -> Column:
    """Whether two texts can be near-equal, told from their numbers of runs and their bits.

    At similarity s, at most (1 - s) / (1 + s) of all runs of both texts stand in one of them only.
    """
    differ = sum(F.bit_count(x["odd"][k].bitwiseXOR(y["odd"][k])) for k in range(WORDS_KEPT))
    size = differ <= (1 - SIMILARITY) / (1 + SIMILARITY) * (x["runs"] + y["runs"]) + 1e-6
    apart = x["bits"].bitwiseXOR(y["bits"])
    pairs = F.lit(0x5555555555555555)
    apart = apart.bitwiseAND(pairs).bitwiseOR(F.shiftrightunsigned(apart, 1).bitwiseAND(pairs))
    return size & (F.bit_count(apart) <= MOST_APART)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for part in slices(texts, BATCH_CHARS):
            runs, count = shingles(texts[part], WORDS)
            some = np.flatnonzero(count)
            if len(some):
                found, bits = all_sketches(runs, count[some])
                stop = np.cumsum(count[some])
                whole = span_hashes(runs, stop - count[some], stop).view(np.int64)
                yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[part][some], "whole": whole,
                                    "sketches": found, "runs": count[some], "bits": bits.view(np.int64),
                                    "odd": list(odd_sketches(runs, count[some]))})


@lru_cache(maxsize=512)
def _runs(text: str) -> np.ndarray:
    return shingles([text], WORDS)[0]


def aligned_similarity(x: str, y: str, least: float = SIMILARITY) -> float:
    """Runs of words that an alignment of two texts keeps in order, over all runs of either text.

    Labelled runs are unique in a text, so equal runs pair up one to one and
    the best alignment is the longest chain of pairs that rises in both.  A
    pair further off the diagonal than an alignment of similarity ``least``
    can reach lies outside the band and is left out.
    """
    a, b = _runs(x), _runs(y)
    if not len(a) or not len(b):
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= (1 - least) / (1 + least) * (len(a) + len(b)) + 1e-9
    i, j = i[near], j[near]
    j = j[np.argsort(i)]
    if len(j) < least * max(len(a), len(b)):
        return 0.0
    if (np.diff(j) > 0).all():
        kept = len(j)
    else:
        ends: list[int] = []
        for k in j.tolist():
            at = bisect_left(ends, k)
            ends[at:at + 1] = [k]
        kept = len(ends)
    return kept / (len(a) + len(b) - kept)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of every document of ``docs`` (doc_id, text): doc_id, group_id, kept.

    ``group_id`` is the smallest doc_id connected by links between texts whose
    aligned runs of five words agree to 0.8 or more; ``kept`` holds for that
    document.  Letter case and white space don't count.  Texts that are null
    or have no word link with nothing.  Texts of the same
    words are merged before any comparison.  A pair at similarity 0.8 shares
    a sketch and is compared with probability 0.99 or more, short texts included.
    """
    @F.pandas_udf("double")
    def similarity(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([aligned_similarity(p, q) for p, q in zip(x, y)], dtype=float)

    docs = docs.select("doc_id", "text")
    sketched = docs.filter("doc_id is not null and text is not null").mapInPandas(
        _sketch, "doc_id long, whole long, sketches array<long>, runs long, bits long, odd array<long>")
    sketched = saved(sketched, "order-sketches")
    same = sketched.withColumn("h", F.xxhash64("sketches"))
    first = same.groupBy("whole", "h").agg(F.min("doc_id").alias("id"), F.first("sketches").alias("keys"),
                                           F.first(F.struct("runs", "bits", "odd")).alias("about"))
    copies = same.select("doc_id", "whole", "h").join(first.select("whole", "h", "id"), ["whole", "h"])

    first = saved(first.select("id", "keys", "about"), "different-texts")

    def texts(ids: DataFrame) -> DataFrame:
        return docs.select(F.col("doc_id").alias("id"), F.col("text").alias("content")).join(ids, "id", "left_semi")

    groups = linked_components(first, texts, lambda x, y: similarity(x, y) >= SIMILARITY, can_be_near)
    found = copies.join(groups, "id", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component", "id")).alias("group_id"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id")).withColumn(
        "kept", F.col("group_id") == F.col("doc_id"))
