"""Substring deduplication: sentences inside passages that repeat are removed everywhere but in the first place."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.groups import saved
from claimwise.llm.text_arrays import BASE, mixed, slices, span_hashes, words

#: A sentence ends at a line's end or after one of these signs before white space.  The full stops of scripts
#: without blanks need none behind them; Thai and Lao have no full stop but a blank.
SENTENCE = re.compile(
    r"[^\n]*?(?:[.!?…。！？]+[\"'”’)\]]*(?=\s)|[。！？｡။។།]+[\"'”’)\]」』）》】]*|"
    r" (?<=[฀-໿] ) *(?=[฀-໿])|\n|\Z)", re.S)
#: A run has at least RUN_WORDS words and two sentences; a sentence of LONE_WORDS is a run by itself.
RUN_WORDS, LONE_WORDS = 20, 20
#: Repeated passages of fewer words stay.  What the cut sentences at both edges share counts.
PASSAGE_WORDS = 47
#: At each edge of a run the nearest EDGES blocks of EDGE_WORDS words are kept, 3 bits each.
EDGES, EDGE_WORDS = 10, 3
BATCH_CHARS = 1_000_000


def sentences(text: str) -> list[str]:
    """The sentences of a text; joined, they give the text back."""
    return [s for s in SENTENCE.findall(text) if s]


def edge_bits(word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words before and after each place ``at`` of ``word``: 3 bits for each block, the nearest block lowest."""
    far = EDGES * EDGE_WORDS
    padded = np.concatenate([np.zeros(far, np.uint64), word, np.zeros(far + EDGE_WORDS, np.uint64)])
    block = np.zeros(len(padded) - EDGE_WORDS, np.uint64)
    for k in range(EDGE_WORDS):
        block = block * BASE + padded[k:k + len(block)]
    block = mixed(block, 8) & np.uint64(7)
    before, after = np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
    for k in range(EDGES):
        before |= block[at + far - (k + 1) * EDGE_WORDS] << np.uint64(3 * k)
        after |= block[at + far + k * EDGE_WORDS] << np.uint64(3 * k)
    return before, after


def shared_words(differ: int) -> int:
    """How many words next to a run two places share, told from the bits in which their blocks differ."""
    low = (differ & -differ).bit_length() - 1 if differ else 3 * EDGES
    return low // 3 * EDGE_WORDS


def runs(texts: Sequence[str]) -> pd.DataFrame:
    """The shortest runs that start and that end at each sentence of each text, hashed: text, first, stop, run, edges.

    ``edges`` holds bits of the words before and after the run.
    ``first`` and ``stop`` count the text's sentences.  Letter case and white
    space don't count.  A sentence has no run where the text ends, or starts,
    before it is long enough.  Each sentence of a passage that holds a run so
    lies in a run that the passage holds whole.
    """
    cut = [sentences(t) for t in texts]
    count = np.array([len(c) for c in cut])
    word, size = words([s for c in cut for s in c])
    total = np.concatenate([[0], np.cumsum(size)])
    owner, number = np.repeat(np.arange(len(cut)), count), np.arange(count.sum())
    end = np.repeat(np.cumsum(count), count)
    begin = end - np.repeat(count, count)
    # Sentences without words neither start or end a run nor count as its second sentence.
    some = np.concatenate([[0], np.cumsum(size > 0)])
    stop = np.maximum(np.searchsorted(total, total[:-1] + RUN_WORDS), np.searchsorted(some, some[:-1] + 2))
    stop = np.where(size >= LONE_WORDS, number + 1, stop)
    start = np.minimum(np.searchsorted(total, total[1:] - RUN_WORDS, "right"),
                       np.searchsorted(some, some[1:] - 2, "right")) - 1
    start = np.where(size >= LONE_WORDS, number, start)
    on, back = (size > 0) & (stop <= end), (size > 0) & (start >= begin)
    # Many runs are the shortest in both directions; each counts once.
    width = len(number) + 1
    first, stop = np.divmod(np.unique(np.concatenate(
        [number[on] * width + stop[on], start[back] * width + number[back] + 1])), width)
    run = span_hashes(word, total[first], total[stop]).view(np.int64)
    before, after = edge_bits(word, total)
    edges = (before[first] | after[stop] << np.uint64(3 * EDGES)).view(np.int64)
    return pd.DataFrame({"text": owner[first], "first": first - begin[first], "stop": stop - begin[first], "run": run,
                         "edges": edges})


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
        for part in slices(texts, BATCH_CHARS):
            found = runs(texts[part])
            found["doc_id"] = ids[part][found["text"]]
            # A run that stands earlier in the same document is no first one, whatever other documents hold.
            found["again"] = found.duplicated(["text", "run"])
            yield found[["doc_id", "first", "stop", "run", "edges", "again"]]


def covered(text: str, first: Sequence[int], stop: Sequence[int], differ: Sequence[int]) -> tuple[str, int]:
    """``text`` without the sentences in [first, stop) of any repeated run, and how many words went.

    Neighbouring runs join to passages.  A passage can start and end inside
    a sentence: the words that this sentence shares with the run's first
    place, told from ``differ``, count towards the passage's length, but stay.
    A passage of fewer than PASSAGE_WORDS words stays whole.
    """
    own = sentences(text)
    step = np.zeros(len(own) + 1, np.int64)
    np.add.at(step, np.asarray(first), 1)
    np.add.at(step, np.asarray(stop), -1)
    before, after = {}, {}
    for a, b, d in zip(first, stop, differ):
        before[a] = max(before.get(a, 0), shared_words(d & (1 << 3 * EDGES) - 1))
        after[b] = max(after.get(b, 0), shared_words(d >> 3 * EDGES))
    out = np.cumsum(step)[:-1] > 0
    total = np.concatenate([[0], np.cumsum(words(own)[1])])
    edges = np.flatnonzero(np.diff(out.astype(np.int8), prepend=0, append=0))
    gone = 0
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        inside = int(total[b] - total[a])
        if inside + min(before.get(a, 0), total[a]) + min(after.get(b, 0), total[-1] - total[b]) < PASSAGE_WORDS:
            out[a:b] = False
        else:
            gone += inside
    return "".join(s for s, o in zip(own, out) if not o), gone


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents of ``docs`` (doc_id, text) that lose a passage which stands elsewhere before.

    Returns doc_id, first_doc_ids (the documents that hold the passages
    first, by smallest doc_id), removed_words and text, what is left.  The
    shortest runs from and up to every sentence are hashed and joined over all
    documents.
    Documents without such a passage, with null or empty text, aren't
    returned.
    """
    @F.pandas_udf("text string, removed_words long")
    def rest(text: pd.Series, first: pd.Series, stop: pd.Series, differ: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([covered(t, a.tolist(), b.tolist(), d.tolist()) for t, a, b, d in zip(text, first, stop, differ)],
                            columns=["text", "removed_words"])

    docs = docs.select("doc_id", "text")
    found = saved(docs.filter("doc_id is not null and text <> ''").mapInPandas(
        _runs, "doc_id long, first int, stop int, run long, edges long, again boolean"), "sentence-runs")
    # The first place of a run in its document is never an ``again``, so the edges are those of the very first place.
    place = F.when(~F.col("again"), F.col("doc_id"))
    shared = found.groupBy("run").agg(F.min("doc_id").alias("first_doc_id"), F.min_by("edges", place).alias("there"),
                                      F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    # Written, so that the join below reads plain tables and a run that stands everywhere can be split over tasks.
    gone = found.join(saved(shared, "shared-runs"), "run").filter("again or doc_id <> first_doc_id")
    gone = gone.groupBy("doc_id").agg(
        F.collect_set("first_doc_id").alias("first_doc_ids"), F.collect_list("first").alias("first"),
        F.collect_list("stop").alias("stop"), F.collect_list(F.col("edges").bitwiseXOR(F.col("there"))).alias("differ"))
    left = docs.join(gone, "doc_id").select("doc_id", F.sort_array("first_doc_ids").alias("first_doc_ids"),
                                            rest("text", "first", "stop", "differ").alias("left"))
    return left.select("doc_id", "first_doc_ids", "left.removed_words", "left.text").filter("removed_words > 0")


def without_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``; all rows and other columns stay."""
    left = repeated_passages(docs).select(F.col("doc_id").alias("__id"), F.col("text").alias("__left"))
    return docs.join(left, F.col("doc_id") == F.col("__id"), "left").withColumn(
        "text", F.coalesce("__left", "text")).select(*docs.columns)
