"""Line deduplication: near-equal lines by MinHash over character shingles, one line kept of each group.

Lines are cut into shingles and hashed as arrays of a whole batch; everything
else runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache, reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.llm.groups import linked_components, saved
from claimwise.llm.text_arrays import BASE, mixed, slices
from claimwise.operators.relational import broadcast_if_small

#: Characters of a shingle.
WIDTH = 5
BANDS, ROWS = 12, 5
SIMILARITY = 0.8
#: Two bits of each minimum are packed beside a line.  Of 60 such pairs of bits, lines at similarity 0.8 differ in 9
#: on average, and in more than 18 once in 800 times.
MOST_APART = 18
#: Characters turned into arrays at once: so many that the arrays stay in a core's cache.
BATCH_CHARS = 100_000
BLANKS = " \t\r\f\v"
SKETCH = [f"k{b}" for b in range(BANDS)] + ["low", "high"]


@lru_cache(maxsize=4096)
def line_shingles(line: str) -> np.ndarray:
    """Hashes, sorted, of a line's different shingles: every run of 5 characters, overlapping; a shorter line whole."""
    code = np.frombuffer(line.ljust(WIDTH, "\0").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    runs = len(code) - WIDTH + 1
    total = code[:runs]
    for k in range(1, WIDTH):
        total = total * BASE + code[k:k + runs]
    total.sort()
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def line_similarity(x: str, y: str) -> float:
    """The exact Jaccard similarity of two lines' shingles."""
    a, b = line_shingles(x), line_shingles(y)
    both = np.concatenate([a, b])
    both.sort()
    both = int(np.count_nonzero(both[1:] == both[:-1]))
    return both / (len(a) + len(b) - both)


def line_sketches(lines: Sequence[str]) -> np.ndarray:
    """One column per line (none is empty): hashes of its 12 bands of 5 minima, and two rows of packed bits."""
    code = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    size = np.array([len(x) for x in lines])
    end = np.cumsum(size)
    start, n = end - size, len(code)
    padded = np.concatenate([code, np.zeros(WIDTH, np.uint32)]).astype(np.uint64)
    # The run from every character on, across the ends of lines; the wrong ones are replaced below.
    total = padded[:n].copy()
    for k in range(1, WIDTH):
        total *= BASE
        total += padded[k:k + n]
    # A shorter line is one shingle: nothing of the next line counts.
    short = size < WIDTH
    own = np.zeros(np.count_nonzero(short), np.uint64)
    for k in range(WIDTH):
        own = own * BASE + np.where(k < size[short], padded[start[short] + k], np.uint64(0))
    total[start[short]] = own
    # No run starts at a line's last characters.  They repeat its last run, which changes no minimum.
    last = np.maximum(end - WIDTH, start)
    for k in range(1, WIDTH):
        total[np.minimum(last + k, end - 1)] = total[last]
    value = (mixed(total, 1) >> np.uint64(32)).astype(np.uint32)
    # Multiples of a hash by odd numbers, modulo 2**32, put the shingles in as many different orders.
    factors = (mixed(np.arange(BANDS * ROWS, dtype=np.uint64), 2) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    ordered, least = np.empty_like(value), np.empty((BANDS * ROWS, len(lines)), np.uint32)
    for factor, row in zip(factors, least):
        np.minimum.reduceat(np.multiply(value, factor, out=ordered), start, out=row)
    least = least.reshape(BANDS, ROWS, -1).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)[:, None]
    for r in range(ROWS):
        key = mixed(key * BASE + least[:, r], 3)
    bits = np.zeros((2, len(lines)), np.uint64)
    for two in np.moveaxis((least >> np.uint64(5) & np.uint64(3)).reshape(2, BANDS * ROWS // 2, -1), 1, 0):
        bits = bits << np.uint64(2) | two
    return np.concatenate([key, bits]).view(np.int64)


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that isn't blank: its place (doc_id, line_no), trimmed text and 128-bit hash."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    # Trimming walks through a whole line, looking at its ends doesn't.
    line = F.col("line")
    blank_end = reduce(or_, [line.startswith(c) | line.endswith(c) for c in BLANKS])
    lines = lines.withColumn("line", F.when(blank_end, F.btrim("line", F.lit(BLANKS))).otherwise(line)).filter("line <> ''")
    return lines.withColumns({"h": F.xxhash64("line"), "g": F.xxhash64(F.lit("line"), "line")})


def can_be_alike(x: Column, y: Column) -> Column:
    """Whether two lines can be near-equal, told from the packed bits of their minima."""
    apart = F.lit(0)
    for name in ("low", "high"):
        d = x[name].bitwiseXOR(y[name])
        apart = apart + F.bit_count(d.bitwiseOR(F.shiftrightunsigned(d, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return apart <= MOST_APART


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Lines of ``docs`` (doc_id, text) to drop: doc_id, line_no (from 0), kept_doc_id, kept_line_no.

    Lines are split at line feeds and compared without surrounding white
    space; blank lines are never dropped.  Equal lines are merged first.  For
    each different line, the minima of 60 hashes over its shingles form 12
    bands of 5; lines that share a band, and agree in enough of all minima,
    are compared by the exact Jaccard similarity of their shingles.  Of all
    lines connected by links of at least ``similarity``, the one in the
    smallest document (there the first) stays.  Null texts have no lines;
    lines of documents without a doc_id match equal lines only.  A pair at
    similarity 0.8 is compared with probability 0.99, at 0.9 with 0.9999.
    """
    @F.pandas_udf(", ".join(f"{c} long" for c in SKETCH))
    def sketch(line: pd.Series) -> pd.DataFrame:
        texts = line.tolist()
        found = [line_sketches(texts[part]) for part in slices(texts, BATCH_CHARS)]
        found = np.concatenate(found, axis=1) if found else np.zeros((len(SKETCH), 0), np.int64)
        return pd.DataFrame(dict(zip(SKETCH, found)))

    @F.pandas_udf("boolean")
    def alike(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([line_similarity(a, b) >= similarity for a, b in zip(x, y)], dtype=bool)

    docs = docs.select("doc_id", "text")
    each = _lines(docs).select("doc_id", "h", "g", sketch("line").alias("sketch")).select("doc_id", "h", "g", "sketch.*")
    # Equal lines have equal sketches, so the minimum is any of them; it is combined before the shuffle, without sorting.
    merged = each.groupBy("h", "g").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"),
                                        *[F.min(c).alias(c) for c in SKETCH])
    lines = saved(merged.select(
        F.monotonically_increasing_id().alias("id"), "h", "g", "doc_id", "copies",
        F.array(*SKETCH[:BANDS]).alias("keys"), F.struct("low", "high").alias("about")), "distinct-lines")

    def texts(ids: DataFrame) -> DataFrame:
        # Written, so that its real size decides whether it goes to the lines or all lines are shuffled.
        wanted = saved(lines.select("id", "h", "g", "doc_id").join(ids, "id", "left_semi"), "compared-lines")
        read = docs.join(broadcast_if_small(wanted.select("doc_id").distinct()), "doc_id", "left_semi")
        return _lines(read).join(broadcast_if_small(wanted), ["doc_id", "h", "g"]).select(
            "id", F.col("line").alias("content")).dropDuplicates(["id"])

    member = linked_components(lines.select("id", "keys", "about"), texts, alike, can_be_alike)
    grouped = lines.select("id", "h", "g", "copies").join(member, "id", "left").filter(
        "copies > 1 or component is not null").select("h", "g", F.coalesce("component", "id").alias("line_group"))
    places = saved(_lines(docs).select("doc_id", "line_no", "h", "g").join(saved(grouped, "repeated-lines"), ["h", "g"])
                   .select("line_group", "doc_id", "line_no"), "repeated-places")
    first = places.groupBy("line_group").agg(F.min(F.struct("doc_id", "line_no")).alias("kept"))
    return places.join(first, "line_group").filter(F.struct("doc_id", "line_no") != F.col("kept")).select(
        "doc_id", "line_no", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no"))


def without_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` with the lines in ``dropped`` (doc_id, line_no) taken out of ``text``; all other columns stay.

    Documents without a dropped line are unchanged, null texts included.
    """
    out = dropped.groupBy("doc_id").agg(F.collect_list("line_no").alias("__out")).withColumnRenamed("doc_id", "__id")
    lines = F.split("text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__out"))
    # As an element of an array the split text is made once, not again for every line that stays.
    text = F.transform(F.array(lines), lambda own: F.array_join(F.transform(stay, lambda i: F.get(own, i)), "\n"))[0]
    joined = docs.join(out, F.col("doc_id") == F.col("__id"), "left")
    changed = F.when(F.col("__out").isNull(), F.col("text")).otherwise(text)
    return joined.withColumn("text", changed).select(*docs.columns)
