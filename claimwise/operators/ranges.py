"""Interval joins of codes against closed string ranges.

Codes are compared as plain strings (binary order), never as numbers.  The
joins run on *distinct* codes, so their cost depends on the code
vocabulary, not on the number of claim lines; the resulting code map is
then joined back to the lines with an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.operators.relational import broadcast_if_small


def shared_beginning(a: Column, b: Column) -> Column:
    """The longest text that both ``a`` and ``b`` start with."""
    lengths = F.sequence(F.lit(0), F.least(F.length(a), F.length(b)))
    same = F.filter(lengths, lambda n: F.substring(a, F.lit(1), n) == F.substring(b, F.lit(1), n))
    return F.substring(a, F.lit(1), F.array_max(same))


def range_join(
    codes: DataFrame,
    ranges: DataFrame,
    code: str = "proc_cd",
    lo: str = "range_start",
    hi: str = "range_end",
) -> DataFrame:
    """Every (code row, range row) pair with ``lo <= code <= hi``, closed at both ends.

    A code inside a range starts with the characters that both ends of the
    range share, so the join is on equal text: each code brings all its
    beginnings, each range the one that its ends share.  The interval test
    then runs on these candidates only.  The plan is a hash join when the
    range table is small and a shuffle join otherwise, never a nested loop
    over all pairs.  A reversed range (``lo > hi``) contains no code.
    """
    starts = F.transform(F.sequence(F.lit(0), F.length(code)), lambda n: F.substring(F.col(code), F.lit(1), n))
    begun = codes.filter(F.col(code).isNotNull()).withColumn("_begin", F.explode(starts))
    r = ranges.filter(F.col(lo) <= F.col(hi)).withColumn("_begin", shared_beginning(F.col(lo), F.col(hi)))
    pairs = begun.join(broadcast_if_small(r), "_begin")
    return pairs.filter((F.col(code) >= F.col(lo)) & (F.col(code) <= F.col(hi))).drop("_begin")


def keyed_range_join(
    codes: DataFrame,
    ranges: DataFrame,
    code_key: str,
    range_key: str,
    code: str = "proc_cd",
    lo: str = "range_start",
    hi: str = "range_end",
) -> DataFrame:
    """Range join with an extra equality key (e.g. the code class).

    The key turns the plan into a broadcast hash join with the interval test
    as a residual condition, instead of a nested loop.
    """
    r = broadcast_if_small(ranges)
    cond = (F.col(code_key) == F.col(range_key)) & (F.col(code) >= F.col(lo)) & (F.col(code) <= F.col(hi))
    return codes.join(r, cond, "inner")


def last_match(pairs: DataFrame, key: str, order: str, keep: list[str]) -> DataFrame:
    """Per ``key``, the pair with the greatest ``order`` (the last statement wins)."""
    best = F.max_by(F.struct(*[F.col(c) for c in keep]), F.col(order))
    return pairs.groupBy(key).agg(best.alias("_b")).select(key, *[F.col(f"_b.{c}").alias(c) for c in keep])


def first_match(pairs: DataFrame, key: str, order: str, keep: list[str]) -> DataFrame:
    """Per ``key``, the pair with the smallest ``order`` (the first statement wins)."""
    best = F.min_by(F.struct(*[F.col(c) for c in keep]), F.col(order))
    return pairs.groupBy(key).agg(best.alias("_b")).select(key, *[F.col(f"_b.{c}").alias(c) for c in keep])


def step_lookup(df: DataFrame, value: str, breaks: DataFrame, break_col: str) -> DataFrame:
    """Attach the greatest break ``<= value`` (``findInterval``-style step lookup).

    Breaks become half-open bands ``[b, next b)`` with ``lead`` (a window over
    the small break table only), then are joined by range; rows below the
    first break get no row.
    """
    w = Window.orderBy(F.col(break_col))
    bands = breaks.select(break_col).distinct().withColumn("_next", F.lead(break_col).over(w))
    b = broadcast_if_small(bands)
    cond = (F.col(value) >= F.col(break_col)) & (F.col("_next").isNull() | (F.col(value) < F.col("_next")))
    return df.join(b, cond, "inner").drop("_next")
