"""General relational operators: filters, keyed counts, first rows, top-n, unions.

These are thin, reusable compositions of DataFrame operations; the plans in
``claimwise.plans`` build on them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest size (bytes, as the planner estimates it) of a table that is broadcast.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes (from file sizes; no job is run)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast if the optimizer's size estimate is small; no job is run.

    The estimate derives from the sizes of the files read, so it bounds small
    reference tables and what is made from them.  Any other table is returned
    unchanged: the join is then a shuffle join, which adaptive execution still
    turns into a broadcast when the real size turns out small, and whose
    skewed partitions it splits.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def exclude_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Drop rows whose ``column`` is one of ``values``; rows with a null value are kept."""
    return df.filter(~F.coalesce(F.col(column).isin(list(values)), F.lit(False)))


def keep_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Keep rows whose ``column`` equals one of ``values`` exactly; nulls are dropped."""
    return df.filter(F.col(column).isin(list(values)))


def filter_like(df: DataFrame, column: str, pattern: str, negate: bool = False) -> DataFrame:
    """Keep rows whose ``column`` matches the regular expression (or does not, with ``negate``)."""
    cond = F.col(column).rlike(pattern)
    return df.filter(~cond if negate else cond)


def grouped_counts(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Row counts per key combination (nulls are values of their own)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def duplicate_keys(df: DataFrame, keys: Sequence[str], distinct_of: str | None = None) -> DataFrame:
    """Keys that occur in more than one row, with ``n`` rows and optionally distinct ``versions``."""
    aggs = [F.count(F.lit(1)).alias("n")]
    if distinct_of:
        aggs.append(F.countDistinct(distinct_of).alias("versions"))
    return df.groupBy(*keys).agg(*aggs).filter(F.col("n") > 1)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in the total order ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def top_n_with_ties(counts: DataFrame, count_col: str, n: int) -> DataFrame:
    """Rows whose count rank is at most ``n`` (rank = 1 + rows with a strictly larger count).

    Meant for already aggregated, small count tables: the rank window has no
    partition key and so runs in one task.
    """
    w = Window.orderBy(F.col(count_col).desc())
    return counts.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") <= n).drop("_rank")


def union_fill(*dfs: DataFrame) -> DataFrame:
    """Row union by column name; columns missing from an input are null there."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Null count of every column and the row count, in one pass over ``df``.

    One aggregate row is computed (partial counts per task, then a single
    merge) and turned into one row per column.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)
    ]
    wide = df.agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)]
    )
    return wide.select(
        F.lit(table_name).alias("table_name"), F.inline(pairs), F.col("_rows").cast("long").alias("row_count")
    ).select("table_name", "column_name", "null_count", "row_count")


def unpivot(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str, value: str) -> DataFrame:
    """Long form: one row per id row and value column (``DataFrame.unpivot``)."""
    return df.unpivot(list(ids), list(values), name, value)


def apply_patches(df: DataFrame, patches: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Overwrite ``columns`` of the rows whose ``keys`` appear in ``patches``; other rows are unchanged.

    A patch value that is null leaves the old value.  The patch table (a
    short list of corrections) is broadcast after a size check.  Each key
    may appear at most once in ``patches``, so the row count is unchanged.
    """
    p = patches.select(*keys, *[F.col(c).alias(f"_patch_{c}") for c in columns])
    j = df.join(broadcast_if_small(p), list(keys), "left")
    out = j
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(f"_patch_{c}"), F.col(c)))
    return out.select(*df.columns)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns of ``df`` (read from the schema, no job)."""
    from pyspark.sql import types as T

    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def matching_columns(df: DataFrame, pattern: str, negate: bool = False) -> list[str]:
    """Names of the columns whose name matches (or, with ``negate``, does not match) a regular expression."""
    import re

    rx = re.compile(pattern)
    return [c for c in df.columns if bool(rx.search(c)) != negate]
