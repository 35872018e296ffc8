"""Window operators: fill-down of blank sheet cells, running group numbers, version numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_blank(c: Column) -> Column:
    """Null, empty or only white space."""
    return c.isNull() | (F.trim(c) == "")


def fill_down(df: DataFrame, order: str, columns: Sequence[str], partition: Sequence[str] = ()) -> DataFrame:
    """Blank cells of ``columns`` take the nearest earlier filled value in ``order``.

    Rows before any filled cell stay null.  Meant for sheets (small, ordered
    tables); ``partition`` keeps independent sheets apart.
    """
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = df
    for c in columns:
        filled = F.when(~is_blank(F.col(c)), F.col(c))
        out = out.withColumn(c, F.last(filled, ignorenulls=True).over(w))
    return out


def running_group_id(df: DataFrame, order: str, marker: Column, name: str = "group_id",
                     partition: Sequence[str] = ()) -> DataFrame:
    """Group number = running count of rows (up to and including this one) where ``marker`` holds."""
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name, F.sum(F.when(marker, 1).otherwise(0)).over(w).cast("int"))


def _same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(right[k])
        cond = e if cond is None else cond & e
    return cond


def version_numbers(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Number the rows of each key 1..n in ``order``; ``is_latest`` marks the greatest number.

    No key is numbered in one task, however many rows it has: rows are
    range-partitioned on (keys, order), so a very large key spans several
    partitions, and each row keeps its partition number.  The narrow input
    is written once (both readers must see the same partition numbers); a
    key's offset in each partition comes from a table of one row per key
    and partition, and rows are numbered inside (key, partition) groups.
    Rows equal in key and ``order`` get consecutive numbers in any order.
    """
    from claimwise.sources.writers import job_folder, write_table

    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = df.repartitionByRange(n_parts, *keys, order).withColumn("_pid", F.spark_partition_id())
    parted = write_table(parted, job_folder(spark, "version_numbers"))
    per_part = parted.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_pc"))
    wk = Window.partitionBy(*keys).orderBy("_pid")
    offsets = per_part.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col("_pid").alias("_opid"),
        F.coalesce(F.sum("_pc").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_pc").over(Window.partitionBy(*keys)).alias("_n"),
    )
    inner = Window.partitionBy(*keys, "_pid").orderBy(order)
    numbered = parted.withColumn("_rn", F.row_number().over(inner))
    right = offsets.select(*[F.col(f"_k_{k}").alias(k) for k in keys], "_opid", "_off", "_n")
    cond = _same_keys(numbered, right, keys) & (numbered["_pid"] == right["_opid"])
    j = numbered.join(right, cond, "inner")
    version = (F.col("_off") + F.col("_rn")).cast("int")
    return j.select(
        *[numbered[c] for c in df.columns],
        version.alias("version"),
        (version == F.col("_n")).alias("is_latest"),
    )


def row_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None,
                name: str = "row_no", total: str = "group_rows") -> DataFrame:
    """``df`` with each row's number 1..n in ``order`` within its key, and n.

    ``columns`` names what the result keeps of ``df``, the keys included (by
    default everything).  No key is numbered in one task, however many rows it
    has.  Rows are sorted over all tasks by key and order and written once;
    each row's place in that sort then gives its number, less the place where
    its key begins in the same part, plus the key's rows in earlier parts.
    These offsets take one row per key and part.  Nulls come first and are
    values of their own; rows equal in key and ``order`` get consecutive
    numbers in any order.
    """
    from claimwise.sources.writers import job_folder, write_table

    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = columns or df.columns
    placed = df.repartitionByRange(parts, *keys, *order).sortWithinPartitions(*keys, *order).select(
        *columns, F.monotonically_increasing_id().alias("_place"))
    placed = write_table(placed, job_folder(spark, "row_numbers"))
    # The upper bits of such an id are the number of the part.
    part = F.shiftright("_place", 33)
    starts = placed.groupBy(*keys, part.alias("_part")).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*keys)
    before = F.sum("_rows").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = starts.select(*keys, "_part", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"),
                           F.sum("_rows").over(group).alias(total))
    placed = placed.withColumn("_part", part)
    j = placed.join(starts, _same_keys(placed, starts, [*keys, "_part"]))
    return j.select(*[placed[c] for c in columns], (F.col("_place") + F.col("_shift")).alias(name), total)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The row with the greatest ``order`` of every key, all columns kept.

    Uses ``max_by`` over a struct of the row, an aggregate that combines
    partially before the shuffle, rather than sorting every key's rows.
    """
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others]).select(
        *df.columns
    )
