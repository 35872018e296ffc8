"""Distributed statistics: exact quantiles, vector moments and covariance.

Exact quantiles avoid gathering a whole group in one task: equal values are
first collapsed to (value, count) with map-side combining, the distinct
values are range-partitioned, and global ranks come from per-partition
offsets (a table of one row per partition) plus a running sum inside each
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.operators.relational import broadcast_if_small


def value_counts(df: DataFrame, group: str, value: str) -> DataFrame:
    """Distinct non-null ``value`` per ``group`` with its count, range-partitioned and written.

    Equal values are collapsed with map-side combining, so a group holding
    most rows costs no more than its number of distinct values.  The rows are
    range-partitioned on (group, value) and each row keeps its partition
    number in ``_pid``; the table is written to a new folder below the shared
    checkpoint folder, so every later reader sees the same partition numbers
    and the input is computed once.
    """
    from claimwise.sources.writers import job_folder, write_table

    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = (
        df.filter(F.col(value).isNotNull())
        .groupBy(group, value)
        .agg(F.count(F.lit(1)).alias("_cnt"))
        .repartitionByRange(n_parts, group, value)
        .withColumn("_pid", F.spark_partition_id())
    )
    return write_table(vals, job_folder(spark, "value_counts"))


def exact_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float],
                    counts: DataFrame | None = None) -> DataFrame:
    """Quantiles of ``value`` per ``group`` by linear interpolation between order statistics.

    The p-quantile of sorted x1..xn is at position 1 + (n - 1) p (Hyndman and
    Fan's type 7, the default of most statistics packages).  Nulls are ignored.  Returns ``group, prob, quantile`` for every
    group with at least one non-null value.  ``counts`` is the output of
    ``value_counts`` when the caller already has it.

    No group is gathered in one task: global ranks come from per-partition
    offsets (a table of one row per partition and group) plus a running sum
    inside each partition.
    """
    vals = counts if counts is not None else value_counts(df, group, value)
    per_part = vals.groupBy(group, "_pid").agg(F.sum("_cnt").alias("_pc"))
    wg = Window.partitionBy(group).orderBy("_pid")
    offsets = per_part.select(
        group,
        "_pid",
        F.coalesce(F.sum("_pc").over(wg.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_pc").over(Window.partitionBy(group)).alias("_n"),
    )
    wp = Window.partitionBy(group, "_pid").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        vals.withColumn("_run", F.sum("_cnt").over(wp))
        .join(broadcast_if_small(offsets), [group, "_pid"])
        .select(
            group,
            value,
            (F.col("_off") + F.col("_run") - F.col("_cnt") + 1).alias("_first"),
            (F.col("_off") + F.col("_run")).alias("_last"),
        )
    )
    totals = offsets.select(F.col(group).alias("_tg"), "_n").distinct()
    prob_arr = F.array(*[F.lit(float(p)) for p in probs])
    targets = (
        totals.select("_tg", "_n", F.explode(prob_arr).alias("prob"))
        .withColumn("_pos", F.lit(1.0) + (F.col("_n") - 1) * F.col("prob"))
        .withColumn("_rlo", F.floor("_pos"))
        .withColumn("_rhi", F.ceil("_pos"))
    )
    t_lo = targets.select("_tg", "prob", "_pos", "_rlo", F.col("_rlo").alias("_r"), F.lit("lo").alias("_side"))
    t_hi = targets.select("_tg", "prob", "_pos", "_rlo", F.col("_rhi").alias("_r"), F.lit("hi").alias("_side"))
    # One row per group, probability and side: broadcast so a large group never meets a shuffle join.
    t_all = broadcast_if_small(t_lo.unionByName(t_hi))
    cond = (F.col(group) == F.col("_tg")) & (F.col("_r") >= F.col("_first")) & (F.col("_r") <= F.col("_last"))
    hits = ranked.join(t_all, cond).select(
        F.col("_tg").alias(group), "prob", "_pos", "_rlo", "_side", F.col(value).alias("_v")
    )
    agg = hits.groupBy(group, "prob", "_pos", "_rlo").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_v"))).alias("_vhi"),
    )
    q = F.col("_vlo") + (F.col("_pos") - F.col("_rlo")) * (F.col("_vhi") - F.col("_vlo"))
    return agg.select(group, "prob", q.alias("quantile"))


def vector_column(df: DataFrame, columns: Sequence[str], out: str = "features") -> DataFrame:
    """Assemble numeric columns into one ML vector column."""
    return VectorAssembler(inputCols=list(columns), outputCol=out, handleInvalid="keep").transform(df)


def vector_moments(df: DataFrame, vector: str = "features") -> dict:
    """Row count and per-position mean, sample variance and L2 norm of a vector column.

    One aggregation (``Summarizer``) with partial aggregates per task and a
    tree merge; only vectors of the column's length reach the driver.  An
    empty input gives a count of 0 and empty lists.
    """
    empty = {"n": 0, "mean": [], "variance": [], "norm": []}
    summary = Summarizer.metrics("count", "mean", "variance", "normL2").summary(F.col(vector)).alias("s")
    try:
        row = df.select(summary).first()["s"]
    except Exception as err:
        # The summarizer refuses to finish over no rows.
        if "Nothing has been added" in str(err):
            return empty
        raise
    if row is None or row["count"] == 0:
        return empty
    return {
        "n": int(row["count"]),
        "mean": [float(x) for x in row["mean"].toArray()],
        "variance": [float(x) for x in row["variance"].toArray()],
        "norm": [float(x) for x in row["normL2"].toArray()],
    }


def vector_covariance(df: DataFrame, vector: str = "features") -> list[list[float | None]]:
    """Sample covariance matrix (dividing by n - 1) of the positions of a vector column.

    Pearson correlations (``Correlation``, a distributed aggregation) are
    scaled by the standard deviations.  Constant positions have covariance 0
    with every other position.  Fewer than two rows give a matrix of None.
    """
    m = vector_moments(df, vector)
    p = len(m["variance"])
    if m["n"] < 2:
        return [[None] * p for _ in range(p)]
    corr = Correlation.corr(df.select(vector), vector, "pearson").first()[0].toArray()
    sd = [v ** 0.5 for v in m["variance"]]
    out = []
    for i in range(p):
        row = []
        for j in range(p):
            if i == j:
                row.append(m["variance"][i])
            elif sd[i] == 0.0 or sd[j] == 0.0:
                row.append(0.0)
            else:
                row.append(float(corr[i][j]) * sd[i] * sd[j])
        out.append(row)
    return out


def column_covariance(df: DataFrame, columns: Sequence[str]) -> list[list[float | None]]:
    """Sample covariance matrix of numeric ``columns`` as nested lists (see ``vector_covariance``)."""
    return vector_covariance(vector_column(df.select(*columns), columns), "features")
