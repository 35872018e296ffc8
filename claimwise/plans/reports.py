"""Reports over the score table: slices, drivers, summaries, bins and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.bins import right_closed_bin, right_closed_label
from claimwise.functions.numbers import exact_sum, round_decimals
from claimwise.operators.relational import broadcast_if_small
from claimwise.operators.stats import exact_quantiles, value_counts
from claimwise.plans.scoring import METAL_COLUMNS, member_variables

# Patterns of age and sex variables left out of factor reports.
AGE_SEX_PATTERNS = ["AGE_LAST", "AGE0_MALE", "AGE1_MALE"]
# Histogram breaks: -inf, 1, 5, then steps of 5 from 10 to 125.
HISTOGRAM_BREAKS = [float("-inf"), 1.0, 5.0] + [float(x) for x in range(10, 126, 5)]
# Risk level breaks: 1, 5, 10, then steps of 10 to 100, then infinity.
LEVEL_BREAKS = [1.0, 5.0] + [float(x) for x in range(10, 101, 10)] + [float("inf")]


def score_by_variable(variables: DataFrame, rule_vars: DataFrame, factors_long: DataFrame) -> DataFrame:
    """Generic score: variables matched on name alone to every factor row, summed per metal.

    Each member's distinct variables are gathered as one set (one shuffle, on
    ``pat_id``); the sums per member and metal then reuse that partitioning.
    """
    both = variables.select("pat_id", "variable").unionByName(rule_vars.select("pat_id", "variable"))
    sets = both.groupBy("pat_id").agg(F.collect_set("variable").alias("_vars"))
    v = sets.select("pat_id", F.explode("_vars").alias("variable"))
    f = broadcast_if_small(factors_long.select("variable", "metal", "coeff"))
    return v.join(f, "variable", "inner").groupBy("pat_id", "metal").agg(exact_sum("coeff").alias("score"))


def score_slice(final: DataFrame, lo: float = 2.0, hi: float = 10.0, plan: str = "silver") -> DataFrame:
    """Members whose ``plan`` score lies in ``[lo, hi)``; null scores are outside."""
    s = F.col(plan)
    return final.filter((s >= lo) & (s < hi)).select("pat_id", plan, "model", "pat_age", "pat_gender")


def without_age_factors(variables: DataFrame) -> DataFrame:
    """Rows whose ``variable`` is no age and sex variable."""
    out = variables
    for p in AGE_SEX_PATTERNS:
        out = out.filter(~F.col("variable").contains(p))
    return out


def non_age_factors(variables: DataFrame, rule_vars: DataFrame) -> DataFrame:
    """Members' scoring variables other than age and sex variables (ED variables stay)."""
    return without_age_factors(member_variables(variables, rule_vars))


def top_risk_drivers(slice_members: DataFrame, non_age: DataFrame, factors_long: DataFrame,
                     labels: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` described factors most frequent among the slice's members (ties by variable)."""
    f = broadcast_if_small(factors_long.filter(F.col("metal") == "Silver").select("model", "variable"))
    rows = non_age.join(slice_members.select("pat_id"), "pat_id", "left_semi").join(f, ["model", "variable"])
    rows = rows.join(broadcast_if_small(labels.select("variable", "description")), "variable")
    counts = rows.groupBy("variable", "description").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("variable").asc()).limit(k)


def score_summary(final: DataFrame) -> DataFrame:
    """Per metal: n, min, quartiles, mean and max of the scores (exact, linear interpolation)."""
    pairs = F.array(*[F.struct(F.lit(m.capitalize()).alias("metal"), F.col(m).alias("v")) for m in METAL_COLUMNS])
    long = final.select(F.inline(pairs))
    # One pass over the scores: every statistic is read from the written (value, count) table.
    counts = value_counts(long, "metal", "v")
    n = F.sum("_cnt")
    basic = counts.groupBy("metal").agg(
        n.alias("n"), F.min("v").alias("min"), (F.sum(F.col("v") * F.col("_cnt")) / n).alias("mean"),
        F.max("v").alias("max"),
    )
    q = exact_quantiles(long, "metal", "v", [0.25, 0.5, 0.75], counts=counts)
    qw = q.groupBy("metal").agg(
        *[F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(name)
          for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    )
    metals = final.sparkSession.createDataFrame([(m.capitalize(),) for m in METAL_COLUMNS], "metal string")
    out = metals.join(basic, "metal", "left").join(qw, "metal", "left")
    return out.select(
        "metal", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "min", "q1", "median", "mean", "q3", "max"
    )


def score_histogram(final: DataFrame, plan: str = "silver") -> DataFrame:
    """Member counts per right-closed score bin; out-of-range and null scores share a null bin."""
    lo, hi = right_closed_bin(plan, HISTOGRAM_BREAKS)
    return final.groupBy(lo.alias("bin_lo"), hi.alias("bin_hi")).agg(F.count(F.lit(1)).alias("n"))


def score_levels(final: DataFrame, plan: str = "silver") -> DataFrame:
    """Each member's score with its right-closed risk level label (null at or below 1)."""
    return final.select("pat_id", plan, right_closed_label(plan, LEVEL_BREAKS).alias("level"))


def risk_driver_report(final: DataFrame, breakdown: DataFrame, labels: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` described factors that most members of each risk level have, with their share and the score they add.

    Each row of ``final`` is a member and counts at its level, null included;
    its factors are the rows of ``breakdown`` for that same row.  The factors
    of a level are counted with map-side combining, so ranking runs over one
    row per level and variable.
    """
    row = ["pat_id", "model", "pat_gender", "pat_age", "is_used"]
    levels = final.withColumn("_silver", round_decimals("silver", 4)).select(
        *row, right_closed_label("_silver", LEVEL_BREAKS).alias("level"))
    factors = without_age_factors(breakdown).select(*row, "variable", "silver")
    same = [levels[c].eqNullSafe(factors[c]) for c in row]
    mine = levels.join(factors, same).select("level", "variable", "silver").join(
        broadcast_if_small(labels.select("variable", "description")), "variable")
    counts = mine.groupBy("level", "variable", "description").agg(
        F.count(F.lit(1)).alias("members"), exact_sum("silver").alias("points"))
    order = Window.partitionBy("level").orderBy(F.col("members").desc(), "variable")
    top = counts.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= k)
    sizes = levels.groupBy("level").agg(F.count(F.lit(1)).alias("_all"))
    return top.join(sizes, top["level"].eqNullSafe(sizes["level"])).select(
        top["level"], "position", "variable", "description", "members",
        (F.col("members") / F.col("_all")).alias("share"), "points")


def scored_member_counts(final: DataFrame, cohort: DataFrame) -> DataFrame:
    """Distinct members per model in the score table, plus the cohort's count under a null model."""
    per_model = final.groupBy("model").agg(F.countDistinct("pat_id").alias("members"))
    total = cohort.agg(F.countDistinct("pat_id").alias("members")).select(
        F.lit(None).cast("string").alias("model"), "members"
    )
    return per_model.unionByName(total)
