"""How members' risk moves from one scoring period to the next: score changes and conditions no longer coded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions.numbers import round_decimals
from claimwise.operators.relational import broadcast_if_small
from claimwise.plans.members import DIAGNOSIS_COLUMNS, Period


def calendar_year(year: int) -> Period:
    """The scoring period from January to December of ``year``."""
    return Period(dt.date(year, 1, 1), dt.date(year, 12, 31))


def score_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Model and Silver score of every member in two score tables, and the change between them.

    Both tables have one row per member.  A member scored in only one of them
    has nulls for the other and no change; rows without a member id are left out.
    """
    def side(final: DataFrame, name: str) -> DataFrame:
        return final.filter(F.col("pat_id").isNotNull()).select(
            "pat_id", F.col("model").alias(f"model_{name}"), F.col("silver").alias(f"silver_{name}"))

    j = side(before, "before").join(side(after, "after"), "pat_id", "full")
    return j.select(
        "pat_id", "model_before", round_decimals("silver_before", 4).alias("silver_before"),
        "model_after", round_decimals("silver_after", 4).alias("silver_after"),
        round_decimals(F.col("silver_after") - F.col("silver_before"), 4).alias("change"),
    )


def still_covered(assigned: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Per member, the categories that count as coded: those assigned and all that these suppress."""
    own = assigned.select("pat_id", "hcc").distinct()
    below = own.join(broadcast_if_small(hierarchy), "hcc").select("pat_id", F.col("set_zero").alias("hcc"))
    return own.unionByName(below)


def last_coded(gaps: DataFrame, matches: DataFrame, claims: DataFrame) -> DataFrame:
    """Latest service date on which a diagnosis gave the member each category of ``gaps`` (pat_id, hcc).

    ``matches`` tells which codes gave a member a category
    (``scoring.category_matches``); ``claims`` are the lines they came from.
    Each member's codes are reduced to their latest date with map-side
    combining before the join, so a member with very many lines is one row
    per code there.
    """
    codes = gaps.join(matches.select("pat_id", "hcc", "icd10").distinct(), ["pat_id", "hcc"])
    dates = claims.select(
        F.col("deid_pat_id").alias("pat_id"), "srv_start_dt", F.explode(F.array(*DIAGNOSIS_COLUMNS)).alias("icd10")
    ).filter(F.col("icd10").isNotNull()).groupBy("pat_id", "icd10").agg(F.max("srv_start_dt").alias("_date"))
    return codes.join(dates, ["pat_id", "icd10"]).groupBy("pat_id", "hcc").agg(F.max("_date").alias("last_seen"))


def condition_gaps(held_before: DataFrame, matches_before: DataFrame, claims_before: DataFrame,
                   cohort: DataFrame, assigned: DataFrame, final: DataFrame,
                   hierarchy: DataFrame, wide_factors: DataFrame) -> DataFrame:
    """Categories that members held in the period before and that nothing coded in this period covers.

    Only members of this period's ``cohort`` count.  A category is covered if
    this period's diagnoses give it or a more severe one that suppresses it.
    ``silver`` is what the category adds to a score under the member's model
    of this period: the score at stake while the condition stays uncoded.
    """
    held = held_before.select("pat_id", "hcc").distinct()
    gaps = held.join(cohort.select("pat_id"), "pat_id", "left_semi").join(
        still_covered(assigned, hierarchy), ["pat_id", "hcc"], "left_anti")
    stake = wide_factors.filter(F.col("is_used") == "Y").select("model", F.col("variable").alias("hcc"), "silver")
    return (
        last_coded(gaps, matches_before, claims_before)
        .join(final.select("pat_id", "model"), "pat_id", "left")
        .join(broadcast_if_small(stake), ["model", "hcc"], "left")
        .select("pat_id", "hcc", "last_seen", "silver")
    )
