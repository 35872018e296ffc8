"""Risk scores with drug classes: the coefficients of the drug classes billed for a member join the score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions.numbers import exact_sum, round_decimals
from claimwise.operators.relational import broadcast_if_small
from claimwise.plans.scoring import METAL_COLUMNS

# Prefix of a drug-class variable name, e.g. RXC_05.
RXC_PREFIX = "RXC_"


def drug_breakdown(final: DataFrame, classes: DataFrame, drug_factors: DataFrame) -> DataFrame:
    """The five metal-level coefficients of every drug class that counts for a scored member.

    ``classes`` has (pat_id, rxc), ``drug_factors`` the layout of
    ``factors_wide``.  A class counts once, however many codes billed it, and
    only if it has a coefficient row for the member's model and use flag.
    """
    variables = classes.select("pat_id", F.concat(F.lit(RXC_PREFIX), F.col("rxc")).alias("variable")).distinct()
    j = final.select("pat_id", "model", "is_used").join(variables, "pat_id")
    return j.join(broadcast_if_small(drug_factors), ["model", "is_used", "variable"]).select(
        "pat_id", "model", "is_used", "variable", *METAL_COLUMNS)


def scores_with_drugs(final: DataFrame, breakdown: DataFrame) -> DataFrame:
    """``final`` with the coefficients of ``drug_breakdown`` added, and the list of drug variables that count.

    Nulls are skipped on both sides; a score stays null if there is nothing to
    add up.  Members without a counting class keep their score.
    """
    # At most one row per drug class: the list is bounded by the classes, not by the claims.
    drugs = breakdown.groupBy("pat_id").agg(
        F.sort_array(F.collect_list("variable")).alias("rx_variables"),
        *[exact_sum(m).alias(f"_{m}") for m in METAL_COLUMNS],
    )

    def total(metal: str):
        own, added = F.col(metal), F.col(f"_{metal}")
        both = F.coalesce(own, F.lit(0.0)) + F.coalesce(added, F.lit(0.0))
        return round_decimals(F.when(own.isNotNull() | added.isNotNull(), both), 4).alias(metal)

    none = F.array().cast("array<string>")
    return final.join(drugs, "pat_id", "left").select(
        "pat_id", "model", "pat_gender", "pat_age", "is_used", F.coalesce("rx_variables", none).alias("rx_variables"),
        *[total(m) for m in METAL_COLUMNS],
    )
