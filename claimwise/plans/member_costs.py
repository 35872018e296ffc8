"""What members cost beside the risk that their scores foresee: by score decile and by primary-care provider."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions.numbers import exact_sum, round_decimals
from claimwise.operators.windows import row_numbers
from claimwise.plans.claims import CHOSEN_SPECIALTIES
from claimwise.plans.members import DEFAULT_PERIOD, Period, in_period

# Groups of members by score within each model.
SCORE_GROUPS = 10


def paid_medical_costs(period_claims: DataFrame) -> DataFrame:
    """Allowed amount per member over the paid medical lines of ``claims_period_extract``; lines without one add 0."""
    paid = period_claims.filter((F.col("clm_coverage_type") == "MED") & (F.col("clm_status") == "P"))
    return paid.groupBy(F.col("deid_pat_id").alias("pat_id")).agg(exact_sum("allowed_charge_amt_src").alias("_cost"))


def scored_costs(final: DataFrame, period_claims: DataFrame) -> DataFrame:
    """Each scored member's model, Silver score (4 decimals) and paid medical cost (0 without paid lines)."""
    scored = final.filter(F.col("pat_id").isNotNull() & F.col("silver").isNotNull())
    j = scored.join(paid_medical_costs(period_claims), "pat_id", "left")
    return j.select("pat_id", "model", round_decimals("silver", 4).alias("score"),
                    F.coalesce("_cost", F.lit(0.0)).alias("cost"))


def equal_group(row_no, rows, groups: int):
    """Number (from 1) of the consecutive group that row ``row_no`` of ``rows`` falls in.

    Group sizes differ by at most one, larger groups first; with fewer rows
    than groups each row is a group.
    """
    row, n = F.col(row_no) - 1, F.col(rows)
    size, longer = F.floor(n / groups), n % groups
    head = longer * (size + 1)
    return F.when(row < head, F.floor(row / (size + 1)) + 1).otherwise(
        longer + F.floor((row - head) / F.greatest(size, F.lit(1))) + 1).cast("int")


def score_cost_fit(members: DataFrame, groups: int = SCORE_GROUPS) -> DataFrame:
    """Mean score, mean cost and predictive ratio of each score group within each model.

    ``members`` is the output of ``scored_costs``.  A ratio above 1 says that
    scores foresee more of the model's cost than the group really has.
    Members are numbered by score across many tasks, so a model that holds
    most members is no bottleneck; the groups' sums combine map-side.
    """
    ranked = row_numbers(members, ["model"], ["score", "pat_id"])
    sums = ranked.groupBy("model", equal_group("row_no", "group_rows", groups).alias("decile")).agg(
        F.count(F.lit(1)).alias("members"), exact_sum("score").alias("_score"), exact_sum("cost").alias("_cost"))
    # A few rows per model: these are small whatever the number of members.
    model = sums.groupBy("model").agg(F.sum("_score").alias("_all_score"), F.sum("_cost").alias("_all_cost"))
    share = F.try_divide("_score", "_all_score")
    return sums.join(model, "model").select(
        "model", "decile", "members", (F.col("_score") / F.col("members")).alias("mean_score"),
        (F.col("_cost") / F.col("members")).alias("mean_cost"),
        F.try_divide(share, F.try_divide("_cost", "_all_cost")).alias("predictive_ratio"),
    )


def primary_providers(scan: DataFrame, specialties: Sequence[str] = CHOSEN_SPECIALTIES,
                      period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The primary-care provider of each member: the one with most of the member's claims, then the smallest number.

    Only lines of the given rendering specialties in the period count.
    """
    visits = scan.filter(F.col("rend_cms_spec_cd_desc").isin(list(specialties)) & in_period("srv_start_dt", period))
    claims = visits.groupBy(F.col("deid_pat_id").alias("pat_id"), "rend_npi").agg(
        F.countDistinct("deid_clm_id").alias("_claims"))
    return claims.groupBy("pat_id").agg(
        F.max_by("rend_npi", F.struct("_claims", -F.col("rend_npi"))).alias("rend_npi"))


def provider_cost_per_risk(members: DataFrame, providers: DataFrame) -> DataFrame:
    """Members, score, cost and cost per unit of risk of each primary-care provider, beside that of all.

    ``members`` is the output of ``scored_costs``, ``providers`` of
    ``primary_providers``.  A member's whole cost counts for its provider,
    whoever rendered the service; ``relative`` above 1 means dearer than the
    members' risk explains.
    """
    sums = members.join(providers, "pat_id").groupBy("rend_npi").agg(
        F.count(F.lit(1)).alias("members"), exact_sum("score").alias("score"), exact_sum("cost").alias("cost"))
    overall = sums.agg(F.try_divide(exact_sum("cost"), exact_sum("score")).alias("_overall"))
    per_risk = F.try_divide("cost", "score")
    # One row with the ratio over all members goes to every provider.
    return sums.crossJoin(F.broadcast(overall)).select(
        "rend_npi", "members", "score", "cost", per_risk.alias("cost_per_risk"),
        F.try_divide(per_risk, F.col("_overall")).alias("relative"),
    )
