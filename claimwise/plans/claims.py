"""Claim-line intake, quality checks and descriptive claim reports.

The claims feed delivers lines in arrival order with exact re-sends and
corrections (same claim and line, later ``loaded_at``).  Latest-version
selection uses ``max_by`` aggregates that combine partially before the
shuffle; membership checks against eligibility use size-checked broadcasts
with a shuffle-join fallback.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.numbers import exact_mean, round_decimals
from claimwise.operators.relational import broadcast_if_small, grouped_counts, null_profile, top_n_with_ties
from claimwise.operators.sampling import cluster_sample
from claimwise.operators.windows import latest_per_key, version_numbers
from claimwise.plans.members import DEFAULT_PERIOD, Period

LINE_KEY = ["deid_clm_id", "clm_line_no"]
# Filters of the paid medical professional claim lines used by procedure grouping.
PAID_MEDICAL = {"clm_coverage_type": "MED", "clm_status": "P", "clm_type": "HC"}
# Columns of the scanned paid medical claim lines, in output order.
SCAN_COLUMNS = [
    "deid_clm_id", "clm_line_no", "deid_pat_id", "rend_npi", "rend_taxonomy_cd_desc", "rend_cms_spec_cd_desc",
    "place_of_srv_cd", "place_of_srv_cd_desc", "proc_cd_type", "proc_cd", "proc_cd_desc",
    "allowed_charge_amt_src", "total_charge_amt", "srv_start_dt", "srv_end_dt",
]
# Places of service chosen for the office-visit analyses (a parameter).
CHOSEN_PLACES = ["11", "22", "23"]
# Rendering specialties chosen for primary-care analyses (a parameter).
CHOSEN_SPECIALTIES = ["Family practice", "Internal medicine", "Pediatric medicine", "Nurse practitioner"]


def paid_medical_lines(claims: DataFrame, filters: dict[str, str] = PAID_MEDICAL) -> DataFrame:
    """Claim lines meeting the exact filters and having a rendering provider (filters push into the scan)."""
    cond = F.col("rend_npi").isNotNull()
    for c, v in filters.items():
        cond = cond & (F.col(c) == v)
    return claims.filter(cond)


def scan_paid_medical_claims(claims: DataFrame, columns: Sequence[str] = SCAN_COLUMNS,
                             filters: dict[str, str] = PAID_MEDICAL) -> DataFrame:
    """Distinct projection of paid medical professional lines with a rendering provider."""
    return paid_medical_lines(claims, filters).select(*columns).distinct()


def groupable_lines(scan: DataFrame) -> DataFrame:
    """Scanned lines with a procedure code that is not an internal ``$`` code."""
    return scan.filter(F.col("proc_cd").isNotNull() & ~F.col("proc_cd").startswith("$"))


def excluded_code_totals(scan: DataFrame) -> DataFrame:
    """Lines, claims and allowed amount of scanned lines with an internal or missing code."""
    reason = F.when(F.col("proc_cd").isNull(), "missing_code").when(F.col("proc_cd").startswith("$"), "internal_code")
    rows = scan.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return rows.groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("deid_clm_id").alias("claims"),
        round_decimals(F.sum("allowed_charge_amt_src"), 2).alias("allowed"),
    )


def cost_stats(scan: DataFrame) -> DataFrame:
    """Lines and mean/min/max allowed amount (2 decimals) per procedure code."""
    a = F.col("allowed_charge_amt_src")
    return groupable_lines(scan).groupBy("proc_cd").agg(
        F.count(F.lit(1)).alias("n"),
        exact_mean(a, 2).alias("mean_allowed"),
        round_decimals(F.min(a), 2).alias("min_allowed"),
        round_decimals(F.max(a), 2).alias("max_allowed"),
    )


def procedure_place_counts(scan: DataFrame) -> DataFrame:
    """Lines per (procedure code, place of service); nulls are values."""
    return grouped_counts(scan, ["proc_cd", "place_of_srv_cd"])


def place_of_service_candidates(scan: DataFrame, n: int = 20, chosen: Sequence[str] = CHOSEN_PLACES) -> DataFrame:
    """The ``n`` most used places of service (ties at the cut kept), flagged when chosen."""
    counts = grouped_counts(scan.filter(F.col("place_of_srv_cd").isNotNull()),
                            ["place_of_srv_cd", "place_of_srv_cd_desc"])
    top = top_n_with_ties(counts, "n", n)
    return top.withColumn("use", F.when(F.col("place_of_srv_cd").isin(list(chosen)), 1).otherwise(0))


def specialty_picklist(scan: DataFrame, chosen: Sequence[str] = CHOSEN_SPECIALTIES) -> DataFrame:
    """Distinct rendering specialties with line counts, marked when on the chosen list."""
    counts = grouped_counts(scan, ["rend_cms_spec_cd_desc"])
    picked = F.coalesce(F.col("rend_cms_spec_cd_desc").isin(list(chosen)), F.lit(False))
    return counts.withColumn("picked", picked)


def picked_specialty_claims(scan: DataFrame, chosen: Sequence[str] = CHOSEN_SPECIALTIES) -> DataFrame:
    """Scanned lines of the chosen specialties only (the short list is applied as a literal set)."""
    rows = scan.filter(F.col("rend_cms_spec_cd_desc").isin(list(chosen)))
    return rows.select("deid_clm_id", "clm_line_no", "rend_npi", "rend_cms_spec_cd_desc", "place_of_srv_cd",
                       "proc_cd", "allowed_charge_amt_src")


def claim_flags(scan: DataFrame) -> DataFrame:
    """0/1 flags: provider has a taxonomy text; procedure text mentions a fee (any case)."""
    has_tax = F.when(F.col("rend_taxonomy_cd_desc").isNull(), 0).otherwise(1)
    is_fee = F.when(F.coalesce(F.lower("proc_cd_desc").contains("fee"), F.lit(False)), 1).otherwise(0)
    return scan.select("deid_clm_id", "clm_line_no", "proc_cd", has_tax.alias("has_tax_cd"), is_fee.alias("is_fee"))


def duplicate_claim_lines(claims: DataFrame) -> DataFrame:
    """Claim lines delivered more than once, with row and distinct load-time counts."""
    return claims.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("loaded_at").alias("versions")
    ).filter(F.col("n") > 1)


def claim_line_versions(claims: DataFrame) -> DataFrame:
    """Every delivered row numbered 1..n per claim line in arrival order, latest marked."""
    v = version_numbers(claims.select(*LINE_KEY, "loaded_at"), LINE_KEY, "loaded_at")
    return v.select(*LINE_KEY, "version", "loaded_at", "is_latest")


def latest_versions(claims: DataFrame) -> DataFrame:
    """The latest delivered version (greatest ``loaded_at``) of every claim line."""
    return latest_per_key(claims, LINE_KEY, "loaded_at")


# Columns of the period claims table.
PERIOD_COLUMNS = [
    "deid_clm_id", "clm_line_no", "deid_pat_id", "pat_birth_dt", "clm_type", "clm_status", "clm_coverage_type",
    "rend_npi", "proc_cd_type", "proc_cd", "allowed_charge_amt_src", "srv_start_dt",
    "diag_cd_1", "diag_cd_2", "diag_cd_3", "diag_cd_4", "diag_cd_5", "loaded_at",
]


def claims_period_extract(claims: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Latest version of every claim line, kept when its service starts in the period.

    The version is chosen first: a line whose latest version lies outside the
    period is dropped even if an older version lies inside.
    """
    latest = latest_versions(claims.select(*PERIOD_COLUMNS))
    start = F.lit(period.start.isoformat()).cast("date")
    end = F.lit(period.end.isoformat()).cast("date")
    return latest.filter((F.col("srv_start_dt") >= start) & (F.col("srv_start_dt") <= end))


# Intake rules of claim lines, by name.
INTAKE_RULES = ["bad_amount", "end_before_start", "missing_procedure", "missing_provider", "unknown_member"]


def unknown_members(claims: DataFrame, elig: DataFrame) -> DataFrame:
    """Distinct member ids of the claims that match no non-null eligibility id, marked ``_unknown``.

    In a healthy feed this list is small, whatever the size of the claims;
    callers write it once and test every line against it with a broadcast
    join (after a size check; a shuffle join otherwise).
    """
    ids = elig.filter(F.col("deid_mbr_id").isNotNull()).select(F.col("deid_mbr_id").alias("deid_pat_id")).distinct()
    claim_ids = claims.select("deid_pat_id").distinct()
    return claim_ids.join(ids, "deid_pat_id", "left_anti").withColumn("_unknown", F.lit(True))


def claim_intake_checks(claims: DataFrame, unknown: DataFrame) -> DataFrame:
    """Every claim line with ``reasons``: the sorted names of the intake rules it breaks.

    ``unknown`` is the output of ``unknown_members``.
    """
    marked = claims.join(broadcast_if_small(unknown), "deid_pat_id", "left")
    checks = {
        "missing_procedure": F.col("proc_cd").isNull() | (F.trim("proc_cd") == ""),
        "missing_provider": F.col("rend_npi").isNull(),
        "end_before_start": F.coalesce(F.col("srv_end_dt") < F.col("srv_start_dt"), F.lit(False)),
        "bad_amount": F.col("allowed_charge_amt_src").isNull() | (F.col("allowed_charge_amt_src") < 0),
        "unknown_member": F.coalesce(F.col("_unknown"), F.lit(False)),
    }
    flags = F.array(*[F.when(checks[name], F.lit(name)) for name in sorted(INTAKE_RULES)])
    reasons = F.filter(flags, lambda x: x.isNotNull())
    return marked.withColumn("reasons", reasons).drop("_unknown").select(*claims.columns, "reasons")


def claims_intake_quarantine(checked: DataFrame) -> DataFrame:
    """Lines breaking at least one intake rule: key, load time and the broken rules."""
    return checked.filter(F.size("reasons") > 0).select(*LINE_KEY, "loaded_at", "reasons")


def valid_claim_lines(checked: DataFrame) -> DataFrame:
    """Lines breaking no intake rule, with their columns unchanged."""
    return checked.filter(F.size("reasons") == 0).drop("reasons")


def eligibility_checks(elig: DataFrame) -> DataFrame:
    """Eligibility rows with the standardised gender and ``reason`` (null when valid)."""
    g = F.upper(F.trim("mbr_gender"))
    reason = (
        F.when(F.col("deid_mbr_id").isNull(), "missing_member_id")
        .when(F.col("cov_end_dt") < F.col("cov_start_dt"), "end_before_start")
        .when(~F.coalesce(g.isin("F", "M"), F.lit(False)), "unknown_gender")
    )
    return elig.withColumn("std_gender", g).withColumn("reason", reason)


def clean_eligibility(checked: DataFrame) -> DataFrame:
    """Distinct valid spans with gender standardised to F or M."""
    return checked.filter(F.col("reason").isNull()).select(
        "deid_mbr_id", F.col("std_gender").alias("mbr_gender"), "mbr_birth_dt", "cov_start_dt", "cov_end_dt"
    ).distinct()


def eligibility_quarantine(checked: DataFrame) -> DataFrame:
    """Invalid eligibility rows as delivered, with the first rule they fail."""
    return checked.filter(F.col("reason").isNotNull()).drop("std_gender")


def input_null_profile(claims: DataFrame, elig: DataFrame) -> DataFrame:
    """Null counts of every column of the claim lines and eligibility tables."""
    return null_profile(claims, "claim_lines").unionByName(null_profile(elig, "eligibility"))


def claim_sample(claims: DataFrame, p: float = 0.01, seed: int = 0) -> DataFrame:
    """Every line of a repeatable pseudo-random share ``p`` of the claims."""
    return cluster_sample(claims, "deid_clm_id", p, seed).select("deid_clm_id", "clm_line_no", "loaded_at")


def icd_descriptions(icd: DataFrame) -> DataFrame:
    """Distinct (code, text) pairs with the number of distinct texts of the code."""
    pairs = icd.select(F.col("code").alias("icd10"), "short_desc").distinct()
    n = pairs.groupBy("icd10").agg(F.count(F.lit(1)).alias("n_texts"))
    return pairs.join(n, "icd10").select("icd10", "short_desc", "n_texts")


def claims_run_out(claims: DataFrame) -> DataFrame:
    """Claim-line completeness by service month: lines first arriving a given number of months later.

    Each claim line counts once, at its first arrival (smallest
    ``loaded_at``) with the service start of that first version.  The lag is
    the number of calendar months from the service month to the arrival
    month (of the load time in UTC, whatever the session's time zone).  ``cumulative_share`` is the share of the service month's lines
    that had arrived by that lag: the run-out curve that says when a period's
    claims are complete enough to score.  First versions are found with an
    aggregate that combines map-side, and the curve window runs over the
    small (month, lag) table only.
    """
    first = claims.groupBy(*LINE_KEY).agg(
        F.min_by(F.struct("srv_start_dt", "loaded_at"), F.col("loaded_at")).alias("_f")
    )
    service = F.trunc(F.col("_f.srv_start_dt"), "month")
    arrival = F.trunc(F.to_date(F.to_utc_timestamp("_f.loaded_at", F.current_timezone())), "month")
    lag = ((F.year(arrival) - F.year(service)) * 12 + F.month(arrival) - F.month(service)).cast("int")
    counts = first.groupBy(service.alias("srv_month"), lag.alias("lag_months")).agg(F.count(F.lit(1)).alias("lines"))
    month = Window.partitionBy("srv_month")
    running = month.orderBy("lag_months").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select(
        "srv_month", "lag_months", "lines",
        (F.sum("lines").over(running) / F.sum("lines").over(month)).alias("cumulative_share"),
    )
