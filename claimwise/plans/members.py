"""Member-level inputs of the risk model: coverage spans, demographics, cohort and diagnoses.

All functions take the large eligibility and claim-line DataFrames and stay
distributed; aggregations are keyed on the member id.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions.dates import age_elapsed, age_year_boundary, enrollment_variable, months_whole
from claimwise.operators.relational import broadcast_if_small

# Diagnosis columns of a claim line, filled left to right.
DIAGNOSIS_COLUMNS = ["diag_cd_1", "diag_cd_2", "diag_cd_3", "diag_cd_4", "diag_cd_5"]


@dataclass(frozen=True)
class Period:
    """The scoring period (both ends included)."""

    start: dt.date = dt.date(2021, 6, 1)
    end: dt.date = dt.date(2022, 5, 31)


DEFAULT_PERIOD = Period()


def _lit_date(d: dt.date):
    return F.lit(d.isoformat()).cast("date")


def in_period(column: str, period: Period):
    """Whether a date lies in the period, both ends included."""
    return F.col(column).between(_lit_date(period.start), _lit_date(period.end))


def eligibility_span(elig: DataFrame) -> DataFrame:
    """First coverage start and last non-null coverage end per non-null member id."""
    return (
        elig.filter(F.col("deid_mbr_id").isNotNull())
        .groupBy("deid_mbr_id")
        .agg(F.min("cov_start_dt").alias("first_start"), F.max("cov_end_dt").alias("last_end"))
    )


def member_demographics(elig: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Distinct (id, gender, birth date) as delivered, with the year-boundary report age."""
    demo = elig.select(
        F.col("deid_mbr_id").alias("pat_id"),
        F.col("mbr_gender").alias("pat_gender"),
        F.col("mbr_birth_dt").alias("pat_birth_dt"),
    ).distinct()
    return demo.withColumn("age_rpt", age_year_boundary("pat_birth_dt", period.end))


def enrollment_cohort(elig: DataFrame, period: Period = DEFAULT_PERIOD, newborns: bool = True) -> DataFrame:
    """Members enrolled for the period: continuing members plus (optionally) newborns.

    Continuing: members whose earliest coverage start is on or before the
    period start, once per demographic row, starting at that earliest start.
    Newborns: demographic rows born on or after the period start, starting at
    birth.  The branches are concatenated without removing repeats.  Report
    age counts year boundaries; ``enrol_duration`` is the number of whole
    months to the period end (not clipped to the period start); only rows
    with a positive duration are kept.  Coverage end dates are not tested.

    One grouping per member gives its earliest start and its distinct
    demographic rows (a set bounded by the member's distinct rows, combined
    map-side); each demographic row then emits its continuing and newborn
    start dates, so eligibility is shuffled once.
    """
    start = _lit_date(period.start)
    per = elig.groupBy("deid_mbr_id").agg(
        F.min("cov_start_dt").alias("_first"),
        F.collect_set(F.struct("mbr_gender", "mbr_birth_dt")).alias("_demo"),
    )
    rows = per.select(F.col("deid_mbr_id").alias("pat_id"), "_first", F.explode("_demo").alias("_d")).select(
        "pat_id", "_first", F.col("_d.mbr_gender").alias("pat_gender"), F.col("_d.mbr_birth_dt").alias("pat_birth_dt")
    )
    continuing = F.when(F.col("pat_id").isNotNull() & (F.col("_first") <= start), F.col("_first"))
    starts = [continuing]
    if newborns:
        starts.append(F.when(F.col("pat_birth_dt") >= start, F.col("pat_birth_dt")))
    cohort = rows.select(
        "pat_id", F.explode(F.filter(F.array(*starts), lambda d: d.isNotNull())).alias("cov_start_dt"),
        "pat_gender", "pat_birth_dt",
    )
    return (
        cohort.withColumn("pat_age", age_year_boundary("pat_birth_dt", period.end))
        .withColumn("enrol_duration", months_whole("cov_start_dt", period.end))
        .filter(F.col("enrol_duration") > 0)
        .select("pat_id", "cov_start_dt", "pat_gender", "pat_birth_dt", "pat_age", "enrol_duration")
    )


def enrollment_months(elig: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Whole months from each distinct span start to the period end, and the ED variable name."""
    starts = elig.filter(F.col("deid_mbr_id").isNotNull()).select("deid_mbr_id", "cov_start_dt").distinct()
    months = months_whole("cov_start_dt", period.end)
    return starts.select("deid_mbr_id", "cov_start_dt", months.alias("months")).withColumn(
        "ed_variable", enrollment_variable("months")
    )


def member_ages(elig: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Age by year boundaries, elapsed age (days / 365.2453) and its floor, at the period end."""
    rows = elig.filter(F.col("deid_mbr_id").isNotNull()).select("deid_mbr_id", "mbr_birth_dt").distinct()
    elapsed = age_elapsed("mbr_birth_dt", period.end)
    return rows.select(
        "deid_mbr_id",
        "mbr_birth_dt",
        age_year_boundary("mbr_birth_dt", period.end).alias("age_year_boundary"),
        elapsed.alias("age_elapsed"),
        F.floor(elapsed).cast("int").alias("age_whole"),
    )


def diagnoses_long(claims: DataFrame) -> DataFrame:
    """Distinct (member, diagnosis code) from the five diagnosis columns; codes as delivered."""
    codes = claims.select(
        F.col("deid_pat_id").alias("pat_id"), F.explode(F.array(*DIAGNOSIS_COLUMNS)).alias("icd10")
    )
    return codes.filter(F.col("icd10").isNotNull()).distinct()


def member_diagnoses(claims: DataFrame, cohort: DataFrame) -> DataFrame:
    """Cohort members' distinct diagnoses with the gender and age used for condition mapping.

    Each member's distinct codes are gathered into one set with map-side
    combining (a set is bounded by the code vocabulary, however many lines a
    member has), so the claim side is shuffled once, on ``pat_id``.  The
    cohort side is gathered per ``pat_id`` as well, so the join and every
    later grouping keyed on ``pat_id`` reuse that partitioning.
    """
    codes = claims.select(
        F.col("deid_pat_id").alias("pat_id"), F.explode(F.array(*DIAGNOSIS_COLUMNS)).alias("icd10")
    ).filter(F.col("icd10").isNotNull())
    code_sets = codes.groupBy("pat_id").agg(F.collect_set("icd10").alias("_codes"))
    people = cohort.groupBy("pat_id").agg(F.collect_set(F.struct("pat_gender", "pat_age")).alias("_people"))
    j = code_sets.join(people, "pat_id", "inner")
    return j.select("pat_id", F.explode("_codes").alias("icd10"), "_people").select(
        "pat_id", "icd10", F.explode("_people").alias("_p")
    ).select("pat_id", "icd10", F.col("_p.pat_gender").alias("pat_gender"), F.col("_p.pat_age").alias("pat_age"))


def member_drug_codes(claims: DataFrame) -> DataFrame:
    """Distinct (member, HCPCS code) of drug procedure lines, codes as delivered."""
    rows = claims.filter((F.col("proc_cd_type") == "HCPCS") & F.col("proc_cd").isNotNull())
    return rows.select(F.col("deid_pat_id").alias("pat_id"), F.col("proc_cd").alias("hcpcs")).distinct()


def member_rx_classes(claims: DataFrame, drug_codes: DataFrame) -> DataFrame:
    """Distinct drug classes of each member from billed HCPCS codes (exact code match)."""
    codes = member_drug_codes(claims)
    classes = broadcast_if_small(drug_codes.select("hcpcs", "rxc", "rxc_label"))
    return codes.join(classes, "hcpcs", "inner").select("pat_id", "rxc", "rxc_label").distinct()
