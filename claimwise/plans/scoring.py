"""Member risk scoring: condition categories, hierarchy, bands, rules, coefficients, scores.

The chain is one lazy plan.  Model tables are broadcast (after a size
check); member data stays distributed and every shuffle is keyed on the
member.  Rules are applied as an ordered fold over each member's flag set,
so no wide one-column-per-category table is built for scoring.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions.codes import sex_letter
from claimwise.functions.conditions import (
    age_meets_parsed,
    band_upper_text,
    is_range_band,
    null_or_equal,
    parse_age_condition,
)
from claimwise.functions.dates import age_elapsed
from claimwise.functions.numbers import exact_sum
from claimwise.operators.ranges import step_lookup
from claimwise.operators.relational import broadcast_if_small, first_per_key
from claimwise.operators.rules import apply_ordered_rules
from claimwise.plans import members as mem
from claimwise.plans import model_tables as mt
from claimwise.sources.writers import job_folder, write_table

METAL_COLUMNS = ["platinum", "gold", "silver", "bronze", "catastrophic"]
MEMBER_KEY = ["pat_id", "pat_age", "pat_gender"]


def _member_sex():
    return sex_letter("pat_gender", trim=True)


def _same_member(left: DataFrame, right: DataFrame, cols=MEMBER_KEY):
    """Join condition on member columns; null genders compare equal to each other."""
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def category_matches(member_diags: DataFrame, hcc_map: DataFrame, enforce_age: bool = True) -> DataFrame:
    """Members' diagnoses with each condition category whose sex (and age) conditions the member meets.

    ``hcc_map`` is the output of ``build_hcc_map``; the join is on the exact
    code text.  Member sex is the trimmed, upper-cased first letter of the
    gender.  ``enforce_age=False`` skips the age test and can only add rows.
    """
    # Age conditions are parsed once on the (small) map, not on every member row.
    parsed = hcc_map.withColumn("_age_cond", parse_age_condition("age_cond")).withColumn(
        "_age_split", parse_age_condition("age_split")
    )
    m = broadcast_if_small(parsed)
    j = member_diags.join(m, "icd10", "inner")
    sex = _member_sex()
    keep = null_or_equal("sex_cond", sex) & null_or_equal("sex_split", sex)
    if enforce_age:
        keep = keep & age_meets_parsed("pat_age", "_age_cond") & age_meets_parsed("pat_age", "_age_split")
    return j.filter(keep).select("pat_id", "pat_age", "pat_gender", "icd10", "hcc")


def assign_hcc(member_diags: DataFrame, hcc_map: DataFrame, enforce_age: bool = True) -> DataFrame:
    """Distinct condition categories of each member row, from its diagnoses (see ``category_matches``)."""
    return category_matches(member_diags, hcc_map, enforce_age).select(*MEMBER_KEY, "hcc").distinct()


def sex_condition_audit(member_diags: DataFrame, hcc_map: DataFrame) -> DataFrame:
    """Count of diagnosis-to-category matches passing or failing the sex condition."""
    j = member_diags.join(broadcast_if_small(hcc_map), "icd10", "inner")
    outcome = F.when(null_or_equal("sex_cond", _member_sex()), "pass").otherwise("fail")
    return j.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))


def apply_hierarchy(assigned: DataFrame, pairs: DataFrame) -> DataFrame:
    """Drop categories that a category held by the same member suppresses.

    Each member's categories are gathered into one set together with the
    union of what its categories suppress (the hierarchy, one suppression
    list per head category, is broadcast); the held set is the difference.
    Suppression is thus judged on the member's categories before any
    removal, and applying it twice gives the same result.  One grouping on
    the member, no join back: when ``assigned`` is partitioned by
    ``pat_id`` no shuffle is needed at all.  A member's set is bounded by
    the number of categories, however many claims the member has.
    """
    heads = pairs.groupBy("hcc").agg(F.collect_set("set_zero").alias("_suppresses"))
    rows = assigned.join(broadcast_if_small(heads), "hcc", "left")
    sets = rows.groupBy(*MEMBER_KEY).agg(
        F.collect_set("hcc").alias("_all"), F.flatten(F.collect_list("_suppresses")).alias("_sup")
    )
    return sets.select(*MEMBER_KEY, F.explode(F.array_except("_all", "_sup")).alias("hcc"))


def _band_condition(cohort: DataFrame, bands: DataFrame):
    return (
        (cohort["_sex"] == bands["sex"])
        & (cohort["pat_age"] >= bands["age_lo"])
        & (bands["age_hi"].isNull() | (cohort["pat_age"] <= bands["age_hi"]))
    )


def age_sex_variables(cohort: DataFrame, bands: DataFrame) -> DataFrame:
    """Band variable and enrollment-duration variable (value 1) of every banded cohort row.

    ``bands`` is the output of ``build_age_bands``; a cohort row without a band
    gives no rows.
    """
    c = cohort.withColumn("_sex", _member_sex())
    b = broadcast_if_small(bands)
    j = c.join(b, _band_condition(c, b), "inner")
    ed = F.concat(F.lit("ED_"), F.least(F.col("enrol_duration"), F.lit(12)).cast("string"))
    return (
        j.select("pat_id", "model", "pat_gender", "pat_age", F.explode(F.array(b["variable"], ed)).alias("variable"))
        .withColumn("value", F.lit(1))
        .distinct()
    )


def unbanded_members(cohort: DataFrame, bands: DataFrame) -> DataFrame:
    """Cohort rows that get no age/sex band (and so no score), for audit."""
    c = cohort.withColumn("_sex", _member_sex())
    b = broadcast_if_small(bands)
    return c.join(b, _band_condition(c, b), "left_anti").select("pat_id", "pat_gender", "pat_age").distinct()


def apply_rules(variables: DataFrame, held: DataFrame, rules: DataFrame) -> DataFrame:
    """Final variable set of every (member, model) after the model's ordered rules.

    ``variables`` gives each member's model (``age_sex_variables``); ``held``
    gives the categories after the hierarchy; ``rules`` is ``normalize_rules``
    output (unparsed rules are skipped).  Members with no categories give no rows.
    """
    people = variables.select("pat_id", "model").distinct()
    flags = held.groupBy("pat_id").agg(F.collect_set("hcc").alias("flags"))
    m = people.join(flags, "pat_id", "inner")
    folded = apply_ordered_rules(m, rules.filter(F.col("parsed")))
    # A plain explode would add a filter on the size of the folded set, and so run the fold again.
    each = folded.select("pat_id", "model", F.explode_outer("flags").alias("variable"))
    return each.filter(F.col("variable").isNotNull()).distinct()


def member_variables(variables: DataFrame, rule_vars: DataFrame) -> DataFrame:
    """All scoring variables of each member row: band, enrollment and rule output, distinct.

    A member row is (pat_id, model, pat_gender, pat_age) of ``variables``;
    it gets the rule variables of its (pat_id, model).  Both sides are
    gathered per member first (sets bounded by the model's variables) and
    joined on ``pat_id`` alone, so data partitioned by ``pat_id`` is not
    shuffled again, and the union is a set union of arrays.
    """
    rows = variables.groupBy("pat_id", "model", "pat_gender", "pat_age").agg(
        F.collect_set("variable").alias("_own")
    )
    from_rules = rule_vars.groupBy("pat_id").agg(F.collect_list(F.struct("model", "variable")).alias("_rv"))
    j = rows.join(from_rules, "pat_id", "left")
    mine = F.transform(
        F.filter(F.coalesce(F.col("_rv"), F.array().cast(from_rules.schema["_rv"].dataType)),
                 lambda r: r["model"] == F.col("model")),
        lambda r: r["variable"],
    )
    return j.select(
        "pat_id", "model", "pat_gender", "pat_age", F.explode(F.array_union("_own", mine)).alias("variable")
    )


def score_breakdown(variables: DataFrame, rule_vars: DataFrame, wide_factors: DataFrame) -> DataFrame:
    """Per member and variable, the five metal-level coefficients (weight 1 per variable)."""
    v = member_variables(variables, rule_vars)
    f = broadcast_if_small(wide_factors)
    j = v.join(f, ["variable", "model"], "inner")
    return j.select("pat_id", "model", "pat_gender", "pat_age", "is_used", "variable", *METAL_COLUMNS)


def risk_scores(breakdown: DataFrame) -> DataFrame:
    """Sum of coefficients per member, model, gender, age and use flag for each metal."""
    keys = ["pat_id", "model", "pat_gender", "pat_age", "is_used"]
    return breakdown.groupBy(*keys).agg(*[exact_sum(c).alias(c) for c in METAL_COLUMNS])


def one_row_per_member(scores: DataFrame) -> DataFrame:
    """One score row per member: first by model, use flag, age, gender (nulls last)."""
    order = [F.col(c).asc_nulls_last() for c in ("model", "is_used", "pat_age", "pat_gender")]
    return first_per_key(scores, ["pat_id"], order)


def hcc_prevalence(assigned: DataFrame, held: DataFrame) -> DataFrame:
    """Distinct members per category after the hierarchy, and before it.

    Every held row is an assigned row, so one pass suffices: the (category,
    member) pairs of both inputs are grouped once, marked when held, and
    counted per category.  The pairs are spread by member, so a category
    that most members hold causes no skew.
    """
    pairs = assigned.select("hcc", "pat_id", F.lit(0).alias("_held")).unionByName(
        held.select("hcc", "pat_id", F.lit(1).alias("_held"))
    )
    per = pairs.groupBy("hcc", "pat_id").agg(F.max("_held").alias("_held"))
    return per.groupBy("hcc").agg(
        F.sum("_held").cast("long").alias("members"), F.count(F.lit(1)).alias("before")
    )


def member_hcc_matrix(cohort: DataFrame, assigned: DataFrame, bands: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Wide member table: age, gender, band, model and one count column per category of ``vocabulary``.

    ``vocabulary`` is the full list of categories of the map (a fixed list),
    so categories nobody holds still get a zero column and no extra pass is
    needed to find the pivot values.
    """
    people = cohort.select(*MEMBER_KEY, "enrol_duration").withColumn("_sex", _member_sex())
    b = broadcast_if_small(bands)
    banded = people.join(b, _band_condition(people, b), "left").select(
        *[people[c] for c in MEMBER_KEY], b["variable"].alias("age_band"), b["model"]
    ).distinct()
    counts = assigned.groupBy(*MEMBER_KEY).pivot("hcc", vocabulary).agg(F.count(F.lit(1)))
    j = banded.join(counts, _same_member(banded, counts), "left").select(
        *[banded[c] for c in MEMBER_KEY], "age_band", "model", *[counts[v] for v in vocabulary]
    )
    return j.fillna(0, subset=vocabulary)


def demographic_risk(elig: DataFrame, bands: DataFrame, wide_factors: DataFrame,
                     period: mem.Period = mem.DEFAULT_PERIOD) -> DataFrame:
    """Age/sex-only risk: Silver coefficient of the band found by step lookup on elapsed age."""
    people = (
        elig.filter(F.col("deid_mbr_id").isNotNull() & F.col("mbr_birth_dt").isNotNull())
        .select(
            F.col("deid_mbr_id").alias("pat_id"),
            F.col("mbr_gender").alias("pat_gender"),
            F.col("mbr_birth_dt").alias("pat_birth_dt"),
        )
        .distinct()
        .withColumn("age", age_elapsed("pat_birth_dt", period.end))
    )
    labels = bands.filter(is_range_band("variable")).select(
        "age_lo", band_upper_text("variable").alias("upper")
    ).distinct()
    found = step_lookup(people, "age", labels.select("age_lo"), "age_lo")
    found = found.join(broadcast_if_small(labels), "age_lo", "inner")
    variable = F.concat(_member_sex(), F.lit("AGE_LAST_"), F.col("age_lo").cast("string"), F.lit("_"), F.col("upper"))
    found = found.withColumn("variable", variable).filter(F.col("variable").isNotNull())
    f = broadcast_if_small(wide_factors.filter(F.col("is_used") == "Y"))
    return found.join(f, "variable", "inner").select(
        "pat_id", "pat_gender", "pat_birth_dt", "age", "variable", "model", F.col("silver").alias("risk")
    )


@dataclass
class ScoringModel:
    """Scoring tables built from the model spreadsheet tables."""

    hcc_map: DataFrame
    hierarchy: DataFrame
    bands: DataFrame
    rules: DataFrame
    factors_long: DataFrame
    factors_wide: DataFrame

    @classmethod
    def from_sheets(cls, hcc_map, hcc_hierarchy, age_sex_bands, model_formulas, model_factors) -> "ScoringModel":
        return cls(
            hcc_map=mt.build_hcc_map(hcc_map),
            hierarchy=mt.build_hierarchy(hcc_hierarchy),
            bands=mt.build_age_bands(age_sex_bands),
            rules=mt.normalize_rules(model_formulas),
            factors_long=mt.build_factors_long(model_factors),
            factors_wide=mt.factors_wide(model_factors),
        )


class ScoringRun:
    """The stages of one scoring run, each built once, on first use.

    Stages that several later stages read (the cohort and the condition
    categories) are written as Parquet tables in a new folder below the
    shared checkpoint folder when ``materialize`` is set: their lineage is
    cut, they are computed once instead of once per reader, and a lost
    executor re-reads the files rather than recomputing the chain.  All
    other stages stay lazy.  Member-level stages start from data
    hash-partitioned by ``pat_id``; every later grouping and join is keyed
    on ``pat_id`` plus other columns, so they reuse that partitioning
    instead of shuffling again.
    """

    def __init__(self, claims: DataFrame, elig: DataFrame, model: ScoringModel,
                 period: mem.Period = mem.DEFAULT_PERIOD, enforce_age: bool = True,
                 use_hierarchy: bool = True, materialize: bool = True):
        self._claims = claims
        self._elig = elig
        self._model = model
        self._period = period
        self._enforce_age = enforce_age
        self._use_hierarchy = use_hierarchy
        self._materialize = materialize

    @cached_property
    def _work_dir(self) -> str:
        return job_folder(self._claims.sparkSession, "scoring_run")

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        if not self._materialize:
            return df
        return write_table(df, os.path.join(self._work_dir, name))

    @cached_property
    def cohort(self) -> DataFrame:
        return self._keep(mem.enrollment_cohort(self._elig, self._period), "cohort")

    @cached_property
    def diagnoses(self) -> DataFrame:
        return mem.member_diagnoses(self._claims, self.cohort)

    @cached_property
    def assigned(self) -> DataFrame:
        return self._keep(assign_hcc(self.diagnoses, self._model.hcc_map, self._enforce_age), "assigned")

    @cached_property
    def held(self) -> DataFrame:
        by_member = self.assigned.repartition("pat_id")
        return apply_hierarchy(by_member, self._model.hierarchy) if self._use_hierarchy else by_member

    @cached_property
    def variables(self) -> DataFrame:
        return age_sex_variables(self.cohort.repartition("pat_id"), self._model.bands)

    @cached_property
    def rule_vars(self) -> DataFrame:
        return apply_rules(self.variables, self.held, self._model.rules)

    @cached_property
    def breakdown(self) -> DataFrame:
        return score_breakdown(self.variables, self.rule_vars, self._model.factors_wide)

    @cached_property
    def scores(self) -> DataFrame:
        return risk_scores(self.breakdown)

    @cached_property
    def final(self) -> DataFrame:
        return one_row_per_member(self.scores)


def score_population(
    claims: DataFrame,
    elig: DataFrame,
    model: ScoringModel,
    period: mem.Period = mem.DEFAULT_PERIOD,
    enforce_age: bool = True,
    use_hierarchy: bool = True,
    materialize: bool = True,
) -> ScoringRun:
    """The scoring chain from claim lines and eligibility to one row per member (stages built on use)."""
    return ScoringRun(claims, elig, model, period, enforce_age, use_hierarchy, materialize)
