"""Laws of the scoring chain and of procedure grouping, checked on sf0.01, plus a plan check."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimwise import queries
from claimwise.plans import procedures as pr
from claimwise.plans import scoring as sc
from claimwise.sources.readers import Tables
from helpers import data_folder


@pytest.fixture(scope="module")
def base():
    return data_folder("sf0.01")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hierarchy_is_idempotent_and_keeps_input_rows(spark, base):
    pairs = queries.build_hierarchy(spark, base)
    assigned = queries.assign_hcc(spark, base)
    once = sc.apply_hierarchy(assigned, pairs)
    twice = sc.apply_hierarchy(once, pairs)
    assert _same(once, twice)
    assert once.exceptAll(assigned).count() == 0


def test_turning_the_age_test_off_only_adds_rows(spark, base):
    t = Tables(spark, base)
    model = sc.ScoringModel.from_sheets(t.hcc_map, t.hcc_hierarchy, t.age_sex_bands, t.model_formulas, t.model_factors)
    with_age = sc.score_population(t.claim_lines, t.eligibility, model).assigned
    without = sc.score_population(t.claim_lines, t.eligibility, model, enforce_age=False).assigned
    assert with_age.exceptAll(without).count() == 0
    assert without.count() >= with_age.count()


def test_at_most_one_band_per_cohort_row(spark, base):
    v = queries.age_sex_variables(spark, base)
    bands = v.filter(~F.col("variable").startswith("ED_"))
    per_row = bands.groupBy("pat_id", "pat_gender", "pat_age", "model").count()
    assert per_row.filter("count > 1").count() == 0


def test_score_is_the_sum_of_its_breakdown(spark, base):
    keys = ["pat_id", "model", "pat_gender", "pat_age", "is_used"]
    breakdown = queries.score_breakdown(spark, base)
    scores = queries.risk_scores(spark, base)
    sums = breakdown.groupBy(*keys).agg(F.sum("silver").alias("_s"))
    j = scores.join(sums, [scores[k].eqNullSafe(sums[k]) for k in keys], "full")
    bad = j.filter(~F.coalesce(F.abs(F.col("silver") - F.col("_s")) < 1e-9, F.col("silver").isNull() & F.col("_s").isNull()))
    assert bad.count() == 0
    final = queries.one_row_per_member(spark, base)
    assert final.count() == final.select("pat_id").distinct().count() == scores.select("pat_id").distinct().count()


def test_class_join_is_the_range_join_within_a_class(spark, base):
    all_pairs = queries.range_join_codes(spark, base)
    class_pairs = queries.class_range_join(spark, base)
    ranges = Tables(spark, base).proc_ranges
    from claimwise.functions.codes import code_class

    restricted = (
        all_pairs.join(ranges.select("seq", "range_start"), "seq")
        .filter(code_class("proc_cd") == code_class("range_start"))
        .select("proc_cd", "seq", "section")
    )
    assert _same(class_pairs.select("proc_cd", "seq", "section"), restricted)


def test_range_join_runs_over_distinct_codes_not_lines(spark, base):
    t = Tables(spark, base)
    plan = pr.tag_claim_sections(t.claim_lines, t.proc_ranges)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    lines = plan.split("\n")
    begun = next(i for i, line in enumerate(lines) if "Generate explode(transform(sequence(0, length(proc_cd" in line)
    assert any("HashAggregate(keys=[proc_cd" in line for line in lines[begun + 1:begun + 4]), lines[begun:begun + 4]


def test_claim_filters_and_columns_reach_the_scan(spark, base):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = queries.cost_stats(spark, base)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line and "claim_lines" in line)
    for pushed in ("EqualTo(clm_status,P)", "EqualTo(clm_type,HC)", "EqualTo(clm_coverage_type,MED)",
                   "IsNotNull(rend_npi)"):
        assert pushed in scan, scan
    read_schema = scan.split("ReadSchema: ")[1]
    assert "diag_cd_1" not in read_schema and "loaded_at" not in read_schema
