"""Score changes, condition gaps, costs beside scores and drug classes, on rows written by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from claimwise.operators.windows import row_numbers
from claimwise.plans import drug_scores as ds
from claimwise.plans import member_changes as mc
from claimwise.plans import member_costs as mco
from claimwise.plans import reports as rp
from claimwise.plans.scoring import METAL_COLUMNS

METALS = ", ".join(f"{m} double" for m in METAL_COLUMNS)
FINAL = f"pat_id long, model string, pat_gender string, pat_age int, is_used string, {METALS}"


def scored(pat_id, silver, model="Adult", gender="F", age=40, used="Y"):
    return (pat_id, model, gender, age, used, silver, silver, silver, silver, silver)


def test_score_change_keeps_members_scored_once(spark):
    before = spark.createDataFrame([scored(1, 2.0), scored(2, 1.5), scored(None, 9.0)], FINAL)
    after = spark.createDataFrame([scored(1, 3.25), scored(3, 4.0, "Child"), scored(2, None)], FINAL)
    got = {r.pat_id: tuple(r)[1:] for r in mc.score_change(before, after).collect()}
    assert got == {
        1: ("Adult", 2.0, "Adult", 3.25, 1.25),
        2: ("Adult", 1.5, "Adult", None, None),
        3: (None, None, "Child", 4.0, None),
    }


@pytest.fixture
def gaps(spark):
    """Made-up conditions: A suppresses B.  Returns condition_gaps for this year's (member, category) rows."""
    member = "pat_id long, pat_age int, pat_gender string, hcc string"
    held = spark.createDataFrame([(1, 40, "F", "A"), (1, 40, "F", "B"), (2, 50, "M", "B"), (3, 60, "M", "C")], member)
    matches = spark.createDataFrame(
        [(1, "a1", "A"), (1, "a2", "A"), (1, "b", "B"), (2, "b", "B"), (3, "c", "C")], "pat_id long, icd10 string, hcc string")
    codes = "deid_pat_id long, srv_start_dt date, " + ", ".join(f"diag_cd_{i} string" for i in range(1, 6))
    claims = spark.createDataFrame([
        (1, dt.date(2021, 2, 1), "a1", "b", None, None, None), (1, dt.date(2021, 9, 1), "x", None, None, None, "a2"),
        (2, dt.date(2021, 3, 1), "b", None, None, None, None), (3, dt.date(2021, 4, 1), "c", None, None, None, None),
    ], codes)
    cohort = spark.createDataFrame([(1,), (1,), (2,)], "pat_id long")
    factors = spark.createDataFrame(
        [("Adult", "A", "Y", 1.5), ("Adult", "A", "CSR", 9.0), ("Child", "B", "Y", 2.0)],
        "model string, variable string, is_used string, silver double")
    final = spark.createDataFrame([scored(1, 2.0), scored(2, 1.0)], FINAL)
    hierarchy = spark.createDataFrame([("A", "B")], "hcc string, set_zero string")

    def run(assigned):
        coded = spark.createDataFrame([(p, 40, "F", h) for p, h in assigned], member)
        found = mc.condition_gaps(held, matches, claims, cohort, coded, final, hierarchy, factors)
        return {(r.pat_id, r.hcc): (r.last_seen, r.silver) for r in found.collect()}
    return run


def test_gaps_are_conditions_that_nothing_covers(gaps):
    # Member 3 has left; A was last coded through its second code; no Adult coefficient exists for B.
    assert gaps([]) == {(1, "A"): (dt.date(2021, 9, 1), 1.5), (1, "B"): (dt.date(2021, 2, 1), None),
                        (2, "B"): (dt.date(2021, 3, 1), None)}


def test_more_diagnoses_only_close_gaps(gaps):
    assert set(gaps([(1, "B")])) == {(1, "A"), (2, "B")}
    assert set(gaps([(1, "A")])) == {(2, "B")}
    assert set(gaps([(1, "A"), (2, "A"), (2, "Z")])) == set()


def test_row_numbers_span_parts_for_a_hot_key(spark):
    r = random.Random(3)
    rows = [("hot", r.randrange(50), i) for i in range(3000)] + [(None, 5, 1), (None, None, 2), ("cold", 1, 1)]
    r.shuffle(rows)
    got = row_numbers(spark.createDataFrame(rows, "k string, a int, b int"), ["k"], ["a", "b"]).collect()
    for key in ("hot", "cold", None):
        mine = sorted((x for x in rows if x[0] == key), key=lambda x: (x[1] is not None, x[1] or 0, x[2]))
        found = sorted((x for x in got if x.k == key), key=lambda x: x.row_no)
        assert [(x.k, x.a, x.b) for x in found] == mine
        assert [x.row_no for x in found] == list(range(1, len(mine) + 1))
        assert {x.group_rows for x in found} == {len(mine)}


def brute_fit(members, groups=10):
    out = {}
    for model in {m[1] for m in members}:
        mine = sorted((m for m in members if m[1] == model), key=lambda m: (m[2], m[0]))
        q, longer = divmod(len(mine), groups)
        start, score, cost = 0, sum(m[2] for m in mine), sum(m[3] for m in mine)
        for d in range(1, groups + 1):
            part = mine[start:start + q + (d <= longer)]
            start += len(part)
            if part:
                s, c = sum(m[2] for m in part), sum(m[3] for m in part)
                ratio = (s / score) / (c / cost) if score and cost and c else None
                out[model, d] = (len(part), s / len(part), c / len(part), ratio)
    return out


def test_score_groups_match_plain_python_when_one_model_holds_nearly_all(spark):
    r = random.Random(5)
    members = [(i, "Adult", r.randrange(60) / 8, float(r.randrange(400))) for i in range(2503)]
    members += [(9000 + i, "Child", 1.0 + i, 0.0) for i in range(4)] + [(9100 + i, "Infant", 0.0, 5.0) for i in range(12)]
    columns = "pat_id long, model string, score double, cost double"
    got = {(x.model, x.decile): (x.members, x.mean_score, x.mean_cost, x.predictive_ratio)
           for x in mco.score_cost_fit(spark.createDataFrame(members, columns)).collect()}
    want = brute_fit(members)
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k] == pytest.approx(w), k
    dearer = [(i, m, s, c * 8) for i, m, s, c in members]
    again = {(x.model, x.decile): x.predictive_ratio for x in mco.score_cost_fit(
        spark.createDataFrame(dearer, columns)).collect()}
    assert again == pytest.approx({k: g[3] for k, g in got.items()})


def test_members_belong_to_the_provider_with_most_claims(spark):
    day, late = dt.date(2021, 7, 1), dt.date(2022, 7, 1)
    pick, other = "Family practice", "Cardiology"
    lines = [
        (1, 10, 101, pick, day), (1, 10, 101, pick, day), (1, 20, 102, pick, day), (1, 20, 103, pick, day),
        (2, 20, 104, pick, day), (2, 10, 105, pick, day),
        (3, 30, 106, other, day), (3, 10, 107, pick, late),
        # One provider that nearly everyone visits.
        *[(p, 99, 1000 + p, pick, day) for p in range(100, 400)],
    ]
    scan = spark.createDataFrame(
        lines, "deid_pat_id long, rend_npi long, deid_clm_id long, rend_cms_spec_cd_desc string, srv_start_dt date")
    providers = mco.primary_providers(scan)
    assert {r.pat_id: r.rend_npi for r in providers.filter("pat_id < 100").collect()} == {1: 20, 2: 10}
    members = [(1, "Adult", 2.0, 100.0), (2, "Adult", 0.0, 50.0), (3, "Adult", 1.0, 7.0)]
    members += [(p, "Adult", 1.0, 10.0) for p in range(100, 400)]
    frame = spark.createDataFrame(members, "pat_id long, model string, score double, cost double")
    got = {r.rend_npi: tuple(r)[1:] for r in mco.provider_cost_per_risk(frame, providers).collect()}
    overall = (100 + 50 + 3000) / (2 + 0 + 300)
    assert got[20] == pytest.approx((1, 2.0, 100.0, 50.0, 50.0 / overall))
    assert got[10] == (1, 0.0, 50.0, None, None)
    assert got[99] == pytest.approx((300, 300.0, 3000.0, 10.0, 10.0 / overall))
    assert sum(g[0] for g in got.values()) == 302


def test_costs_count_paid_medical_lines_only(spark):
    claims = spark.createDataFrame(
        [(1, "MED", "P", 5.0), (1, "MED", "P", None), (1, "MED", "D", 7.0), (1, "RX", "P", 9.0), (8, "MED", "P", 1.0)],
        "deid_pat_id long, clm_coverage_type string, clm_status string, allowed_charge_amt_src double")
    final = spark.createDataFrame([scored(1, 1.00004), scored(2, 3.0), scored(3, None), scored(None, 1.0)], FINAL)
    got = {r.pat_id: (r.score, r.cost) for r in mco.scored_costs(final, claims).collect()}
    assert got == {1: (1.0, 5.0), 2: (3.0, 0.0)}


def test_a_drug_class_adds_its_coefficients_once(spark):
    final = spark.createDataFrame(
        [scored(1, 1.0), scored(2, 2.0, "Child"), scored(3, None), scored(4, None), scored(None, 5.0)], FINAL)
    # The same class under two labels, a class without coefficients, and one that is null.
    classes = spark.createDataFrame(
        [(1, "05", "x"), (1, "05", "y"), (1, "02", "x"), (1, "77", "z"), (1, None, "n"), (2, "05", "x"), (3, "05", "x")],
        "pat_id long, rxc string, rxc_label string")
    factors = spark.createDataFrame(
        [("Adult", "RXC_05", "Y", 1.5, 1.5, 0.25, 1.5, 1.5), ("Adult", "RXC_02", "Y", None, None, None, None, None)],
        f"model string, variable string, is_used string, {METALS}")
    got = {r.pat_id: (r.rx_variables, r.silver, r.gold)
           for r in ds.scores_with_drugs(final, ds.drug_breakdown(final, classes, factors)).collect()}
    assert got == {1: (["RXC_02", "RXC_05"], 1.25, 2.5), 2: ([], 2.0, 2.0), 3: (["RXC_05"], 0.25, 1.5),
                   4: ([], None, None), None: ([], 5.0, 5.0)}


def test_drivers_of_each_level_with_ties_and_members_without_factors(spark):
    final = spark.createDataFrame(
        [scored(1, 2.0), scored(2, 2.5, gender=None), scored(3, 3.0), scored(4, 0.5), scored(5, 5.00001)], FINAL)
    factor = f"pat_id long, model string, pat_gender string, pat_age int, is_used string, variable string, {METALS}"

    def has(pat_id, variable, silver, gender="F", used="Y"):
        return (pat_id, "Adult", gender, 40, used, variable, 0.0, 0.0, silver, 0.0, 0.0)

    breakdown = spark.createDataFrame([
        has(1, "B", 1.0), has(2, "B", None, None), has(1, "A", 0.5), has(3, "A", 0.25), has(1, "FAGE_LAST_40_44", 1.0),
        has(1, "no label", 1.0), has(2, "C", 1.0), has(3, "B", 4.0, used="CSR"), has(4, "A", 0.5)], factor)
    labels = spark.createDataFrame([(v, v.lower()) for v in ("A", "B", "C", "FAGE_LAST_40_44")], "variable string, description string")
    got = [tuple(r) for r in rp.risk_driver_report(final, breakdown, labels, k=2).collect()]
    # 5.00001 rounds to 5 and stays in the first level, which so has four members.
    assert sorted(got, key=str) == sorted([
        ("(1,5]", 1, "A", "a", 2, 0.5, 0.75), ("(1,5]", 2, "B", "b", 2, 0.5, 1.0), (None, 1, "A", "a", 1, 1.0, 0.5)], key=str)
