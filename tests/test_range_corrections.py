"""Ordered range corrections, the join of codes to ranges, and the fan-out by provider, on rows written by hand."""

from __future__ import annotations

import random

from claimwise.operators.ranges import range_join
from claimwise.plans import procedures as pr
from claimwise.plans import range_corrections as rc

RANGES = "seq int, section string, range_start string, range_end string"


def test_each_correction_sees_the_one_before(spark):
    ranges = spark.createDataFrame([(3, "Old", "100", "199"), (7, "Spare", "200", "299"), (9, None, "300", "399")], RANGES)
    fixes = spark.createDataFrame([("Late", "150", "160"), ("Late", "150", "160"), ("Early", "120", "130")],
                                  "section string, range_start string, range_end string")
    steps = [rc.MoveEnd("100", "500", "New"), rc.DropSections(("Old", "Spare")), rc.SetBounds("New", "090", "095"),
             rc.MoveEnd("100", "never")]
    got = sorted(tuple(r) for r in rc.corrected_ranges(ranges, fixes, steps).collect())
    # "Old" is renamed before sections are dropped, and its start has moved when the last step looks for it.
    assert got == [(3, "New", "090", "095"), (9, None, "300", "399"), (10, "Early", "120", "130"), (11, "Late", "150", "160")]


def test_remapped_codes_say_what_moved_and_what_needs_a_range(spark):
    scan = spark.createDataFrame(
        [("10000", "b text"), ("10000", None), ("10000", "a text that goes on for more than thirty"), ("20000", None),
         ("9999 ", "x"), ("999", "y"), ("$1", "internal"), (None, "none")], "proc_cd string, proc_cd_desc string")
    before = spark.createDataFrame([(1, "One", "10000", "10009"), (2, "Two", "20000", "20009")], RANGES)
    after = spark.createDataFrame([(1, "One", "10000", "10009"), (4, "Four", "1", "10001"), (5, "Back", "3", "1")], RANGES)
    got = {r.proc_cd: tuple(r)[1:] for r in rc.remapped_codes(rc.described_codes(scan), before, after).collect()}
    later = pr.UNCLASSIFIED
    assert got == {
        "10000": ("a text that goes on for more t", "One", "Four", True, False, 3),
        "20000": (None, "Two", later, True, True, 1),
        "9999 ": ("x", later, later, False, True, 1),
        "999": ("y", later, later, False, False, 1),
    }


def test_range_join_finds_every_pair_without_a_nested_loop(spark):
    r = random.Random(11)
    text = lambda: "".join(r.choice("019AZé") for _ in range(r.randrange(5)))
    codes = sorted({text() for _ in range(200)})
    ranges = [(i, text(), text()) for i in range(300)]
    left = spark.createDataFrame([(c,) for c in [*codes, None]], "proc_cd string")
    right = spark.createDataFrame([*ranges, (300, None, "Z"), (301, "0", None)], "seq int, range_start string, range_end string")
    joined = range_join(left, right)
    got = sorted((x.proc_cd, x.seq) for x in joined.collect())
    assert got == sorted((c, i) for c in codes for i, lo, hi in ranges if lo.encode() <= c.encode() <= hi.encode())
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "_begin" in plan and "NestedLoop" not in joined._jdf.queryExecution().executedPlan().toString()


def test_fanout_by_provider_blames_the_code_that_adds_most_lines(spark):
    rows = [(1, 10, "A")] * 3 + [(1, 11, "B")] * 2 + [(1, 12, "C")] + [(2, 13, "C")] * 4 + [(3, 14, "A"), (3, 15, "B")]
    scan = spark.createDataFrame(rows, "rend_npi long, deid_clm_id long, proc_cd string")
    # A is in two sections, B in three, C in one: A and B add 3 and 4 lines for provider 1, 1 and 2 for provider 3.
    match = spark.createDataFrame([("A",)] * 2 + [("B",)] * 3 + [("C",)], "proc_cd string")
    got = {r.rend_npi: tuple(r)[1:] for r in pr.section_fanout_by_provider(pr.provider_codes(scan), match).collect()}
    assert got == {1: (6, 13, 2, "B"), 3: (2, 5, 2, "B")}


def test_only_blocks_of_a_rule_set_variables_to_zero(spark):
    from claimwise.plans.model_tables import normalize_rules

    rows = [(1, "if A = 1 then B = 0;"), (2, "if A = 1 then do; B = 0; C = 1; end;"), (3, "if A = 1 then B = 1;")]
    sheet = spark.createDataFrame([(n, "Adult", f) for n, f in rows], "row_no int, model string, formula string")
    got = {r.rule_id: (r.parsed, r.set_vars, r.zero_vars) for r in normalize_rules(sheet).collect()}
    assert got == {1: (False, None, None), 2: (True, ["C"], ["B"]), 3: (True, ["B"], [])}
