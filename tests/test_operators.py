"""Operators checked against brute-force Python on small rows built here."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from claimwise.operators.ranges import first_match, keyed_range_join, last_match, range_join, step_lookup
from claimwise.operators.relational import broadcast_if_small, null_profile, top_n_with_ties
from claimwise.operators.rules import apply_ordered_rules
from claimwise.operators.sampling import cluster_sample, hash_fold
from claimwise.operators.stats import column_covariance, exact_quantiles
from claimwise.operators.windows import fill_down, latest_per_key, running_group_id, version_numbers

RANGES = [
    (1, "A", "00100", "00199"),
    (2, "B", "00150", "00160"),  # overrides part of statement 1
    (3, "C", "00300", "00300"),  # single code
    (4, "D", "00500", "00400"),  # reversed: holds nothing
    (5, "E", "0010", "0011"),  # shorter strings compare as text
    (6, "A", "J0000", "J9999"),
]
CODES = ["00100", "00155", "00160", "00161", "00300", "00450", "0010", "00101", "J1234", "$ABCD", "99999", "001"]


def _brute_pairs():
    return {(c, s) for c in CODES for (s, _, lo, hi) in RANGES if lo <= c <= hi}


def test_range_join_matches_brute_force(spark):
    codes = spark.createDataFrame([(c,) for c in CODES], "proc_cd string")
    ranges = spark.createDataFrame(RANGES, "seq int, section string, range_start string, range_end string")
    got = {(r.proc_cd, r.seq) for r in range_join(codes, ranges).collect()}
    assert got == _brute_pairs()
    last = {r.proc_cd: r.seq for r in last_match(range_join(codes, ranges), "proc_cd", "seq", ["seq"]).collect()}
    first = {r.proc_cd: r.seq for r in first_match(range_join(codes, ranges), "proc_cd", "seq", ["seq"]).collect()}
    want_last, want_first = {}, {}
    for c, s in sorted(_brute_pairs(), key=lambda p: p[1]):
        want_last[c] = s
        want_first.setdefault(c, s)
    assert last == want_last and first == want_first


def test_keyed_range_join_is_range_join_within_key(spark):
    codes = spark.createDataFrame([(c, c[0]) for c in CODES], "proc_cd string, k string")
    ranges = spark.createDataFrame([r + (r[2][0],) for r in RANGES],
                                   "seq int, section string, range_start string, range_end string, rk string")
    got = {(r.proc_cd, r.seq) for r in keyed_range_join(codes, ranges, "k", "rk").collect()}
    want = {(c, s) for (c, s) in _brute_pairs() if c[0] == dict((r[0], r[2][0]) for r in RANGES)[s]}
    assert got == want


def test_step_lookup(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (20.9,), (21.0,), (64.0,), (None,)], "age double")
    breaks = spark.createDataFrame([(0.0,), (21.0,), (60.0,), (21.0,)], "b double")
    got = sorted((r.age, r.b) for r in step_lookup(df, "age", breaks, "b").collect())
    assert got == [(0.0, 0.0), (20.9, 0.0), (21.0, 21.0), (64.0, 60.0)]


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(7)
    rows = []
    for g in ["a", "b", "c"]:
        n = {"a": 1, "b": 50, "c": 333}[g]
        rows += [(g, float(rnd.choice([1, 2, 2, 3, 5, 8, 13]) if g == "b" else rnd.gauss(0, 10))) for _ in range(n)]
    rows += [("b", None), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {(r.g, r.prob): r.quantile for r in exact_quantiles(df, "g", "v", probs).collect()}
    assert {g for g, _ in got} == {"a", "b", "c"}
    for g in ["a", "b", "c"]:
        xs = np.array([v for gg, v in rows if gg == g and v is not None])
        for p in probs:
            assert abs(got[(g, p)] - float(np.quantile(xs, p))) < 1e-9


def test_covariance_matches_numpy(spark):
    rnd = random.Random(3)
    rows = [(float(rnd.randint(0, 9)), float(rnd.randint(0, 3)), 5.0) for _ in range(40)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = np.array(column_covariance(df, ["a", "b", "c"]))
    want = np.cov(np.array(rows).T)
    assert np.allclose(got, want, atol=1e-9)


def test_latest_and_versions(spark):
    t = [dt.datetime(2022, 1, d) for d in (1, 2, 3)]
    rows = [(1, 1, t[0], "P"), (1, 1, t[2], "A"), (1, 1, t[1], "D"), (2, 1, t[0], "P"), (2, 1, t[0], "P")]
    df = spark.createDataFrame(rows, "c long, l int, at timestamp, s string")
    latest = sorted(tuple(r) for r in latest_per_key(df, ["c", "l"], "at").collect())
    assert latest == [(1, 1, t[2], "A"), (2, 1, t[0], "P")]
    v = version_numbers(df, ["c", "l"], "at").filter("c = 1").orderBy("version").collect()
    assert [(r.s, r.version, r.is_latest) for r in v] == [("P", 1, False), ("D", 2, False), ("A", 3, True)]


def test_fill_down_and_group_ids(spark):
    rows = [(1, "Adult", "x"), (2, None, " "), (3, "  ", "y"), (4, "Child", None), (5, None, None)]
    df = spark.createDataFrame(rows, "row_no int, model string, used string")
    out = running_group_id(fill_down(df, "row_no", ["model", "used"]), "row_no", F.col("row_no") % 2 == 1)
    got = [(r.model, r.used, r.group_id) for r in out.orderBy("row_no").collect()]
    assert got == [("Adult", "x", 1), ("Adult", "x", 1), ("Adult", "y", 2), ("Child", "y", 2), ("Child", "y", 3)]


def _python_fold(flags, rules):
    s = set(flags)
    for all_of, any_of, set_vars, zero_vars in rules:
        if all(v in s for v in all_of) and (not any_of or any(v in s for v in any_of)):
            s -= set(zero_vars)
            s |= set(set_vars)
    return s


def test_ordered_rules_match_python_fold(spark):
    rules = [
        (1, ["H1"], [], ["G1"], []),
        (2, ["G1"], [], ["G2"], ["H1"]),  # later rule sees the flag set by rule 1
        (3, ["H2", "H3"], [], ["I1"], []),
        (4, [], ["H4", "H5"], ["I2"], []),
        (5, ["I2"], [], [], ["H4"]),
    ]
    members = [(1, ["H1"]), (2, ["H2", "H3"]), (3, ["H5"]), (4, []), (5, ["H1", "H2", "H4"]), (6, ["H9"])]
    mdf = spark.createDataFrame([(m, "Adult", f) for m, f in members] + [(7, "Infant", ["H1"])],
                                "id int, model string, flags array<string>")
    rdf = spark.createDataFrame([("Adult",) + r for r in rules],
                                "model string, rule_id int, all_of array<string>, any_of array<string>, "
                                "set_vars array<string>, zero_vars array<string>")
    got = {r.id: set(r.flags) for r in apply_ordered_rules(mdf, rdf).collect()}
    plain = [r[1:] for r in rules]
    for m, f in members:
        assert got[m] == _python_fold(f, plain)
    assert got[7] == {"H1"}


def test_null_profile_and_top_n(spark):
    df = spark.createDataFrame([(1, None), (None, "a"), (3, None)], "x int, y string")
    got = sorted(tuple(r) for r in null_profile(df, "t").collect())
    assert got == [("t", "x", 1, 3), ("t", "y", 2, 3)]
    counts = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", 1)], "k string, n long")
    assert sorted(r.k for r in top_n_with_ties(counts, "n", 1).collect()) == ["a", "b"]
    assert sorted(r.k for r in top_n_with_ties(counts, "n", 3).collect()) == ["a", "b", "c"]


def test_cluster_sample_keeps_whole_ids(spark):
    rows = [(i // 3, i) for i in range(30_000)]
    df = spark.createDataFrame(rows, "cid long, line long")
    s = cluster_sample(df, "cid", 0.1)
    per = {r.cid: r.n for r in s.groupBy("cid").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert all(n == 3 for n in per.values())
    n_ids = 10_000
    assert abs(len(per) - 0.1 * n_ids) <= 4 * (n_ids * 0.1 * 0.9) ** 0.5 + 3
    again = {r.cid for r in cluster_sample(df.repartition(7), "cid", 0.1).select("cid").distinct().collect()}
    assert again == set(per)


def test_hash_fold_is_balanced_and_stable(spark):
    df = spark.range(20_000).withColumnRenamed("id", "npi")
    folds = df.select("npi", hash_fold("npi", 10).alias("f"))
    sizes = {r.f: r["count"] for r in folds.groupBy("f").count().collect()}
    assert set(sizes) == set(range(1, 11))
    assert all(abs(n - 2000) <= 4 * (20_000 * 0.09) ** 0.5 + 3 for n in sizes.values())
    shuffled = df.repartition(5).select("npi", hash_fold("npi", 10).alias("f"))
    assert folds.exceptAll(shuffled).count() == 0


def test_broadcast_if_small(spark):
    small = spark.range(10)
    plan = small.join(broadcast_if_small(spark.range(5)), "id")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan


def test_version_numbers_split_a_hot_key(spark):
    base = dt.datetime(2022, 1, 1)
    rows = [(1, 1, base + dt.timedelta(minutes=i % 3000)) for i in range(6000)]  # one key, repeated times
    rows += [(2, k, base + dt.timedelta(days=k % 3)) for k in range(300)]
    rows += [(None, 1, base), (None, 1, base + dt.timedelta(days=1))]
    df = spark.createDataFrame(rows, "c long, l int, at timestamp")
    out = version_numbers(df, ["c", "l"], "at")
    got = sorted((r.at, r.version, r.is_latest) for r in out.filter("c = 1").collect())
    assert [v for _, v, _ in got] == list(range(1, 6001))
    assert [a for a, _, _ in got] == sorted(a for _, _, a in rows[:6000])
    assert [x for _, _, x in got].count(True) == 1 and got[-1][2]
    nulls = sorted((r.version, r.is_latest) for r in out.filter("c is null").collect())
    assert nulls == [(1, False), (2, True)]
    small = out.filter("c = 2").collect()
    assert all(r.version == 1 and r.is_latest for r in small) and len(small) == 300


def test_apply_patches_and_column_selection(spark):
    from claimwise.operators.relational import apply_patches, matching_columns, numeric_columns

    ranges = spark.createDataFrame(
        [(1, "A", "00100", "00199"), (2, "B", "00200", "00299"), (3, None, "00300", "00300")],
        "seq int, section string, range_start string, range_end string",
    )
    patches = spark.createDataFrame([(2, "B2", None), (3, "C", "00399"), (9, "Z", "99999")],
                                    "seq int, section string, range_end string")
    got = sorted(tuple(r) for r in apply_patches(ranges, patches, ["seq"], ["section", "range_end"]).collect())
    assert got == [(1, "A", "00100", "00199"), (2, "B2", "00200", "00299"), (3, "C", "00300", "00399")]
    assert numeric_columns(ranges) == ["seq"]
    assert matching_columns(ranges, r"^range_") == ["range_start", "range_end"]
    assert matching_columns(ranges, r"^range_", negate=True) == ["seq", "section"]


_CODE = "0123J$"


def test_last_match_against_python_loop_on_random_tables(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    code = st.text(alphabet=_CODE, min_size=1, max_size=4)

    @settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
    @given(codes=st.lists(code, min_size=1, max_size=12),
           ranges=st.lists(st.tuples(code, code, st.sampled_from(["A", "B", "C"])), min_size=1, max_size=8))
    def check(codes, ranges):
        rows = [(i + 1, sec, lo, hi) for i, (lo, hi, sec) in enumerate(ranges)]
        want = {}
        for c in set(codes):
            for seq, sec, lo, hi in rows:  # statement order: a later match replaces an earlier one
                if lo <= c <= hi:
                    want[c] = (seq, sec)
        cdf = spark.createDataFrame([(c,) for c in codes], "proc_cd string")
        rdf = spark.createDataFrame(rows, "seq int, section string, range_start string, range_end string")
        got = last_match(range_join(cdf.distinct(), rdf), "proc_cd", "seq", ["seq", "section"]).collect()
        assert {r.proc_cd: (r.seq, r.section) for r in got} == want

    check()


def test_exact_quantiles_with_a_hot_group(spark):
    rnd = random.Random(11)
    rows = [("hot", float(rnd.randint(0, 400))) for _ in range(8000)]  # one group holding nearly all rows
    rows += [("cold", 1.0), ("cold", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.1, 0.25, 0.5, 0.9]
    got = {(r.g, r.prob): r.quantile for r in exact_quantiles(df, "g", "v", probs).collect()}
    hot = np.array([v for g, v in rows if g == "hot"])
    for p in probs:
        assert abs(got[("hot", p)] - float(np.quantile(hot, p))) < 1e-9
        assert abs(got[("cold", p)] - float(np.quantile([1.0, 3.0], p))) < 1e-9
