"""Queries without reference SQL, checked by brute force, bounds and round trips on sf0.01."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimwise import queries
from claimwise.plans import providers as pv
from claimwise.sources.readers import read_table
from helpers import data_folder

BASE = "sf0.01"


@pytest.fixture(scope="module")
def base():
    return data_folder(BASE)


@pytest.fixture(scope="module")
def matrix(spark, base):
    m, sections = queries._matrix(spark, base)
    rows = m.collect()
    return m, sections, rows


def _eig_table(z, denom, k_max):
    ev = np.linalg.eigvalsh(z.T @ z / denom)[::-1]
    k = k_max
    prop = ev / ev.sum()
    return [(i + 1, float(np.sqrt(max(ev[i], 0))), float(prop[i]), float(prop[: i + 1].sum())) for i in range(k)]


def _check_variance(got, want):
    got = sorted(tuple(r) for r in got)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0]
        assert np.allclose(g[1:], w[1:], rtol=1e-6, atol=1e-9), (g, w)


def test_pca_variance_matches_numpy(spark, base, matrix):
    _, sections, rows = matrix
    x = np.array([[r[s] for s in sections] for r in rows], dtype=float)
    x = x[:, x.std(axis=0, ddof=1) > 0]
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    n, p = z.shape
    want = _eig_table(z, n - 1, min(30, p, n - 1))
    _check_variance(queries.provider_pca_variance(spark, base).collect(), want)


def test_pca_uncentered_matches_numpy(spark, base, matrix):
    _, sections, rows = matrix
    x = np.array([[r[s] for s in sections] for r in rows], dtype=float)
    n = x.shape[0]
    x = x[:, (x**2).sum(axis=0) > 0]
    z = x / np.sqrt((x**2).sum(axis=0) / (n - 1))
    want = _eig_table(z, n - 1, min(30, z.shape[1], n))
    _check_variance(queries.provider_pca_uncentered(spark, base).collect(), want)


def test_matrix_is_the_wide_form_of_the_counts(spark, base, matrix):
    m, sections, rows = matrix
    counts = queries.provider_section_counts(spark, base).filter(F.col("sec_no").isin(sections))
    long = {(r.rend_npi, r.rend_taxonomy_cd_desc, r.sec_no): r.n for r in counts.collect()}
    seen = {}
    for r in rows:
        for s in sections:
            if r[s]:
                seen[(r.rend_npi, r.rend_taxonomy_cd_desc, s)] = r[s]
    assert seen == long
    assert len(rows) == len({(k[0], k[1]) for k in long})


def test_pca_scores_match_numpy(spark, base, matrix):
    _, sections, rows = matrix
    fold = {r.rend_npi: r.fold for r in queries.provider_folds(spark, base).collect()}
    got = {(r.rend_npi, r.rend_taxonomy_cd_desc): r.scores for r in queries.pca_scores(spark, base).collect()}
    assert len(got) == len(rows)
    x = np.array([[r[s] for s in sections] for r in rows], dtype=float)
    train = x[[fold[r.rend_npi] == 1 for r in rows]]
    if train.shape[0] < 3:
        pytest.skip("fold 1 too small at this scale")
    keep = train.std(axis=0, ddof=1) > 0
    mu, sd = train[:, keep].mean(axis=0), train[:, keep].std(axis=0, ddof=1)
    zt = (train[:, keep] - mu) / sd
    w, v = np.linalg.eigh(zt.T @ zt / (zt.shape[0] - 1))
    v = v[:, ::-1]
    k = len(next(iter(got.values())))
    scores = ((x[:, keep] - mu) / sd) @ v[:, :k]
    mine = np.array([got[(r.rend_npi, r.rend_taxonomy_cd_desc)] for r in rows])
    for j in range(k):
        sign = 1.0 if np.dot(mine[:, j], scores[:, j]) >= 0 else -1.0
        assert np.allclose(mine[:, j], sign * scores[:, j], atol=1e-6)


def test_claim_sample_takes_whole_claims(spark, base):
    lines = read_table(spark, base, "claim_lines")
    sample = queries.claim_sample(spark, base)
    assert sample.columns == ["deid_clm_id", "clm_line_no", "loaded_at"]
    chosen = sample.groupBy("deid_clm_id").count()
    full = lines.groupBy("deid_clm_id").count()
    assert chosen.join(full, ["deid_clm_id", "count"], "left_anti").count() == 0
    n = full.count()
    k = chosen.count()
    assert abs(k - 0.01 * n) <= 4 * (n * 0.01 * 0.99) ** 0.5 + 3
    again = queries.claim_sample(spark, base).select("deid_clm_id").distinct()
    assert again.exceptAll(chosen.select("deid_clm_id")).count() == 0


def test_provider_folds(spark, base):
    folds = queries.provider_folds(spark, base)
    scan = queries.scan_paid_medical_claims(spark, base)
    npis = scan.select("rend_npi").filter("rend_npi is not null").distinct()
    assert folds.count() == npis.count() == folds.select("rend_npi").distinct().count()
    p = folds.count()
    for r in folds.groupBy("fold").count().collect():
        assert 1 <= r.fold <= 10
        assert abs(r["count"] - p / 10) <= 4 * (p * 0.09) ** 0.5 + 3


def test_member_hcc_matrix_counts(spark, base):
    wide = queries.member_hcc_matrix(spark, base)
    cohort = queries.enrollment_cohort(spark, base)
    members = cohort.select("pat_id", "pat_age", "pat_gender").distinct()
    assert wide.count() == members.count() == wide.select("pat_id", "pat_age", "pat_gender").distinct().count()
    hcc_cols = [c for c in wide.columns if c.startswith("HHS_HCC")]
    assigned = queries.assign_hcc(spark, base)
    total = wide.agg(F.sum(sum(F.col(c) for c in hcc_cols))).first()[0]
    assert total == assigned.count()


def test_labelled_loadings_are_unit_vectors(spark, base):
    rows = queries.labelled_loadings(spark, base).collect()
    assert rows and all(r.section is not None for r in rows)
    for comp in {r.component for r in rows}:
        v = np.array([r.loading for r in rows if r.component == comp])
        assert abs(np.linalg.norm(v) - 1.0) < 1e-9


def test_pca_per_fold_matches_numpy(spark, base, matrix):
    _, sections, rows = matrix
    fold = {r.rend_npi: r.fold for r in queries.provider_folds(spark, base).collect()}
    got = queries.pca_per_fold(spark, base).collect()
    x = np.array([[r[s] for s in sections] for r in rows], dtype=float)
    checked = 0
    for f in range(1, 11):
        part = x[[fold[r.rend_npi] == f for r in rows]]
        mine = [(r.component, r.stddev, r.proportion, r.cumulative) for r in got if r.fold == f]
        if part.shape[0] < 2:
            assert mine == []
            continue
        part = part[:, part.std(axis=0, ddof=1) > 0]
        n, p = part.shape
        if p == 0:
            assert mine == []
            continue
        z = (part - part.mean(axis=0)) / part.std(axis=0, ddof=1)
        _check_variance(mine, _eig_table(z, n - 1, min(30, p, n - 1)))
        checked += 1
    assert checked >= 5


def test_written_jobs_read_back(spark, base):
    tables = {r.table_name: r.rows for r in queries.build_scoring_model(spark, base).collect()}
    assert tables["hcc_map"] == queries.build_hcc_map(spark, base).count()
    assert tables["factors_long"] == queries.build_factors_long(spark, base).count()
    variance = queries.provider_pca_job(spark, base).collect()
    assert variance and abs(sum(r.proportion for r in variance) - variance[-1].cumulative) < 1e-9


def test_scores_on_a_break_are_exact_in_any_order(spark):
    from claimwise.plans.scoring import METAL_COLUMNS, risk_scores

    parts = [0.7, 0.1, 0.3, 0.6, 0.2, 0.1]
    for order in (parts, parts[::-1], sorted(parts)):
        rows = [("m", "Adult", "F", 40, True, *[x] * len(METAL_COLUMNS)) for x in order]
        columns = ["pat_id", "model", "pat_gender", "pat_age", "is_used", *METAL_COLUMNS]
        found = risk_scores(spark.createDataFrame(rows, columns).repartition(3)).first()
        assert [found[c] for c in METAL_COLUMNS] == [2.0] * len(METAL_COLUMNS)
