"""Provider-by-section analysis: counts, matrix, covariance and principal components.

Counts are aggregated from tagged claim lines (map-side combined, so a very
large provider causes no skew).  The wide matrix has one row per provider
and one column per well-populated section; the number of columns is
bounded by the range table, and only that section list reaches the driver.
Covariance and PCA run on the executors through ``pyspark.ml``; only p x p
results come back.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import PCA, ElementwiseProduct, StandardScaler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.codes import section_index
from claimwise.operators.relational import broadcast_if_small
from claimwise.operators.sampling import hash_fold
from claimwise.operators.stats import vector_covariance, vector_moments

PROVIDER = ["rend_npi", "rend_taxonomy_cd_desc"]
# Sections need more than this many tagged lines to get a matrix column.
MIN_SECTION_LINES = 99
# Most principal components reported.
MAX_COMPONENTS = 30
# Folds of providers for split analyses.
N_FOLDS = 10


def provider_section_counts(tagged: DataFrame) -> DataFrame:
    """Tagged lines per provider (npi, taxonomy) and section number, with the section name."""
    rows = tagged.filter(F.col("sec_no").isNotNull())
    counts = rows.groupBy(*PROVIDER, "sec_no").agg(F.first("section").alias("section"), F.count(F.lit(1)).alias("n"))
    return counts.select(*PROVIDER, "sec_no", "section", "n")


def well_populated_sections(tagged: DataFrame, min_lines: int = MIN_SECTION_LINES) -> DataFrame:
    """Sections with more than ``min_lines`` tagged lines, ranked by section number."""
    n = tagged.filter(F.col("sec_no").isNotNull()).groupBy("sec_no").agg(F.count(F.lit(1)).alias("n"))
    kept = n.filter(F.col("n") > min_lines).withColumn("sec_index", section_index("sec_no"))
    return kept.select(
        "sec_no", "sec_index", "n", F.row_number().over(Window.orderBy("sec_index")).cast("int").alias("rank")
    )


def collapse_rare_sections(counts: DataFrame, well: DataFrame) -> DataFrame:
    """Provider counts with sections outside ``well`` folded into ``sec_oth``."""
    w = broadcast_if_small(well.select("sec_no", F.lit(True).alias("_well")))
    j = counts.join(w, "sec_no", "left")
    group = F.when(F.col("_well"), F.col("sec_no")).otherwise(F.lit("sec_oth"))
    return j.groupBy(*PROVIDER, group.alias("sec_group")).agg(F.sum("n").alias("n"))


def section_list(well: DataFrame) -> list[str]:
    """Well-populated section numbers in rank order (a list bounded by the range table)."""
    return [r["sec_no"] for r in well.orderBy("rank").select("sec_no").collect()]


def provider_section_matrix(counts: DataFrame, sections: Sequence[str]) -> DataFrame:
    """Wide matrix: one row per provider with a line in ``sections``, one zero-filled column each.

    Read out of the provider vectors with one projection per section, so no
    aggregate with one expression per section (slow to compile when there
    are hundreds) is built.
    """
    vectors = provider_section_vectors(counts, sections)
    arr = vector_to_array("features")
    return vectors.select(*PROVIDER, arr.alias("_a")).select(
        *PROVIDER, *[F.col("_a")[i].alias(s) for i, s in enumerate(sections)]
    )


def provider_section_vectors(counts: DataFrame, sections: Sequence[str]) -> DataFrame:
    """One row per provider with a line in ``sections``: a dense count vector in ``sections`` order.

    Each section gets its position from a small table of the section list
    (bounded by the range table, broadcast); each provider's (position,
    count) pairs, at most one per section, become a map that one array
    expression reads out in order, with zeros for absent sections.  This is
    the matrix of ``provider_section_matrix`` as one vector column, the
    input that ``pyspark.ml`` statistics and PCA take.
    """
    spark = counts.sparkSession
    index = spark.createDataFrame([(s, i) for i, s in enumerate(sections)], "sec_no string, _pos int")
    rows = counts.join(broadcast_if_small(index), "sec_no", "inner")
    per = rows.groupBy(*PROVIDER).agg(
        F.map_from_entries(F.collect_list(F.struct("_pos", F.col("n").cast("double")))).alias("_m")
    )
    if sections:
        dense = F.transform(F.sequence(F.lit(0), F.lit(len(sections) - 1)),
                            lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0)))
    else:
        dense = F.array().cast("array<double>")
    return per.select(*PROVIDER, array_to_vector(dense).alias("features"))


def section_covariance(vectors: DataFrame, sections: Sequence[str]) -> DataFrame:
    """Sample covariance of every ordered pair of section columns (long form)."""
    spark = vectors.sparkSession
    cov = vector_covariance(vectors, "features") if sections else []
    rows = [(a, b, cov[i][j]) for i, a in enumerate(sections) for j, b in enumerate(sections)]
    return spark.createDataFrame(rows, "sec_a string, sec_b string, cov double")


def _variance_rows(spark, eig: Sequence[float], total: float, k: int) -> DataFrame:
    rows, cum = [], 0.0
    for i in range(k):
        e = float(eig[i])
        prop = e / total if total else None
        cum += prop or 0.0
        rows.append((i + 1, math.sqrt(max(e, 0.0)), prop, cum))
    return spark.createDataFrame(rows, "component int, stddev double, proportion double, cumulative double")


def fit_scaled_pca(vectors: DataFrame, keep: Sequence[int], k: int):
    """Fit: keep the given positions, centre and scale to unit variance, then PCA; returns the pipeline model."""
    stages = [
        VectorSlicer(inputCol="features", outputCol="_raw", indices=list(keep)),
        StandardScaler(inputCol="_raw", outputCol="_z", withMean=True, withStd=True),
        PCA(k=k, inputCol="_z", outputCol="scores"),
    ]
    return Pipeline(stages=stages).fit(vectors)


def non_constant_columns(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of rows, and the positions whose sample variance is positive."""
    m = vector_moments(vectors, "features")
    return m["n"], [i for i, v in enumerate(m["variance"]) if v > 0]


def provider_pca_variance(vectors: DataFrame) -> DataFrame:
    """Variance explained by components of the centred and scaled matrix (constant columns dropped).

    Each column is standardised, so the total variance equals the number of
    columns and an eigenvalue is its explained share times that number.
    """
    spark = vectors.sparkSession
    n, keep = non_constant_columns(vectors)
    k = min(MAX_COMPONENTS, len(keep), n - 1)
    if k < 1:
        return _variance_rows(spark, [], 0.0, 0)
    model = fit_scaled_pca(vectors, keep, k)
    share = model.stages[-1].explainedVariance.toArray()
    p = float(len(keep))
    return _variance_rows(spark, [s * p for s in share], p, k)


def provider_pca_uncentered(vectors: DataFrame) -> DataFrame:
    """Variance explained by components of the matrix scaled by root mean square, not centred.

    With Z the scaled matrix, the components are eigenvectors of Z'Z/(n-1).
    Stacking Z and -Z gives rows with mean exactly zero whose covariance is
    proportional to Z'Z, so Spark's (centring) PCA yields the same
    components and shares.  Each scaled column has sum(z^2)/(n-1) = 1, so the
    eigenvalues sum to the number of columns.
    """
    spark = vectors.sparkSession
    m = vector_moments(vectors, "features")
    n = m["n"]
    keep = [i for i, v in enumerate(m["norm"]) if v > 0]
    k = min(MAX_COMPONENTS, len(keep), n)
    if k < 1 or n < 2:
        return _variance_rows(spark, [], 0.0, 0)
    inv_rms = [math.sqrt(n - 1) / m["norm"][i] for i in keep]
    sliced = VectorSlicer(inputCol="features", outputCol="_raw", indices=keep).transform(vectors)
    pos = ElementwiseProduct(scalingVec=Vectors.dense(inv_rms), inputCol="_raw", outputCol="_z")
    neg = ElementwiseProduct(scalingVec=Vectors.dense([-x for x in inv_rms]), inputCol="_raw", outputCol="_z")
    stacked = pos.transform(sliced).select("_z").unionByName(neg.transform(sliced).select("_z"))
    model = PCA(k=k, inputCol="_z", outputCol="_pc").fit(stacked)
    share = model.explainedVariance.toArray()
    p = float(len(keep))
    return _variance_rows(spark, [s * p for s in share], p, k)


def provider_folds(scan: DataFrame, k: int = N_FOLDS) -> DataFrame:
    """A repeatable fold 1..k for every distinct rendering provider (hash of the npi)."""
    npis = scan.select("rend_npi").filter(F.col("rend_npi").isNotNull()).distinct()
    return npis.withColumn("fold", hash_fold("rend_npi", k))


def pca_per_fold(vectors: DataFrame, folds: Sequence[int] | None = None, k_folds: int = N_FOLDS) -> DataFrame:
    """Variance explained by the scaled PCA fitted separately within each provider fold (all folds by default).

    Each fold's fit is its own distributed ``pyspark.ml`` job over that
    fold's vectors; comparing the folds shows how stable the components are.
    """
    m = vectors.withColumn("fold", hash_fold("rend_npi", k_folds))
    out = None
    for f in folds if folds is not None else range(1, k_folds + 1):
        part = provider_pca_variance(m.filter(F.col("fold") == f)).withColumn("fold", F.lit(f))
        out = part if out is None else out.unionByName(part)
    return out.select("fold", "component", "stddev", "proportion", "cumulative")


def pca_scores(vectors: DataFrame, fit_fold: int = 1, k: int = 5, k_folds: int = N_FOLDS) -> DataFrame:
    """Component scores of every provider, from scaling and components fitted on one fold."""
    m = vectors.withColumn("fold", hash_fold("rend_npi", k_folds))
    train = m.filter(F.col("fold") == fit_fold)
    n, keep = non_constant_columns(train)
    kk = min(k, len(keep), n - 1)
    if kk < 1:
        return vectors.sparkSession.createDataFrame(
            [], "rend_npi bigint, rend_taxonomy_cd_desc string, fold int, scores array<double>"
        )
    scored = fit_scaled_pca(train, keep, kk).transform(m)
    return scored.select(*PROVIDER, "fold", vector_to_array("scores").alias("scores"))


def labelled_loadings(vectors: DataFrame, sections: Sequence[str], names: DataFrame, k: int = 5) -> DataFrame:
    """Loadings of the leading scaled components per section, with section names."""
    spark = vectors.sparkSession
    n, keep = non_constant_columns(vectors)
    kk = min(k, len(keep), n - 1)
    if kk < 1:
        return spark.createDataFrame([], "sec_no string, section string, component int, loading double")
    pc = fit_scaled_pca(vectors, keep, kk).stages[-1].pc.toArray()
    rows = [(sections[c], j + 1, float(pc[i][j])) for i, c in enumerate(keep) for j in range(kk)]
    loads = spark.createDataFrame(rows, "sec_no string, component int, loading double")
    section_names = names.select("sec_no", "section").distinct()
    return loads.join(broadcast_if_small(section_names), "sec_no", "left").select(
        "sec_no", "section", "component", "loading"
    )
