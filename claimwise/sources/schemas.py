"""Explicit schemas of every input table.

Reading with a declared schema keeps types stable (codes stay strings even
when they look numeric) and lets Spark skip schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
}


def _schema(spec: str) -> T.StructType:
    """Schema from ``"name TYPE, name TYPE"``; built without a running session."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


CLAIM_LINES = _schema(
    "deid_clm_id BIGINT, clm_line_no INT, deid_pat_id BIGINT, pat_birth_dt DATE, clm_type STRING, "
    "clm_status STRING, clm_coverage_type STRING, rend_npi BIGINT, rend_taxonomy_cd_desc STRING, "
    "rend_cms_spec_cd STRING, rend_cms_spec_cd_desc STRING, place_of_srv_cd STRING, "
    "place_of_srv_cd_desc STRING, proc_cd_type STRING, proc_cd STRING, proc_cd_desc STRING, "
    "allowed_charge_amt_src DOUBLE, total_charge_amt DOUBLE, srv_start_dt DATE, srv_end_dt DATE, "
    "diag_cd_1 STRING, diag_cd_2 STRING, diag_cd_3 STRING, diag_cd_4 STRING, diag_cd_5 STRING, "
    "loaded_at TIMESTAMP"
)

ELIGIBILITY = _schema(
    "deid_mbr_id BIGINT, mbr_gender STRING, mbr_birth_dt DATE, cov_start_dt DATE, cov_end_dt DATE"
)

HCC_MAP = _schema(
    "obs STRING, icd10 STRING, icd10_label STRING, valid_2021 STRING, valid_2022 STRING, "
    "age_cond STRING, sex_cond STRING, age_split STRING, sex_split STRING, "
    "cc_1 DOUBLE, cc_2 DOUBLE, cc_3 DOUBLE, comment STRING"
)

HCC_HIERARCHY = _schema("obs STRING, hcc STRING, set_zero STRING, label STRING")

AGE_SEX_BANDS = _schema("model STRING, variable STRING, description STRING")

MODEL_FORMULAS = _schema(
    "row_no INT, model STRING, variable STRING, description STRING, used STRING, formula STRING"
)

MODEL_FACTORS = _schema(
    "model STRING, variable STRING, is_used STRING, platinum_level STRING, gold_level STRING, "
    "silver_level STRING, bronze_level STRING, catastrophic_level STRING"
)

FACTOR_LABELS = _schema("variable STRING, description STRING")

DRUG_CODES = _schema("rxc STRING, rxc_label STRING, hcpcs STRING")

DRUG_FACTORS = MODEL_FACTORS

PROC_RANGES = _schema("seq INT, section STRING, range_start STRING, range_end STRING")

RANGE_FIXES = _schema("section STRING, range_start STRING, range_end STRING")

ICD_DICTIONARY = _schema("code STRING, short_desc STRING")

SCHEMAS: dict[str, T.StructType] = {
    "claim_lines": CLAIM_LINES,
    "eligibility": ELIGIBILITY,
    "hcc_map": HCC_MAP,
    "hcc_hierarchy": HCC_HIERARCHY,
    "age_sex_bands": AGE_SEX_BANDS,
    "model_formulas": MODEL_FORMULAS,
    "model_factors": MODEL_FACTORS,
    "factor_labels": FACTOR_LABELS,
    "drug_codes": DRUG_CODES,
    "drug_factors": DRUG_FACTORS,
    "proc_ranges": PROC_RANGES,
    "range_fixes": RANGE_FIXES,
    "icd_dictionary": ICD_DICTIONARY,
}

# Tables that grow with the data; the others are fixed model or reference tables.
LARGE_TABLES = frozenset({"claim_lines", "eligibility"})
