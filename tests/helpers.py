"""Helpers shared by the tests: table folders, DuckDB views over them and result comparison.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

TABLES = [
    "claim_lines", "eligibility", "hcc_map", "hcc_hierarchy", "age_sex_bands", "model_formulas",
    "model_factors", "factor_labels", "drug_codes", "drug_factors", "proc_ranges", "range_fixes", "icd_dictionary",
]


def data_folder(name: str) -> str:
    """Path of one table folder below ``TEST_DATA_DIR`` (``sf0.01``, ``odd``, ...).

    The ``odd`` folder (nulls, repeated rows and keys) may be absent from a
    data folder; tests that need it are skipped then, never run on other data.
    """
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if name == "odd" and not os.path.isdir(path):
        pytest.skip("no odd tables below TEST_DATA_DIR")
    return path


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x))) for x in row)


def _close(a, b, tol=1e-6):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare_rows(spark_rows, sql_rows, tol=1e-6, ordered=False):
    """Compare two row lists as multisets (or in order); returns a message or None when equal."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows] if ordered else normalise(spark_rows)
    b = [tuple(_norm(v) for v in r) for r in sql_rows] if ordered else normalise(sql_rows)
    if len(a) != len(b):
        return f"row count differs: spark {len(a)} vs sql {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q, tol) for p, q in zip(x, y)):
            return f"row {i} differs: spark {x} vs sql {y}"
    return None
