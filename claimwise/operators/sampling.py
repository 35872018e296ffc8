"""Repeatable sampling and fold assignment by hashing ids.

A row's choice depends only on its id (and a fixed seed), never on the
partitioning, the data order or a random generator's state, so every run
and every re-executed task chooses the same ids.  No join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Resolution of the hash-based choice: probabilities are applied in steps of 1e-9.
_RESOLUTION = 1_000_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_unit(id_col, seed: int = 0) -> Column:
    """A pseudo-random number in [0, 1) that is a fixed function of the id."""
    return F.pmod(F.xxhash64(_col(id_col), F.lit(seed)), F.lit(_RESOLUTION)) / F.lit(float(_RESOLUTION))


def hash_fold(id_col, k: int, seed: int = 0) -> Column:
    """Fold number 1..k, a fixed function of the id, each fold equally likely."""
    return (F.pmod(F.xxhash64(_col(id_col), F.lit(seed)), F.lit(k)) + 1).cast("int")


def cluster_sample(df: DataFrame, id_col: str, p: float, seed: int = 0) -> DataFrame:
    """Rows of the ids chosen independently with probability ``p`` (all rows of a chosen id)."""
    return df.filter(hash_unit(id_col, seed) < F.lit(p))
