"""Readers for the input tables.

Every table is read from Parquet (``<base>/<name>.parquet``, a file or a
folder of part files) or CSV with its declared schema.  Filters and column
selections applied afterwards push down into the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.sources.schemas import LARGE_TABLES, SCHEMAS


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read input table ``name`` below ``base`` with its explicit schema."""
    schema = SCHEMAS[name]
    path = os.path.join(base, f"{name}.{fmt}") if fmt == "parquet" else os.path.join(base, f"{name}.csv")
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.parquet(path)


def read_all_strings_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV of corrections with every column as a string (codes keep leading zeros)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).option("header", True).csv(path)


@dataclass
class Tables:
    """Lazy accessor for the input tables of one data folder.

    Each table's DataFrame is created once per accessor and reused by every
    plan built from it (nothing is persisted; Spark reads the files when a
    plan runs).
    """

    spark: SparkSession
    base: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            df = read_table(self.spark, self.base, name)
            self._cache[name] = df
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def only_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project to ``columns`` in that order (lets the scan read only these)."""
    return df.select(*[F.col(c) for c in columns])


__all__ = ["Tables", "read_table", "read_all_strings_csv", "only_columns", "LARGE_TABLES"]
