"""Which rows of an embedding table can be compared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (array<double>) of the rows that can be compared.

    These have an id and a vector that isn't null or zero and holds finite components only.
    """
    out = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
    return out.filter(given & finite & F.exists("embedding", lambda x: x != 0))
