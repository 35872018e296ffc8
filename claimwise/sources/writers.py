"""Sinks: Parquet tables, CSV files, and the shared folder for job output.

Job outputs and checkpoints live below the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never in a machine-local temporary
folder, so that any executor can read them after the writer is lost.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only a local-mode session without the setting gets a fresh folder of its
    own, which is then registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    root = sc.getCheckpointDir()
    if root:
        return root
    master = sc.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="claimwise-")
    sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "jobs", f"{name}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back.

    Reading back cuts the lineage: later plans start from the written files,
    and their size is known to the planner for broadcast decisions.  By
    default an existing path is an error, never replaced.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as CSV with a header (a folder of part files); returns the path."""
    df.write.mode(mode).option("header", True).csv(path)
    return path
