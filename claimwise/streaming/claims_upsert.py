"""Streaming upsert of claim lines into a claims table holding the latest version of every line.

The feed is read with Structured Streaming (file source, explicit schema).
Each micro-batch is reduced to the latest version per (claim, line) and
appended to the table under ``batch_id=<n>``; the table is read as the
latest version per line over all batches (merge on read), and
``compact_claims_table`` writes a merged snapshot.

Why this survives stops, restarts and lost executors:

* the checkpoint records which source files each batch read, so a restart
  resumes after the last committed batch and a replayed batch reads the same
  files;
* a batch whose folder already holds a commit marker (``_SUCCESS``) is not
  written again, and a replay after a partial write only appends copies of
  rows already there;
* "latest ``loaded_at`` wins" is order-independent and copies are harmless,
  so late or repeated versions never replace newer ones.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.operators.windows import latest_per_key
from claimwise.sources.schemas import CLAIM_LINES

LINE_KEY = ["deid_clm_id", "clm_line_no"]


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def merge_batch(table_dir: str):
    """``foreachBatch`` function appending a batch's latest versions under its batch id."""

    def _merge(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(table_dir, f"batch_id={batch_id}")
        if _exists(batch.sparkSession, os.path.join(target, "_SUCCESS")):
            return
        latest_per_key(batch, LINE_KEY, "loaded_at").write.mode("append").parquet(target)

    return _merge


def start_claims_upsert(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the upsert stream from ``source`` (Parquet files of claim lines) into ``table_dir``.

    ``source`` is a folder that new files arrive in, or a single file (then
    its folder is watched for that file name only).  With ``available_now``
    the query processes what has arrived and stops; otherwise it keeps
    running until stopped.  Returns the ``StreamingQuery``.
    """
    reader = spark.readStream.schema(CLAIM_LINES)
    if _is_file(spark, source):
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(merge_batch(table_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_claims_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The claims table: latest version of every (claim, line) over all written batches."""
    rows = spark.read.schema(CLAIM_LINES).parquet(table_dir)
    return latest_per_key(rows.select(*CLAIM_LINES.fieldNames()), LINE_KEY, "loaded_at")


def compact_claims_table(spark: SparkSession, table_dir: str, out_dir: str) -> DataFrame:
    """Write a merged snapshot (one row per line) of the table to a new folder ``out_dir`` and return it."""
    read_claims_table(spark, table_dir).write.mode("errorifexists").parquet(out_dir)
    return spark.read.schema(CLAIM_LINES).parquet(out_dir)


def run_claims_upsert(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Process everything that has arrived in ``source`` and return the merged claims table.

    The stream keeps its batch folders and checkpoint in ``work_dir``, so a
    later call with the same ``work_dir`` resumes where this one stopped.
    After the stream has caught up, a merged snapshot (one row per claim
    line) is written to a new folder and returned, so readers scan it
    without merging the batches again.
    """
    table_dir = os.path.join(work_dir, "claims_table")
    q = start_claims_upsert(spark, source, table_dir, os.path.join(work_dir, "checkpoint"))
    q.awaitTermination()
    if not _exists(spark, table_dir):
        return spark.createDataFrame([], CLAIM_LINES)
    snapshot = os.path.join(work_dir, f"snapshot-{uuid.uuid4().hex[:12]}")
    return compact_claims_table(spark, table_dir, snapshot).select(*[F.col(c) for c in CLAIM_LINES.fieldNames()])
