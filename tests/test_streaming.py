"""The streaming claims upsert: restarts and replays give the table of one batch run."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from claimwise.operators.windows import latest_per_key
from claimwise.sources.readers import read_table
from claimwise.streaming.claims_upsert import LINE_KEY, merge_batch, read_claims_table, start_claims_upsert
from helpers import data_folder


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_restarts_give_the_whole_table_result(spark):
    lines = read_table(spark, data_folder("odd"), "claim_lines")
    want = latest_per_key(lines, LINE_KEY, "loaded_at")
    work = tempfile.mkdtemp(prefix="upsert-test-")
    source, table, ck = (os.path.join(work, d) for d in ("source", "table", "checkpoint"))
    # Deliver the feed in four files, newest rows first, so late versions arrive after newer ones.
    parts = lines.withColumn("_part", F.pmod(F.xxhash64("deid_clm_id", "loaded_at"), F.lit(4)))
    for i in range(4):
        batch = parts.filter(F.col("_part") == i).drop("_part")
        batch.coalesce(1).write.mode("overwrite").parquet(os.path.join(work, f"staged_{i}"))
    for i in range(4):
        staged = os.path.join(work, f"staged_{i}")
        name = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
        os.makedirs(source, exist_ok=True)
        os.link(os.path.join(staged, name), os.path.join(source, f"part_{i}.parquet"))
        # A fresh start from the same checkpoint after every delivery: a stop and restart.
        q = start_claims_upsert(spark, source, table, ck, max_files_per_trigger=1)
        q.awaitTermination()
    got = read_claims_table(spark, table)
    assert got.count() == got.select(*LINE_KEY).distinct().count()
    assert _same(got.select(*lines.columns), want.select(*lines.columns))


def test_replayed_batch_is_not_written_twice(spark):
    lines = read_table(spark, data_folder("odd"), "claim_lines").limit(200)
    table = os.path.join(tempfile.mkdtemp(prefix="upsert-replay-"), "table")
    merge = merge_batch(table)
    merge(lines, 0)
    first = spark.read.parquet(table).count()
    merge(lines, 0)
    assert spark.read.parquet(table).count() == first
