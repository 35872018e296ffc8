"""Readers and sinks: explicit schemas, all-string CSV, written tables under the shared folder."""

from __future__ import annotations

import os
import tempfile

from claimwise.operators.relational import union_fill
from claimwise.sources import SCHEMAS, job_folder, read_all_strings_csv, read_table, write_csv, write_table
from claimwise.sources.writers import checkpoint_root
from helpers import data_folder


def test_parquet_read_uses_declared_schema(spark):
    df = read_table(spark, data_folder("odd"), "proc_ranges")
    assert df.schema == SCHEMAS["proc_ranges"]
    assert df.count() > 0


def test_csv_reads_keep_codes_as_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    with open(os.path.join(folder, "range_fixes.csv"), "w") as f:
        f.write("section,range_start,range_end\nLab,00100,00199\nRadiology, 0300,0399\n")
    fixes = read_table(spark, folder, "range_fixes", fmt="csv")
    assert [tuple(r) for r in fixes.collect()] == [("Lab", "00100", "00199"), ("Radiology", " 0300", "0399")]
    extra = read_all_strings_csv(spark, os.path.join(folder, "range_fixes.csv"), ["section", "range_start", "range_end"])
    ranges = read_table(spark, data_folder("odd"), "proc_ranges")
    both = union_fill(ranges, extra)
    assert both.count() == ranges.count() + 2
    assert both.filter("seq is null").count() == 2


def test_jobs_write_below_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = job_folder(spark, "t"), job_folder(spark, "t")
    assert a != b and a.startswith(root) and b.startswith(root)
    df = spark.createDataFrame([(1, "x"), (2, None)], "id int, v string")
    back = write_table(df, os.path.join(a, "table"))
    assert sorted(tuple(r) for r in back.collect()) == [(1, "x"), (2, None)]
    path = write_csv(df, os.path.join(a, "csv"))
    assert spark.read.option("header", True).csv(path).count() == 2
