"""Stored tables with rows of about a megabyte."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from revlens.llm.text import stored


def test_tasks_hold_few_large_rows(spark):
    numbers = F.transform(F.sequence(F.lit(1), F.lit(250_000)), lambda x: F.hash(x, "id"))
    rows = spark.range(0, 60, 1, 1).select("id", numbers.alias("numbers"))
    kept = stored(rows, "test", large_rows=True)
    files = {os.path.dirname(f.removeprefix("file://").removeprefix("file:")) for f in kept.inputFiles()}
    groups = [pq.ParquetFile(f).metadata for folder in files for f in glob.glob(f"{folder}/*.parquet")]
    sizes = [m.row_group(i).num_rows for m in groups for i in range(m.num_row_groups)]
    assert sum(sizes) == 60 and max(sizes) <= 20
    assert kept.agg(F.sum(F.size("numbers"))).first()[0] == 60 * 250_000
