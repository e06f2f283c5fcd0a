"""Incremental jobs stopped part-way and rerun end equal to the whole-input answer."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from revlens.plans import activity, export, incremental
from revlens.sources.raw import read_raw_tables
from revlens.streaming.upsert import merge_by_key, stored_table
from tests.support import assert_same_rows, duck, rows_of


class Stop(RuntimeError):
    """A stop injected by the test."""


def test_clean_refresh_survives_a_stop_before_logging(spark, odd, monkeypatch):
    raw = read_raw_tables(spark, odd)
    work = tempfile.mkdtemp(prefix="run-")
    raw_root, clean_root = f"{work}/raw", f"{work}/clean"
    half = {name: F.xxhash64(df.columns[0]) % 2 == 0 for name, df in raw.items()}
    for name, df in raw.items():
        df.where(half[name]).write.parquet(f"{raw_root}/{name}/part=a")
    incremental.refresh_clean_tables(spark, raw_root, clean_root)
    for name, df in raw.items():
        df.where(~half[name]).write.parquet(f"{raw_root}/{name}/part=b")

    real = spark.createDataFrame

    def failing_log(data, schema=None, *args, **kwargs):
        if schema is incremental.LOG_SCHEMA:
            raise Stop("stopped before the progress log")
        return real(data, schema, *args, **kwargs)

    monkeypatch.setattr(spark, "createDataFrame", failing_log)
    with pytest.raises(Stop):
        incremental.refresh_clean_tables(spark, raw_root, clean_root)
    monkeypatch.undo()
    sizes = rows_of(incremental.refresh_clean_tables(spark, raw_root, clean_root))
    assert_same_rows(sizes, duck(odd).sql(export.BUILD_CLEAN_TABLES_SQL).fetchall(), "sizes")
    reviews = rows_of(incremental.read_refreshed_table(spark, clean_root, "review"))
    from revlens.plans.cleaning import CLEAN_REVIEWS_SQL

    assert_same_rows(reviews, duck(odd).sql(CLEAN_REVIEWS_SQL).fetchall(), "reviews")


def test_scorecard_refresh_survives_a_stop_mid_batch(spark, odd, monkeypatch):
    raw = read_raw_tables(spark, odd)
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "card")
    early = (F.col("date") < F.lit("2019-01-01")) | F.col("date").isNull()
    incremental.start_scorecard(spark, root, raw.business, raw.checkin, raw.review.where(early), raw.tip.where(early))

    real = incremental.merge_by_key

    def stop_at_scorecard(spark_, path, *args, **kwargs):
        if path.endswith("/scorecard"):
            raise Stop("stopped before the scorecard merge")
        return real(spark_, path, *args, **kwargs)

    monkeypatch.setattr(incremental, "merge_by_key", stop_at_scorecard)
    with pytest.raises(Stop):
        incremental.refresh_scorecard(
            spark, root, raw.business, raw.checkin, raw.review.where(~early), raw.tip.where(~early), "late"
        )
    monkeypatch.undo()
    card = incremental.refresh_scorecard(
        spark, root, raw.business, raw.checkin, raw.review.where(~early), raw.tip.where(~early), "late"
    )
    assert_same_rows(rows_of(card), duck(odd).sql(activity.BUSINESS_SCORECARD_SQL).fetchall(), "scorecard")


def files_under(root):
    return {os.path.join(at, f) for at, _, names in os.walk(root) for f in names}


def test_merge_writes_only_what_changes(spark):
    """A repeated merge writes nothing, and a value that moves to another column is a change."""
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "table")
    rows = [(f"k{i}", i, None) for i in range(50)]
    schema = "k STRING, a INT, b INT"
    merge_by_key(spark, path, spark.createDataFrame(rows + rows[:20], schema), ["k"], buckets=8)
    assert sorted(rows) == sorted(map(tuple, stored_table(spark, path, spark.createDataFrame([], schema).schema).collect()))
    before = files_under(path)
    merge_by_key(spark, path, spark.createDataFrame(rows[10:], schema), ["k"])
    assert files_under(path) == before
    moved = spark.createDataFrame([("k7", None, 7)], schema)
    merge_by_key(spark, path, moved, ["k"])
    buckets = {os.path.dirname(f) for f in files_under(path) ^ before} - {path}
    assert len(buckets) == 1
    expected = [r for r in rows if r[0] != "k7"] + [("k7", None, 7)]
    assert sorted(expected, key=str) == sorted(map(tuple, stored_table(spark, path, moved.schema).collect()), key=str)


def test_scorecard_rows_are_computed_once(spark, odd, monkeypatch):
    """A merge reads its updates several times; joins behind them would then run, and hold memory, as often."""
    raw, plans = read_raw_tables(spark, odd), {}

    def noted(spark_, path, updates, *args, **kwargs):
        plans[os.path.basename(path)] = updates._jdf.queryExecution().optimizedPlan().toString()
        return merge_by_key(spark_, path, updates, *args, **kwargs)

    monkeypatch.setattr(incremental, "merge_by_key", noted)
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "card")
    card = incremental.refresh_scorecard(spark, root, raw.business, raw.checkin, raw.review, raw.tip, "all")
    assert "Join" not in plans["scorecard"] and "Join" not in plans["seen"]
    assert card.count() > 0
