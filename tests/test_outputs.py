"""Stored outputs: CSV round trips, export manifests and failures, resumable runs."""

import os
import tempfile

import pytest
from pyspark.sql import types as T

from revlens import jobs
from revlens.plans import export


def test_write_csv_report_reads_back_every_row(spark, odd):
    root = tempfile.mkdtemp(prefix="run-")
    got = jobs.write_csv_report(spark, odd, "rating_trend_first_vs_last_year", output_root=root).collect()
    expected = jobs.rating_trend_first_vs_last_year(spark, odd).count()
    assert [(r.analysis, r.row_count) for r in got] == [("rating_trend_first_vs_last_year", expected)]


def test_export_failure_names_the_analysis(spark, odd, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-")
    jobs.build_clean_tables(spark, odd, output_root=f"{root}/clean")

    def broken(_clean):
        raise RuntimeError("boom")

    monkeypatch.setitem(export.STANDARD_ANALYSES, "city_size_vs_stars", broken)
    with pytest.raises(export.AnalysisFailed, match="city_size_vs_stars"):
        export.export_reports(spark, f"{root}/clean", f"{root}/reports", ["top5_businesses_per_city", "city_size_vs_stars"])


def test_full_run_resumes_after_a_failed_step(spark, sf001, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-")

    def broken(*_args, **_kwargs):
        raise RuntimeError("stopped")

    # The first run stops at the export step; the rerun finishes it.
    monkeypatch.setattr(export, "export_reports", broken)
    with pytest.raises(RuntimeError):
        export.full_batch_run(spark, sf001, root)
    monkeypatch.undo()
    done_before = sorted(os.listdir(os.path.join(root, "_steps")))
    assert "export_reports" not in done_before and "build_clean_tables" in done_before
    first = [tuple(r) for r in export.full_batch_run(spark, sf001, root).collect()]
    again = [tuple(r) for r in export.full_batch_run(spark, sf001, root).collect()]
    assert first == again
    assert [s for s, _ in first] == list(export.FULL_RUN_STEPS)
    assert dict(first)["export_reports"] == 24 and dict(first)["build_clean_tables"] == 4
    assert dict(first)["profile_shape_raw"] == 5 and dict(first)["profile_shape_clean"] == 4
    assert len(os.listdir(os.path.join(root, "reports"))) == 24


def test_merge_by_key_keeps_its_bucket_layout(spark):
    from revlens.streaming.upsert import merge_by_key, stored_table

    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "table")
    first = spark.createDataFrame([(f"k{i}", i) for i in range(50)], "k STRING, v INT")
    merge_by_key(spark, path, first, ["k"], buckets=8)
    second = spark.createDataFrame([(f"k{i}", i * 10) for i in range(25, 75)], "k STRING, v INT")
    merge_by_key(spark, path, second, ["k"], buckets=3)
    merge_by_key(spark, path, second, ["k"], buckets=5)
    rows = dict(stored_table(spark, path, first.schema).collect())
    assert len(rows) == 75
    assert all(rows[f"k{i}"] == (i if i < 25 else i * 10) for i in range(75))


def test_quarantine_and_passing_rows_agree_with_counts(spark, odd):
    root = tempfile.mkdtemp(prefix="run-")
    counts = {(r.table_name, r.rule): r.violations for r in jobs.validate_raw_tables(spark, odd, output_root=root).collect()}
    quarantined = spark.read.parquet(f"{root}/quarantine").groupBy("table_name", "rule").count().collect()
    assert {(r.table_name, r.rule): r["count"] for r in quarantined} == {k: v for k, v in counts.items() if v}
    raw_counts = {r.table_name: r.row_count for r in jobs.load_raw_tables(spark, odd).collect()}
    for table in ("business", "review", "users", "checkin", "tip"):
        flagged = spark.read.parquet(f"{root}/flagged/{table}")
        rule_cols = [c for c in flagged.columns if c.startswith("_rule_")]
        broken = flagged.where(" OR ".join(rule_cols)).count()
        passed = spark.read.parquet(f"{root}/passed/{table}").count()
        assert passed + broken == raw_counts[table]


def test_export_manifest_counts_match_each_analysis(spark, odd):
    root = tempfile.mkdtemp(prefix="run-")
    manifest = {r.analysis: r.row_count for r in jobs.export_reports(spark, odd, output_root=root).collect()}
    assert list(manifest) == list(export.STANDARD_ANALYSES)
    for name, count in manifest.items():
        assert count == getattr(jobs, name)(spark, odd).count(), name
        assert os.path.isdir(os.path.join(root, "reports", name))


def test_full_run_notices_new_rows(spark, odd):
    """A rerun after a delivery counts its rows; without one it changes nothing."""
    source, root = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for name in ("business", "review", "users", "checkin", "tip"):
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")).write.parquet(f"{source}/{name}.parquet")
    first = dict(map(tuple, export.full_batch_run(spark, source, root).collect()))
    reviews = spark.read.parquet(os.path.join(odd, "review.parquet"))
    reviews.limit(10).write.mode("append").parquet(f"{source}/review.parquet")
    inputs = export._input_state(export.read_raw_tables(spark, source))
    assert export._done_marker(spark, root, "build_clean_tables", inputs) is None
    assert first["build_clean_tables"] == 4
