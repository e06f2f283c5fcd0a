"""Profiles against brute-force figures computed with pandas."""

import math

import numpy as np

from revlens import jobs
from revlens.plans.cleaning import clean_all
from revlens.sources.raw import read_raw_tables


def _frames(spark, folder):
    raw = read_raw_tables(spark, folder)
    clean = clean_all(raw)
    out = {("raw", n): df for n, df in raw.items()}
    out.update({("clean", n): df for n, df in clean.items()})
    return out


def test_profile_numeric_matches_pandas(spark, odd):
    frames = _frames(spark, odd)
    got = {(r.stage, r.table_name, r.column_name): r for r in jobs.profile_numeric(spark, odd).collect()}
    expected_keys = set()
    for (stage, table), df in frames.items():
        numeric = [f.name for f in df.schema.fields if f.dataType.simpleString() in ("int", "bigint", "float", "double")]
        if not numeric:
            continue
        pdf = df.select(*numeric).toPandas()
        for c in numeric:
            expected_keys.add((stage, table, c))
            values = pdf[c].dropna().astype(float).values
            values = np.sort(values[~np.isnan(values)])
            row = got[(stage, table, c)]
            assert row["count"] == len(values)
            if len(values) == 0:
                assert row.mean is None and row["min"] is None
                continue
            assert math.isclose(row.mean, values.mean(), rel_tol=1e-9, abs_tol=1e-12)
            if len(values) > 1:
                assert math.isclose(row.stddev, values.std(ddof=1), rel_tol=1e-9, abs_tol=1e-12)
            else:
                assert row.stddev is None
            assert row["min"] == values[0] and row["max"] == values[-1]
            n = len(values)
            for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
                ranks = np.nonzero(values == v)[0] + 1
                assert len(ranks) and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1
    assert set(got) == expected_keys


def test_profile_sample_rows_are_real(spark, odd):
    frames = _frames(spark, odd)
    sample = jobs.profile_sample(spark, odd).collect()
    by_row = {}
    for r in sample:
        by_row.setdefault((r.table_name, r.row_no), {})[r.column_name] = r.value
    for (table, _row_no), cells in by_row.items():
        df = frames[("raw", table)]
        assert set(cells) == set(df.columns)
        rendered = df.select(*[df[c].cast("string").substr(1, 50).alias(c) for c in df.columns]).collect()
        assert any(all(row[c] == cells[c] for c in df.columns) for row in rendered)
    counts = {}
    for table, _ in by_row:
        counts[table] = counts.get(table, 0) + 1
    assert counts == {t: min(5, frames[("raw", t)].count()) for t in ("business", "review", "users", "checkin", "tip")}


def test_profile_before_after_joins_both_stages(spark, odd):
    nulls = {(r.stage, r.table_name, r.column_name): r.null_pct for r in jobs.profile_nulls(spark, odd).collect()}
    shape = {(r.stage, r.table_name): r.row_count for r in jobs.profile_shape(spark, odd).collect()}
    rows = jobs.profile_before_after(spark, odd).collect()
    columns = {(t, c) for (_, t, c) in nulls}
    assert {(r.table_name, r.column_name) for r in rows} == columns
    for r in rows:
        assert r.raw_rows == shape.get(("raw", r.table_name))
        assert r.clean_rows == shape.get(("clean", r.table_name))
        assert r.raw_null_pct == nulls.get(("raw", r.table_name, r.column_name))
        assert r.clean_null_pct == nulls.get(("clean", r.table_name, r.column_name))
