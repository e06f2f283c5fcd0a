"""Numeric profiles from batches against exact figures over all rows."""

import math
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens import jobs
from revlens.plans.period_profiles import COLUMNS, add_to_profile, read_profile
from tests.rows import raw_frame, rev


def exact_values(spark, folder):
    """All values of each period, table and column, and the periods that have rows at all."""
    found = defaultdict(list)
    for name, df in (("review", jobs.clean_reviews(spark, folder)), ("tip", jobs.clean_tips(spark, folder))):
        for row in df.collect():
            periods = ["all"] if row.date is None else ["all", f"{row.date:%Y}", f"{row.date:%Y-%m}"]
            for period in periods:
                for column in COLUMNS[name]:
                    value = row[column]
                    found[period, name, column] += [] if value is None or math.isnan(value) else [value]
    return found


@pytest.mark.parametrize("batches", [1, 5])
def test_figures_do_not_depend_on_the_split(spark, odd, batches):
    raw, root = jobs.raw_tables(spark, odd), tempfile.mkdtemp(prefix="run-")
    for i in range(batches):
        parts = [df.where(F.pmod(F.xxhash64("user_id", "date"), F.lit(batches)) == i) for df in (raw.review, raw.tip)]
        add_to_profile(root, str(i), *parts)
    add_to_profile(root, str(i), *parts)
    expected, rows = exact_values(spark, odd), read_profile(spark, root).collect()
    assert {(r.period, r.table_name, r.column_name) for r in rows} == set(expected) and len(rows) == len(expected)
    for r in rows:
        values = np.sort(expected[r.period, r.table_name, r.column_name])
        assert r["count"] == len(values)
        if not len(values):
            assert r["mean"] is r["min"] is r["p25"] is r["p50"] is r["p75"] is r["max"] is None
            continue
        assert (r["min"], r["max"]) == (values[0], values[-1]) and math.isclose(r["mean"], values.mean(), rel_tol=1e-9)
        for share in (25, 50, 75):
            first, last = np.searchsorted(values, r[f"p{share}"]), np.searchsorted(values, r[f"p{share}"], side="right")
            assert last > first, "a quartile is one of the values"
            rank, slack = share / 100 * len(values), 0.01 * len(values) + 1
            assert first - slack <= rank <= last + slack


def test_quartiles_of_many_values(spark):
    # Made-up vote counts, all different, so that sketches must leave most of them out.
    review, root = raw_frame(spark, "review", [rev("r")]), tempfile.mkdtemp(prefix="run-")
    for i in range(3):
        many = review.drop("useful").join(spark.range(i, 300_000, 3).select(F.col("id").cast("int").alias("useful")))
        add_to_profile(root, str(i), many.select(*review.columns))
    row = read_profile(spark, root).where("period = '2018' AND column_name = 'useful'").first()
    assert row["count"] == 300_000 and row["mean"] == 149_999.5
    assert all(abs(row[f"p{share}"] - 3_000 * share) < 3_000 for share in (25, 50, 75))
