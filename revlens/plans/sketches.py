"""Approximate and one-pass summaries: distinct reviewers, quantiles, heavy hitters.

Distinct reviewers use mergeable HLL sketches: one sketch per business is
built with partial aggregation (the hot business becomes one sketch, not one
task's worth of ids), and the per-business sketches are unioned per city.
Stored per-business sketches can be re-unioned for any grouping without
rescanning reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.ranking import top_k
from revlens.sources.raw import RawTables


def reviewer_sketches_per_business(review: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per ``business_id``: review rows and an HLL sketch of distinct ``user_id``."""
    return review.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.hll_sketch_agg("user_id", lg_k).alias("_sketch"),
    )


def approx_distinct_reviewers_per_city(raw: RawTables, lg_k: int = 12) -> DataFrame:
    """Review rows and estimated distinct reviewers per (state, normalised city).

    A city is the business's state and its city trimmed and lower-cased;
    reviews of unknown businesses are left out. ``lg_k`` 12 gives about 1.6%
    standard error; small sets are counted exactly.
    """
    cities = raw.business.groupBy("business_id").agg(
        F.any_value("state").alias("state"), F.any_value(F.lower(F.trim("city"))).alias("city")
    )
    per_business = reviewer_sketches_per_business(raw.review, lg_k)
    return (
        per_business.join(cities, "business_id")
        .groupBy("state", "city")
        .agg(
            F.sum("reviews").cast("long").alias("reviews"),
            F.hll_sketch_estimate(F.hll_union_agg("_sketch", True)).alias("est_reviewers"),
        )
    )


def approx_declared_count_quantiles(raw: RawTables, accuracy: int = 10_000) -> DataFrame:
    """Per state: businesses and the approximate 50th, 90th and 99th percentile of review counts.

    Quantiles are actual values whose rank is within ``1 / accuracy`` of the
    group's size from the exact rank; NULL counts are skipped.
    """
    q = F.percentile_approx("review_count", [0.5, 0.9, 0.99], accuracy)
    return (
        raw.business.where(F.col("review_count").isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("businesses"), q.alias("_q"))
        .select(
            "state",
            "businesses",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def heavy_hitter_businesses(raw: RawTables, k: int = 100) -> DataFrame:
    """The ``k`` most reviewed business ids, counted in one pass over all reviews.

    Counting is a map-side combined aggregate (each task ships one partial
    count per business it saw), and the top ``k`` are taken per task before
    the final merge, so no task holds more than its own partials. The counts
    are exact, which is within any error bound for this report.
    """
    counts = raw.review.groupBy("business_id").agg(F.count(F.lit(1)).alias("est_reviews"))
    return top_k(counts, [F.col("est_reviews").desc(), F.col("business_id").asc()], k)


# The same answer in DuckDB SQL: exact counts, which the one-pass report reproduces.

HEAVY_HITTER_BUSINESSES_SQL = """
SELECT business_id, count(*) AS est_reviews FROM review GROUP BY business_id
ORDER BY est_reviews DESC, business_id ASC LIMIT 100
"""
