"""Businesses reviewed by many of the same members: exact overlaps of their reviewer sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.overlap import numbered_groups, shared_members
from revlens.plans.cleaning import CleanTables
from revlens.session import ensure_checkpoint_dir


def co_reviewed_business_pairs(clean: CleanTables, min_shared: int = 5) -> DataFrame:
    """Pairs ``business_a < business_b`` with at least ``min_shared`` common reviewers.

    ``shared`` is the size of the intersection of their distinct reviewer
    sets and ``jaccard`` the intersection over the union.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    ensure_checkpoint_dir(clean.review.sparkSession)
    members = clean.review.select("business_id", "user_id").distinct().checkpoint()
    businesses = numbered_groups(members, "business_id")
    pairs = shared_members(members, businesses, "user_id", "business_id", least=min_shared)
    one = businesses.select(F.col("number").alias("a"), F.col("business_id").alias("_a"), F.col("n").alias("_na"))
    other = businesses.select(F.col("number").alias("b"), F.col("business_id").alias("_b"), F.col("n").alias("_nb"))
    return pairs.join(one, "a").join(other, "b").select(
        F.least("_a", "_b").alias("business_a"),
        F.greatest("_a", "_b").alias("business_b"),
        "shared",
        (F.col("shared") / (F.col("_na") + F.col("_nb") - F.col("shared"))).alias("jaccard"),
    )


def co_reviewed_business_pairs_top_k(review: DataFrame, k: int = 10, busy: int = 5_000) -> DataFrame:
    """For each business the ``k`` others that share most distinct reviewers with it.

    Ties go to the neighbour with fewer reviewers, then to the smaller id. A
    single shared member is enough, so no pair can be ruled out beforehand.
    Members of more than ``busy`` businesses may be counted in another way;
    that changes the work, not the answer.
    """
    ensure_checkpoint_dir(review.sparkSession)
    members = review.select("business_id", "user_id").distinct().checkpoint()
    # Numbers follow the order of ties.
    businesses = numbered_groups(members, "business_id")
    best = shared_members(members, businesses, "user_id", "business_id", k=k, busy=busy)
    own = businesses.select(F.col("number").alias("a"), "business_id", F.col("n").alias("_own_n"))
    other = businesses.select(F.col("number").alias("b"), F.col("business_id").alias("neighbour_id"), "n")
    union = F.col("_own_n") + F.col("n") - F.col("shared")
    return best.join(own, "a").join(other, "b").select(
        "business_id", "rank", "neighbour_id", "shared", (F.col("shared") / union).alias("jaccard")
    )


# The same answer in DuckDB SQL: the direct self-join, fine for small test tables.

CO_REVIEWED_BUSINESS_PAIRS_SQL = """
WITH m AS (SELECT DISTINCT business_id, user_id FROM review),
n AS (SELECT business_id, count(*) AS n FROM m GROUP BY business_id),
s AS (SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS shared
      FROM m a JOIN m b ON a.user_id = b.user_id AND a.business_id < b.business_id GROUP BY 1, 2)
SELECT s.business_a, s.business_b, s.shared, s.shared / (na.n + nb.n - s.shared) AS jaccard
FROM s JOIN n na ON na.business_id = s.business_a JOIN n nb ON nb.business_id = s.business_b
WHERE s.shared >= 5
"""

CO_REVIEWED_BUSINESS_PAIRS_TOP_K_SQL = """
WITH m AS (SELECT DISTINCT business_id, user_id FROM review),
n AS (SELECT business_id, count(*) AS n FROM m GROUP BY business_id),
s AS (SELECT a.business_id, b.business_id AS neighbour_id, count(*) AS shared
      FROM m a JOIN m b ON a.user_id = b.user_id AND a.business_id <> b.business_id GROUP BY 1, 2),
r AS (SELECT s.*, na.n AS own_n, nb.n AS other_n, row_number() OVER (
        PARTITION BY s.business_id ORDER BY shared DESC, nb.n, neighbour_id) AS rank
      FROM s JOIN n na ON na.business_id = s.business_id JOIN n nb ON nb.business_id = s.neighbour_id)
SELECT business_id, rank, neighbour_id, shared, shared / (own_n + other_n - shared) AS jaccard FROM r WHERE rank <= 10
"""
