"""Bursts of reviews: each business's busiest days in a row, to find review bombing and bought praise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.plans.activity import distinct_reviews
from revlens.plans.cleaning import clean_reviews, with_clean_tables


def busiest_review_week(review: DataFrame, days: int = 7) -> DataFrame:
    """Per business, the stretch of ``days`` calendar days with most reviews, and the stars inside and outside it.

    A stretch starts on a day with a review; of equal ones the earliest counts.
    Copies of a review count once, undated reviews not at all, and reviews
    without stars count as reviews only. Reviews become one row per business and
    day before any window runs, so a business has as many rows as it has days.
    """
    dated = distinct_reviews(clean_reviews(review)).where(F.col("date").isNotNull())
    daily = dated.groupBy("business_id", "date").agg(
        F.count(F.lit(1)).alias("_n"), F.count("stars").alias("_rated"), F.coalesce(F.sum("stars"), F.lit(0.0)).alias("_stars")
    )
    ahead = Window.partitionBy("business_id").orderBy(F.unix_date("date")).rangeBetween(0, days - 1)
    stretches = daily.select("*", *[F.sum(c).over(ahead).alias(f"{c}_in") for c in ("_n", "_rated", "_stars")])
    best = F.max_by(F.struct("date", "_n_in", "_rated_in", "_stars_in"), F.struct("_n_in", -F.unix_date("date")))
    found = stretches.groupBy("business_id").agg(
        best.alias("b"), *[F.sum(c).alias(c) for c in ("_n", "_rated", "_stars")]
    )
    return found.select(
        "business_id",
        F.col("b.date").alias("first_day"),
        F.col("b._n_in").alias("week_reviews"),
        F.col("_n").alias("all_reviews"),
        F.try_divide("b._stars_in", "b._rated_in").alias("week_stars"),
        F.try_divide(F.col("_stars") - F.col("b._stars_in"), F.col("_rated") - F.col("b._rated_in")).alias("other_stars"),
    )


# The same answer in DuckDB SQL, from the single reviews.

BUSIEST_REVIEW_WEEK_SQL = with_clean_tables("""
r AS (SELECT DISTINCT * FROM clean_reviews WHERE date IS NOT NULL),
w AS (SELECT d.business_id, d.date AS first_day, count(*) AS week_reviews, avg(r.stars) AS week_stars
      FROM (SELECT DISTINCT business_id, date FROM r) d
      JOIN r ON r.business_id = d.business_id AND r.date BETWEEN d.date AND d.date + 6 GROUP BY 1, 2),
b AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY week_reviews DESC, first_day) = 1)
SELECT b.business_id, b.first_day, b.week_reviews, count(*) AS all_reviews, b.week_stars,
       avg(r.stars) FILTER (WHERE r.date < b.first_day OR r.date > b.first_day + 6) AS other_stars
FROM b JOIN r ON r.business_id = b.business_id GROUP BY b.business_id, b.first_day, b.week_reviews, b.week_stars
""")
