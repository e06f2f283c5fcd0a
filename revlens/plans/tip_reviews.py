"""Tips next to the stars their authors had given the same business by then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import calendar_date
from revlens.plans.cleaning import clean_reviews, with_clean_tables


def tips_with_latest_review(tip: DataFrame, review: DataFrame) -> DataFrame:
    """Every raw tip row with its author's latest review of that business, of the tip's day or before.

    Of several reviews on that day the greatest id counts. Its columns are NULL
    if there is none or the tip has no date. Reviews and tips are laid in one
    line of days per member and business, where each tip takes the last review
    before it; copies of reviews are gone by then, so no tip multiplies.
    """
    dated = clean_reviews(review).where(F.col("date").isNotNull())
    daily = dated.groupBy("user_id", "business_id", "date").agg(F.max(F.struct("review_id", "stars")).alias("_r"))
    latest = F.struct("_r.review_id", F.col("date").alias("review_date"), "_r.stars")
    reviews = daily.select("user_id", "business_id", "date", latest.alias("_review"))
    tips = tip.select("user_id", "business_id", calendar_date("date").alias("date"), "text", F.lit(1).alias("_tip"))
    line = Window.partitionBy("user_id", "business_id").orderBy(F.asc_nulls_first("date"), F.asc_nulls_first("_tip"))
    found = F.last("_review", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, 0))
    both = reviews.unionByName(tips, allowMissingColumns=True).withColumn("_found", found).where("_tip = 1")
    return both.select(
        "user_id",
        "business_id",
        "text",
        F.col("date").alias("tip_date"),
        "_found.*",
        F.date_diff("date", "_found.review_date").alias("days_since"),
    )


# The same answer in DuckDB SQL, by looking up each tip's reviews.

TIPS_WITH_LATEST_REVIEW_SQL = with_clean_tables("""
r AS (SELECT DISTINCT * FROM clean_reviews WHERE date IS NOT NULL),
t AS (SELECT row_number() OVER () AS n, t.*, c.date AS tip_date FROM tip t
      LEFT JOIN (SELECT DISTINCT date AS raw, CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( .*)?', 's')
                 THEN try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d')::DATE END AS date FROM tip) c ON c.raw = t.date)
SELECT t.user_id, t.business_id, t.text, t.tip_date, r.review_id, r.date AS review_date, r.stars,
       date_diff('day', r.date, t.tip_date)::INTEGER AS days_since
FROM t LEFT JOIN r ON r.user_id = t.user_id AND r.business_id = t.business_id AND r.date <= t.tip_date
QUALIFY row_number() OVER (PARTITION BY t.n ORDER BY r.date DESC NULLS LAST, r.review_id DESC) = 1
""")
