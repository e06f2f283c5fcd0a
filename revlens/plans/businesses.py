"""Standard business reports over the clean tables.

Reports that need review figures aggregate reviews per business first and
join the result to the (much smaller) business table, so the hot business's
reviews are combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import band
from revlens.operators.cohorts import compare_cohorts
from revlens.operators.ranking import top_k, top_k_per_group
from revlens.plans.cleaning import CleanTables, sql_round, with_clean_tables

CHECKIN_BOUNDS = (0, 10, 50, 200, 1000)
CHECKIN_LABELS = ("0", "1-10", "11-50", "51-200", "201-1000", "1000+")


def reviews_per_business(review: DataFrame) -> DataFrame:
    """Row count and mean of non-NULL stars per ``business_id`` of reviews."""
    return review.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("num_reviews"),
        F.avg("stars").alias("avg_review_stars"),
    )


def top3_restaurants_per_state(clean: CleanTables, k: int = 3, category: str = "Restaurants") -> DataFrame:
    """The ``k`` open restaurants of each state with most reviews present.

    Candidates are open businesses listing exactly ``category``; businesses
    without reviews are left out; ties go to the smaller ``business_id``.
    """
    candidates = clean.business.where(
        F.col("is_open") & F.array_contains("categories", category)
    ).select("state", "name", "business_id")
    counts = clean.review.groupBy("business_id").agg(F.count(F.lit(1)).alias("actual_review_count"))
    ranked = top_k_per_group(
        candidates.join(counts, "business_id"),
        ["state"],
        [F.col("actual_review_count").desc(), F.col("business_id").asc()],
        k,
    )
    return ranked.select("state", "name", "business_id", "actual_review_count", "rank")


def highest_rated_per_state(clean: CleanTables, min_reviews: int = 100) -> DataFrame:
    """Per state, the best-rated business declaring more than ``min_reviews`` reviews."""
    candidates = clean.business.where(F.col("review_count") > min_reviews)
    ranked = top_k_per_group(
        candidates,
        ["state"],
        [F.col("stars").desc(), F.col("review_count").desc(), F.col("business_id").asc()],
        1,
    )
    return ranked.select("state", "name", "business_id", "stars", "review_count", "rank")


def weekend_vs_weekday_rating(clean: CleanTables) -> DataFrame:
    """Mean declared stars of businesses open at weekends against weekdays only.

    Always two rows; NULL opening days are in neither group and an empty list
    counts as weekdays only.
    """
    days = F.col("open_days")
    weekend = F.array_contains(days, "Saturday") | F.array_contains(days, "Sunday")
    return compare_cohorts(
        clean.business,
        {"works_weekends": weekend, "weekday_only": days.isNotNull() & ~weekend},
        F.col("stars"),
        "avg_stars",
        "biz_count",
    )


def wifi_vs_no_wifi_rating(clean: CleanTables) -> DataFrame:
    """Mean declared stars by free-WiFi flag (true, false and unknown)."""
    return (
        clean.business.groupBy("has_free_wifi")
        .agg(F.avg("stars").alias("avg_stars"), F.count(F.lit(1)).alias("biz_count"))
        .orderBy(F.col("has_free_wifi").asc_nulls_first())
    )


def checkins_vs_rating(
    clean: CleanTables,
    bounds: tuple[int, ...] = CHECKIN_BOUNDS,
    labels: tuple[str, ...] = CHECKIN_LABELS,
) -> DataFrame:
    """Mean declared stars and check-ins per band of check-in count."""
    return (
        clean.business.withColumn("checkin_bucket", band("checkin_count", bounds, labels))
        .groupBy("checkin_bucket")
        .agg(
            F.avg("stars").alias("avg_stars"),
            F.count(F.lit(1)).alias("biz_count"),
            F.avg("checkin_count").alias("avg_checkins"),
        )
        .orderBy("avg_checkins")
    )


def rating_discrepancy_top20(clean: CleanTables, k: int = 20) -> DataFrame:
    """The ``k`` businesses whose declared stars differ most from their reviews' mean."""
    joined = clean.business.select("business_id", "name", "state", "stars").join(
        reviews_per_business(clean.review), "business_id"
    )
    scored = joined.withColumn(
        "discrepancy", F.round(F.abs(F.col("stars") - F.col("avg_review_stars")), 2)
    )
    best = top_k(
        scored,
        [F.col("discrepancy").desc_nulls_last(), F.col("business_id").asc()],
        k,
        rank_col="rank",
    )
    return best.select(
        "rank", "name", "business_id", "state", "stars", "avg_review_stars", "discrepancy", "num_reviews"
    )


def star_distribution_by_state(clean: CleanTables) -> DataFrame:
    """Open businesses per (state, declared stars); no zero cells."""
    return (
        clean.business.where(F.col("is_open"))
        .groupBy("state", "stars")
        .agg(F.count(F.lit(1)).alias("business_count"))
        .orderBy("state", "stars")
    )


def city_size_vs_stars(clean: CleanTables, min_businesses: int = 10) -> DataFrame:
    """Mean declared stars of open businesses per (state, city) with enough of them."""
    return (
        clean.business.where(F.col("is_open"))
        .groupBy("state", "city")
        .agg(F.round(F.avg("stars"), 2).alias("avg_stars"), F.count(F.lit(1)).alias("business_count"))
        .where(F.col("business_count") >= min_businesses)
        .orderBy(F.col("business_count").desc())
    )


def top5_businesses_per_city(clean: CleanTables, k: int = 5) -> DataFrame:
    """The ``k`` best-rated businesses per city name, open or closed."""
    ranked = top_k_per_group(
        clean.business,
        ["city"],
        [F.col("stars").desc(), F.col("review_count").desc(), F.col("business_id").asc()],
        k,
    )
    return ranked.select("city", "rank", "name", "business_id", "stars", "review_count")


def top10_categories_by_avg_rating(clean: CleanTables, min_businesses: int = 50, k: int = 10) -> DataFrame:
    """The ``k`` categories with best mean declared stars among those with enough businesses."""
    per_category = (
        clean.business.select(F.explode("categories").alias("category"), "stars")
        .groupBy("category")
        .agg(F.avg("stars").alias("avg_stars"), F.count(F.lit(1)).alias("biz_count"))
        .where(F.col("biz_count") >= min_businesses)
    )
    return top_k(per_category, [F.col("avg_stars").desc(), F.col("category").asc()], k)


# The same answer in DuckDB SQL over the raw tables, used by the tests to check the
# reports independently.

TOP3_RESTAURANTS_PER_STATE_SQL = with_clean_tables("""
counts AS (SELECT business_id, count(*) AS actual_review_count FROM clean_reviews GROUP BY business_id),
ranked AS (
  SELECT b.state, b.name, b.business_id, c.actual_review_count,
         row_number() OVER (PARTITION BY b.state ORDER BY c.actual_review_count DESC, b.business_id ASC) AS rank
  FROM clean_businesses b JOIN counts c ON c.business_id = b.business_id
  WHERE b.is_open AND list_contains(b.categories, 'Restaurants'))
SELECT state, name, business_id, actual_review_count, rank::INTEGER AS rank FROM ranked WHERE rank <= 3
""")

HIGHEST_RATED_PER_STATE_SQL = with_clean_tables("""
ranked AS (
  SELECT state, name, business_id, stars, review_count,
         row_number() OVER (PARTITION BY state
                            ORDER BY stars DESC NULLS LAST, review_count DESC NULLS LAST, business_id ASC) AS rank
  FROM clean_businesses WHERE review_count > 100)
SELECT state, name, business_id, stars, review_count, rank::INTEGER AS rank FROM ranked WHERE rank = 1
""")

WEEKEND_VS_WEEKDAY_RATING_SQL = with_clean_tables("""
flags AS (
  SELECT stars, list_contains(open_days, 'Saturday') OR list_contains(open_days, 'Sunday') AS wk,
         open_days IS NOT NULL AS listed
  FROM clean_businesses)
SELECT avg(stars) FILTER (WHERE wk) AS avg_stars, count(*) FILTER (WHERE wk) AS biz_count,
       'works_weekends' AS "group" FROM flags
UNION ALL
SELECT avg(stars) FILTER (WHERE listed AND NOT wk), count(*) FILTER (WHERE listed AND NOT wk),
       'weekday_only' FROM flags
""")

WIFI_VS_NO_WIFI_RATING_SQL = with_clean_tables("""
SELECT has_free_wifi, avg(stars) AS avg_stars, count(*) AS biz_count FROM clean_businesses GROUP BY has_free_wifi
""")

CHECKINS_VS_RATING_SQL = with_clean_tables("""
SELECT CASE WHEN checkin_count <= 0 THEN '0' WHEN checkin_count <= 10 THEN '1-10'
            WHEN checkin_count <= 50 THEN '11-50' WHEN checkin_count <= 200 THEN '51-200'
            WHEN checkin_count <= 1000 THEN '201-1000' ELSE '1000+' END AS checkin_bucket,
       avg(stars) AS avg_stars, count(*) AS biz_count, avg(checkin_count) AS avg_checkins
FROM clean_businesses GROUP BY 1
""")

RATING_DISCREPANCY_TOP20_SQL = with_clean_tables(f"""
agg AS (SELECT business_id, count(*) AS num_reviews, avg(stars) AS avg_review_stars
        FROM clean_reviews GROUP BY business_id),
j AS (SELECT b.name, b.business_id, b.state, b.stars, a.avg_review_stars,
             {sql_round('abs(b.stars - a.avg_review_stars)', 2)} AS discrepancy, a.num_reviews
      FROM clean_businesses b JOIN agg a ON a.business_id = b.business_id)
SELECT (row_number() OVER (ORDER BY discrepancy DESC NULLS LAST, business_id ASC))::INTEGER AS rank,
       name, business_id, state, stars, avg_review_stars, discrepancy, num_reviews
FROM j ORDER BY rank LIMIT 20
""")

STAR_DISTRIBUTION_BY_STATE_SQL = with_clean_tables("""
SELECT state, stars, count(*) AS business_count FROM clean_businesses WHERE is_open GROUP BY state, stars
""")

CITY_SIZE_VS_STARS_SQL = with_clean_tables(f"""
SELECT state, city, {sql_round('avg(stars)', 2)} AS avg_stars, count(*) AS business_count
FROM clean_businesses WHERE is_open GROUP BY state, city HAVING count(*) >= 10
""")

TOP5_BUSINESSES_PER_CITY_SQL = with_clean_tables("""
ranked AS (
  SELECT city, name, business_id, stars, review_count,
         row_number() OVER (PARTITION BY city
                            ORDER BY stars DESC NULLS LAST, review_count DESC NULLS LAST, business_id ASC) AS rank
  FROM clean_businesses)
SELECT city, rank::INTEGER AS rank, name, business_id, stars, review_count FROM ranked WHERE rank <= 5
""")

TOP10_CATEGORIES_BY_AVG_RATING_SQL = with_clean_tables("""
cats AS (SELECT unnest(categories) AS category, stars FROM clean_businesses)
SELECT category, avg(stars) AS avg_stars, count(*) AS biz_count FROM cats GROUP BY category
HAVING count(*) >= 50 ORDER BY avg_stars DESC NULLS LAST, category ASC LIMIT 10
""")
