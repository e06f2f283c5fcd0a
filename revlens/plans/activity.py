"""Catalogue and activity jobs: categories, locations, time profiles, cohorts, scorecards.

Every job reduces reviews, tips and check-ins to per-key aggregates before
joining them to business or member rows; counts of distinct reviews first
deduplicate by ``review_id`` (a shuffle on a near-unique key, so even a hot
business or member is spread across all tasks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import LIST_SEPARATOR, normalise_tag, split_list
from revlens.plans.cleaning import CleanTables, calendar_date, checkin_counts, sql_round, with_clean_tables
from revlens.sources.raw import RawTables


def distinct_reviews(review: DataFrame) -> DataFrame:
    """One row per ``review_id`` (copies of a review are identical)."""
    return review.dropDuplicates(["review_id"])


def category_business_counts(clean: CleanTables) -> DataFrame:
    """Businesses, open businesses and reviews per normalised category.

    Category text is trimmed and lower-cased and empty names dropped; a
    business counts once per category however often it lists it.
    """
    tagged = (
        clean.business.select(
            "business_id",
            "is_open",
            F.explode(F.array_distinct(F.transform("categories", normalise_tag))).alias("category"),
        )
        .where(F.col("category") != "")
        .dropDuplicates(["business_id", "category"])
    )
    reviews = clean.review.groupBy("business_id").agg(F.count(F.lit(1)).alias("_reviews"))
    return (
        tagged.join(reviews, "business_id", "left")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("businesses"),
            F.count_if(F.col("is_open")).alias("open_businesses"),
            F.coalesce(F.sum("_reviews"), F.lit(0)).cast("long").alias("reviews"),
        )
    )


def location_category_rollup(clean: CleanTables) -> DataFrame:
    """Business counts and mean stars for (state, city, category) with subtotals.

    A ``rollup`` gives the four levels in one aggregation; ``grouping_id``
    tells a subtotal from a NULL state or city.
    """
    exploded = clean.business.select("state", "city", F.explode("categories").alias("category"), "stars")
    rolled = exploded.rollup("state", "city", "category").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.avg("stars").alias("avg_stars"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("state_city_category"))
        .when(F.col("_gid") == 1, F.lit("state_city"))
        .when(F.col("_gid") == 3, F.lit("state"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("level"), "state", "city", "category", "businesses", "avg_stars")


def checkin_time_profile(raw: RawTables) -> DataFrame:
    """Check-ins by state, weekday (1 Monday to 7 Sunday) and hour of day.

    Listed times that do not parse as ``yyyy-MM-dd HH:mm:ss`` are ignored.
    Times are counted per business first, so the state join runs over
    (business, weekday, hour) rows.
    """
    # Wall-clock times: no time zone may move an hour.
    full = F.col("_t").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    listed = F.when(full, F.col("_t").try_cast("timestamp_ntz"))
    times = raw.checkin.select(
        "business_id", F.explode(split_list("date")).alias("_t")
    ).select("business_id", listed.alias("_ts"))
    per_business = (
        times.where(F.col("_ts").isNotNull())
        .groupBy(
            "business_id",
            (F.weekday("_ts") + 1).alias("weekday"),
            F.hour("_ts").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    states = raw.business.groupBy("business_id").agg(F.any_value("state").alias("state"))
    return (
        per_business.join(states, "business_id", "left")
        .groupBy("state", "weekday", "hour")
        .agg(F.sum("_n").cast("long").alias("checkins"))
        .select("state", F.col("weekday").cast("int"), F.col("hour").cast("int"), "checkins")
    )


def open_days_profile(clean: CleanTables) -> DataFrame:
    """Open businesses listing hours on each weekday, per state, with their share."""
    open_biz = (
        clean.business.where(F.col("is_open"))
        .select("business_id", "state", "open_days")
        .dropDuplicates(["business_id"])
    )
    listed = open_biz.where(F.col("open_days").isNotNull())
    totals = listed.groupBy(F.col("state").alias("_state")).agg(F.count(F.lit(1)).alias("_listed"))
    per_day = (
        listed.select("business_id", "state", F.explode(F.array_distinct("open_days")).alias("day"))
        .groupBy("state", "day")
        .agg(F.count(F.lit(1)).alias("businesses"))
    )
    # One row per state on the right: a small side, joined null-safely on state.
    return per_day.join(totals, F.col("state").eqNullSafe(F.col("_state"))).select(
        "state", "day", "businesses", (F.col("businesses") / F.col("_listed")).alias("share")
    )


def reviewer_tenure_rating(clean: CleanTables) -> DataFrame:
    """Members, distinct reviews and mean stars by the year members joined."""
    members = clean.users.groupBy("user_id").agg(F.year(F.min("member_since")).alias("join_year"))
    reviews = distinct_reviews(clean.review).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("stars").alias("_s"), F.count("stars").alias("_c")
    )
    return (
        members.join(reviews, "user_id", "left")
        .groupBy("join_year")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("reviews"),
            F.try_divide(F.sum("_s"), F.sum("_c")).cast("double").alias("avg_stars"),
        )
        .withColumn("reviews_per_member", F.col("reviews") / F.col("members"))
        .select(F.col("join_year").cast("int"), "members", "reviews", "avg_stars", "reviews_per_member")
    )


def tip_activity_by_month(clean: CleanTables) -> DataFrame:
    """Tips, tippers, tipped businesses and compliments per month, with distinct reviews."""
    tips = (
        clean.tip.where(F.col("date").isNotNull())
        .groupBy(F.trunc("date", "month").alias("_m"))
        .agg(
            F.count(F.lit(1)).alias("tips"),
            F.count_distinct("user_id").alias("tippers"),
            F.count_distinct("business_id").alias("tipped_businesses"),
            F.coalesce(F.sum("compliment_count"), F.lit(0)).cast("long").alias("compliments"),
        )
    )
    reviews = (
        clean.review.where(F.col("date").isNotNull())
        .groupBy(F.trunc("date", "month").alias("_m"))
        .agg(F.count_distinct("review_id").alias("reviews"))
    )
    joined = tips.join(reviews, "_m", "full")
    return joined.select(
        F.date_format("_m", "yyyy-MM").alias("year_month"),
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("tips", "tippers", "tipped_businesses", "compliments", "reviews")
        ],
    )


def friend_edges(users: DataFrame) -> DataFrame:
    """Distinct (member, listed friend) pairs from raw friend lists.

    Lists are trimmed then split at comma plus spaces; ``'None'``, ``''`` and
    NULL give no friends, empty ids and self-links are dropped.
    """
    text = F.trim(F.col("friends"))
    listed = users.where(text.isNotNull() & (text != "") & (text != "None")).select(
        "user_id", F.explode(F.split(text, LIST_SEPARATOR, -1)).alias("friend_id")
    )
    return listed.where((F.col("friend_id") != "") & (F.col("friend_id") != F.col("user_id"))).distinct()


def friend_degree_distribution(raw: RawTables) -> DataFrame:
    """Members per number of listed friends and per number of mutual friends."""
    members = raw.users.select("user_id").distinct()
    edges = friend_edges(raw.users)
    back = edges.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    listed = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("listed_degree"))
    mutual = edges.join(back, ["user_id", "friend_id"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("mutual_degree")
    )
    degrees = members.join(listed, "user_id", "left").join(mutual, "user_id", "left")
    kinds = F.array(
        F.struct(F.lit("listed").alias("kind"), F.coalesce("listed_degree", F.lit(0)).alias("degree")),
        F.struct(F.lit("mutual").alias("kind"), F.coalesce("mutual_degree", F.lit(0)).alias("degree")),
    )
    return (
        degrees.select(F.inline(kinds))
        .groupBy("kind", "degree")
        .agg(F.count(F.lit(1)).alias("members"))
        .select("kind", F.col("degree").cast("long"), "members")
    )


def elite_members_per_year(clean: CleanTables) -> DataFrame:
    """Distinct members per parsed elite year element."""
    return (
        clean.users.select("user_id", F.explode("elite").alias("elite_year"))
        .where(F.col("elite_year").isNotNull())
        .distinct()
        .groupBy("elite_year")
        .agg(F.count(F.lit(1)).alias("members"))
    )


def monthly_review_kpis(clean: CleanTables) -> DataFrame:
    """Per month: distinct reviews, reviewers, businesses, mean stars and new reviewers."""
    dated = distinct_reviews(clean.review.where(F.col("date").isNotNull())).withColumn(
        "_m", F.trunc("date", "month")
    )
    kpis = dated.groupBy("_m").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("user_id").alias("reviewers"),
        F.count_distinct("business_id").alias("businesses"),
        F.avg("stars").alias("avg_stars"),
    )
    first = (
        dated.groupBy("user_id")
        .agg(F.min("_m").alias("_m"))
        .groupBy("_m")
        .agg(F.count(F.lit(1)).alias("new_reviewers"))
    )
    return kpis.join(first, "_m", "left").select(
        F.date_format("_m", "yyyy-MM").alias("year_month"),
        "reviews",
        "reviewers",
        "businesses",
        "avg_stars",
        F.coalesce(F.col("new_reviewers"), F.lit(0)).cast("long").alias("new_reviewers"),
    )


def reviewer_cohort_retention(clean: CleanTables) -> DataFrame:
    """Members of each first-review month active again N months later."""
    month_index = F.year("date") * 12 + F.month("date") - 1
    active = (
        clean.review.where(F.col("date").isNotNull())
        .select("user_id", month_index.alias("_m"))
        .distinct()
    )
    cohorts = active.groupBy("user_id").agg(F.min("_m").alias("_c"))
    sizes = cohorts.groupBy("_c").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(cohorts, "user_id")
        .groupBy("_c", (F.col("_m") - F.col("_c")).alias("months_after"))
        .agg(F.count(F.lit(1)).alias("active_members"))
    )
    cohort_text = F.format_string(
        "%04d-%02d", F.floor(F.col("_c") / 12).cast("int"), (F.col("_c") % 12 + 1).cast("int")
    )
    return counts.join(sizes, "_c").select(
        cohort_text.alias("cohort"),
        F.col("months_after").cast("int"),
        "active_members",
        "cohort_size",
        (F.col("active_members") / F.col("cohort_size")).alias("retention"),
    )


def business_star_histogram(clean: CleanTables) -> DataFrame:
    """Per business, distinct reviews at each whole star value, other or NULL, and total."""
    stars = F.col("stars")
    counts = [F.count_if(stars == float(s)).alias(f"stars_{s}") for s in range(1, 6)]
    other = F.count_if(stars.isNull() | ~stars.isin(1.0, 2.0, 3.0, 4.0, 5.0)).alias("other_or_null")
    return distinct_reviews(clean.review).groupBy("business_id").agg(
        *counts, other, F.count(F.lit(1)).alias("total")
    )


def business_scorecard(clean: CleanTables, checkins: DataFrame) -> DataFrame:
    """One summary row per clean business: reviews, stars, first/last review, tips, check-ins.

    ``checkins`` is the per-row check-in count table.
    """
    base = clean.business.groupBy("business_id").agg(
        *[F.any_value(c).alias(c) for c in ("name", "state", "stars", "review_count")]
    )
    reviews = distinct_reviews(clean.review).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("avg_review_stars"),
        F.min("date").alias("first_review"),
        F.max("date").alias("last_review"),
    )
    tips = clean.tip.groupBy("business_id").agg(F.count(F.lit(1)).alias("tips"))
    visits = checkins.groupBy("business_id").agg(F.sum("checkin_count").alias("checkins"))
    return scorecard_rows(base, reviews, tips, visits)


def keyed_by_business(card: DataFrame) -> DataFrame:
    """Rows range-partitioned and sorted by ``business_id``, so stored files carry
    disjoint key ranges and a lookup by id reads one file's row groups."""
    return card.repartitionByRange("business_id").sortWithinPartitions("business_id")


def scorecard_rows(base: DataFrame, reviews: DataFrame, tips: DataFrame, visits: DataFrame) -> DataFrame:
    """Join the per-business parts of the scorecard and fill zeros."""
    return (
        base.join(reviews, "business_id", "left")
        .join(tips, "business_id", "left")
        .join(visits, "business_id", "left")
        .select(
            "business_id",
            "name",
            "state",
            "stars",
            "review_count",
            F.coalesce(F.col("reviews"), F.lit(0)).cast("long").alias("reviews"),
            "avg_review_stars",
            "first_review",
            "last_review",
            F.coalesce(F.col("tips"), F.lit(0)).cast("long").alias("tips"),
            F.coalesce(F.col("checkins"), F.lit(0)).cast("long").alias("checkins"),
        )
    )


def user_activity_summary(clean: CleanTables) -> DataFrame:
    """One row per member id seen in reviews, tips or members."""
    reviews = distinct_reviews(clean.review).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("avg_stars"),
        F.sum("useful").alias("useful_votes"),
        F.min("date").alias("_r_first"),
        F.max("date").alias("_r_last"),
    )
    tips = clean.tip.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("tips"), F.min("date").alias("_t_first"), F.max("date").alias("_t_last")
    )
    known = clean.users.select("user_id").distinct().withColumn("_known", F.lit(True))
    joined = known.join(reviews, "user_id", "full").join(tips, "user_id", "full")
    return joined.select(
        "user_id",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
        F.coalesce(F.col("reviews"), F.lit(0)).cast("long").alias("reviews"),
        "avg_stars",
        F.coalesce(F.col("useful_votes"), F.lit(0)).cast("long").alias("useful_votes"),
        F.coalesce(F.col("tips"), F.lit(0)).cast("long").alias("tips"),
        F.least("_r_first", "_t_first").alias("first_active"),
        F.greatest("_r_last", "_t_last").alias("last_active"),
    )


def stratified_review_sample(raw: RawTables, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of distinct reviews with their state and year.

    Each ``review_id`` is kept when a hash of (seed, id) falls below
    ``fraction``, so copies are kept together, reruns agree and every stratum
    is sampled at the same rate. The sample is taken before the business
    join, so only kept rows are joined.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    buckets = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("review_id")), F.lit(buckets)) / F.lit(float(buckets))
    kept = raw.review.where(u < F.lit(fraction)).dropDuplicates(["review_id"])
    states = raw.business.groupBy("business_id").agg(F.any_value("state").alias("state"))
    return kept.join(states, "business_id", "left").select(
        *raw.review.columns, "state", F.year(calendar_date("date")).alias("year")
    )


__all__ = [
    "business_scorecard",
    "business_star_histogram",
    "category_business_counts",
    "checkin_counts",
    "checkin_time_profile",
    "elite_members_per_year",
    "friend_degree_distribution",
    "friend_edges",
    "location_category_rollup",
    "monthly_review_kpis",
    "open_days_profile",
    "reviewer_cohort_retention",
    "reviewer_tenure_rating",
    "stratified_review_sample",
    "tip_activity_by_month",
    "user_activity_summary",
]



def business_review_velocity(clean: CleanTables) -> DataFrame:
    """Distinct reviews per business in trailing windows, and the yearly change.

    Windows end at the latest review date in the data (``as_of``): the last
    30, 90 and 365 days, and the 365 days before those. ``change_pct`` is the
    percent change of the last year over the year before, rounded half up
    to 2, NULL when the year before has none. One row per distinct clean
    business, zeros where nothing falls in a window.
    """
    dated = distinct_reviews(clean.review.where(F.col("date").isNotNull()))
    # The latest date is one scalar, used as a literal.
    as_of = dated.agg(F.max("date")).first()[0]
    end = F.lit(as_of).cast("date")
    age = F.datediff(end, F.col("date"))
    recent = dated.where(age < 730).groupBy("business_id").agg(
        F.count_if(age < 30).alias("reviews_30d"),
        F.count_if(age < 90).alias("reviews_90d"),
        F.count_if(age < 365).alias("reviews_365d"),
        F.count_if(age >= 365).alias("prior_365d"),
    )
    counts = ("reviews_30d", "reviews_90d", "reviews_365d", "prior_365d")
    out = (
        clean.business.select("business_id")
        .distinct()
        .join(recent, "business_id", "left")
        .select("business_id", end.alias("as_of"), *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    )
    change = F.try_divide(F.col("reviews_365d") - F.col("prior_365d"), F.col("prior_365d")) * F.lit(100.0)
    return out.withColumn("change_pct", F.round(F.when(F.col("prior_365d") > 0, change), 2))


def category_rating_by_year(clean: CleanTables) -> DataFrame:
    """Distinct dated reviews and mean stars per normalised category and year.

    A business counts once per normalised category (trimmed, lower-cased,
    empty names dropped); reviews are reduced to (business, year) figures
    before they meet the categories.
    """
    tags = (
        clean.business.select(
            "business_id", F.explode(F.array_distinct(F.transform("categories", normalise_tag))).alias("category")
        )
        .where(F.col("category") != "")
        .distinct()
    )
    yearly = (
        distinct_reviews(clean.review.where(F.col("date").isNotNull()))
        .groupBy("business_id", F.year("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("stars").alias("_s"), F.count("stars").alias("_c"))
    )
    return (
        tags.join(yearly, "business_id")
        .groupBy("category", "year")
        .agg(
            F.sum("_n").cast("long").alias("reviews"),
            F.try_divide(F.sum("_s"), F.sum("_c")).cast("double").alias("avg_stars"),
        )
        .select("category", F.col("year").cast("int"), "reviews", "avg_stars")
    )

# The same answer in DuckDB SQL over the raw tables, used by the tests to check the
# jobs independently.

CATEGORY_BUSINESS_COUNTS_SQL = with_clean_tables("""
tagged AS (SELECT DISTINCT business_id, is_open, lower(trim(c)) AS category
           FROM (SELECT business_id, is_open, unnest(categories) AS c FROM clean_businesses)
           WHERE lower(trim(c)) <> ''),
rv AS (SELECT business_id, count(*) AS n FROM clean_reviews GROUP BY business_id)
SELECT category, count(*) AS businesses, count(*) FILTER (WHERE is_open) AS open_businesses,
       coalesce(sum(rv.n), 0)::BIGINT AS reviews
FROM tagged LEFT JOIN rv ON rv.business_id = tagged.business_id GROUP BY category
""")

LOCATION_CATEGORY_ROLLUP_SQL = with_clean_tables("""
x AS (SELECT state, city, unnest(categories) AS category, stars FROM clean_businesses)
SELECT CASE grouping(state, city, category) WHEN 0 THEN 'state_city_category' WHEN 1 THEN 'state_city'
            WHEN 3 THEN 'state' ELSE 'total' END AS level,
       state, city, category, count(*) AS businesses, avg(stars) AS avg_stars
FROM x GROUP BY ROLLUP (state, city, category)
""")

CHECKIN_TIME_PROFILE_SQL = """
WITH t AS (SELECT business_id, try_strptime(p, '%Y-%m-%d %H:%M:%S') AS ts
           FROM (SELECT business_id, unnest(regexp_split_to_array(date, ',\\s*')) AS p FROM checkin))
SELECT b.state, isodow(t.ts)::INTEGER AS weekday, hour(t.ts)::INTEGER AS hour, count(*) AS checkins
FROM t LEFT JOIN business b ON b.business_id = t.business_id
WHERE t.ts IS NOT NULL GROUP BY 1, 2, 3
"""

OPEN_DAYS_PROFILE_SQL = with_clean_tables("""
ob AS (SELECT DISTINCT business_id, state, open_days FROM clean_businesses WHERE is_open AND open_days IS NOT NULL),
tot AS (SELECT state, count(*) AS n FROM ob GROUP BY state),
d AS (SELECT state, day, count(*) AS businesses
      FROM (SELECT DISTINCT business_id, state, unnest(open_days) AS day FROM ob) GROUP BY state, day)
SELECT d.state, d.day, d.businesses, d.businesses / tot.n AS share
FROM d JOIN tot ON d.state IS NOT DISTINCT FROM tot.state
""")

REVIEWER_TENURE_RATING_SQL = with_clean_tables("""
m AS (SELECT user_id, year(min(member_since))::INTEGER AS join_year FROM clean_users GROUP BY user_id),
r AS (SELECT user_id, count(*) AS n, sum(stars) AS s, count(stars) AS c
      FROM (SELECT DISTINCT * FROM clean_reviews) GROUP BY user_id)
SELECT join_year, count(*) AS members, coalesce(sum(n), 0)::BIGINT AS reviews,
       sum(s) / nullif(sum(c), 0) AS avg_stars, coalesce(sum(n), 0) / count(*) AS reviews_per_member
FROM m LEFT JOIN r ON r.user_id = m.user_id GROUP BY join_year
""")

TIP_ACTIVITY_BY_MONTH_SQL = with_clean_tables("""
t AS (SELECT strftime(date, '%Y-%m') AS year_month, count(*) AS tips, count(DISTINCT user_id) AS tippers,
             count(DISTINCT business_id) AS tipped_businesses, coalesce(sum(compliment_count), 0) AS compliments
      FROM clean_tips WHERE date IS NOT NULL GROUP BY 1),
r AS (SELECT strftime(date, '%Y-%m') AS year_month, count(DISTINCT review_id) AS reviews
      FROM clean_reviews WHERE date IS NOT NULL GROUP BY 1)
SELECT coalesce(t.year_month, r.year_month) AS year_month, coalesce(tips, 0)::BIGINT AS tips,
       coalesce(tippers, 0)::BIGINT AS tippers, coalesce(tipped_businesses, 0)::BIGINT AS tipped_businesses,
       coalesce(compliments, 0)::BIGINT AS compliments, coalesce(reviews, 0)::BIGINT AS reviews
FROM t FULL JOIN r ON t.year_month = r.year_month
""")

FRIEND_DEGREE_DISTRIBUTION_SQL = """
WITH members AS (SELECT DISTINCT user_id FROM users),
e AS (SELECT DISTINCT user_id, f AS friend_id FROM (
        SELECT user_id, unnest(regexp_split_to_array(trim(friends), ',\\s*')) AS f FROM users
        WHERE friends IS NOT NULL AND trim(friends) NOT IN ('', 'None'))
      WHERE f <> '' AND f <> user_id),
l AS (SELECT user_id, count(*) AS d FROM e GROUP BY user_id),
mu AS (SELECT a.user_id, count(*) AS d FROM e a JOIN e b ON a.user_id = b.friend_id AND a.friend_id = b.user_id
       GROUP BY a.user_id),
deg AS (SELECT m.user_id, coalesce(l.d, 0) AS ld, coalesce(mu.d, 0) AS md
        FROM members m LEFT JOIN l ON l.user_id = m.user_id LEFT JOIN mu ON mu.user_id = m.user_id)
SELECT 'listed' AS kind, ld::BIGINT AS degree, count(*) AS members FROM deg GROUP BY ld
UNION ALL SELECT 'mutual', md::BIGINT, count(*) FROM deg GROUP BY md
"""

ELITE_MEMBERS_PER_YEAR_SQL = with_clean_tables("""
x AS (SELECT DISTINCT user_id, y FROM (SELECT user_id, unnest(elite) AS y FROM clean_users) WHERE y IS NOT NULL)
SELECT y AS elite_year, count(*) AS members FROM x GROUP BY y
""")

MONTHLY_REVIEW_KPIS_SQL = with_clean_tables("""
d AS (SELECT DISTINCT * FROM clean_reviews WHERE date IS NOT NULL),
k AS (SELECT strftime(date, '%Y-%m') AS year_month, count(*) AS reviews, count(DISTINCT user_id) AS reviewers,
             count(DISTINCT business_id) AS businesses, avg(stars) AS avg_stars FROM d GROUP BY 1),
f AS (SELECT strftime(min(date), '%Y-%m') AS year_month, user_id FROM d GROUP BY user_id),
n AS (SELECT year_month, count(*) AS new_reviewers FROM f GROUP BY 1)
SELECT k.*, coalesce(n.new_reviewers, 0)::BIGINT AS new_reviewers FROM k LEFT JOIN n ON n.year_month = k.year_month
""")

REVIEWER_COHORT_RETENTION_SQL = with_clean_tables("""
a AS (SELECT DISTINCT user_id, year(date) * 12 + month(date) - 1 AS m FROM clean_reviews WHERE date IS NOT NULL),
c AS (SELECT user_id, min(m) AS c FROM a GROUP BY user_id),
s AS (SELECT c, count(*) AS cohort_size FROM c GROUP BY c),
x AS (SELECT c.c, a.m - c.c AS months_after, count(*) AS active_members
      FROM a JOIN c ON c.user_id = a.user_id GROUP BY 1, 2)
SELECT printf('%04d-%02d', (x.c // 12)::INTEGER, (x.c % 12 + 1)::INTEGER) AS cohort, months_after::INTEGER AS months_after,
       active_members, cohort_size, active_members / cohort_size AS retention
FROM x JOIN s ON s.c = x.c
""")

BUSINESS_STAR_HISTOGRAM_SQL = with_clean_tables("""
d AS (SELECT DISTINCT * FROM clean_reviews)
SELECT business_id, count(*) FILTER (WHERE stars = 1.0) AS stars_1, count(*) FILTER (WHERE stars = 2.0) AS stars_2,
       count(*) FILTER (WHERE stars = 3.0) AS stars_3, count(*) FILTER (WHERE stars = 4.0) AS stars_4,
       count(*) FILTER (WHERE stars = 5.0) AS stars_5,
       count(*) FILTER (WHERE stars IS NULL OR stars NOT IN (1.0, 2.0, 3.0, 4.0, 5.0)) AS other_or_null,
       count(*) AS total
FROM d GROUP BY business_id
""")

BUSINESS_SCORECARD_SQL = with_clean_tables("""
b AS (SELECT business_id, any_value(name) AS name, any_value(state) AS state, any_value(stars) AS stars,
             any_value(review_count) AS review_count FROM clean_businesses GROUP BY business_id),
r AS (SELECT business_id, count(*) AS reviews, avg(stars) AS avg_review_stars, min(date) AS first_review,
             max(date) AS last_review FROM (SELECT DISTINCT * FROM clean_reviews) GROUP BY business_id),
t AS (SELECT business_id, count(*) AS tips FROM clean_tips GROUP BY business_id),
c AS (SELECT business_id, sum(checkin_count) AS checkins FROM checkin_counts GROUP BY business_id)
SELECT b.business_id, b.name, b.state, b.stars, b.review_count, coalesce(r.reviews, 0)::BIGINT AS reviews,
       r.avg_review_stars, r.first_review, r.last_review, coalesce(t.tips, 0)::BIGINT AS tips,
       coalesce(c.checkins, 0)::BIGINT AS checkins
FROM b LEFT JOIN r ON r.business_id = b.business_id LEFT JOIN t ON t.business_id = b.business_id
LEFT JOIN c ON c.business_id = b.business_id
""")

USER_ACTIVITY_SUMMARY_SQL = with_clean_tables("""
ids AS (SELECT user_id FROM clean_reviews UNION SELECT user_id FROM clean_tips UNION SELECT user_id FROM clean_users),
r AS (SELECT user_id, count(*) AS reviews, avg(stars) AS avg_stars, sum(useful) AS useful_votes,
             min(date) AS f, max(date) AS l FROM (SELECT DISTINCT * FROM clean_reviews) GROUP BY user_id),
t AS (SELECT user_id, count(*) AS tips, min(date) AS f, max(date) AS l FROM clean_tips GROUP BY user_id),
k AS (SELECT DISTINCT user_id FROM clean_users)
SELECT ids.user_id, k.user_id IS NOT NULL AS known, coalesce(r.reviews, 0)::BIGINT AS reviews, r.avg_stars,
       coalesce(r.useful_votes, 0)::BIGINT AS useful_votes, coalesce(t.tips, 0)::BIGINT AS tips,
       least(r.f, t.f) AS first_active, greatest(r.l, t.l) AS last_active
FROM ids LEFT JOIN r ON r.user_id = ids.user_id LEFT JOIN t ON t.user_id = ids.user_id
LEFT JOIN k ON k.user_id = ids.user_id
""")

BUSINESS_REVIEW_VELOCITY_SQL = with_clean_tables(f"""
d AS (SELECT DISTINCT * FROM clean_reviews WHERE date IS NOT NULL),
a AS (SELECT max(date) AS as_of FROM d),
r AS (SELECT d.business_id, count(*) FILTER (WHERE a.as_of - d.date < 30) AS r30,
             count(*) FILTER (WHERE a.as_of - d.date < 90) AS r90,
             count(*) FILTER (WHERE a.as_of - d.date < 365) AS r365,
             count(*) FILTER (WHERE a.as_of - d.date >= 365 AND a.as_of - d.date < 730) AS p365
      FROM d, a GROUP BY d.business_id),
b AS (SELECT DISTINCT business_id FROM clean_businesses)
SELECT b.business_id, a.as_of, coalesce(r30, 0)::BIGINT AS reviews_30d, coalesce(r90, 0)::BIGINT AS reviews_90d,
       coalesce(r365, 0)::BIGINT AS reviews_365d, coalesce(p365, 0)::BIGINT AS prior_365d,
       CASE WHEN coalesce(p365, 0) > 0 THEN {sql_round('(coalesce(r365, 0) - p365) / p365 * 100', 2)} END AS change_pct
FROM b CROSS JOIN a LEFT JOIN r ON r.business_id = b.business_id
""")

CATEGORY_RATING_BY_YEAR_SQL = with_clean_tables("""
t AS (SELECT DISTINCT business_id, lower(trim(c)) AS category
      FROM (SELECT business_id, unnest(categories) AS c FROM clean_businesses) WHERE lower(trim(c)) <> ''),
d AS (SELECT DISTINCT * FROM clean_reviews WHERE date IS NOT NULL)
SELECT t.category, year(d.date)::INTEGER AS year, count(*) AS reviews, avg(d.stars) AS avg_stars
FROM t JOIN d ON d.business_id = t.business_id GROUP BY 1, 2
""")
