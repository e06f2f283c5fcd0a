"""Cleaning: raw rows to typed rows.

Each rule is one projection, so the four clean tables are narrow
transformations of their scans; only ``clean_businesses`` adds a join, to the
per-row check-in counts. Nothing is deduplicated or dropped here except
businesses without categories.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import calendar_date, digits_or_null, list_size, split_list, strip_repr_quotes
from revlens.sources.raw import RawTables


@dataclass(frozen=True)
class CleanTables:
    """The four clean tables; check-ins are folded into ``business``."""

    business: DataFrame
    review: DataFrame
    users: DataFrame
    tip: DataFrame

    def items(self):
        return [(name, getattr(self, name)) for name in ("review", "tip", "users", "business")]


def clean_reviews(review: DataFrame) -> DataFrame:
    """Raw review rows with ``date`` as a calendar date; every row kept."""
    return review.select(
        "review_id",
        "user_id",
        "business_id",
        "stars",
        calendar_date("date").alias("date"),
        "useful",
        "funny",
        "cool",
    )


def clean_tips(tip: DataFrame) -> DataFrame:
    """Raw tip rows without their text and with a calendar date."""
    return tip.select("user_id", "business_id", calendar_date("date").alias("date"), "compliment_count")


def elite_years(c: str = "elite") -> F.Column:
    """Elite text to ``array<int>``: blank or NULL gives ``[]``; non-digit items NULL."""
    text = F.trim(F.col(c))
    parsed = F.transform(split_list(text), digits_or_null)
    empty = F.array().cast("array<int>")
    return F.when(text.isNull() | (text == F.lit("")), empty).otherwise(parsed)


def clean_users(users: DataFrame) -> DataFrame:
    """Member rows with parsed elite years and a friend count.

    The raw friend list and the eleven compliment columns are not output.
    ``friends_count`` counts list items, so ``''`` counts 1 and ``'None'`` 0.
    """
    return users.select(
        "user_id",
        "name",
        "review_count",
        calendar_date("member_since").alias("member_since"),
        "useful",
        "funny",
        "cool",
        "fans",
        elite_years("elite").alias("elite"),
        "average_stars",
        list_size("friends", none_token="None").alias("friends_count"),
    )


def checkin_counts(checkin: DataFrame) -> DataFrame:
    """Number of listed check-in times per raw check-in row (no grouping)."""
    return checkin.select("business_id", list_size("date").alias("checkin_count"))


def free_wifi_flag(attributes: str = "attributes") -> F.Column:
    """True when the WiFi attribute, without its repr quotes, is exactly ``free``.

    NULL when the map is NULL or has no WiFi key.
    """
    wifi = F.try_element_at(F.col(attributes), F.lit("WiFi"))
    return strip_repr_quotes(wifi) == F.lit("free")


def clean_businesses(business: DataFrame, checkin: DataFrame) -> DataFrame:
    """Typed business rows with categories, free-WiFi flag, open days and check-ins.

    Businesses with NULL categories are dropped. A business gets one row per
    matching check-in row, or one row with ``checkin_count`` 0.
    """
    listed = business.where(F.col("categories").isNotNull()).select(
        "business_id",
        "name",
        "city",
        "state",
        "stars",
        "review_count",
        F.col("is_open").cast("boolean").alias("is_open"),
        split_list("categories").alias("categories"),
        free_wifi_flag().alias("has_free_wifi"),
        F.map_keys("hours").alias("open_days"),
    )
    counts = checkin_counts(checkin)
    return listed.join(counts, "business_id", "left").select(
        *listed.columns, F.coalesce(F.col("checkin_count"), F.lit(0)).alias("checkin_count")
    )


def clean_all(raw: RawTables) -> CleanTables:
    """Lazily clean the five raw tables into four."""
    return CleanTables(
        business=clean_businesses(raw.business, raw.checkin),
        review=clean_reviews(raw.review),
        users=clean_users(raw.users),
        tip=clean_tips(raw.tip),
    )


def dedupe_reviews(review: DataFrame) -> DataFrame:
    """One row per distinct ``review_id``; copies of a review are identical.

    Grouping by the key alone (not the whole row) keeps the shuffle narrow;
    ``any_value`` is safe because rows sharing a key are equal.
    """
    other = [c for c in review.columns if c != "review_id"]
    return review.groupBy("review_id").agg(*[F.any_value(c).alias(c) for c in other]).select(*review.columns)


def dedupe_tips(tip: DataFrame) -> DataFrame:
    """Each distinct raw tip row once (NULL equals NULL, text compared exactly)."""
    return tip.dropDuplicates()


# The same answer in DuckDB SQL for the cleaning rules, used by the tests as an
# independent statement of what each job returns. The raw tables are views
# named business, review, users, checkin and tip.

SQL_DATE_RULE = (
    "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( .*)?', 's') "
    "THEN try_strptime(substr(trim({c}), 1, 10), '%Y-%m-%d')::DATE END"
)

CLEAN_TABLES_CTES = f"""
clean_reviews AS (
  SELECT review_id, user_id, business_id, stars, {SQL_DATE_RULE.format(c='date')} AS date,
         useful, funny, cool
  FROM review),
clean_tips AS (
  SELECT user_id, business_id, {SQL_DATE_RULE.format(c='date')} AS date, compliment_count
  FROM tip),
clean_users AS (
  SELECT user_id, name, review_count, {SQL_DATE_RULE.format(c='member_since')} AS member_since,
         useful, funny, cool, fans,
         CASE WHEN elite IS NULL OR trim(elite) = '' THEN []::INTEGER[]
              ELSE list_transform(regexp_split_to_array(trim(elite), ',\\s*'),
                                  lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') THEN TRY_CAST(x AS INTEGER) END)
         END AS elite,
         average_stars,
         CASE WHEN friends IS NULL OR friends = 'None' THEN 0
              ELSE len(regexp_split_to_array(friends, ',\\s*')) END::INTEGER AS friends_count
  FROM users),
checkin_counts AS (
  SELECT business_id,
         CASE WHEN date IS NULL THEN 0 ELSE len(regexp_split_to_array(date, ',\\s*')) END::INTEGER
           AS checkin_count
  FROM checkin),
clean_businesses AS (
  SELECT b.business_id, b.name, b.city, b.state, b.stars, b.review_count,
         CASE WHEN b.is_open IS NULL THEN NULL ELSE b.is_open <> 0 END AS is_open,
         regexp_split_to_array(b.categories, ',\\s*') AS categories,
         regexp_replace(regexp_replace(b.attributes['WiFi'], '^u?''', ''), '''$', '') = 'free' AS has_free_wifi,
         CASE WHEN b.hours IS NULL THEN NULL ELSE map_keys(b.hours) END AS open_days,
         coalesce(c.checkin_count, 0)::INTEGER AS checkin_count
  FROM business b LEFT JOIN checkin_counts c ON c.business_id = b.business_id
  WHERE b.categories IS NOT NULL)
"""


def with_clean_tables(body: str) -> str:
    """Prefix SQL with the clean-table CTEs; ``body`` may start with more CTEs."""
    body = body.strip()
    if body.upper().startswith("SELECT"):
        return f"WITH {CLEAN_TABLES_CTES}\n{body}"
    return f"WITH {CLEAN_TABLES_CTES},\n{body}"


def sql_round(expr: str, digits: int) -> str:
    """Half-up rounding in DuckDB that matches Spark's ``round`` on doubles."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), {digits})::DOUBLE"


CLEAN_REVIEWS_SQL = with_clean_tables("SELECT * FROM clean_reviews")
CLEAN_TIPS_SQL = with_clean_tables("SELECT * FROM clean_tips")
CLEAN_USERS_SQL = with_clean_tables("SELECT * FROM clean_users")
CHECKIN_COUNTS_SQL = with_clean_tables("SELECT * FROM checkin_counts")
CLEAN_BUSINESSES_SQL = with_clean_tables("SELECT * FROM clean_businesses")
DEDUPE_REVIEWS_SQL = "SELECT DISTINCT * FROM review"
DEDUPE_TIPS_SQL = "SELECT DISTINCT * FROM tip"
LOAD_RAW_TABLES_SQL = """
SELECT 'business' AS table_name, count(*) AS row_count, 10 AS column_count,
       count(*) FILTER (WHERE business_id IS NULL) AS null_key_rows FROM business
UNION ALL SELECT 'review', count(*), 8, count(*) FILTER (WHERE review_id IS NULL) FROM review
UNION ALL SELECT 'users', count(*), 22, count(*) FILTER (WHERE user_id IS NULL) FROM users
UNION ALL SELECT 'checkin', count(*), 2, count(*) FILTER (WHERE business_id IS NULL) FROM checkin
UNION ALL SELECT 'tip', count(*), 5, count(*) FILTER (WHERE user_id IS NULL) FROM tip
"""
