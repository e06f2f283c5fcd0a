"""A warehouse in which every reference finds its row: two tables of things, four of what happened to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import calendar_date, normalise_tag, split_list
from revlens.plans.cleaning import clean_users, dedupe_reviews, dedupe_tips, free_wifi_flag
from revlens.sources.raw import RawTables
from revlens.sources.sinks import write_table

CLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def clock_time(c: str) -> F.Column:
    """The time written as ``yyyy-MM-dd HH:mm:ss``, in no time zone; NULL for anything else."""
    return F.when(F.regexp_like(F.col(c), F.lit(CLOCK)), F.col(c).try_cast("timestamp_ntz"))


def with_placeholders(rows: DataFrame, key: str, *users: DataFrame) -> DataFrame:
    """``rows``, one per key, and a row with nothing but the key for every other key that ``users`` mention."""
    mentioned = reduce(DataFrame.unionAll, [df.select(key).distinct() for df in users]).distinct()
    listed = rows.withColumn("_listed", F.lit(True))
    both = listed.join(mentioned.where(F.col(key).isNotNull()), key, "full")
    return both.withColumn("placeholder", F.col("_listed").isNull()).drop("_listed")


def star_schema(raw: RawTables) -> dict[str, DataFrame]:
    """The six tables, lazily.

    Copies count once: of a member's snapshots the one with the highest review
    count stands, reviews are told apart by id and tips by the whole row. Bad
    dates are NULL; check-in times that are no times are left out.
    """
    business = raw.business.dropDuplicates(["business_id"]).select(
        "business_id",
        "name",
        "city",
        "state",
        "stars",
        "review_count",
        F.col("is_open").cast("boolean").alias("is_open"),
        free_wifi_flag().alias("has_free_wifi"),
        F.map_keys("hours").alias("open_days"),
    )
    others = [c for c in raw.users.columns if c not in ("user_id", "review_count")]
    latest = raw.users.groupBy("user_id").agg(F.max(F.struct("review_count", *others)).alias("m"))
    member = clean_users(latest.select("user_id", "m.*"))
    tags = F.explode(F.transform(split_list("categories"), normalise_tag))
    visits = raw.checkin.select("business_id", F.explode(split_list("date")).alias("_at"))
    return {
        "business": with_placeholders(business, "business_id", raw.review, raw.tip, raw.checkin),
        "member": with_placeholders(member, "user_id", raw.review, raw.tip),
        "business_category": raw.business.select("business_id", tags.alias("category")).where("category != ''").distinct(),
        "review": dedupe_reviews(raw.review)
        .withColumn("written_at", clock_time("date"))
        .withColumn("date", calendar_date("date")),
        "tip": dedupe_tips(raw.tip).withColumn("written_at", clock_time("date")).withColumn("date", calendar_date("date")),
        "checkin": visits.select("business_id", clock_time("_at").alias("at")).where(F.col("at").isNotNull()),
    }


REFERENCES = {
    "review": {"business_id": "business", "user_id": "member"},
    "tip": {"business_id": "business", "user_id": "member"},
    "checkin": {"business_id": "business"},
    "business_category": {"business_id": "business"},
}


def check_references(tables: dict[str, DataFrame]) -> None:
    """Raise if a row refers to a business or member without a row of its own."""
    for name, keys in REFERENCES.items():
        for key, target in keys.items():
            asked = tables[name].select(key).where(F.col(key).isNotNull()).distinct()
            lost = asked.join(tables[target].select(key), key, "left_anti").count()
            if lost:
                raise ValueError(f"{lost} values of {name}.{key} have no row in {target}")


def star_schema_build(spark: SparkSession, raw: RawTables, output_root: str) -> DataFrame:
    """Write the six tables under ``output_root``, replacing earlier ones, check them and report their sizes.

    Returns (table_name, row_count, placeholders); only businesses and members
    have placeholders, for ids that reviews, tips or check-ins mention.
    """
    stored = {}
    for name, df in star_schema(raw).items():
        path = f"{output_root.rstrip('/')}/{name}"
        write_table(df, path)
        stored[name] = spark.read.schema(df.schema).parquet(path)
    check_references(stored)
    sizes = [
        df.agg(
            F.count(F.lit(1)).alias("row_count"),
            (F.count_if("placeholder") if "placeholder" in df.columns else F.lit(0).cast("long")).alias("placeholders"),
        ).select(F.lit(name).alias("table_name"), "row_count", "placeholders")
        for name, df in stored.items()
    ]
    return reduce(DataFrame.unionAll, sizes)


# The same sizes in DuckDB SQL.

STAR_SCHEMA_BUILD_SQL = r"""
WITH b AS (SELECT business_id FROM business UNION SELECT business_id FROM review
           UNION SELECT business_id FROM tip UNION SELECT business_id FROM checkin),
m AS (SELECT user_id FROM users UNION SELECT user_id FROM review UNION SELECT user_id FROM tip),
c AS (SELECT DISTINCT business_id, lower(trim(x)) AS category
      FROM (SELECT business_id, unnest(regexp_split_to_array(categories, ',\s*')) AS x FROM business) WHERE trim(x) <> ''),
v AS (SELECT unnest(regexp_split_to_array(date, ',\s*')) AS x FROM checkin)
SELECT 'business' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE business_id NOT IN (SELECT business_id FROM business)) AS placeholders FROM b
UNION ALL SELECT 'member', count(*), count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users)) FROM m
UNION ALL SELECT 'business_category', count(*), 0 FROM c
UNION ALL SELECT 'review', count(DISTINCT review_id), 0 FROM review
UNION ALL SELECT 'tip', count(*), 0 FROM (SELECT DISTINCT * FROM tip)
UNION ALL SELECT 'checkin', count(*), 0 FROM v
  WHERE regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(x, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""
