"""Incremental maintenance of stored tables: review merge, scorecard refresh, file refresh.

Without a transactional table format, every step is made idempotent: rows
are merged by key (replaying a merge rewrites the same rows), per-batch
appends overwrite their own partition, and progress logs are written after
the data they describe. A job stopped at any point is finished by running it
again with the same input.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.plans.activity import scorecard_rows
from revlens.plans.cleaning import checkin_counts, clean_businesses, clean_reviews, clean_tips, clean_users
from revlens.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS
from revlens.session import ensure_checkpoint_dir
from revlens.streaming.upsert import merge_by_key, stored_near, stored_table

# Review merge ---------------------------------------------------------------


def upsert_reviews(spark: SparkSession, table_path: str, raw_batch: DataFrame, buckets: int = 64) -> DataFrame:
    """Merge raw review rows into the clean review table at ``table_path`` by ``review_id``.

    New reviews are inserted and re-delivered ones replace the stored row;
    only buckets in which the batch changes something are rewritten. Merging the
    same batch again leaves the table unchanged. Returns the stored table.
    """
    merge_by_key(spark, table_path, clean_reviews(raw_batch), ["review_id"], buckets)
    return stored_table(spark, table_path, CLEAN_SCHEMAS["review"])


# Scorecard refresh ------------------------------------------------------------

SEEN_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)
TIP_LOG_SCHEMA = T.StructType(
    [T.StructField("business_id", T.StringType()), T.StructField("batch", T.StringType())]
)


def _tip_log(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(TIP_LOG_SCHEMA).parquet(f"{root}/tips")
    except AnalysisException:
        return spark.createDataFrame([], TIP_LOG_SCHEMA)


def refresh_scorecard(
    spark: SparkSession,
    root: str,
    raw_business: DataFrame,
    raw_checkin: DataFrame,
    raw_reviews: DataFrame,
    raw_tips: DataFrame,
    batch_id: str,
    buckets: int = 64,
) -> DataFrame:
    """Fold one batch of raw reviews and tips into the stored scorecard under ``root``.

    State: the counted reviews (one row per ``review_id``, bucketed by
    business), a tip log with one partition per batch, and the scorecard
    keyed by ``business_id``. A batch merges its new reviews (re-delivered
    ids replace themselves, so they never count twice), overwrites its own
    tip partition, and then recomputes and upserts the scorecard rows of the
    businesses it touched, from state alone. Rerunning a batch id gives the
    same state. Returns the stored scorecard.
    """
    reviews = clean_reviews(raw_reviews).select("review_id", "business_id", "stars", "date")
    merge_by_key(spark, f"{root}/seen", reviews, ["review_id"], buckets, bucket_keys=["business_id"])
    tips = clean_tips(raw_tips).select("business_id", F.lit(batch_id).alias("batch"))
    (
        tips.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(f"{root}/tips")
    )
    touched = reviews.select("business_id").unionByName(tips.select("business_id")).distinct()

    ensure_checkpoint_dir(spark)
    listed = clean_businesses(raw_business, raw_checkin).join(touched, "business_id", "left_semi")
    base = listed.groupBy("business_id").agg(
        *[F.any_value(c).alias(c) for c in ("name", "state", "stars", "review_count")]
    ).checkpoint()
    # State is counted per business before it meets the touched ones, so no join sees single reviews or tips.
    seen = stored_near(spark, f"{root}/seen", base, SEEN_SCHEMA, ["business_id"], buckets)
    per_review = seen.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("avg_review_stars"),
        F.min("date").alias("first_review"),
        F.max("date").alias("last_review"),
    )
    tip_counts = _tip_log(spark, root).groupBy("business_id").agg(F.count(F.lit(1)).alias("tips"))
    visits = checkin_counts(raw_checkin).groupBy("business_id").agg(F.sum("checkin_count").alias("checkins"))
    rows = scorecard_rows(base, per_review, tip_counts, visits).checkpoint()
    merge_by_key(spark, f"{root}/scorecard", rows, ["business_id"], buckets)
    return stored_table(spark, f"{root}/scorecard", rows.schema)


def start_scorecard(
    spark: SparkSession,
    root: str,
    raw_business: DataFrame,
    raw_checkin: DataFrame,
    raw_reviews: DataFrame,
    raw_tips: DataFrame,
    buckets: int = 64,
) -> DataFrame:
    """Build the first scorecard: every clean business, then the first batch folded in."""
    listed = clean_businesses(raw_business, raw_checkin)
    base = listed.groupBy("business_id").agg(
        *[F.any_value(c).alias(c) for c in ("name", "state", "stars", "review_count")]
    )
    empty_reviews = base.select("business_id").where(F.lit(False)).select(
        "business_id",
        F.lit(0).cast("long").alias("reviews"),
        F.lit(None).cast("double").alias("avg_review_stars"),
        F.lit(None).cast("date").alias("first_review"),
        F.lit(None).cast("date").alias("last_review"),
    )
    empty_tips = base.select("business_id", F.lit(0).cast("long").alias("tips")).where(F.lit(False))
    visits = checkin_counts(raw_checkin).groupBy("business_id").agg(F.sum("checkin_count").alias("checkins"))
    rows = scorecard_rows(base, empty_reviews, empty_tips, visits)
    merge_by_key(spark, f"{root}/scorecard", rows, ["business_id"], buckets)
    return refresh_scorecard(spark, root, raw_business, raw_checkin, raw_reviews, raw_tips, "initial", buckets)


# File-by-file clean refresh --------------------------------------------------

LOG_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("file", T.StringType())])
SOURCE = "_source"


def _files(spark: SparkSession, raw_root: str, name: str) -> list[str]:
    try:
        return sorted(spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{raw_root}/{name}").inputFiles())
    except AnalysisException:
        return []


def _processed(spark: SparkSession, clean_root: str) -> set[tuple[str, str]]:
    try:
        rows = spark.read.schema(LOG_SCHEMA).parquet(f"{clean_root}/_processed").collect()
    except AnalysisException:
        return set()
    return {(r.table_name, r.file) for r in rows}


def _read(spark: SparkSession, name: str, files: list[str]) -> DataFrame:
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(*files)


def refresh_clean_tables(spark: SparkSession, raw_root: str, clean_root: str) -> DataFrame:
    """Clean raw files added since the last run and add them to the clean tables.

    ``raw_root`` holds one folder of Parquet files per raw table. Review and
    tip files are cleaned once each, into a partition of their own named by
    the file, so a rerun after a stop overwrites rather than duplicates;
    business and users are rebuilt whole when any of their inputs (for
    business also check-ins) is new. Processed files are logged after their
    rows are written. Returns (table_name, row_count) of the clean tables.
    """
    root = clean_root.rstrip("/")
    done = _processed(spark, root)
    files = {name: _files(spark, raw_root, name) for name in ("business", "review", "users", "checkin", "tip")}
    new = {name: [f for f in fs if (name, f) not in done] for name, fs in files.items()}

    for name, cleaner in (("review", clean_reviews), ("tip", clean_tips)):
        if new[name]:
            tagged = cleaner(_read(spark, name, new[name])).withColumn(SOURCE, F.xxhash64(F.input_file_name()))
            (
                tagged.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(SOURCE)
                .parquet(f"{root}/{name}")
            )
    if (new["business"] or new["checkin"]) and files["business"]:
        checkin = (
            _read(spark, "checkin", files["checkin"])
            if files["checkin"]
            else spark.createDataFrame([], RAW_SCHEMAS["checkin"])
        )
        clean_businesses(_read(spark, "business", files["business"]), checkin).write.mode("overwrite").parquet(
            f"{root}/business"
        )
    if new["users"]:
        clean_users(_read(spark, "users", files["users"])).write.mode("overwrite").parquet(f"{root}/users")

    logged = [(name, f) for name, fs in new.items() for f in fs]
    if logged:
        spark.createDataFrame(logged, LOG_SCHEMA).write.mode("append").parquet(f"{root}/_processed")
    return clean_table_sizes(spark, root)


def read_refreshed_table(spark: SparkSession, clean_root: str, name: str) -> DataFrame:
    """A clean table kept by ``refresh_clean_tables``, without its file partition column."""
    df = spark.read.parquet(f"{clean_root.rstrip('/')}/{name}")
    return df.drop(SOURCE).select(*CLEAN_SCHEMAS[name].fieldNames())


def clean_table_sizes(spark: SparkSession, clean_root: str) -> DataFrame:
    parts = []
    for name in ("review", "tip", "users", "business"):
        try:
            df = read_refreshed_table(spark, clean_root, name)
        except AnalysisException:
            df = spark.createDataFrame([], CLEAN_SCHEMAS[name])
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
