"""Structured Streaming jobs over review and tip files.

Sources are file streams read with the declared raw schema. Sinks are either
the Parquet file sink (exactly once through its commit log) or a
``foreachBatch`` merge into a stored table by key. Duplicate reviews and tip
rows are dropped by streaming deduplication, whose state lives in the
checkpoint, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.plans.cleaning import SQL_DATE_RULE, clean_reviews, clean_tips, sql_round, with_clean_tables
from revlens.plans.trends import with_moving_avg
from revlens.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS
from revlens.streaming.upsert import merge_by_key, stored_beside, stored_table


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    glob: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of one raw table in ``folder``: Parquet files, or folders of part files, that match ``glob``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{glob or f'{name}*.parquet'}")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def review_stream_ingest(
    spark: SparkSession,
    folder: str,
    table_path: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Append cleaned review rows from new files to the table at ``table_path``.

    Runs until every file present is processed (available-now trigger) and
    returns the stored table. Copies are kept as separate rows; unparseable
    dates are kept as NULL.
    """
    stream = clean_reviews(read_table_stream(spark, folder, "review", glob, files_per_trigger))
    query = (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.schema(CLEAN_SCHEMAS["review"]).parquet(table_path)


def _merge_sink(table_path: str, keys: list[str], buckets: int):
    def sink(batch: DataFrame, _batch_id: int) -> None:
        # A merge reads its updates several times; the stream's state is brought forward once.
        batch.persist()
        try:
            merge_by_key(batch.sparkSession, table_path, batch, keys, buckets)
        finally:
            batch.unpersist()

    return sink


def _run_merge(stream: DataFrame, table_path: str, checkpoint: str, keys: list[str], buckets: int) -> None:
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_merge_sink(table_path, keys, buckets))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def _deduplicated(reviews: DataFrame) -> DataFrame:
    """Dated reviews once per ``review_id``; every id stays in the state, so rows of any age count once."""
    timed = reviews.where(F.col("date").isNotNull()).withColumn("_event", F.col("date").cast("timestamp"))
    return timed.dropDuplicates(["review_id"])


def streaming_daily_business_reviews(
    spark: SparkSession,
    folder: str,
    table_path: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_trigger: int | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Distinct dated reviews and mean stars per (business, day), kept current.

    Late rows update their own day: the aggregation state keeps every day,
    and each micro-batch merges the changed (business, day) rows by key.
    """
    reviews = clean_reviews(read_table_stream(spark, folder, "review", glob, files_per_trigger))
    daily = (
        _deduplicated(reviews)
        .groupBy("business_id", "_event")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars"))
        .select("business_id", F.col("_event").cast("date").alias("day"), "reviews", "avg_stars")
    )
    _run_merge(daily, table_path, checkpoint, ["business_id", "day"], buckets)
    return stored_table(spark, table_path, daily.schema)


def streaming_business_rating_state(
    spark: SparkSession,
    folder: str,
    table_path: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_trigger: int | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Running per-business totals of distinct reviews, stars and votes."""
    reviews = clean_reviews(read_table_stream(spark, folder, "review", glob, files_per_trigger))
    totals = (
        reviews.dropDuplicates(["review_id"])
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("stars").alias("avg_stars"),
            F.coalesce(F.sum("useful"), F.lit(0)).cast("long").alias("useful"),
            F.coalesce(F.sum("funny"), F.lit(0)).cast("long").alias("funny"),
            F.coalesce(F.sum("cool"), F.lit(0)).cast("long").alias("cool"),
            F.max("date").alias("last_review_date"),
        )
    )
    _run_merge(totals, table_path, checkpoint, ["business_id"], buckets)
    return stored_table(spark, table_path, totals.schema)


def streaming_tip_counts(
    spark: SparkSession,
    folder: str,
    table_path: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_trigger: int | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Distinct tip rows and their compliments per (business, month)."""
    tips = read_table_stream(spark, folder, "tip", glob, files_per_trigger).dropDuplicates()
    monthly = (
        clean_tips(tips)
        .where(F.col("date").isNotNull())
        .groupBy("business_id", F.date_format("date", "yyyy-MM").alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("tips"),
            F.coalesce(F.sum("compliment_count"), F.lit(0)).cast("long").alias("compliments"),
        )
    )
    _run_merge(monthly, table_path, checkpoint, ["business_id", "year_month"], buckets)
    return stored_table(spark, table_path, monthly.schema)


MOVING_AVG_SCHEMA = T.StructType(
    [CLEAN_SCHEMAS["review"][c] for c in ("business_id", "review_id", "date", "stars")]
    + [T.StructField("moving_avg_last_10", T.DoubleType())]
)


def merge_moving_avg(batch: DataFrame, table_path: str, width: int = 10, buckets: int = 64) -> None:
    """Add reviews to the stored moving averages, and mend those that they change.

    A review takes its place by date, so the averages of up to ``width - 1``
    stored reviews after it change too. Only businesses with a review in the
    batch are read, and only changed rows are merged. Reviews that are stored
    already change nothing, so a repeated batch is harmless.
    """
    spark = batch.sparkSession
    reviews = batch.dropDuplicates(["review_id"]).persist()
    try:
        stored = stored_beside(spark, table_path, reviews, MOVING_AVG_SCHEMA, ["business_id"], buckets)
        stored = stored.withColumnRenamed("moving_avg_last_10", "_before").withColumn("_new", F.lit(False))
        added = reviews.join(stored.select("review_id"), "review_id", "left_anti").withColumn("_new", F.lit(True))
        rows = with_moving_avg(stored.unionByName(added, allowMissingColumns=True), width)
        changed = rows.where(F.col("_new") | ~F.col("_before").eqNullSafe(F.col("moving_avg_last_10")))
        merge_by_key(spark, table_path, changed.select(*MOVING_AVG_SCHEMA.names), ["review_id"], buckets, ["business_id"])
    finally:
        reviews.unpersist()


def streaming_business_moving_avg(
    spark: SparkSession,
    folder: str,
    table_path: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_trigger: int | None = None,
    buckets: int = 64,
    width: int = 10,
) -> DataFrame:
    """Every distinct review with its business's mean over the last ``width`` reviews, kept current.

    Late reviews take their place by date. The stored table is the only state:
    it tells which reviews have been seen.
    """
    reviews = clean_reviews(read_table_stream(spark, folder, "review", glob, files_per_trigger))
    query = (
        reviews.select("business_id", "review_id", "date", "stars")
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: merge_moving_avg(batch, table_path, width, buckets))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return stored_table(spark, table_path, MOVING_AVG_SCHEMA)


# The same answer in DuckDB SQL: each stream's final table equals a batch aggregate
# over the whole input.

REVIEW_STREAM_INGEST_SQL = with_clean_tables("SELECT * FROM clean_reviews")

STREAMING_DAILY_BUSINESS_REVIEWS_SQL = with_clean_tables("""
SELECT business_id, date AS day, count(*) AS reviews, avg(stars) AS avg_stars
FROM (SELECT DISTINCT * FROM clean_reviews) WHERE date IS NOT NULL GROUP BY business_id, date
""")

STREAMING_BUSINESS_RATING_STATE_SQL = with_clean_tables("""
SELECT business_id, count(*) AS reviews, avg(stars) AS avg_stars, coalesce(sum(useful), 0)::BIGINT AS useful,
       coalesce(sum(funny), 0)::BIGINT AS funny, coalesce(sum(cool), 0)::BIGINT AS cool,
       max(date) AS last_review_date
FROM (SELECT DISTINCT * FROM clean_reviews) GROUP BY business_id
""")

STREAMING_TIP_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM tip),
c AS (SELECT business_id, {SQL_DATE_RULE.format(c='date')} AS date, compliment_count FROM d)
SELECT business_id, strftime(date, '%Y-%m') AS year_month, count(*) AS tips,
       coalesce(sum(compliment_count), 0)::BIGINT AS compliments
FROM c WHERE date IS NOT NULL GROUP BY 1, 2
"""

STREAMING_BUSINESS_MOVING_AVG_SQL = with_clean_tables(f"""
SELECT business_id, review_id, date, stars,
       {sql_round('avg(stars) OVER (PARTITION BY business_id ORDER BY date ASC NULLS FIRST, review_id ASC '
                  'ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)', 3)} AS moving_avg_last_10
FROM (SELECT DISTINCT * FROM clean_reviews)
""")
