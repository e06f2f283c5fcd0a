"""Numeric profiles per month, year and overall, kept current from new batches alone.

Each batch of rows leaves one small summary per month, table and column: exact
count, sum and extremes, and a quantile sketch. Summaries of any months and
batches merge, so no row is read twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.plans.cleaning import clean_reviews, clean_tips
from revlens.sources.sinks import write_table

COLUMNS = {"review": ("stars", "useful", "funny", "cool"), "tip": ("compliment_count",)}
# Quartiles from sketches of this size are off by about 0.4 % of all ranks at most.
SKETCH_SIZE = 1000
SUMMARY_SCHEMA = (
    "table_name string, month string, column_name string, count bigint, total double, min double, max double, sketch binary"
)


def summarise_months(name: str, clean: DataFrame) -> DataFrame:
    """One summary per month of the rows' date (NULL for undated rows) and numeric column."""

    def summary(column: str) -> F.Column:
        value = F.col(column).cast("double")
        value = F.when(~F.isnan(value), value)
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count(value).alias("count"),
            F.sum(value).alias("total"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"),
        )

    months = clean.groupBy(F.date_format("date", "yyyy-MM").alias("month"))
    per_month = months.agg(F.array(*map(summary, COLUMNS[name])).alias("columns"))
    return per_month.select(F.lit(name).alias("table_name"), "month", F.inline("columns"))


def add_to_profile(root: str, batch: str, review: DataFrame | None = None, tip: DataFrame | None = None) -> None:
    """Store the summaries of a batch of raw rows under ``root``.

    ``batch`` names the batch: adding one again replaces its summaries, so a
    stopped run can be repeated.
    """
    parts = []
    if review is not None:
        parts.append(summarise_months("review", clean_reviews(review)))
    if tip is not None:
        parts.append(summarise_months("tip", clean_tips(tip)))
    write_table(reduce(DataFrame.unionAll, parts), f"{root.rstrip('/')}/batch={batch}")


def read_profile(spark: SparkSession, root: str) -> DataFrame:
    """The profile of everything added so far: one row per period, table and column.

    ``period`` is a month, a year or ``all``; undated rows count in ``all`` only.
    Count, mean and extremes are exact, quartiles are values of the column near
    the exact ones. Figures of columns without values are NULL.
    """
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(root)
    month = F.col("month")
    periods = F.when(month.isNull(), F.array(F.lit("all"))).otherwise(F.array(month, F.substring(month, 1, 4), F.lit("all")))
    merged = (
        stored.withColumn("period", F.explode(periods))
        .groupBy("period", "table_name", "column_name")
        .agg(
            F.sum("count").alias("count"),
            F.sum("total").alias("total"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
            F.kll_merge_agg_double("sketch").alias("sketch"),
        )
    )
    quartiles = F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, (0.25, 0.5, 0.75))))
    merged = merged.withColumn("q", F.when(F.col("count") > 0, quartiles))
    return merged.select(
        "period",
        "table_name",
        "column_name",
        "count",
        F.try_divide("total", "count").alias("mean"),
        "min",
        *[F.col("q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))],
        "max",
    )
