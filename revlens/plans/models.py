"""Predictive jobs: review stars from past reviews, and whether a business is open.

Both models are fitted with DataFrame aggregations or Spark ML, so fitting
and scoring scale out with the data; fitted models are stored under a path
the caller gives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.plans.activity import distinct_reviews
from revlens.plans.cleaning import checkin_counts, clean_reviews, clean_tips
from revlens.sources.raw import RawTables

SPLIT_DATE = dt.date(2021, 1, 1)


# Rating prediction: a regularised baseline of global mean plus member and
# business offsets, fitted by alternating least squares on the offsets.


def rated_reviews(review: DataFrame) -> DataFrame:
    """Clean reviews, one row per ``review_id``, with stars and a date."""
    clean = distinct_reviews(clean_reviews(review))
    return clean.where(F.col("stars").isNotNull() & F.col("date").isNotNull())


def fit_rating_offsets(
    train: DataFrame, user_reg: float = 5.0, business_reg: float = 5.0, rounds: int = 3
) -> tuple[float, DataFrame, DataFrame]:
    """(global mean, per-member offsets, per-business offsets) fitted on ``train``.

    Each round sets member offsets to the shrunken mean residual of their
    reviews, then business offsets likewise; every step is one grouped
    aggregate and one join, so hot members or businesses are combined
    map-side.
    """
    mu = train.agg(F.avg("stars")).first()[0]
    rows = train.select("user_id", "business_id", "stars").checkpoint(eager=True)
    b_item = rows.select("business_id").distinct().withColumn("b_item", F.lit(0.0))
    b_user = None
    for _ in range(rounds):
        resid = rows.join(b_item, "business_id").select(
            "user_id", (F.col("stars") - F.lit(mu) - F.col("b_item")).alias("_r")
        )
        b_user = resid.groupBy("user_id").agg(
            (F.sum("_r") / (F.count(F.lit(1)) + F.lit(user_reg))).alias("b_user")
        ).checkpoint(eager=True)
        resid = rows.join(b_user, "user_id").select(
            "business_id", (F.col("stars") - F.lit(mu) - F.col("b_user")).alias("_r")
        )
        b_item = resid.groupBy("business_id").agg(
            (F.sum("_r") / (F.count(F.lit(1)) + F.lit(business_reg))).alias("b_item")
        ).checkpoint(eager=True)
    return mu, b_user, b_item


def predict_ratings(mu: float, b_user: DataFrame, b_item: DataFrame, reviews: DataFrame) -> DataFrame:
    """``review_id, prediction``; unseen members or businesses get offset 0; clipped to 1..5."""
    raw = (
        F.lit(mu) + F.coalesce(F.col("b_user"), F.lit(0.0)) + F.coalesce(F.col("b_item"), F.lit(0.0))
    )
    return (
        reviews.join(b_user, "user_id", "left")
        .join(b_item, "business_id", "left")
        .select("review_id", F.least(F.greatest(raw, F.lit(1.0)), F.lit(5.0)).alias("prediction"))
    )


def rating_prediction(spark: SparkSession, raw: RawTables, model_path: str) -> DataFrame:
    """Fit on reviews dated before 2021-01-01, store the model, predict the later ones."""
    reviews = rated_reviews(raw.review)
    train = reviews.where(F.col("date") < F.lit(SPLIT_DATE))
    test = reviews.where(F.col("date") >= F.lit(SPLIT_DATE))
    mu, b_user, b_item = fit_rating_offsets(train)
    root = model_path.rstrip("/")
    spark.createDataFrame([(float(mu),)], "mean DOUBLE").write.mode("overwrite").parquet(f"{root}/mean")
    b_user.write.mode("overwrite").parquet(f"{root}/member_offsets")
    b_item.write.mode("overwrite").parquet(f"{root}/business_offsets")
    return predict_ratings(
        mu, spark.read.parquet(f"{root}/member_offsets"), spark.read.parquet(f"{root}/business_offsets"), test
    )


# Open-status classifier: a regularised logistic regression over listing,
# review, tip and check-in features of each business; counts enter on a log
# scale and every feature is standardised.

OPEN_FEATURES = (
    "stars",
    "review_count",
    "observed_reviews",
    "days_since_last_review",
    "days_since_first_review",
    "recent_share",
    "tips",
    "days_since_last_tip",
    "checkins",
    "closed_in_name",
    "has_hours",
    "categories_listed",
)


def business_features(raw: RawTables) -> DataFrame:
    """One feature row per business id of the raw business table (``is_open`` unused)."""
    reviews = distinct_reviews(clean_reviews(raw.review))
    # The latest review date is one scalar; ages are measured from it.
    now = F.lit(reviews.agg(F.max("date")).first()[0]).cast("date")
    per_review = reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("observed_reviews"),
        F.max("date").alias("_last"),
        F.min("date").alias("_first"),
    )
    recent = (
        reviews.where(F.col("date") >= F.date_sub(now, 365))
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("_recent"))
    )
    tips = clean_tips(raw.tip).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("tips"), F.max("date").alias("_last_tip")
    )
    visits = checkin_counts(raw.checkin).groupBy("business_id").agg(F.sum("checkin_count").alias("checkins"))
    base = raw.business.groupBy("business_id").agg(
        F.any_value("stars").alias("stars"),
        F.any_value("review_count").alias("review_count"),
        F.any_value("name").alias("name"),
        F.any_value("hours").alias("hours"),
        F.any_value("categories").alias("categories"),
    )
    joined = (
        base.join(per_review, "business_id", "left")
        .join(recent, "business_id", "left")
        .join(tips, "business_id", "left")
        .join(visits, "business_id", "left")
        .withColumn("_now", now)
    )
    return joined.select(
        "business_id",
        F.coalesce("stars", F.lit(0.0)).alias("stars"),
        log1p("review_count").alias("review_count"),
        log1p("observed_reviews").alias("observed_reviews"),
        (F.coalesce(F.datediff("_now", "_last"), F.lit(5000)) / 365.0).alias("days_since_last_review"),
        (F.coalesce(F.datediff("_now", "_first"), F.lit(0)) / 365.0).alias("days_since_first_review"),
        F.coalesce(F.col("_recent") / F.col("observed_reviews"), F.lit(0.0)).alias("recent_share"),
        log1p("tips").alias("tips"),
        (F.coalesce(F.datediff("_now", "_last_tip"), F.lit(5000)) / 365.0).alias("days_since_last_tip"),
        log1p("checkins").alias("checkins"),
        F.coalesce(F.lower("name").contains("closed"), F.lit(False)).cast("double").alias("closed_in_name"),
        F.col("hours").isNotNull().cast("double").alias("has_hours"),
        F.coalesce(F.size(F.split("categories", ",")), F.lit(0)).cast("double").alias("categories_listed"),
    )


def log1p(c: str) -> F.Column:
    """log(1 + x) of a count, NULL counted as 0."""
    return F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double"))


def is_test_business(c: str = "business_id") -> F.Column:
    """Businesses held out for evaluation: ids ending in A to H."""
    return F.substring(F.col(c), -1, 1).isin(*"ABCDEFGH")


def open_status_classifier(spark: SparkSession, raw: RawTables, model_path: str) -> DataFrame:
    """Probability of being open for each held-out business; the fitted model is stored."""
    labels = (
        raw.business.where(F.col("is_open").isin(0, 1))
        .groupBy("business_id")
        .agg(F.max("is_open").cast("double").alias("label"))
    )
    data = business_features(raw).join(labels, "business_id")
    train = data.where(~is_test_business())
    test = data.where(is_test_business())
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(OPEN_FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(labelCol="label", featuresCol="features", regParam=0.05, elasticNetParam=0.0),
        ]
    )
    model = pipeline.fit(train)
    model.write().overwrite().save(model_path)
    stored = PipelineModel.load(model_path)
    scored = stored.transform(test)
    return scored.select("business_id", vector_to_array("probability")[1].alias("probability"))
