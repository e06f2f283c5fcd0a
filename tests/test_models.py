"""Model jobs measured on held-out rows, as their reports promise."""

from pyspark.sql import functions as F

from revlens import jobs
from revlens.plans import models


def _auc(scores, labels):
    pos, neg = scores[labels == 1], scores[labels == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_rating_prediction_beats_the_mean(spark, sf001):
    pred = jobs.rating_prediction(spark, sf001)
    reviews = models.rated_reviews(jobs.raw_tables(spark, sf001).review)
    train = reviews.where(F.col("date") < F.lit(models.SPLIT_DATE))
    test = reviews.where(F.col("date") >= F.lit(models.SPLIT_DATE))
    mu = train.agg(F.avg("stars")).first()[0]
    scored = test.join(pred, "review_id", "left")
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("prediction").alias("predicted"),
        F.sqrt(F.avg((F.col("stars") - F.col("prediction")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("stars") - F.lit(mu)) ** 2)).alias("baseline"),
    ).first()
    assert row["n"] == row["predicted"] == pred.count()
    assert row["rmse"] <= 0.95 * row["baseline"]


def test_open_status_classifier_ranks_held_out_businesses(spark, sf001):
    probs = jobs.open_status_classifier(spark, sf001)
    labels = jobs.raw_tables(spark, sf001).business.where(F.col("is_open").isin(0, 1)).select(
        "business_id", F.col("is_open").alias("y")
    )
    pdf = probs.join(labels, "business_id").toPandas()
    assert pdf.business_id.str[-1].isin(list("ABCDEFGH")).all()
    assert pdf.probability.between(0, 1).all()
    assert _auc(pdf.probability.values, pdf.y.values) >= 0.65
