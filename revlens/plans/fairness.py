"""Business ratings that allow for strict or generous reviewers, and for few reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.plans.activity import distinct_reviews
from revlens.session import ensure_checkpoint_dir


def spread(cells: DataFrame, values: DataFrame, key: str, other: str) -> DataFrame:
    """For each ``other`` the sum of its ``key`` partners' values, each times their number of reviews."""
    return cells.join(values, key).groupBy(other).agg(F.sum(F.col("n") * F.col("value")).alias("value"))


def fair_business_ratings(
    review: DataFrame, weight: float = 5.0, precision: float = 1e-5, most_rounds: int = 100
) -> DataFrame:
    """Per business: its reviews, their mean stars, and the stars a typical reviewer would give it.

    Every business and every member has an offset from the overall mean. They
    minimise the squared errors of all reviews plus ``weight`` times all squared
    offsets, so few reviews move a rating little. The best offsets of members
    follow from those of businesses, which conjugate gradients find: until
    solving for members and businesses in turn would move none by ``precision``.

    Copies of a review count once, and reviews without stars not at all. Reviews
    are summed per member and business first. These sums are dealt out by member
    and by business once, under short numbers, so rounds only move offsets.
    """
    spark = review.sparkSession
    ensure_checkpoint_dir(spark)
    rated = distinct_reviews(review.select("review_id", "user_id", "business_id", "stars"))
    rated = rated.where(F.col("stars").isNotNull() & ~F.isnan("stars"))
    sums = rated.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars"))
    sums = sums.checkpoint()
    total, n = sums.agg(F.sum("stars"), F.sum("n")).first()
    mean = (total or 0.0) / (n or 1)
    left = F.sum("stars") - F.sum("n") * mean
    sides = [
        sums.where(F.col(x).isNotNull()).groupBy(x)
        .agg(F.sum("n").alias("reviews"), F.sum("stars").alias("stars"), left.alias("total"))
        .withColumn(number, F.monotonically_increasing_id()).checkpoint()
        for x, number in (("user_id", "u"), ("business_id", "b"))
    ]
    members, businesses = sides
    cells = sums.join(members.select("user_id", "u"), "user_id").join(businesses.select("business_id", "b"), "business_id")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_member, by_business = (cells.select("u", "b", "n").repartition(parts, x).checkpoint() for x in ("u", "b"))
    shares = members.select("u", (F.col("reviews") + weight).alias("_size"))

    # Businesses' offsets solve: size * offset - what members' answers to them take back = rest.
    answers = members.select("u", (F.col("total") / (F.col("reviews") + weight)).alias("value"))
    state = businesses.join(spread(by_member, answers, "u", "b"), "b").select(
        "b", (F.col("reviews") + weight).alias("size"), F.lit(0.0).alias("offset"), (F.col("total") - F.col("value")).alias("rest")
    )
    state = state.withColumn("way", F.col("rest") / F.col("size")).checkpoint()
    square, largest = F.sum(F.col("rest") * F.col("rest") / F.col("size")), F.max(F.abs(F.col("rest") / F.col("size")))
    before, moved = state.agg(square, largest).first()
    for _ in range(most_rounds):
        if moved is None or moved < precision:
            break
        answers = spread(by_business, state.select("b", F.col("way").alias("value")), "b", "u").join(shares, "u")
        answers = answers.select("u", (F.col("value") / F.col("_size")).alias("value"))
        ahead = state.join(spread(by_member, answers, "u", "b"), "b")
        ahead = ahead.withColumn("change", F.col("size") * F.col("way") - F.col("value")).drop("value").checkpoint()
        length = before / ahead.agg(F.sum(F.col("way") * F.col("change"))).first()[0]
        state = ahead.withColumn("offset", F.col("offset") + length * F.col("way"))
        state = state.withColumn("rest", F.col("rest") - length * F.col("change")).drop("change")
        after, moved = state.agg(square, largest).first()
        state = state.withColumn("way", F.col("rest") / F.col("size") + after / before * F.col("way"))
        before = after
    return businesses.join(state.select("b", "offset"), "b").select(
        "business_id", "reviews", (F.col("stars") / F.col("reviews")).alias("avg_stars"), (F.col("offset") + mean).alias("fair_stars")
    )
