"""Runnable jobs: each takes a session and the folder of raw tables.

Where tables come in another format or under other file and column names, batch
jobs take a ``revlens.sources.Delivery`` in place of the folder.

A job reads the raw tables it needs with their declared schemas, cleans them
lazily and returns the result DataFrame; nothing is collected to the driver.
Jobs that store tables write under the session's ``spark.checkpoint.dir``
unless given an output location.
"""

from __future__ import annotations

import hashlib

from revlens import __version__

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.plans import (
    activity,
    attributes,
    audience,
    businesses,
    cleaning,
    deliveries,
    export,
    fairness,
    friends,
    models,
    pairs,
    peaks,
    profiling,
    quality,
    recommendations,
    reviewers,
    sketches,
    tip_reviews,
    tip_words,
    trends,
    warehouse,
)
from revlens.plans.cleaning import CleanTables, clean_all
from revlens.session import work_path
from revlens.streaming import reviews as streams
from revlens.sources.raw import Delivery, RawTables, delivery, load_report, read_raw_tables
from revlens.sources.sinks import write_table


def raw_tables(spark: SparkSession, source: str, fmt: str = "parquet") -> RawTables:
    """The five raw tables under ``source``, read with their declared schemas."""
    return read_raw_tables(spark, source, fmt)


def clean_tables(spark: SparkSession, source: str, fmt: str = "parquet") -> CleanTables:
    """The four clean tables derived lazily from the raw tables under ``source``."""
    return clean_all(read_raw_tables(spark, source, fmt))


def _raw(spark: SparkSession, source: str, name: str) -> DataFrame:
    return delivery(source).read(spark, name)


# Loading and cleaning


def load_raw_tables(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Row, column and NULL-key counts of the five raw tables as read.

    The typed tables are also registered as temporary views named after the
    tables, for SQL and later jobs in the same session.
    """
    raw = read_raw_tables(spark, source, fmt)
    for name, df in raw.items():
        df.createOrReplaceTempView(name)
    return load_report(raw)


def clean_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Raw review rows with ``date`` as a calendar date; every row kept."""
    return cleaning.clean_reviews(_raw(spark, source, "review"))


def clean_tips(spark: SparkSession, source: str) -> DataFrame:
    """Raw tip rows without their text and with a calendar date."""
    return cleaning.clean_tips(_raw(spark, source, "tip"))


def clean_users(spark: SparkSession, source: str) -> DataFrame:
    """Member rows with parsed elite years and a friend count."""
    return cleaning.clean_users(_raw(spark, source, "users"))


def checkin_counts(spark: SparkSession, source: str) -> DataFrame:
    """Number of listed check-in times per raw check-in row (no grouping)."""
    return cleaning.checkin_counts(_raw(spark, source, "checkin"))


def clean_businesses(spark: SparkSession, source: str) -> DataFrame:
    """Typed business rows with categories, free-WiFi flag, open days and check-ins."""
    return cleaning.clean_businesses(_raw(spark, source, "business"), _raw(spark, source, "checkin"))


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def dedupe_reviews(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write one row per review id and return the written table."""
    path = _output_root(spark, "dedupe_reviews", source, output)
    return _stored(spark, cleaning.dedupe_reviews(_raw(spark, source, "review")), path)


def dedupe_tips(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write each distinct tip row once and return the written table."""
    path = _output_root(spark, "dedupe_tips", source, output)
    return _stored(spark, cleaning.dedupe_tips(_raw(spark, source, "tip")), path)


# Standard reports


def top3_restaurants_per_state(spark: SparkSession, source: str, k: int = 3) -> DataFrame:
    """The ``k`` open restaurants of each state with most reviews present."""
    return businesses.top3_restaurants_per_state(clean_tables(spark, source), k=k)


def highest_rated_per_state(spark: SparkSession, source: str, min_reviews: int = 100) -> DataFrame:
    """Per state, the best-rated business declaring more than ``min_reviews`` reviews."""
    return businesses.highest_rated_per_state(clean_tables(spark, source), min_reviews=min_reviews)


def weekend_vs_weekday_rating(spark: SparkSession, source: str) -> DataFrame:
    """Mean declared stars of businesses open at weekends against weekdays only."""
    return businesses.weekend_vs_weekday_rating(clean_tables(spark, source))


def wifi_vs_no_wifi_rating(spark: SparkSession, source: str) -> DataFrame:
    """Mean declared stars by free-WiFi flag (true, false and unknown)."""
    return businesses.wifi_vs_no_wifi_rating(clean_tables(spark, source))


def checkins_vs_rating(spark: SparkSession, source: str) -> DataFrame:
    """Mean declared stars and check-ins per band of check-in count."""
    return businesses.checkins_vs_rating(clean_tables(spark, source))


def rating_discrepancy_top20(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    """The ``k`` businesses whose declared stars differ most from their reviews' mean."""
    return businesses.rating_discrepancy_top20(clean_tables(spark, source), k=k)


def star_distribution_by_state(spark: SparkSession, source: str) -> DataFrame:
    """Open businesses per (state, declared stars); no zero cells."""
    return businesses.star_distribution_by_state(clean_tables(spark, source))


def city_size_vs_stars(spark: SparkSession, source: str, min_businesses: int = 10) -> DataFrame:
    """Mean declared stars of open businesses per (state, city) with enough of them."""
    return businesses.city_size_vs_stars(clean_tables(spark, source), min_businesses=min_businesses)


def top5_businesses_per_city(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    """The ``k`` best-rated businesses per city name, open or closed."""
    return businesses.top5_businesses_per_city(clean_tables(spark, source), k=k)


def top10_categories_by_avg_rating(
    spark: SparkSession, source: str, min_businesses: int = 50, k: int = 10
) -> DataFrame:
    """The ``k`` categories with best mean declared stars among those with enough businesses."""
    return businesses.top10_categories_by_avg_rating(clean_tables(spark, source), min_businesses=min_businesses, k=k)


def active_vs_all_reviewer_rating(spark: SparkSession, source: str, min_reviews: int = 100) -> DataFrame:
    """Mean review stars from members declaring over ``min_reviews`` reviews, and overall."""
    return reviewers.active_vs_all_reviewer_rating(clean_tables(spark, source), min_reviews=min_reviews)


def elite_vs_non_elite_rating(spark: SparkSession, source: str) -> DataFrame:
    """Mean review stars of elite members' reviews against the rest."""
    return reviewers.elite_vs_non_elite_rating(clean_tables(spark, source))


def median_friends_split_rating(spark: SparkSession, source: str) -> DataFrame:
    """Mean review stars of members above the median friend count, and the rest."""
    return reviewers.median_friends_split_rating(clean_tables(spark, source))


def active_users_no_useful_votes(spark: SparkSession, source: str, min_reviews: int = 100) -> DataFrame:
    """Members declaring over ``min_reviews`` reviews whose reviews total 0 useful votes."""
    return reviewers.active_users_no_useful_votes(clean_tables(spark, source), min_reviews=min_reviews)


def friends_vs_avg_useful_votes(spark: SparkSession, source: str) -> DataFrame:
    """Mean of per-member mean useful votes, by band of friend count."""
    return reviewers.friends_vs_avg_useful_votes(clean_tables(spark, source))


def top10_users_by_useful_votes(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The ``k`` known members whose reviews gathered most useful votes."""
    return reviewers.top10_users_by_useful_votes(clean_tables(spark, source), k=k)


def elite_users_most_funny_reviews(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    """The ``k`` elite members with most reviews that got at least one funny vote."""
    return reviewers.elite_users_most_funny_reviews(clean_tables(spark, source), k=k)


def business_moving_avg_last10(spark: SparkSession, source: str, width: int = 10) -> DataFrame:
    """For every review, the mean stars of it and up to ``width - 1`` earlier reviews."""
    return trends.business_moving_avg_last10(clean_tables(spark, source), width=width)


def monthly_review_growth_top_cities(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Monthly reviews and month-on-month growth in the ``k`` cities with most declared reviews."""
    return trends.monthly_review_growth_top_cities(clean_tables(spark, source), k=k)


def review_seasonality_rank(spark: SparkSession, source: str) -> DataFrame:
    """Reviews per calendar month and the month's rank within its year (ties share)."""
    return trends.review_seasonality_rank(clean_tables(spark, source))


def rating_trend_first_vs_last_year(spark: SparkSession, source: str, min_years: int = 2) -> DataFrame:
    """Change of a business's mean review stars between its first and last year."""
    return trends.rating_trend_first_vs_last_year(clean_tables(spark, source), min_years=min_years)


def useful_votes_by_extreme_stars(spark: SparkSession, source: str) -> DataFrame:
    """Mean votes on reviews of businesses declared at exactly the given stars."""
    return audience.useful_votes_by_extreme_stars(clean_tables(spark, source))


def popular_categories_of_fan_users(spark: SparkSession, source: str, min_fans: int = 10) -> DataFrame:
    """Reviews by members with more than ``min_fans`` fans, per business category."""
    return audience.popular_categories_of_fan_users(clean_tables(spark, source), min_fans=min_fans)


def top_categories_by_tips(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    """The ``k`` categories whose businesses received most tips."""
    return audience.top_categories_by_tips(clean_tables(spark, source), k=k)


# Profiles and data quality


def _both_stages(spark: SparkSession, source: str):
    raw = read_raw_tables(spark, source)
    return profiling.stage_tables(raw, clean_all(raw))


def profile_shape(spark: SparkSession, source: str) -> DataFrame:
    """``stage, table_name, row_count, column_count`` per table."""
    return profiling.profile_shape(_both_stages(spark, source))


def profile_nulls(spark: SparkSession, source: str) -> DataFrame:
    """Per column: type, present values and the percentage missing."""
    return profiling.profile_nulls(_both_stages(spark, source))


def profile_sample(spark: SparkSession, source: str) -> DataFrame:
    """Up to ``rows`` rows of each table in long form, cells cut to ``width`` characters."""
    return profiling.profile_sample(profiling.stage_tables(read_raw_tables(spark, source)))


def profile_numeric(spark: SparkSession, source: str) -> DataFrame:
    """Count, mean, sample stddev, min, quartiles and max of every numeric column."""
    return profiling.profile_numeric(_both_stages(spark, source))


def profile_before_after(spark: SparkSession, source: str) -> DataFrame:
    """Row counts and missing shares of each table and column, raw against clean."""
    raw = read_raw_tables(spark, source)
    return profiling.profile_before_after(raw, clean_all(raw))


def validate_raw_tables(spark: SparkSession, source: str, output_root: str | None = None) -> DataFrame:
    """Violation counts per table and rule.

    Offending rows, tagged with table and rule, are written to a quarantine
    table, and each table's rows that break no rule are written unchanged
    beside it.
    """
    raw = read_raw_tables(spark, source)
    root = _output_root(spark, "validate_raw_tables", source, output_root)
    return quality.validate_and_quarantine(spark, raw, root)


def orphan_reference_report(spark: SparkSession, source: str) -> DataFrame:
    """Reviews and tips pointing to missing or uncategorised businesses and unknown members."""
    return quality.orphan_reference_report(read_raw_tables(spark, source))


def declared_vs_observed_counts(spark: SparkSession, source: str) -> DataFrame:
    """Declared review counts of businesses and members against distinct reviews present."""
    return quality.declared_vs_observed_counts(read_raw_tables(spark, source))


# Catalogue and activity


def category_business_counts(spark: SparkSession, source: str) -> DataFrame:
    """Businesses, open businesses and reviews per normalised category."""
    return activity.category_business_counts(clean_tables(spark, source))


def location_category_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Business counts and mean stars for (state, city, category) with subtotals."""
    return activity.location_category_rollup(clean_tables(spark, source))


def checkin_time_profile(spark: SparkSession, source: str) -> DataFrame:
    """Check-ins by state, weekday (1 Monday to 7 Sunday) and hour of day."""
    return activity.checkin_time_profile(read_raw_tables(spark, source))


def open_days_profile(spark: SparkSession, source: str) -> DataFrame:
    """Open businesses listing hours on each weekday, per state, with their share."""
    return activity.open_days_profile(clean_tables(spark, source))


def reviewer_tenure_rating(spark: SparkSession, source: str) -> DataFrame:
    """Members, distinct reviews and mean stars by the year members joined."""
    return activity.reviewer_tenure_rating(clean_tables(spark, source))


def tip_activity_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Tips, tippers, tipped businesses and compliments per month, with distinct reviews."""
    return activity.tip_activity_by_month(clean_tables(spark, source))


def friend_degree_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Members per number of listed friends and per number of mutual friends."""
    return activity.friend_degree_distribution(read_raw_tables(spark, source))


def elite_members_per_year(spark: SparkSession, source: str) -> DataFrame:
    """Distinct members per parsed elite year element."""
    return activity.elite_members_per_year(clean_tables(spark, source))


def monthly_review_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Per month: distinct reviews, reviewers, businesses, mean stars and new reviewers."""
    return activity.monthly_review_kpis(clean_tables(spark, source))


def reviewer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Members of each first-review month active again N months later."""
    return activity.reviewer_cohort_retention(clean_tables(spark, source))


def business_star_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Per business, distinct reviews at each whole star value, other or NULL, and total."""
    return activity.business_star_histogram(clean_tables(spark, source))


def business_scorecard(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write the scorecard range-partitioned and sorted by business id; return the stored table."""
    raw = read_raw_tables(spark, source)
    card = activity.business_scorecard(clean_all(raw), cleaning.checkin_counts(raw.checkin))
    path = _output_root(spark, "business_scorecard", source, output)
    return _stored(spark, activity.keyed_by_business(card), path)


def user_activity_summary(spark: SparkSession, source: str) -> DataFrame:
    """One row per member id seen in reviews, tips or members."""
    return activity.user_activity_summary(clean_tables(spark, source))


def business_review_velocity(spark: SparkSession, source: str) -> DataFrame:
    """Distinct reviews per business in trailing windows, and the yearly change."""
    return activity.business_review_velocity(clean_tables(spark, source))


def category_rating_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Distinct dated reviews and mean stars per normalised category and year."""
    return activity.category_rating_by_year(clean_tables(spark, source))


def busiest_review_week(spark: SparkSession, source: str, days: int = 7) -> DataFrame:
    """Each business's busiest stretch of days, with the stars inside and outside it."""
    return peaks.busiest_review_week(_raw(spark, source, "review"), days=days)


def category_tip_words(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    """The words that set each category's tips apart from all other tips."""
    return tip_words.category_tip_words(_raw(spark, source, "business"), _raw(spark, source, "tip"), k=k)


def fair_business_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Business ratings that allow for strict or generous reviewers, and for few reviews."""
    return fairness.fair_business_ratings(_raw(spark, source, "review"))


def tips_with_latest_review(spark: SparkSession, source: str) -> DataFrame:
    """Each tip with the latest review its author had given that business by then."""
    return tip_reviews.tips_with_latest_review(_raw(spark, source, "tip"), _raw(spark, source, "review"))


def stratified_review_sample(spark: SparkSession, source: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of distinct reviews with their state and year."""
    return activity.stratified_review_sample(read_raw_tables(spark, source), fraction=fraction, seed=seed)


# Stored outputs: clean tables, CSV reports and the full run. Without an
# explicit output root they write under the session's checkpoint folder, in a
# folder named for the job and its input, so a rerun resumes or replaces the
# same output.


def _output_root(spark: SparkSession, job: str, source: str, output_root: str | None) -> str:
    if output_root:
        return output_root.rstrip("/")
    name = source.rstrip("/") if isinstance(source, str) else repr(source)
    key = hashlib.sha1(f"{__version__}:{name}".encode()).hexdigest()[:12]
    return work_path(spark, job, key)


def build_clean_tables(spark: SparkSession, source: str, output_root: str | None = None) -> DataFrame:
    """Clean all raw tables, store the four results and report their row counts."""
    root = _output_root(spark, "clean_tables", source, output_root)
    return export.build_clean_tables(spark, read_raw_tables(spark, source), root)


def write_csv_report(
    spark: SparkSession,
    source: str,
    analysis: str = "top3_restaurants_per_state",
    output_root: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write one standard analysis as CSV; returns (analysis, rows read back)."""
    root = _output_root(spark, "csv_reports", source, output_root)
    back = export.write_csv_report(spark, clean_tables(spark, source), analysis, root, single_file=single_file)
    return back.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(analysis).alias("analysis"), "row_count")


def export_reports(spark: SparkSession, source: str, output_root: str | None = None) -> DataFrame:
    """Run the standard analyses over stored clean tables and write each to CSV."""
    root = _output_root(spark, "export_reports", source, output_root)
    export.build_clean_tables(spark, read_raw_tables(spark, source), f"{root}/clean")
    return export.export_reports(spark, f"{root}/clean", f"{root}/reports")


def full_batch_run(spark: SparkSession, source: str, output_root: str | None = None) -> DataFrame:
    """Load, profile raw, clean, profile clean and export every standard analysis."""
    return export.full_batch_run(spark, source, _output_root(spark, "full_batch_run", source, output_root))


def delivery_run(spark: SparkSession, source: str | Delivery, output_root: str | None = None) -> DataFrame:
    """Load a delivery, store the clean tables, export every standard analysis and report how full each column is."""
    return deliveries.delivery_run(spark, source, _output_root(spark, "delivery_run", source, output_root))


def star_schema_build(spark: SparkSession, source: str, output_root: str | None = None) -> DataFrame:
    """Store a warehouse of six tables in which every reference finds its row; report their sizes."""
    root = _output_root(spark, "star_schema", source, output_root)
    return warehouse.star_schema_build(spark, read_raw_tables(spark, source), root)


def business_attribute_table(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Store the businesses' attributes, nested ones included, as rows of single values."""
    path = _output_root(spark, "business_attributes", source, output)
    return _stored(spark, attributes.business_attribute_table(_raw(spark, source, "business")), path)


# Sketches


def approx_distinct_reviewers_per_city(spark: SparkSession, source: str) -> DataFrame:
    """Review rows and estimated distinct reviewers per (state, normalised city)."""
    return sketches.approx_distinct_reviewers_per_city(read_raw_tables(spark, source))


def approx_declared_count_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Per state: businesses and the approximate 50th, 90th and 99th percentile of review counts."""
    return sketches.approx_declared_count_quantiles(read_raw_tables(spark, source))


def heavy_hitter_businesses(spark: SparkSession, source: str, k: int = 100) -> DataFrame:
    """The ``k`` most reviewed business ids, counted in one pass over all reviews."""
    return sketches.heavy_hitter_businesses(read_raw_tables(spark, source), k=k)


# Streams over the raw files of a folder. Output tables and checkpoints live
# under the checkpoint folder, keyed by job and input, so a rerun resumes
# from the recorded progress.


def _stream_paths(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    root = _output_root(spark, f"streams/{job}", source, None)
    return f"{root}/table", f"{root}/checkpoint"


def review_stream_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Append cleaned review rows from new files to the table at ``table_path``."""
    table, ckpt = _stream_paths(spark, "review_stream_ingest", source)
    return streams.review_stream_ingest(spark, source, table, ckpt)


def streaming_daily_business_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Distinct dated reviews and mean stars per (business, day), kept current."""
    table, ckpt = _stream_paths(spark, "streaming_daily_business_reviews", source)
    return streams.streaming_daily_business_reviews(spark, source, table, ckpt)


def streaming_business_rating_state(spark: SparkSession, source: str) -> DataFrame:
    """Running per-business totals of distinct reviews, stars and votes."""
    table, ckpt = _stream_paths(spark, "streaming_business_rating_state", source)
    return streams.streaming_business_rating_state(spark, source, table, ckpt)


def streaming_tip_counts(spark: SparkSession, source: str) -> DataFrame:
    """Distinct tip rows and their compliments per (business, month)."""
    table, ckpt = _stream_paths(spark, "streaming_tip_counts", source)
    return streams.streaming_tip_counts(spark, source, table, ckpt)


def streaming_business_moving_avg(spark: SparkSession, source: str) -> DataFrame:
    """Every distinct review's moving average over its business's last ten, kept current."""
    table, ckpt = _stream_paths(spark, "streaming_business_moving_avg", source)
    return streams.streaming_business_moving_avg(spark, source, table, ckpt)


# Friendship graph


def friend_graph_components(spark: SparkSession, source: str) -> DataFrame:
    """Each member's component (its smallest member id) and the component's size."""
    return friends.friend_graph_components(read_raw_tables(spark, source))


def friend_influence_rank(spark: SparkSession, source: str) -> DataFrame:
    """Stationary random-walk rank of every member (scores sum to 1)."""
    return friends.friend_influence_rank(read_raw_tables(spark, source))


def friend_triangle_counts(spark: SparkSession, source: str) -> DataFrame:
    """Per member: distinct neighbours, triangles through them and clustering coefficient."""
    return friends.friend_triangle_counts(read_raw_tables(spark, source))


# Models


def rating_prediction(spark: SparkSession, source: str, model_path: str | None = None) -> DataFrame:
    """Fit on reviews dated before 2021-01-01, store the model, predict the later ones."""
    path = model_path or f"{_output_root(spark, 'models/rating_prediction', source, None)}"
    return models.rating_prediction(spark, read_raw_tables(spark, source), path)


def open_status_classifier(spark: SparkSession, source: str, model_path: str | None = None) -> DataFrame:
    """Probability of being open for each held-out business; the fitted model is stored."""
    path = model_path or f"{_output_root(spark, 'models/open_status_classifier', source, None)}"
    return models.open_status_classifier(spark, read_raw_tables(spark, source), path)


def co_reviewed_business_pairs(spark: SparkSession, source: str, min_shared: int = 5) -> DataFrame:
    """Pairs ``business_a < business_b`` with at least ``min_shared`` common reviewers."""
    return pairs.co_reviewed_business_pairs(clean_tables(spark, source), min_shared=min_shared)


def co_reviewed_business_pairs_top_k(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """For each business the ``k`` others that share most reviewers with it."""
    return pairs.co_reviewed_business_pairs_top_k(_raw(spark, source, "review"), k=k)


def member_recommendations(spark: SparkSession, source: str, output_root: str | None = None, k: int = 10) -> DataFrame:
    """Ten open businesses for every reviewing member that they have not reviewed yet; model and lists are stored."""
    root = _output_root(spark, "recommendations", source, output_root)
    tables = _raw(spark, source, "business"), _raw(spark, source, "review")
    return recommendations.member_recommendations(spark, *tables, root, k=k)
