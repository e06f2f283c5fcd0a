"""Physical plan properties: pushdown and pruning, Spark-side evaluation, bounded top-k."""

import contextlib
import io

import pytest

from revlens import jobs
from revlens.sources.raw import read_raw_tables

REPORTS = [
    "top3_restaurants_per_state", "highest_rated_per_state", "weekend_vs_weekday_rating", "wifi_vs_no_wifi_rating",
    "checkins_vs_rating", "rating_discrepancy_top20", "active_vs_all_reviewer_rating", "elite_vs_non_elite_rating",
    "active_users_no_useful_votes", "friends_vs_avg_useful_votes", "monthly_review_growth_top_cities",
    "review_seasonality_rank", "useful_votes_by_extreme_stars", "star_distribution_by_state", "city_size_vs_stars",
    "popular_categories_of_fan_users", "top5_businesses_per_city", "rating_trend_first_vs_last_year",
    "top_categories_by_tips", "top10_categories_by_avg_rating", "top10_users_by_useful_votes",
    "elite_users_most_funny_reviews", "category_business_counts", "location_category_rollup",
    "checkin_time_profile", "monthly_review_kpis", "user_activity_summary", "co_reviewed_business_pairs",
]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_inside_the_jvm(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text


@pytest.mark.parametrize(
    "name", ["top3_restaurants_per_state", "highest_rated_per_state", "top5_businesses_per_city"]
)
def test_per_group_top_k_is_limited_before_the_shuffle(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2


def test_business_scan_prunes_unused_maps_and_pushes_filters(spark, sf001):
    text = plan(jobs.highest_rated_per_state(spark, sf001))
    business_scan = [line for line in text.splitlines() if "ReadSchema" in line and "review_count" in line][0]
    assert "attributes" not in business_scan and "hours" not in business_scan
    assert "GreaterThan(review_count,100)" in text


def test_global_top_k_takes_ordered(spark, sf001):
    text = plan(jobs.rating_discrepancy_top20(spark, sf001))
    assert "TakeOrderedAndProject" in text
