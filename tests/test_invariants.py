"""Invariants: same answers with ANSI off, counts that must add up, documented orders."""

import pytest

from revlens import jobs
from tests.support import assert_same_rows, rows_of

ANSI_CHECKED = [
    "clean_reviews", "clean_users", "clean_businesses", "weekend_vs_weekday_rating", "checkins_vs_rating",
    "active_vs_all_reviewer_rating", "friends_vs_avg_useful_votes", "monthly_review_growth_top_cities",
    "rating_trend_first_vs_last_year", "useful_votes_by_extreme_stars", "validate_raw_tables",
]


@pytest.mark.parametrize("name", ANSI_CHECKED)
def test_same_rows_with_ansi_off(spark, odd, name):
    on = rows_of(getattr(jobs, name)(spark, odd))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = rows_of(getattr(jobs, name)(spark, odd))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert_same_rows(off, on, name)


def test_flag_and_band_counts_add_up(spark, sf001):
    businesses = jobs.clean_businesses(spark, sf001).count()
    assert sum(r.biz_count for r in jobs.wifi_vs_no_wifi_rating(spark, sf001).collect()) == businesses
    assert sum(r.biz_count for r in jobs.checkins_vs_rating(spark, sf001).collect()) == businesses


def test_moving_average_keeps_every_review(spark, sf001):
    assert jobs.business_moving_avg_last10(spark, sf001).count() == jobs.clean_reviews(spark, sf001).count()


def _is_sorted(values):
    return all(a <= b for a, b in zip(values, values[1:]))


def test_documented_orders(spark, sf001):
    def rows(name):
        return getattr(jobs, name)(spark, sf001).collect()

    wifi = [r.has_free_wifi for r in rows("wifi_vs_no_wifi_rating")]
    assert wifi == sorted(wifi, key=lambda v: (v is not None, v))
    assert _is_sorted([r.avg_checkins for r in rows("checkins_vs_rating")])
    assert _is_sorted([-r.review_count for r in rows("active_users_no_useful_votes")])
    assert _is_sorted([(r.city, r.year_month) for r in rows("monthly_review_growth_top_cities")])
    assert _is_sorted([(r.year, r.month_rank) for r in rows("review_seasonality_rank")])
    assert _is_sorted([r.business_stars for r in rows("useful_votes_by_extreme_stars")])
    assert _is_sorted([(r.state or "", r.stars) for r in rows("star_distribution_by_state")])
    assert _is_sorted([-r.business_count for r in rows("city_size_vs_stars")])
    assert _is_sorted([-r.review_count for r in rows("popular_categories_of_fan_users")])
    trend = [abs(r.trend) if r.trend is not None else -1 for r in rows("rating_trend_first_vs_last_year")]
    assert _is_sorted([-t for t in trend])
    assert _is_sorted([(-r.total_tips, r.category) for r in rows("top_categories_by_tips")])
    assert _is_sorted([(-r.avg_stars, r.category) for r in rows("top10_categories_by_avg_rating")])
    assert [r.rank for r in rows("rating_discrepancy_top20")] == list(range(1, 21))
