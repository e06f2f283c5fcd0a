"""Cleaning rules and report edge cases on small rows built here."""

import datetime as dt
import math

from pyspark.sql import functions as F

from revlens.plans import businesses, cleaning, profiling
from tests.rows import biz, clean_tables, member, raw_frame, raw_tables, rev


def test_calendar_date_rule(spark):
    texts = ["2018-07-07 22:09:11", "junk", None, "2019-02-30", "07/08/2019 10:00:00", " 2018-07-07 ",
             "2018-07-07", "2018-7-7", "", "unknown", "2020-02-29 x"]
    df = raw_frame(spark, "review", [rev(f"r{i}", date=t) for i, t in enumerate(texts)])
    got = [r.date for r in cleaning.clean_reviews(df).orderBy(F.col("review_id").substr(2, 3).cast("int")).collect()]
    d = dt.date
    assert got == [d(2018, 7, 7), None, None, None, None, d(2018, 7, 7), d(2018, 7, 7), None, None, None,
                   d(2020, 2, 29)]


def test_elite_and_friend_rules(spark):
    elites = [None, " ", "2018, 2019", "None", "2019,20,20,2021", ""]
    friends = [None, "None", "", "a, b", "a,", "x"]
    rows = [member(f"u{i}", elite=e, friends=f) for i, (e, f) in enumerate(zip(elites, friends))]
    got = cleaning.clean_users(raw_frame(spark, "users", rows)).orderBy("user_id").collect()
    assert [r.elite for r in got] == [[], [], [2018, 2019], [None], [2019, 20, 20, 2021], []]
    assert [r.friends_count for r in got] == [0, 0, 1, 2, 2, 1]


def test_business_rules(spark):
    rows = [
        biz("b0", is_open=0, categories="A, B,A", attributes={"WiFi": "u'free'"}, hours={"Monday": "9:0-17:0"}),
        biz("b1", is_open=1, categories="", attributes={"WiFi": "'free'"}, hours={}),
        biz("b2", is_open=2, attributes={"WiFi": "free"}),
        biz("b3", is_open=None, attributes={"WiFi": "u'paid'"}),
        biz("b4", attributes={"WiFi": "None"}),
        biz("b5", attributes={"Alcohol": "u'none'"}),
        biz("b6", attributes=None),
        biz("b7", categories=None),
    ]
    checkin = [{"business_id": "b0", "date": "2020-01-01 12:00:00, 2020-01-02 12:00:00"},
               {"business_id": "b2", "date": None}]
    raw = raw_tables(spark, business=rows, checkin=checkin)
    got = {r.business_id: r for r in cleaning.clean_businesses(raw.business, raw.checkin).collect()}
    assert "b7" not in got
    assert [got[b].is_open for b in ("b0", "b1", "b2", "b3")] == [False, True, True, None]
    assert got["b0"].categories == ["A", "B", "A"] and got["b1"].categories == [""]
    assert [got[f"b{i}"].has_free_wifi for i in range(7)] == [True, True, True, False, False, None, None]
    assert got["b0"].open_days == ["Monday"] and got["b1"].open_days == [] and got["b2"].open_days is None
    assert [got[b].checkin_count for b in ("b0", "b1", "b2")] == [2, 0, 0]


def test_profile_nulls_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x DOUBLE")
    empty = spark.createDataFrame([], "x DOUBLE")
    rows = profiling.profile_nulls([("raw", "t", df), ("raw", "e", empty)]).collect()
    got = {r.table_name: (r.non_null, r.null_pct) for r in rows}
    assert got == {"t": (1, 66.67), "e": (0, 0.0)}


def test_declared_review_threshold_is_strict(spark):
    clean = clean_tables(spark, business=[biz("b1", review_count=100, stars=5.0), biz("b2", review_count=101)])
    got = businesses.highest_rated_per_state(clean).collect()
    assert [r.business_id for r in got] == ["b2"]


def test_weekend_groups_always_two_rows(spark):
    clean = clean_tables(spark, business=[biz("b1", hours=None), biz("b2", hours={})])
    got = {r.group: (r.avg_stars, r.biz_count) for r in businesses.weekend_vs_weekday_rating(clean).collect()}
    assert got == {"works_weekends": (None, 0), "weekday_only": (3.0, 1)}


def test_checkin_bands(spark):
    counts = [0, 10, 11, 1000, 1001]
    rows = [biz(f"b{i}") for i in range(5)]
    checkin = [{"business_id": f"b{i}", "date": ", ".join(["2020-01-01 12:00:00"] * n)} for i, n in enumerate(counts) if n]
    clean = clean_tables(spark, business=rows, checkin=checkin)
    got = {r.checkin_bucket: r.biz_count for r in businesses.checkins_vs_rating(clean).collect()}
    assert got == {"0": 1, "1-10": 1, "11-50": 1, "201-1000": 1, "1000+": 1}
