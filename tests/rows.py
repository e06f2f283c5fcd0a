"""Builders for small raw tables made up inside the tests (ids and names are invented)."""

from __future__ import annotations

from revlens.plans.cleaning import clean_all
from revlens.schemas import RAW_SCHEMAS
from revlens.sources.raw import RawTables


def raw_frame(spark, name, rows):
    fields = RAW_SCHEMAS[name].fieldNames()
    data = [tuple(r.get(f) for f in fields) for r in rows]
    return spark.createDataFrame(data, RAW_SCHEMAS[name])


def raw_tables(spark, business=(), review=(), users=(), checkin=(), tip=()):
    return RawTables(
        business=raw_frame(spark, "business", business),
        review=raw_frame(spark, "review", review),
        users=raw_frame(spark, "users", users),
        checkin=raw_frame(spark, "checkin", checkin),
        tip=raw_frame(spark, "tip", tip),
    )


def clean_tables(spark, **tables):
    return clean_all(raw_tables(spark, **tables))


def biz(business_id, **kw):
    row = {"business_id": business_id, "name": business_id.upper(), "city": "Alton", "state": "PA",
           "stars": 3.0, "review_count": 10, "is_open": 1, "categories": "Food"}
    row.update(kw)
    return row


def rev(review_id, business_id="b1", user_id="u1", stars=3.0, date="2018-01-01 10:00:00", **kw):
    row = {"review_id": review_id, "user_id": user_id, "business_id": business_id, "stars": stars,
           "date": date, "useful": 0, "funny": 0, "cool": 0}
    row.update(kw)
    return row


def member(user_id, **kw):
    row = {"user_id": user_id, "name": user_id.upper(), "review_count": 5, "member_since": "2015-01-01",
           "friends": "None", "fans": 0, "elite": "", "average_stars": 3.0}
    row.update(kw)
    return row
