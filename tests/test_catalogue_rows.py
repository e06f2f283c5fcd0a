"""Attribute groups, shared reviewers of busy members, bursts and references, on rows made up for the tests."""

import tempfile

import pytest

from revlens import jobs
from revlens.plans import pairs, warehouse
from revlens.plans.attributes import business_attribute_table
from revlens.plans.peaks import busiest_review_week
from revlens.plans.tip_words import category_tip_words
from tests.rows import biz, raw_frame, raw_tables, rev
from tests.support import assert_same_rows, duck, rows_of

VALUES = {
    " u'free' ": [(None, "free")],
    "free": [(None, "free")],
    "None": [(None, None)],
    "'None'": [(None, "None")],
    None: [(None, None)],
    "": [(None, "")],
    "{}": [],
    "{ }": [],
    "{'a': True, 'b': None,'a' : u'x y'}": [("a", "x y"), ("b", None)],
    "{'a':-1.5 , 'b':'None'}": [("a", "-1.5"), ("b", "None")],
    "{'': 'a: b, c'}": [("", "a: b, c")],
    "{'a': True,}": [(None, "{'a': True,}")],
    "{'a': true}": [(None, "{'a': true}")],
    "{'a': 'it's'}": [(None, "{'a': 'it's'}")],
    "{'a': True": [(None, "{'a': True")],
    "{'a': True}\n": [(None, "{'a': True}\n")],
    "{" + ", ".join(f"'p{i}': {i}" for i in range(3000)) + "}": [(f"p{i}", str(i)) for i in range(3000)],
}


def test_attribute_values(spark):
    bag = {f"k{i}": v for i, v in enumerate(VALUES)}
    business = raw_frame(spark, "business", [biz("b1", attributes=bag), biz("b2", attributes={}), biz("b3")])
    found = {(r.attribute, r.part, r.value) for r in business_attribute_table(business).collect()}
    assert found == {(f"k{i}", *row) for i, rows in enumerate(VALUES.values()) for row in rows}


@pytest.mark.parametrize("busy", [1, 5, 20])
def test_shared_reviewers_whoever_is_busy(spark, odd, busy):
    review = jobs.raw_tables(spark, odd).review
    found = rows_of(pairs.co_reviewed_business_pairs_top_k(review, busy=busy))
    assert_same_rows(found, duck(odd).sql(pairs.CO_REVIEWED_BUSINESS_PAIRS_TOP_K_SQL).fetchall())


def test_a_member_who_reviewed_everything(spark):
    review = [rev(f"r{i}", f"b{i:03d}", "everywhere") for i in range(300)] + [rev("x", "b299", "u2"), rev("y", "b298", "u2")]
    found = pairs.co_reviewed_business_pairs_top_k(raw_frame(spark, "review", review), k=2, busy=10)
    rows = {(r.business_id, r["rank"]): (r.neighbour_id, r.shared, r.jaccard) for r in found.collect()}
    assert len(rows) == 600
    assert rows["b299", 1] == ("b298", 2, 1.0) and rows["b299", 2] == ("b000", 1, 0.5)
    assert rows["b000", 1] == ("b001", 1, 1.0) and rows["b007", 2] == ("b001", 1, 1.0)


def test_burst_of_reviews(spark):
    days = ["2018-01-01", "2018-01-07", "2018-01-08", "2018-01-14", "bad"]
    review = [rev(f"r{i}", date=d, stars=s) for i, (d, s) in enumerate(zip(days, [1.0, None, 3.0, 5.0, 5.0]))]
    row = busiest_review_week(raw_frame(spark, "review", [*review, review[3]])).collect()
    assert [tuple(map(str, r)) for r in row] == [("b1", "2018-01-01", "2", "4", "1.0", "4.0")]


def test_words_of_tips(spark):
    texts = ["Café! café CAFÉ", "tea, it's 2 teas", "12 !", "tea", None]
    tip = [{"user_id": f"u{i}", "business_id": "b1" if i else "b2", "text": t} for i, t in enumerate(texts)]
    business = [biz("b1", categories="Tea, tea ,"), biz("b2", categories=None), biz("b3", categories="Bars")]
    tables = raw_tables(spark, business=business, tip=[*tip, tip[3], {"business_id": "gone", "user_id": "u", "text": "bar"}])
    found = [tuple(r) for r in category_tip_words(tables.business, tables.tip).orderBy("rank").collect()]
    # Three tips count: two of the category, both with "tea", one elsewhere.
    third = pytest.approx(1 / 3)
    assert found == [("tea", 1, "tea", 2, pytest.approx(2 / 3)), *[("tea", i, w, 1, third) for i, w in ((2, "it"), (3, "s"), (4, "teas"))]]


def test_placeholders_and_lost_references(spark):
    tables = raw_tables(
        spark,
        business=[biz("b1")],
        review=[rev("r1", "b1", "u1"), rev("r2", "lost", "u2", date="2018-02-30 10:00:00")],
        users=[{"user_id": "u1", "review_count": 3, "name": "old"}, {"user_id": "u1", "review_count": 4, "name": "new"}],
        checkin=[{"business_id": "shut", "date": "2018-01-01 10:00:00, 2018-01-01 24:00:00, 2018-01-01"}],
    )
    root = tempfile.mkdtemp(prefix="run-")
    for _ in range(2):
        sizes = {r.table_name: (r.row_count, r.placeholders) for r in warehouse.star_schema_build(spark, tables, root).collect()}
        assert sizes == {
            "business": (3, 2), "member": (2, 1), "business_category": (1, 0), "review": (2, 0), "tip": (0, 0), "checkin": (1, 0)
        }
    member = {r.user_id: (r.name, r.placeholder) for r in spark.read.parquet(f"{root}/member").collect()}
    assert member == {"u1": ("new", False), "u2": (None, True)}
    broken = warehouse.star_schema(tables)
    broken["member"] = broken["member"].where("NOT placeholder")
    with pytest.raises(ValueError, match="review.user_id"):
        warehouse.check_references(broken)
