"""Fair ratings against the exact solution of the normal equations."""

import numpy as np
import pytest

from revlens import jobs
from revlens.plans.fairness import fair_business_ratings
from tests.rows import raw_frame, rev


def exactly(rows, weight=5.0):
    """All offsets at once, by solving the linear equations of the whole problem."""
    users, businesses = (sorted({r[i] for r in rows}) for i in (0, 1))
    place = {("u", x): i for i, x in enumerate(users)} | {("b", x): len(users) + i for i, x in enumerate(businesses)}
    left, right = weight * np.eye(len(place)), np.zeros(len(place))
    mean = np.mean([s for _, _, s in rows])
    for user, business, stars in rows:
        both = [place["u", user], place["b", business]]
        left[np.ix_(both, both)] += 1
        right[both] += stars - mean
    offsets = np.linalg.solve(left, right)
    return {b: mean + offsets[place["b", b]] for b in businesses}


def test_ratings_equal_the_exact_solution(spark, odd):
    review = jobs.raw_tables(spark, odd).review
    distinct = {r.review_id: (r.user_id, r.business_id, r.stars) for r in review.collect()}
    rows = [r for r in distinct.values() if r[2] is not None and r[2] == r[2]]
    expected, found = exactly(rows), {r.business_id: r for r in fair_business_ratings(review).collect()}
    assert found.keys() == expected.keys()
    for business, row in found.items():
        assert row.fair_stars == pytest.approx(expected[business], rel=1e-4)
    assert sum(r.reviews for r in found.values()) == len(rows)


def test_strict_reviewers_and_odd_rows(spark):
    # "harsh" gives everyone a star less than others do.
    review = [rev(f"a{i}", f"b{i}", "harsh", 2.0) for i in range(30)] + [rev(f"c{i}", f"b{i}", f"u{i}", 4.0) for i in range(29)]
    review += [rev("c0", "b0", "u0", 4.0), rev("n", "b50", "u", None), rev("m", "b51", "u", float("nan"))]
    found = {r.business_id: r for r in fair_business_ratings(raw_frame(spark, "review", review)).collect()}
    assert set(found) == {f"b{i}" for i in range(30)}
    assert found["b29"].avg_stars == 2.0 and found["b29"].fair_stars > 2.8
    assert found["b0"].reviews == 2
    assert fair_business_ratings(raw_frame(spark, "review", [])).count() == 0


def test_few_rounds_for_a_long_chain(spark):
    # Each member links two businesses by many reviews, so solving for both sides in turn settles slowly.
    rows = [rev(f"r{m}-{b}-{i}", f"b{b}", f"u{m}", stars=float(1 + (m * b + i) % 5)) for m in range(5) for b in (m, m + 1) for i in range(30)]
    expected = exactly([(r["user_id"], r["business_id"], r["stars"]) for r in rows])
    for row in fair_business_ratings(raw_frame(spark, "review", rows), most_rounds=7).collect():
        assert row.fair_stars == pytest.approx(expected[row.business_id], rel=1e-5)
