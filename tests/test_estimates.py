"""Estimated and sampled outputs checked against exact answers within their promised bounds."""

import math
import os
import tempfile
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from revlens import jobs
from revlens.plans.cleaning import clean_all
from revlens.sources.raw import read_raw_tables
from tests.conftest import data_root
from tests.support import assert_same_rows, rows_of


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return os.path.join(data_root(), request.param)


def _table(folder, name, cols=None):
    return pq.read_table(os.path.join(folder, f"{name}.parquet"), columns=cols).to_pylist()


def test_distinct_reviewers_within_error(spark, folder):
    city = {}
    for b in _table(folder, "business", ["business_id", "state", "city"]):
        c = b["city"].strip(" ").lower() if b["city"] is not None else None
        city[b["business_id"]] = (b["state"], c)
    rows, users = Counter(), defaultdict(set)
    for r in _table(folder, "review", ["business_id", "user_id"]):
        if r["business_id"] in city:
            rows[city[r["business_id"]]] += 1
            users[city[r["business_id"]]].add(r["user_id"])
    got = {(r.state, r.city): (r.reviews, r.est_reviewers) for r in jobs.approx_distinct_reviewers_per_city(spark, folder).collect()}
    assert got.keys() == rows.keys()
    errors = [abs(est - len(users[k])) / len(users[k]) for k, (n, est) in got.items()]
    assert all(got[k][0] == rows[k] for k in rows)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_declared_count_quantiles_within_rank_bound(spark, folder):
    groups = defaultdict(list)
    for b in _table(folder, "business", ["state", "review_count"]):
        if b["review_count"] is not None:
            groups[b["state"]].append(b["review_count"])
    got = {r.state: r for r in jobs.approx_declared_count_quantiles(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for state, values in groups.items():
        values.sort()
        n = len(values)
        row = got[state]
        assert row.businesses == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = q * n
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (state, q, v)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, folder):
    counts = Counter(r["business_id"] for r in _table(folder, "review", ["business_id"]))
    total = sum(counts.values())
    got = dict(rows_of(jobs.heavy_hitter_businesses(spark, folder)))
    ordered = sorted(counts.values(), reverse=True)
    c100 = ordered[99] if len(ordered) >= 100 else 0
    assert len(got) == min(100, len(counts))
    for b, est in got.items():
        assert counts[b] <= est <= counts[b] + 0.001 * total
    for b, c in counts.items():
        if c > c100 + 0.001 * total:
            assert b in got


def test_stratified_sample_is_real_stable_and_proportional(spark, folder):
    first = rows_of(jobs.stratified_review_sample(spark, folder, fraction=0.05))
    again = rows_of(jobs.stratified_review_sample(spark, folder, fraction=0.05))
    assert sorted(first) == sorted(again)
    raw = {r["review_id"]: r for r in _table(folder, "review")}
    assert len({r[0] for r in first}) == len(first)
    for r in first:
        src = raw[r[0]]
        assert tuple(src[c] for c in ("review_id", "user_id", "business_id", "stars", "date", "useful", "funny", "cool")) == tuple(r[:8])
    clean = clean_all(read_raw_tables(spark, folder))
    state = {b.business_id: b.state for b in read_raw_tables(spark, folder).business.collect()}
    strata = Counter()
    for r in clean.review.dropDuplicates(["review_id"]).select("review_id", "business_id", "date").collect():
        strata[(state.get(r.business_id), r.date.year if r.date else None)] += 1
    kept = Counter((r[8], r[9]) for r in first)
    for k, n in strata.items():
        assert abs(kept[k] - 0.05 * n) <= 4 * math.sqrt(0.05 * n) + 2, k


def test_json_lines_source_matches_parquet(spark, odd):
    # The same rows as JSON Lines, plus a broken line and an unknown field (made up here).
    root = tempfile.mkdtemp(prefix="run-")
    raw = read_raw_tables(spark, odd)
    for name, df in raw.items():
        df.write.mode("overwrite").json(os.path.join(root, f"{name}.json"))
    with open(os.path.join(root, "tip.json", "part-extra.json"), "w", encoding="utf-8") as fh:
        fh.write('{"user_id": "u-made-up", "business_id": "b-made-up", "mystery": 1, "compliment_count": "x"}\n')
        fh.write("{not json at all\n")
    from_json = read_raw_tables(spark, root, fmt="json")
    for name in ("business", "review", "users", "checkin"):
        assert_same_rows(rows_of(getattr(from_json, name)), rows_of(getattr(raw, name)), name)
    tips = rows_of(from_json.tip)
    assert len(tips) == raw.tip.count() + 2
    assert ("u-made-up", "b-made-up", None, None, None) in tips
    assert (None, None, None, None, None) in tips


def test_path_template_and_file_names(spark, odd):
    root = tempfile.mkdtemp(prefix="run-")
    raw = read_raw_tables(spark, odd)
    for name, df in raw.items():
        stem = "member" if name == "users" else name
        df.write.mode("overwrite").json(os.path.join(root, f"export_{stem}.json"))
    loaded = read_raw_tables(
        spark, root, fmt="json", template="{source}/export_{name}.{suffix}", file_names={"users": "member"}
    )
    for name in ("users", "tip"):
        assert_same_rows(rows_of(getattr(loaded, name)), rows_of(getattr(raw, name)), name)
