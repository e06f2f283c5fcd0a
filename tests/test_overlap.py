"""Shared members of groups, counted in blocks, against plain set intersections."""

import random

import pytest

from revlens import jobs
from revlens.operators import overlap


def test_pairs_never_become_rows(spark, odd):
    for job in (jobs.co_reviewed_business_pairs, jobs.co_reviewed_business_pairs_top_k):
        plan = job(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
        # Neither a join of businesses through their members nor one of reviewer sets.
        assert "user_id" not in "".join(x for x in plan.splitlines() if "Join" in x)
        assert "FlatMapGroupsInArrow" in plan


@pytest.mark.parametrize("big", [3, 25, 1000])
@pytest.mark.parametrize("busy", [5, 1000])
def test_shared_members_of_all_groups(spark, monkeypatch, big, busy):
    monkeypatch.setattr(overlap, "BIG", big)
    monkeypatch.setattr(overlap, "BLOCK", 40)
    draw = random.Random(1)
    rows = {(f"m{int(draw.random() ** 2 * 40)}", f"g{int(draw.random() ** 2 * 50):02d}") for _ in range(500)}
    rows |= {("everywhere", f"g{i:02d}") for i in range(60)}
    groups = {}
    for m, g in rows:
        groups.setdefault(g, set()).add(m)
    order = sorted(groups, key=lambda g: (len(groups[g]), g))
    members = spark.createDataFrame(sorted(rows), "member string, grp string")
    numbered = overlap.numbered_groups(members, "grp")
    assert {r.grp: r.number for r in numbered.collect()} == {g: i for i, g in enumerate(order)}

    shared = [[len(groups[x] & groups[y]) for y in order] for x in order]
    n = range(len(order))
    for least in (1, 3, 6):
        found = overlap.shared_members(members, numbered, "member", "grp", least=least, busy=busy).collect()
        assert sorted(map(tuple, found)) == [(a, b, shared[a][b]) for a in n for b in n if a < b and shared[a][b] >= least]
    found = overlap.shared_members(members, numbered, "member", "grp", k=4, busy=busy).collect()
    best = {a: sorted((-shared[a][b], b) for b in n if b != a and shared[a][b])[:4] for a in n}
    assert sorted((r.a, r["rank"], r.b, r.shared) for r in found) == [
        (a, i, b, -s) for a in n for i, (s, b) in enumerate(best[a], 1)
    ]
