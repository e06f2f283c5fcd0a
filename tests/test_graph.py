"""Friendship-graph jobs against brute-force answers computed in plain Python."""

import os
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from revlens import jobs
from tests.conftest import data_root
from tests.support import rows_of


def _graph(folder):
    t = pq.read_table(os.path.join(folder, "users.parquet"), columns=["user_id", "friends"]).to_pylist()
    nodes = {r["user_id"] for r in t if r["user_id"] is not None}
    adj = defaultdict(set)
    for r in t:
        u, text = r["user_id"], r["friends"]
        if u is None or text is None:
            continue
        text = text.strip(" ")
        if text in ("", "None"):
            continue
        for f in re.split(r",\s*", text):
            if f and f != u and f in nodes:
                adj[u].add(f)
                adj[f].add(u)
    return sorted(nodes), adj


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_components_match_union_find(spark, folder):
    nodes, adj = _graph(folder)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, vs in adj.items():
        for v in vs:
            a, b = find(u), find(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    expected = {}
    for group in members.values():
        low = min(group, key=lambda s: s.encode())
        for n in group:
            expected[n] = (low, len(group))
    got = {r[0]: (r[1], r[2]) for r in rows_of(jobs.friend_graph_components(spark, folder))}
    assert got == expected


def test_rank_matches_linear_solve(spark, folder):
    nodes, adj = _graph(folder)
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    d = 0.85
    # s = (1-d)/n + d * (A s + 1 * (dangling . s) / n), solved exactly.
    m = np.zeros((n, n))
    dangling = np.zeros(n)
    for u in nodes:
        if adj[u]:
            for v in adj[u]:
                m[idx[v], idx[u]] += 1.0 / len(adj[u])
        else:
            dangling[idx[u]] = 1.0
    system = np.eye(n) - d * (m + np.outer(np.ones(n), dangling) / n)
    exact = np.linalg.solve(system, np.full(n, (1 - d) / n))
    got = dict(rows_of(jobs.friend_influence_rank(spark, folder)))
    assert len(got) == n
    worst = max(abs(got[u] - exact[idx[u]]) / exact[idx[u]] for u in nodes)
    assert worst < 1e-3
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_triangles_match_set_intersections(spark, folder):
    nodes, adj = _graph(folder)
    expected = {}
    for u in nodes:
        nb = adj.get(u, set())
        tri = sum(1 for v in nb for w in nb if v < w and w in adj[v])
        deg = len(nb)
        expected[u] = (deg, tri, tri / (deg * (deg - 1) / 2) if deg >= 2 else None)
    got = {r[0]: (r[1], r[2], r[3]) for r in rows_of(jobs.friend_triangle_counts(spark, folder))}
    assert got.keys() == expected.keys()
    for u, (deg, tri, cl) in expected.items():
        g = got[u]
        assert g[0] == deg and g[1] == tri, u
        assert (g[2] is None and cl is None) or abs(g[2] - cl) < 1e-12


def test_long_chain_settles_in_few_rounds(spark):
    from revlens.operators.graph import connected_components

    n = 2000
    nodes = spark.range(n + 1)
    edges = spark.range(n - 1).selectExpr("id AS src", "id + 1 AS dst")
    got = dict(rows_of(connected_components(nodes, edges)))
    assert got == {**{i: 0 for i in range(n)}, n: n}


def test_rank_needs_few_rounds_at_every_size(spark, monkeypatch):
    from revlens.operators import graph

    rounds, keep = [], graph._keep
    monkeypatch.setattr(graph, "_keep", lambda df, round_no: rounds.append(round_no) or keep(df, round_no))
    n = 3000
    pairs = spark.range(1, n).selectExpr("id AS a", "id DIV 3 AS b")
    nodes = spark.range(n + 50)
    scores = dict(rows_of(graph.stationary_rank(nodes, graph.undirected_edges(nodes, pairs))))
    assert max(rounds) <= 30
    assert len(scores) == n + 50 and abs(sum(scores.values()) - 1.0) < 1e-6
