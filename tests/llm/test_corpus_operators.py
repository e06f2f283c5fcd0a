"""Operators over whole tables against brute force. All texts and links are made up for the tests."""

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import host_trust, near_duplicates, nearest_vectors, recurrent_scores, repeated_bytes, source_mix

RNG = np.random.default_rng(4)
WORDS = ["".join(RNG.choice(list("abcdefghij"), 5)) for _ in range(3000)]


def prose(n):
    return list(RNG.choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    texts, base = [None, "", "two words", "Two  WORDS", "ab" * 500, "y" * 401], prose(200)
    for _ in range(30):  # near copies with one to twelve changed words
        copy = list(base)
        for place in RNG.choice(200, RNG.integers(1, 12), replace=False):
            copy[place] = "changed"
        texts.append(" ".join(copy))
    passage = " ".join(prose(90))
    texts += [" ".join(prose(60)) + " " + passage + " é " + " ".join(prose(20)) for _ in range(8)]
    texts += [" ".join(prose(150)) for _ in range(20)] + texts[-2:]
    return [(i, t, ["a", "b", None, "d"][i % 4] if i % 3 else "a") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("id", F.lit("extra"))


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for i, text, _ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = {tuple(r) for r in near_duplicates.near_duplicates(docs, width=4).collect()}
    assert got == {(i, len(sets[i]), label[i], label[i] == i) for i in sets}


@pytest.mark.parametrize("together", [20_000, 1])
def test_repeated_bytes_match_counting(docs, rows, monkeypatch, together):
    monkeypatch.setattr(repeated_bytes, "TOGETHER", together)
    raw, length = {i: (t or "").encode() for i, t, _ in rows}, repeated_bytes.LENGTH
    counts = Counter(x[p : p + length] for x in raw.values() for p in range(len(x) - length + 1))
    expected = set()
    for i, x in raw.items():
        cut = np.zeros(len(x) + 1, bool)
        for p in range(len(x) - length + 1):
            if counts[x[p : p + length]] > 1:
                cut[p : p + length] = True
        kept = bytes(b for b, gone in zip(x, cut) if not gone)
        runs = int((cut[:-1] & ~np.concatenate(([False], cut[:-2]))[: len(x)]).sum()) if len(x) else 0
        expected.add((i, len(x), int(cut.sum()), runs, hashlib.sha256(kept).hexdigest()))
    assert {tuple(r)[:5] for r in repeated_bytes.remove_repeats(docs).collect()} == expected


def test_mix_reaches_targets(docs):
    rows = source_mix.mix_sources(docs, shard_words=2000).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == docs.count()
    by_source = defaultdict(list)
    for r in rows:
        assert r.taken <= 3 * r.size and r.taken == r.size * len(r.shards)
        by_source[r.source].append(r)
    for group in by_source.values():
        assert group[0].source_size == sum(r.size for r in group)
        assert abs(sum(r.taken for r in group) - group[0].target) <= max(r.size for r in group)
    assert abs(sum(g[0].target for g in by_source.values()) - sum(r.size for r in rows)) < 1e-6
    again = source_mix.mix_sources(docs.repartition(3), shard_words=2000).select("doc_id", "taken", "shards").collect()
    assert {(r.doc_id, r.taken, *r.shards) for r in rows} == {(r.doc_id, r.taken, *r.shards) for r in again}
    drawn = Counter(r.doc_id for r in source_mix.draw_mix(docs, shard_words=2000).collect())
    assert drawn == Counter({r.doc_id: len(r.shards) for r in rows if r.shards})


def test_full_sources_pass_their_excess_on(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 10), (None, 200)], "source string, source_size long")
    got = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 580.0, "b": 30.0, "c": 30.0, None: 580.0})


def test_split_blocks_keeps_totals():
    quotas = source_mix.split_blocks(np.array([50, 7, 0, 143]), 7, np.random.default_rng(0))
    assert quotas.sum(axis=1).tolist() == [50, 7, 0, 143]
    assert set(quotas.sum(axis=0).tolist()) <= {28, 29}


def test_trust_follows_links_and_distrust_turns_back(spark):
    rows = [
        (1, "http://good.com/a", '<a href="http://mid.org/x">'),
        (2, "HTTP://MID.org/", "<a href=//far.org>"),
        (3, "http://far.org?q", None),
        (4, "http://bad.net/es/1", '<a href="http://victim.org/">'),
        (5, "http://evil.org/", '<A HREF = "https://bad.net/es/1">'),
        (6, "http://victim.org/x#y", ""),
        (7, None, None),
        (8, "http://www.example.com/en/1", None),
        (9, "http://m.example.com/en/1", None),
    ]
    got = {r.page_id: r for r in host_trust.judge_urls(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert {i for i, r in got.items() if r.verdict == "block"} == {4, 5, 9}
    assert got[3].trust == pytest.approx(0.85**2) and got[2].trust == pytest.approx(0.85)
    assert (got[8].rule, got[9].rule, got[7].host, got[3].path) == ("www.example.com/en/", "example.com/en/", "", "")


def test_partly_blocked_hosts_spread_distrust(spark):
    rows = [(i, f"http://many.net/{path}/", None) for i, path in enumerate(["es", "en", "de", "it"])]
    rows += [(4, "http://fan.org/", "<a href=http://many.net/es/>"), (5, "http://other.org/", None)]
    got = {r.page_id: r for r in host_trust.judge_urls(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert {i for i, r in got.items() if r.verdict == "block"} == {0, 4}
    assert (got[1].distrust, got[4].distrust) == (0.25, pytest.approx(0.85 * 0.25))


def test_distrust_reaches_far_hosts_in_large_tables(spark):
    rows = [(i, f"http://site{i}.com/", None) for i in range(2000)] + [(3000, "http://bad.net/es/", None)]
    chain = ["bad.net", "one.org", "two.org", "three.org"]
    rows += [(3000 + i, f"http://{chain[i]}/", f"<a href=http://{chain[i - 1]}/>") for i in (1, 2, 3)]
    got = host_trust.judge_urls(spark.createDataFrame(rows, "page_id int, url string, html string"))
    assert {r.page_id for r in got.where("verdict = 'block'").collect()} == {3000, 3001, 3002, 3003}


def test_neighbours_have_high_recall_and_exact_scores(spark):
    centres = RNG.normal(size=(40, 16))
    vectors = centres[RNG.integers(0, 40, 1500)] + 0.4 * RNG.normal(size=(1500, 16))
    vectors[10:14] = vectors[0]  # equal vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in nearest_vectors.nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert len(got) == 30 and all(len(x) == 5 for x in got.values())
    assert [i for i, _ in got[0][:4]] == [10, 11, 12, 13]
    unit, hits = vectors.astype(np.float32).astype(float), 0
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    for query, found in got.items():
        scores = unit @ unit[query]
        assert all(abs(scores[i] - s) < 1e-12 for i, s in found)
        scores[query] = -2
        hits += len({i for i, _ in found} & set(np.argsort(-scores, kind="stable")[:5].tolist()))
    assert hits >= 0.9 * 150


def test_small_tables_give_all_neighbours(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    got = nearest_vectors.nearest(table, F.col("vec_id") == 0).collect()
    assert [(r.rank, r.vec_id) for r in sorted(got, key=lambda r: r.rank)] == [(1, 2), (2, 1)]


def test_language_model_counts(docs, rows):
    tokens = {i: [*(t or "").lower().split(), None] for i, t, _ in rows}
    out = {i for i in tokens if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, words in tokens.items() if i not in out for w in words)
    n, v = sum(counts.values()), len(counts)
    for r in recurrent_scores.score_texts(docs).collect():
        words = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in out, len(words), n)
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert r.score < 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_bytes.remove_repeats(none).count() == 0
    assert source_mix.mix_sources(none).count() == 0
    assert recurrent_scores.score_texts(none).count() == 0
    assert nearest_vectors.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
    assert host_trust.judge_urls(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
