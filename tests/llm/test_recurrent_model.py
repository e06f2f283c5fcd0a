import numpy as np
import pytest

from revlens.llm import recurrent
from revlens.llm.recurrent import Lanes, Network, in_parts
from revlens.llm.recurrent_scores import score_texts

RNG = np.random.default_rng(7)
CLASSES = np.array([1, 3, 2])


def rising_numbers(documents):
    """Texts in which each of six words follows from the one before."""
    sizes = RNG.integers(1, 400, documents)
    return np.concatenate([(np.arange(s) + RNG.integers(6)) % 6 for s in sizes]).astype(np.int16), sizes


def one_by_one(network, codes):
    """Log probability of a sequence, word by word, with all probabilities written out."""
    _, _, out, rows = network.parameters
    state, before, total = np.zeros((1, network.hidden), np.float32), network.start, 0.0
    for code in codes:
        state = network.step(state, np.array([before]))[0]
        one = np.append(state[0], 1)
        classes, words = np.exp(one @ out), np.exp(rows @ one)
        of_class = network.class_of == network.class_of[code]
        total += np.log(classes[network.class_of[code]] / classes.sum() * words[code] / words[of_class].sum())
        before = code
    return total


def test_network_learns_order_and_carries_state():
    codes, sizes = rising_numbers(300)
    network = Network(CLASSES).expect(np.ones(6))
    lanes = Lanes(codes, sizes, network.start, 64)
    before = network.score(lanes).sum()
    for _ in range(5):
        network.learn(lanes, 0.1)
    together = network.score(lanes)
    assert together.sum() > before / 3
    ends = np.cumsum(sizes)
    alone = [one_by_one(network, codes[e - s : e]) for e, s in zip(ends[:10], sizes)]
    assert together[:10] == pytest.approx(alone, rel=1e-3)


def test_parts_begin_where_the_part_before_ends(monkeypatch):
    monkeypatch.setattr(recurrent, "PART", 50)
    codes, sizes = rising_numbers(40)
    network = Network(CLASSES).expect(np.ones(6))
    network.learn(Lanes(codes, sizes, network.start, 8), 0.1)
    parts = Lanes(codes, in_parts(sizes), network.start, 16, network.part_states(codes, sizes))
    owner = np.repeat(np.arange(len(sizes)), -(-sizes // 50))
    whole = network.score(Lanes(codes, sizes, network.start, 16))
    assert np.bincount(owner, network.score(parts)) == pytest.approx(whole, rel=1e-4)


def test_lanes_hold_only_their_words():
    """One long document among short ones takes no room in the other lanes."""
    sizes = np.array([5000, 3, 0, 7, 1, 4])
    codes = RNG.integers(0, 6, sizes.sum()).astype(np.int16)
    lanes = Lanes(codes, sizes, 6, 4)
    assert lanes.now.size == lanes.before.size == len(codes)
    assert np.bincount(lanes.owner, minlength=len(sizes)).tolist() == sizes.tolist()
    for i, end in enumerate(np.cumsum(sizes)):
        own = codes[end - sizes[i] : end]
        assert lanes.now[lanes.owner == i].tolist() == own.tolist()
        assert lanes.before[lanes.owner == i].tolist() == [6, *own[:-1]][: len(own)]


def test_gradients_equal_differences(monkeypatch):
    """One step over a single window moves every parameter against its measured slope."""
    codes, sizes = rising_numbers(30)
    codes, sizes = codes[:12], np.array([5, 7])
    network = Network(CLASSES).expect(np.arange(1.0, 7))
    network.parameters[2] += RNG.normal(size=network.parameters[2].shape).astype(np.float32)
    network.parameters[3] += RNG.normal(size=network.parameters[3].shape).astype(np.float32)
    lanes, start = Lanes(codes, sizes, network.start, 2), network.flat().astype(float)
    score = lambda values: Network(CLASSES).load(values).score(lanes).sum()
    network.learn(lanes, 1e-3)
    moved = network.flat() - start
    for i in RNG.choice(np.flatnonzero(np.abs(moved) > 2e-4), 60, replace=False):
        there = np.zeros(len(start))
        there[i] = 1e-2
        slope = score(start + there) - score(start - there)
        assert abs(slope) < 1e-4 or np.sign(slope) == np.sign(moved[i])


def test_scores_beat_word_counts_however_the_table_is_cut(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    one, many = (
        {r.doc_id: r for r in score_texts(docs.repartition(n)).collect()} for n in (1, 32)
    )
    assert all(r.score == pytest.approx(many[i].score, rel=1e-4) for i, r in one.items())
    unseen = [r for r in one.values() if r.held_out]
    gain = sum(r.score - r.base_score for r in unseen) / sum(r.n_tokens for r in unseen)
    assert gain > 0.15
