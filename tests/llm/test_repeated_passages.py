"""Passages planted in two documents each: only those that hold 400 equal bytes go. All texts are made up."""

import numpy as np
import pytest

from revlens.llm.repeated_bytes import LENGTH, remove_repeats

SYLLABLES = ["ba", "ko", "ri", "ten", "mul", "sa", "vor", "li", "pen", "dra", "gos", "ny"]


def words(rng, n):
    return " ".join("".join(rng.choice(SYLLABLES, rng.integers(1, 4))) for _ in range(n))


@pytest.mark.parametrize("n_words, goes", [(51, False), (57, False), (80, True), (300, True)])
def test_planted_passages(spark, n_words, goes):
    rng, rows, planted = np.random.default_rng(n_words), [], []
    for i in range(40):
        passage = words(rng, n_words)
        planted.append(len(passage))
        rows += [(2 * i + k, f"{words(rng, 60)} {passage} {words(rng, 60)}") for k in (0, 1)]
    rows += [(100 + i, words(rng, 200)) for i in range(40)]
    assert all((size >= LENGTH) == goes for size in planted)
    for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        # Characters around a passage may agree by chance.
        size = planted[r.doc_id // 2] if r.doc_id < 100 and goes else 0
        assert size <= r.n_removed <= size + 10 * (size > 0)
        assert r.n_spans == (size > 0)
