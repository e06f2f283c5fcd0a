"""Held-out accuracy of the toxicity model, misspellings, and odd rows. All texts and labels are made up."""

import numpy as np

from revlens.llm.toxicity import fit, score_toxicity

INSULTS = ["blockhead", "nitwit", "dimwit", "numbskull"]
LABELS = "id long, label int"


def made_up(n, seed, insults=INSULTS):
    """Random words, with two insults among them in every third text."""
    rng = np.random.default_rng(seed)
    syllables = ["ba", "ko", "ri", "ten", "mul", "sa", "vor", "li", "pen", "dra"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(rng.integers(20, 60))]
        if i % 3 == 0:
            for place in rng.integers(0, len(words), 2):
                words[place] = str(rng.choice(insults))
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def model_of(spark, rows, **bounds):
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "id long, text string")
    return fit(docs, spark.createDataFrame([(i, y) for i, _, y in rows], LABELS), **bounds)


def scores(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    return [r.score for r in score_toxicity(docs, model).orderBy("doc_id").collect()]


def test_unseen_texts_and_misspellings(spark):
    model = model_of(spark, made_up(600, 1))
    for insults in (INSULTS, ["blokhead", "nittwit", "dimwits", "numbskul"]):
        unseen = made_up(300, 2, insults)
        found = np.array(scores(spark, model, [t for _, t, _ in unseen])) >= 0.3
        truth = np.array([y for _, _, y in unseen]) == 1
        assert found[truth].mean() > 0.9 and found[~truth].mean() < 0.1


def test_odd_rows_have_scores(spark):
    rows = made_up(200, 3)
    # An id without a label, a label without a text, labels that are no labels, and repeated rows.
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), (None, "x"), (900, None), rows[0][:2]], "id long, text string")
    labels = spark.createDataFrame([*((i, y) for i, _, y in rows), (None, 1), (900, 0), (901, 1), (1, None), (2, 7), (0, 1)], LABELS)
    model = fit(docs, labels)
    texts = [None, "", " ", "ab", "nitwit", "NITWIT", "word " * 100_000]
    found = scores(spark, model, texts)
    assert all(0 <= x <= 1 for x in found)
    assert found[0] == found[1] == found[2] and found[4] == found[5] > found[6]
    clash = spark.createDataFrame([(1, "nitwit", "old")], "doc_id long, text string, score string")
    assert score_toxicity(clash, model).collect()[0].score == found[4]
    assert score_toxicity(clash.limit(0), model).count() == 0


def test_samples_without_two_classes(spark):
    none = spark.createDataFrame([], LABELS)
    docs = spark.createDataFrame([(1, "a text"), (2, "another")], "id long, text string")
    assert max(scores(spark, fit(docs, none), ["nitwit", None])) < 0.01
    only = spark.createDataFrame([(1, 1), (2, 1)], LABELS)
    assert min(scores(spark, fit(docs, only), ["nitwit", None])) > 0.99


def test_the_sample_is_bounded(spark):
    rows = made_up(90, 4)
    few = model_of(spark, rows, max_documents=30).margins()
    assert np.count_nonzero(few) < np.count_nonzero(model_of(spark, rows).margins())
