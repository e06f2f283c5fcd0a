"""The whole corpus pipeline on a small folder of documents made up for the test."""

import tempfile

import numpy as np

import corpus_pipeline
from revlens.llm.sampled_pieces import decode_pieces

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = (
    "river engine garden teacher window market letter kitchen mountain soldier village winter found carried watched "
    "painted remembered answered opened followed measured crossed the a near under with for from and then slowly"
).split()


def story(rng, n=120):
    return " ".join(rng.choice(WORDS, n))


def run(spark, rows):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = [(i, text, "en", source, len(text or "")) for i, text, source in rows]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder)


def test_what_each_step_does_shows_in_the_end(spark):
    rng = np.random.default_rng(2)
    rows = [(i, story(rng), "ab"[i % 2]) for i in range(40)]
    secret = "password = hunter2hunter2"
    rows[5] = (5, f"{rows[5][1]} {secret}", "a")
    rows += [(100, rows[3][1], "a"), (101, None, "a"), (102, "", None), (103, "too short", "b"), (104, "no " * 200, "a")]
    result = run(spark, rows)
    texts = decode_pieces(result).collect()
    kept = {r.doc_id for r in texts}
    # A copy, texts without words, a short one and a repetitive one are gone; all others may be drawn.
    assert kept <= set(range(40)) and len(kept) >= 30
    assert not any(secret in r.text for r in texts)
    whole = {i: t for i, t, _ in rows}
    assert all(r.text == whole[r.doc_id] for r in texts if r.doc_id != 5)


def test_empty_table(spark):
    assert run(spark, []).count() == 0


