"""Fill-in-the-middle examples against a direct reading of the rules, and boundary sets against sorted lists."""

import hashlib
import re

import numpy as np
import pytest

from revlens.llm.middle_cuts import (
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
    move_middles,
    original_text,
)

WORDS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [
    None,
    "",
    " ",
    "word",
    "one two  three\n\nfour ",
    "héllo wörld 🎉 ok",
    "a <P> marker",
    "ends with <M",
    "\t\n lead",
    "no-break space stays inside",
    "x " * 70_000,
]


def directly(key, text, seed=42):
    text = text or ""
    words, digest = WORDS.findall(text), hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    first, second, chosen, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= 50:
        return key, len(words), "plain", None, None, text
    a, b = sorted((first % (len(words) + 1), second % (len(words) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (words[:a], words[a:b], words[b:]))
    if order % 100 < 80:
        return key, len(words), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return key, len(words), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_follow_the_rules_and_restore(spark):
    rows = [(len(TEXTS) * n + i, text, "clash") for n in range(12) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, output string")
    moved = move_middles(docs.repartition(3)).withColumn("restored", original_text()).collect()
    assert sorted(tuple(r)[:6] for r in moved) == sorted(directly(i, t) for i, t, _ in [*rows, rows[4]])
    texts = {i: t or "" for i, t, _ in rows}
    assert all(r.restored == texts[r.doc_id] for r in moved)
    assert {r.form for r in moved} == {"plain", "spm", "psm"}


def test_missing_ids_and_empty_tables(spark):
    rows = move_middles(spark.createDataFrame([(None, "a b c")], "doc_id string, text string"), share=100).collect()
    assert rows[0].doc_id is None and rows[0].form in ("spm", "psm")
    assert move_middles(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize(
    "kind, offsets",
    [
        (ArrayContainer, np.arange(0, 60_000, 20)),
        (BitmapContainer, np.arange(0, 60_000, 3)),
        (RunContainer, np.concatenate((np.arange(100, 9_000), np.arange(20_000, 20_010)))),
    ],
)
def test_every_offset_can_be_selected(kind, offsets):
    several = np.concatenate((offsets, offsets + 3 * 65_536, offsets + 2**33))
    places = BoundarySet.of(several)
    assert {type(x) for x in places.containers} == {kind}
    assert len(places) == len(several)
    chosen = [*range(0, len(several), 97), len(several) - 1]
    assert [places.select(k) for k in chosen] == several[chosen].tolist()
    with pytest.raises(IndexError):
        places.select(len(several))
