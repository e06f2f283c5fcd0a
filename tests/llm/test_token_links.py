"""Token alignment against encoding whole texts and comparing every token with every other."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from revlens.llm.text import stored, tokenizer_file
from revlens.llm.token_links import Incidence, align_tokens, pieces, weigh_links

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXTS = [
    None,
    "",
    " ",
    "plain words and plain words",
    "Donaudampfschiff: naïve café, 東京 🎉",
    "  runs   of spaces\n\tand tabs  ",
    "special <|endoftext|> and </s> strings",
    "a mark ▁ that cannot be told from a space",
    "unbroken" * 3_000,
    "plain words",
]


def spans(ids, path):
    """Start, end and id of every token, in bytes."""
    sizes = pieces(path).bytes.sizes[ids]
    ends = np.cumsum(sizes)
    return list(zip((ends - sizes).tolist(), ends.tolist(), ids))


def directly(kind):
    """Per text: tokens of both, groups, and linked id pairs, by comparing all tokens."""
    path_a, path_b = map(tokenizer_file, FILES)
    first, second = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
    first.encode_special_tokens = True
    rows = []
    for text in TEXTS:
        if not text or "▁" in text:
            rows.append((0, 0, "", []))
            continue
        a = spans(first.encode(" " + text, add_special_tokens=False).ids, path_a)
        b = spans(second.encode(text), path_b)
        ends = sorted({y for _, y, _ in a} & {y for _, y, _ in b})
        groups = [
            [[t for t in x if start < t[1] <= end] for x in (a, b)] for start, end in zip([0, *ends], ends)
        ]
        meets = {
            "end": lambda x, y: x[1] == y[1],
            "overlap": lambda x, y: x[0] < y[1] and y[0] < x[1],
            "group": lambda x, y: True,
        }[kind]
        links = [(x[2], y[2]) for g in groups for x in g[0] for y in g[1] if meets(x, y)]
        text_groups = ";".join("|".join(",".join(str(t[2]) for t in side) for side in g) for g in groups)
        rows.append((len(a), len(b), text_groups, links))
    return rows


@pytest.mark.parametrize("kind", ["end", "overlap", "group"])
def test_alignment_equals_comparing_all_tokens(spark, kind):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("block", F.lit("clash"))
    blocks = stored(align_tokens(docs.repartition(3), *map(tokenizer_file, FILES), links=kind), "test")
    weights = {(r.block, r.place): (r.n_best, r.count_sum) for r in weigh_links(blocks).collect()}
    expected = directly(kind)
    counts = Counter(link for *_, links in expected for link in links)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    seen = 0
    for block in blocks.collect():
        for place, key in enumerate(block.ids):
            n_a, n_b, groups, links = expected[key]
            assert (block.n_a[place], block.n_b[place], block.groups[place]) == (n_a, n_b, groups)
            assert block.n_groups[place] == (groups.count("|") if groups else 0)
            assert block.n_links[place] == len(links)
            best = sum(counts[x] == highest[x[1]] for x in links)
            assert weights[block.block, place] == (best, sum(counts[x] for x in links))
            seen += 1
    assert seen == len(TEXTS)


def test_products_equal_dense_ones():
    rng = np.random.default_rng(0)
    dense = [rng.random((7, 11)) < 0.3, rng.random((11, 5)) < 0.3]
    a, b = (Incidence(np.nonzero(x)[1], x.sum(axis=1), x.shape[1]) for x in dense)
    product = np.zeros((7, 5), int)
    rows, columns, values = a.times(b)
    product[rows, columns] = values
    assert (product == dense[0].astype(int) @ dense[1].astype(int)).all() and values.min() > 0
    assert (a.transposed().sizes == dense[0].sum(axis=0)).all()


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id string, text string")
    blocks = align_tokens(none, *map(tokenizer_file, FILES))
    assert blocks.count() == 0 and weigh_links(blocks).count() == 0
