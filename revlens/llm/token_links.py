"""Alignment of two tokenizers over the same text, by products of sparse incidence matrices.

One vocabulary's tokens and the bytes they cover form a matrix A, the other's a
matrix B. An entry of A·Bᵀ is the number of bytes that two tokens share, which
makes them a link. Places where tokens of both end cut a text into groups; the
product of the two token-group matrices links all tokens of a group.

No token of either vocabulary crosses a space between two other characters, so
texts are aligned word by word, and a worker remembers the words it has seen.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.packed_tokens import CUT
from revlens.llm.text import read_table, stored, text_slices, tokenizer_file
from revlens.llm.vocabulary import Ragged, SpacedWords, ragged

SPACE_MARK = "▁"
SLICE = 1_000_000  # text bytes aligned together, and in one block
LINKS = ("end", "overlap", "group")


class Incidence(Ragged):
    """A sparse 0/1 matrix in compressed rows: the columns of every row's ones, row after row."""

    def __init__(self, columns: np.ndarray, sizes: np.ndarray, width: int):
        super().__init__(columns, sizes)
        self.width = width

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        order = np.argsort(self.flat, kind="stable")
        return Incidence(rows[order], np.bincount(self.flat, minlength=self.width), len(self.sizes))

    def times(self, other: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and value of the product's entries other than 0, in order.

        Row by row as Gustavson does it: a row of the product is the sum of
        those rows of ``other`` that this row's columns name.
        """
        named = other.take(self.flat)
        rows = np.repeat(np.repeat(np.arange(len(self.sizes)), self.sizes), named.sizes)
        cells = rows * other.width + named.flat
        cells.sort(kind="stable")
        firsts = np.flatnonzero(np.diff(cells, prepend=-1))
        return *np.divmod(cells[firsts], other.width), np.diff(firsts, append=len(cells))


def spelled_bytes(piece: str) -> bytes:
    """The bytes of a byte-level piece: printable bytes stand for themselves, others for U+0100 on."""
    return bytes(map(byte_letters().__getitem__, piece))


@functools.lru_cache(maxsize=1)
def byte_letters() -> dict[str, int]:
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Pieces:
    """A vocabulary that encodes words which follow a space, and the bytes of each of its tokens."""

    def __init__(self, path: str):
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_file=path)
            self.encode = lambda words: ragged(model.encode(words, num_threads=1))
            names = map(model.id_to_piece, range(model.get_piece_size()))
            spelled = [
                bytes([int(x[3:5], 16)]) if model.is_byte(i) else x.replace(SPACE_MARK, " ").encode()
                for i, x in enumerate(names)
            ]
        else:
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            model.encode_special_tokens = True
            self.encode = SpacedWords(model).encode
            special = {i: t.content for i, t in model.get_added_tokens_decoder().items()}
            spelled = [
                special[i].encode() if i in special else spelled_bytes(model.id_to_token(i))
                for i in range(model.get_vocab_size())
            ]
        self.bytes = Ragged(np.frombuffer(b"".join(spelled), np.uint8), np.array(list(map(len, spelled))))


@functools.lru_cache(maxsize=4)
def pieces(path: str) -> Pieces:
    """The vocabulary at ``path``, loaded once per worker."""
    return Pieces(path)


def exact(ids: Ragged, vocabulary: Pieces, words: list[bytes]) -> np.ndarray:
    """Which words come out of their tokens byte for byte."""
    spelled = vocabulary.bytes.take(ids.flat)
    ends = np.concatenate(([0], np.cumsum(spelled.sizes)))[np.concatenate(([0], np.cumsum(ids.sizes)))]
    data, sizes = spelled.flat.tobytes(), np.fromiter(map(len, words), np.int64, len(words))
    if (np.diff(ends) == sizes).all() and data == b"".join(words):
        return np.ones(len(words), bool)
    ends = ends.tolist()
    return np.fromiter((data[a:b] == w for a, b, w in zip(ends, ends[1:], words)), bool, len(words))


@dataclass
class Alignment:
    """Words' token counts in both vocabularies, links and groups, and whether both spell the word byte for byte.

    A link is a pair of ids as one number: first id times 2^32 plus second.
    """

    fine: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    links: Ragged
    groups: list[str]

    def __add__(self, other: Alignment) -> Alignment:
        arrays = [np.append(getattr(self, x), getattr(other, x)) for x in ("fine", "n_a", "n_b", "n_groups")]
        links = [np.append(getattr(self.links, x), getattr(other.links, x)) for x in ("flat", "sizes")]
        return Alignment(*arrays, Ragged(*links), self.groups + other.groups)


def align_words(words: list[str], first: Pieces, second: Pieces, kind: str) -> Alignment:
    """Align the tokens of words that follow a space."""
    spaced = [b" " + w.encode() for w in words]
    a, b = first.encode(words), second.encode(words)
    fine = exact(a, first, spaced) & exact(b, second, spaced)
    kept = np.flatnonzero(fine)
    a, b = a.take(kept), b.take(kept)
    sizes_a, sizes_b = first.bytes.sizes[a.flat], second.bytes.sizes[b.flat]
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    n_bytes = int(ends_a[-1]) if len(ends_a) else 0
    closes = np.zeros(n_bytes + 1, np.int8)
    closes[ends_a] += 1
    closes[ends_b] += 1
    both = np.flatnonzero(closes == 2)
    group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
    if kind == "group":
        one_a, one_b = np.ones_like(group_a), np.ones_like(group_b)
        rows, columns, _ = Incidence(group_a, one_a, len(both)).times(Incidence(group_b, one_b, len(both)).transposed())
    else:
        covered = np.arange(n_bytes)
        rows, columns, _ = Incidence(covered, sizes_a, n_bytes).times(Incidence(covered, sizes_b, n_bytes).transposed())
        if kind == "end":
            together = ends_a[rows] == ends_b[columns]
            rows, columns = rows[together], columns[together]
    pairs = (a.flat[rows].astype(np.int64) << 32) | b.flat[columns]

    def every(values: np.ndarray) -> np.ndarray:
        spread = np.zeros(len(words), np.int64)
        spread[kept] = values
        return spread

    token_ends = np.concatenate(([0], np.cumsum(a.sizes)))
    n_groups = every(np.diff(np.searchsorted(both, np.concatenate(([0], ends_a))[token_ends], side="right")))
    texts, stops = group_texts(a.flat, b.flat, group_a, group_b), np.cumsum(n_groups)
    return Alignment(
        fine,
        every(a.sizes),
        every(b.sizes),
        n_groups,
        Ragged(pairs, np.bincount(np.repeat(kept, a.sizes)[rows], minlength=len(words))),
        [texts[e - 1] if n == 1 else ";".join(texts[e - n : e]) for e, n in zip(stops.tolist(), n_groups.tolist())],
    )


def group_texts(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> list[str]:
    """Each group's ids of the first vocabulary, a bar, and those of the second: ``a1,a2|b1``."""
    sides = []
    for ids, group in ((a, group_a), (b, group_b)):
        cuts = [*np.flatnonzero(np.diff(group, prepend=-1)).tolist(), len(ids)]
        names = list(map(str, ids.tolist()))
        sides.append([names[x] if y - x == 1 else ",".join(names[x:y]) for x, y in zip(cuts, cuts[1:])])
    return list(map("|".join, zip(*sides)))


class AlignedWords(dict):
    """Words aligned when first seen; the dict gives each word's place in ``known``.

    The memory is emptied when it holds ``limit`` words; that changes speed only.
    """

    def __init__(self, first: str, second: str, kind: str, limit: int = 120_000):
        self.align = lambda words: align_words(words, pieces(first), pieces(second), kind)
        self.limit = limit
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.fresh, self.known = [], self.align([])

    def __missing__(self, word: str) -> int:
        self.fresh.append(word)
        number = self[word] = len(self)
        return number

    def number(self, texts: list[list[str]]) -> np.ndarray:
        """The place of every word, text after text; ``known`` then has all of them."""
        if len(self) > self.limit:
            self.forget()
        words = itertools.chain.from_iterable(texts)
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, sum(map(len, texts)))
        self.known, self.fresh = self.known + self.align(self.fresh), []
        return numbers


@functools.lru_cache(maxsize=1)
def aligned_words(first: str, second: str, kind: str) -> AlignedWords:
    """The worker's memory of aligned words."""
    return AlignedWords(first, second, kind)


def block_columns(texts: list[str | None], memory: AlignedWords) -> list[pa.Array]:
    """Per text: tokens of both vocabularies, groups, links and group texts; then the links of all texts by pair."""
    words = [CUT.split(x) if x else [] for x in texts]
    numbers, known = memory.number(words), memory.known
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    bad = np.concatenate(([0], np.cumsum(~known.fine[numbers])))[np.concatenate(([0], np.cumsum(sizes)))]
    fine = np.diff(bad) == 0
    numbers, sizes = numbers[np.repeat(fine, sizes)], np.where(fine, sizes, 0)
    ends = np.concatenate(([0], np.cumsum(sizes)))

    def per_text(values: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.concatenate(([0], np.cumsum(values[numbers])))[ends]))

    chosen = list(map(known.groups.__getitem__, numbers.tolist()))
    groups = [";".join(chosen[a:b]) for a, b in zip(ends.tolist(), ends[1:].tolist())]
    found = known.links.take(numbers).flat
    pairs, places, counts = np.unique(found, return_inverse=True, return_counts=True)
    totals = [per_text(x) for x in (known.n_a, known.n_b, known.n_groups, known.links.sizes)]
    return [*totals, pa.array(groups, pa.string()), pa.array(places.astype(np.int32)), pa.array(pairs), pa.array(counts)]


def align_tokens(
    docs: DataFrame,
    first: str,
    second: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    links: str = "end",
) -> DataFrame:
    """Encode each text, after a space, with two vocabularies and align the tokens.

    ``first`` is a byte-level tokenizers file, ``second`` a sentencepiece file.
    ``links`` says which tokens are linked: those that end together, overlap or
    share a group. Each row is a block of documents: their ids, token, group and
    link counts and groups (``a1,a2|b1;a3|b2``), then all links in order as
    numbers into the block's distinct ``pairs``, and how often each pair occurs
    there. Special tokens' strings are plain text.

    Texts that are NULL, empty or not spelled byte for byte by both vocabularies
    have no tokens. Repeated rows and NULL ids are kept; other columns are not.
    """
    if links not in LINKS:
        raise ValueError(f"links must be one of {LINKS}")
    kind = docs.schema[id_column].dataType.simpleString()
    counts = "n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>"
    schema = f"block long, ids array<{kind}>, {counts}, groups array<string>, links array<int>, pairs array<long>, pair_counts array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in text_slices(batch, "text", SLICE):
                arrays = [rows.column(0), *block_columns(rows.column(1).to_pylist(), aligned_words(first, second, links))]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in arrays]
                yield pa.RecordBatch.from_arrays([pa.array([block]), *lists], names)
                block += 1

    names = ["block", "ids", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "pairs", "pair_counts"]
    wanted = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return wanted.mapInArrow(run, schema)


def count_links(blocks: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the whole corpus: pair, n, and whether n is the second id's highest."""
    counted = blocks.select(F.explode(F.arrays_zip("pairs", "pair_counts")).alias("x"))
    totals = counted.groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.pair_counts").alias("n"))
    totals = stored(totals.withColumn("second", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))), "link-counts")
    # One row for each id of the second vocabulary at most.
    best = totals.groupBy("second").agg(F.max("n").alias("highest"))
    return totals.join(F.broadcast(best), "second").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def weigh_links(blocks: DataFrame) -> DataFrame:
    """Per document of ``blocks``: its number of best links and the sum of its links' corpus counts.

    Store the blocks first: they are read three times here. Documents are named
    by their block and place in it. Each block looks up its distinct pairs once,
    so a pair found in every text takes one row a block.
    """
    own = blocks.select(F.col("block").alias("of_block"), F.posexplode("pairs").alias("place", "pair"))
    known = own.join(count_links(blocks), "pair").select("of_block", "place", "n", "best")

    def weigh(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        links = documents.column("links").combine_chunks().flatten().to_numpy()
        sizes = documents.column("n_links").combine_chunks().flatten().to_numpy()
        place = pairs.column("place").to_numpy()
        n, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        n[place], best[place] = pairs.column("n").to_numpy(), pairs.column("best").to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes)))
        sums = [np.diff(np.concatenate(([0], np.cumsum(x[links])))[ends]) for x in (best, n)]
        block = np.repeat(documents.column("block").to_numpy(), len(sizes))
        return pa.table([block, np.arange(len(sizes), dtype=np.int32), *sums], ["block", "place", "n_best", "count_sum"])

    documents = blocks.select("block", "n_links", "links").groupBy("block")
    weights = "block long, place int, n_best long, count_sum long"
    return documents.cogroup(known.groupBy("of_block")).applyInArrow(weigh, weights)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of every document in the folder and weigh its links by the whole corpus."""
    docs = read_table(spark, folder, "documents")
    blocks = align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    # The groups take several times the text's room; their digests are enough here.
    digests = F.transform("groups", lambda x: F.when(x == "", "").otherwise(F.sha2(x, 256)))
    blocks = stored(blocks.withColumn("groups_sha256", digests).drop("groups"), "token-links", large_rows=True)
    fields = F.arrays_zip("ids", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    rows = blocks.select("block", F.posexplode(fields).alias("place", "x")).select("block", "place", "x.*")
    return rows.join(weigh_links(blocks), ["block", "place"]).select(
        F.col("ids").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
