"""Language-model scores of documents: a recurrent network over words.

The network has an embedding and a learnt output for each of the most frequent
words. All other words fall into bands of similar frequency: the network gives
the band, and the word's frequency in the training documents its share of it.
Word counts come from every training document, and every one of them trains the
network. That happens in a few rounds: groups of documents, chosen by their
content, each train a copy, and the next round starts from the copies' average.
"""

from __future__ import annotations

from itertools import chain, compress, repeat
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.recurrent import TRAINING_LANES, Lanes, Network, in_parts
from revlens.llm.text import per_slice, read_table, stored

LEARNT = 4096  # most words with an embedding and an output of their own
CLASSES = 64  # of these words
BANDS = 24  # of all others; the last one is for rare words
FREQUENT = 200_000  # most words that every task holds in memory
STEPS_PER_DOUBLING = 8
END = b""  # closes every document; no word is empty
RATE = 0.2
ROUNDS = (1, 2, 5)  # eighths of the training documents in each round
GROUP_TOKENS = 1_000_000  # that train one copy of the network
CODE_BYTES = 5_000_000  # of words' numbers that are scored at once
MOST_TASKS = 20_000  # that the groups of a round are dealt to


def words_of(texts: pa.Array) -> list[list[bytes]]:
    """Words of each text with A-Z in lower case, and the end token."""
    return [[*(text or "").encode().lower().split(), END] for text in texts.to_pylist()]


def _equal_parts(counts: np.ndarray, parts: int) -> np.ndarray:
    """The part of each word when consecutive words form ``parts`` parts of about equal weight."""
    share = (np.cumsum(counts) - counts / 2) / max(counts.sum(), 1)
    return np.minimum(share * parts, parts - 1).astype(np.int64)


class Lexicon:
    """Frequent words with their counts and the network's numbers, and totals of all words."""

    def __init__(self, words: list[bytes], counts: np.ndarray, tokens: int, distinct: int):
        # The end token comes first, then words by falling frequency.
        ends = np.array([w == END for w in words], bool)
        order = np.lexsort((np.array(words, object), -counts, ~ends))
        self.words, counts = [words[i] for i in order], counts[order]
        self.tokens, self.distinct = tokens, distinct
        rare_total = tokens - int(counts.sum()) + distinct - len(counts) + 1
        learnt, others = counts[:LEARNT], counts[LEARNT:]
        # Classes and bands of about equal weight; the end token is a class of its own.
        classes = np.concatenate((np.zeros(min(len(learnt), 1), np.int64), 1 + _equal_parts(learnt[1:], CLASSES - 1)))
        bands = _equal_parts(others, BANDS - 1)
        band_totals = np.append(np.bincount(bands, others, BANDS - 1), rare_total)
        self.class_sizes = np.append(np.bincount(classes, minlength=CLASSES), np.ones(BANDS, np.int64))
        self.class_sizes = self.class_sizes[self.class_sizes > 0]
        self.weights = np.append(learnt, np.maximum(band_totals, 1)).astype(float)
        # The last entry, also found at -1, stands for a rare word.
        self.codes = np.concatenate((np.arange(len(learnt)), len(learnt) + bands, [len(learnt) + BANDS - 1])).astype(np.int16)
        self.log_share = np.concatenate((np.zeros(len(learnt)), np.log10(others / band_totals[bands]), [-np.log10(rare_total)]))
        self.log_count = np.append(np.log10(counts + 1.0), 0.0)
        self.places: dict[bytes, int] = {}

    def network(self) -> Network:
        """A network that knows only how frequent words are."""
        return Network(self.class_sizes).expect(self.weights)

    def find(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The place of every word, -1 for rare ones, and the number of words of each text."""
        if not self.places:
            self.places = {w: i for i, w in enumerate(self.words)}
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        found = map(self.places.get, chain.from_iterable(texts), repeat(-1))
        return np.fromiter(found, np.int64, sizes.sum()), sizes


def held_out(id_column: str) -> Column:
    """Documents kept from training: one in seven, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 7 == 2, F.lit(False))


def count_words(training: DataFrame) -> DataFrame:
    """``word, c`` over all training documents, the end token included."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = Counter(chain.from_iterable(words_of(batch.column(0))))
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()))], ["word", "c"])

    return per_slice(training.select("text"), "text", "word binary, c long", work).groupBy("word").agg(F.sum("c").alias("c"))


def build_lexicon(counts: DataFrame) -> tuple[Lexicon, int]:
    """The frequent words, at most ``FREQUENT``, and the least count they have, 2 or more."""
    step = F.floor(F.log2("c") * STEPS_PER_DOUBLING)
    steps = counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("n"), F.sum("c").alias("c")).orderBy(F.desc("step")).collect()
    held, least = 0, 2**62
    for row in steps:
        held += row.n
        # Words seen once count as rare: they teach the network where new words come.
        if held > FREQUENT or row.step == 0:
            break
        least = int(np.ceil(2 ** (row.step / STEPS_PER_DOUBLING) - 1e-9))
    # The end token, once per document, always has a place of its own.
    rows = counts.where((F.col("c") >= least) | (F.col("word") == F.lit(END))).collect()
    totals = sum(r.c for r in steps), sum(r.n for r in steps)
    return Lexicon([bytes(r.word) for r in rows], np.array([r.c for r in rows], np.int64), *totals), least


def encode(texts: DataFrame, lexicon) -> DataFrame:
    """Every row of ``id, text, held_out`` with its words' numbers, what counts alone say of them, and its rare words.

    Training and scoring both start from these rows, so each text is looked up once.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        lexicon_, texts_ = lexicon.value, words_of(batch.column(1))
        places, sizes = lexicon_.find(texts_)
        owner, known = np.repeat(np.arange(len(sizes)), sizes), places >= 0
        total = lambda values: np.bincount(owner, values, len(sizes))
        base = total(lexicon_.log_count[places]) - sizes * np.log10(lexicon_.tokens + lexicon_.distinct + 1)
        codes = lexicon_.codes[places]
        bounds = np.concatenate(([0], np.cumsum(sizes) * codes.itemsize)).astype(np.int32)
        rare = pa.array(list(compress(chain.from_iterable(texts_), (~known).tolist())), pa.binary())
        ends = np.concatenate(([0], np.cumsum(total(~known)))).astype(np.int32)
        arrays = [batch.column(0), batch.column(2), batch.column(3), pa.array(sizes), pa.array(total(known).astype(np.int64))]
        arrays += [pa.array(base), pa.array(total(lexicon_.log_share[places])), pa.ListArray.from_arrays(pa.array(ends), rare)]
        arrays.append(pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(codes)]))
        return pa.RecordBatch.from_arrays(arrays, [*names, "rare", "codes"])

    names = ["id", "held_out", "key", "n_tokens", "n_frequent", "base", "share"]
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, held_out boolean, key long, n_tokens long, n_frequent long, base double, share double"
    keyed = texts.select("id", "text", "held_out", F.xxhash64("id", "text").alias("key"))
    coded = per_slice(keyed, "text", f"{schema}, rare array<binary>, codes binary", work)
    return stored(coded.withColumn("row", F.monotonically_increasing_id()), "coded")


def train(coded: DataFrame, lexicon, rate: float = RATE) -> np.ndarray:
    """The network's parameters after one pass over all training documents, rows of (key, codes).

    Rounds, groups and the order within them follow from the documents alone,
    so the result does not depend on how the table is partitioned.
    """
    values, done, shares = lexicon.value.network().flat(), 0, sum(ROUNDS)
    for eighths in ROUNDS:
        turn = F.pmod("key", F.lit(shares))
        groups = max(1, round(lexicon.value.tokens * eighths / shares / GROUP_TOKENS))
        chosen = coded.where((turn >= done) & (turn < done + eighths))
        values = _train_round(chosen, groups, lexicon, values, rate)
        done += eighths
    return values


def _train_round(coded: DataFrame, groups: int, lexicon, start: np.ndarray, rate: float) -> np.ndarray:
    """Let every group of documents train a copy of the network, and average the copies by tokens."""
    given = coded.sparkSession.sparkContext.broadcast(start)

    def run(batches):
        # Copies are added up as they come, so a task returns one row however many groups it has.
        total, seen, group, held = np.zeros(len(given.value)), 0, None, []

        def finish():
            nonlocal total, seen
            sizes = np.array([len(x) // 2 for x in held])
            codes = np.frombuffer(b"".join(held), np.int16)
            own = lexicon.value.network().load(given.value)
            own.learn(Lanes(codes, in_parts(sizes), own.start, TRAINING_LANES, own.part_states(codes, sizes)), rate)
            total += own.flat().astype(float) * len(codes)
            seen += len(codes)

        for batch in batches:
            for next_group, codes in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if next_group != group and held:
                    finish()
                    held = []
                group = next_group
                held.append(codes)
        if held:
            finish()
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([total]), pa.array([float(seen)])], ["total", "seen"])

    group = F.pmod(F.xxhash64("key"), F.lit(groups)).alias("group")
    dealt = coded.select(group, "codes", "key").repartition(min(groups, MOST_TASKS), "group")
    learnt = dealt.sortWithinPartitions("group", "key").select("group", "codes").mapInArrow(run, "total array<double>, seen double")
    means = (
        learnt.select("seen", F.posexplode("total"))
        .groupBy("pos")
        .agg((F.sum("col") / F.sum("seen")).alias("mean"))
        .orderBy("pos")
        .toArrow()
    )
    return means["mean"].to_numpy().astype(np.float32) if means.num_rows else start


def score_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scores of every document by a model trained on those that are not held out.

    ``score`` is the log10 probability of the whole text by the network,
    ``base_score`` that by smoothed word counts alone; ``n_known`` counts the
    tokens that training documents have. A NULL text is its end token. Rows that
    repeat an id are scored one by one; a NULL id is not held out.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), held_out(id_column).alias("held_out"))
    counts = stored(count_words(texts.where("NOT held_out")), "word-counts")
    words, least = build_lexicon(counts)
    lexicon = docs.sparkSession.sparkContext.broadcast(words)
    coded = encode(texts, lexicon)
    values = docs.sparkSession.sparkContext.broadcast(train(coded.where("NOT held_out").select("key", "codes"), lexicon))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.int16)
        network = lexicon.value.network().load(values.value)
        score = network.score(Lanes(codes, batch.column("n_tokens").to_numpy(), network.start)) / np.log(10)
        arrays = [*map(batch.column, given), pa.array(score + batch.column("share").to_numpy())]
        return pa.RecordBatch.from_arrays(arrays, [*given, "score"])

    given = ["row", "id", "held_out", "n_tokens", "n_frequent", "base"]
    needed = coded.select(*given, "share", "codes")
    schema = needed.drop("share", "codes").schema.add("score", "double")
    scored = stored(per_slice(needed, "codes", schema, work, CODE_BYTES), "scored")
    # Rare words are too many to hold in memory; their counts are joined instead.
    rare = (
        coded.select("row", F.explode("rare").alias("word"))
        .join(counts.where(F.col("c") < least), "word")
        .groupBy("row")
        .agg(F.sum(F.log10(F.col("c") + 1.0)).alias("log_count"), F.count(F.lit(1)).alias("n_rare"))
    )
    more = F.coalesce("log_count", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_column),
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document of the folder."""
    return score_texts(read_table(spark, folder, "documents"))
