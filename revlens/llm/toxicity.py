"""Toxicity scores from averaged subword vectors and a linear softmax, trained together in numpy.

A text's features are the 3 to 5 characters long pieces of its lower-cased
words, word borders included, hashed to a fixed number of vectors. A misspelt
insult shares most pieces with the known one, so it scores alike although the
model never saw it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.text import mix, per_slice, read_table

SIZES = (3, 4, 5)
BUCKETS = 1 << 18
DIMENSIONS = 8
BORDER = 32  # a space stands at either end of a word
SLICE = 2_000_000  # text bytes looked at together; 40 bytes of memory for each


def lowered(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in lower case with a border around each word, and every text's bounds."""
    lower = [f" {(x or '').lower()} " for x in texts]
    points = np.frombuffer("".join(lower).encode("utf-32-le"), np.uint32).copy()
    points[(points >= 9) & (points <= 13)] = BORDER
    return points, np.concatenate(([0], np.cumsum([len(x) for x in lower])))


def subwords(points: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces of ``size`` characters start that stay within one word, and the bucket of each."""
    border = points == BORDER
    inner = np.concatenate(([0], np.cumsum(border)))
    last = len(points) - size + 1
    if last < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(inner[size - 1 : last + size - 1] == inner[1 : last + 1])
    hashed = np.full(len(starts), size, np.uint64)
    for k in range(size):
        hashed = hashed * np.uint64(0x100000001B3) + points[starts + k]
    return starts, (mix(hashed) % np.uint64(BUCKETS)).astype(np.int64)


def bags(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Every text's distinct buckets and the share of its pieces that fall into each."""
    points, bounds = lowered(texts)
    found = [subwords(points, size) for size in SIZES]
    cuts = [np.searchsorted(starts, bounds) for starts, _ in found]
    result = []
    for i in range(len(texts)):
        own = np.concatenate([buckets[c[i] : c[i + 1]] for (_, buckets), c in zip(found, cuts)])
        buckets, counts = np.unique(own, return_counts=True)
        result.append((buckets.astype(np.int32), (counts / max(1, len(own))).astype(np.float32)))
    return result


@dataclass
class SubwordModel:
    """Vectors of the buckets, and weights and offsets of the two classes."""

    vectors: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def margins(self) -> np.ndarray:
        """How much each bucket speaks for class 1, if it were the whole text."""
        return (self.vectors @ (self.weights[:, 1] - self.weights[:, 0])).astype(np.float32)


def score(texts: list[str | None], margins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The probability of class 1 for every text. Averaging comes before the softmax, so margins average too."""
    points, bounds = lowered(texts)
    total, n = np.zeros(len(texts)), np.zeros(len(texts))
    for size in SIZES:
        starts, buckets = subwords(points, size)
        cuts = np.searchsorted(starts, bounds)
        sums = np.concatenate(([0.0], np.cumsum(margins[buckets], dtype=np.float64)))
        total += sums[cuts[1:]] - sums[cuts[:-1]]
        n += np.diff(cuts)
    return 0.5 + 0.5 * np.tanh((total / np.maximum(n, 1) + offsets[1] - offsets[0]) / 2)


def train(
    buckets: np.ndarray,
    shares: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    rounds: int = 20,
    rate: float = 1000.0,
) -> SubwordModel:
    """Fit vectors and softmax together by mini-batch gradient steps with momentum.

    The bags come end to end. The gradient of the vectors is the outer product
    of each bucket's part in the errors and the class weights, so the bags of a
    batch are read twice a step at any number of dimensions. Shares of a text
    are small numbers, hence the high rate. Buckets of fewer than three texts
    get no vector: they would only learn those texts by heart.
    """
    rng = np.random.default_rng(0)
    known = np.flatnonzero(np.bincount(buckets, minlength=BUCKETS) >= 3)
    column = np.full(BUCKETS, len(known))
    column[known] = np.arange(len(known))
    buckets, width = column[buckets], len(known) + 1
    vectors = rng.uniform(-0.1, 0.1, (width, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    weights = rng.uniform(-1, 1, (DIMENSIONS, 2)).astype(np.float32)
    parts, rates = [vectors, weights, np.zeros(2, np.float32)], (rate, 0.05, 0.05)
    batch = min(max(len(labels) // 24, 16), 128)
    speeds, ends = [np.zeros_like(x) for x in parts], np.cumsum(sizes)
    for turn in range(rounds):
        for chosen in np.array_split(rng.permutation(len(labels)), -(-len(labels) // batch)):
            vectors, weights, offsets = parts
            rows = np.repeat(np.arange(len(chosen)), sizes[chosen])
            places = np.concatenate([np.arange(ends[i] - sizes[i], ends[i]) for i in chosen])
            own, share, pull = buckets[places], shares[places], vectors @ weights
            pull[-1] = 0
            logits = np.stack([np.bincount(rows, share * pull[own, c], len(chosen)) for c in (0, 1)], 1) + offsets
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            error = (error / len(chosen)).astype(np.float32)
            blame = np.stack([np.bincount(own, share * error[rows, c], width) for c in (0, 1)], 1).astype(np.float32)
            blame[-1] = 0
            for x, speed, r, slope in zip(parts, speeds, rates, (blame @ weights.T, vectors.T @ blame, error.sum(0))):
                speed *= 0.9
                speed += slope
                x -= r * (1 - turn / rounds) * speed
    everywhere = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    everywhere[known] = parts[0][:-1]
    return SubwordModel(everywhere, *parts[1:])


def constant_model(share: float) -> SubwordModel:
    """Gives every text the probability ``share``, for samples that hold no or one class only."""
    share = min(max(share, 1e-6), 1 - 1e-6)
    return SubwordModel(np.zeros((BUCKETS, 1)), np.zeros((1, 2)), np.log([1 - share, share]))


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000, max_bytes: int = 24_000_000) -> SubwordModel:
    """Train on labelled documents: ``docs`` has id and text, ``labels`` id and label (0 or 1).

    A random sample by a hash of the ids is used, at most ``max_documents``
    texts that together reach ``max_bytes``, each of them whole. More labelled
    rows would not change the model much, so its cost is the same at any size.
    Rows without an id or label do not take part; of differing labels of one id
    the highest counts.
    """
    labels = labels.where("id IS NOT NULL AND label IN (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    order = F.xxhash64("id", F.lit(12))
    sizes = docs.select("id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")).join(labels, "id")
    drawn = sizes.select("id", "label", "size", order.alias("place")).orderBy("place", "id", "size").limit(max_documents).toPandas()
    drawn = drawn[drawn["size"].cumsum() - drawn["size"] < max_bytes].drop_duplicates("id")
    if drawn["label"].nunique() < 2:
        return constant_model(float(drawn["label"].mean()) if len(drawn) else 0.0)
    chosen = docs.sparkSession.createDataFrame(drawn[["id", "label"]], f"id {docs.schema['id'].dataType.simpleString()}, label int")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        buckets, shares = zip(*bags(batch.column(0).to_pylist()))
        arrays = [pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32())), batch.column(1)]
        return pa.RecordBatch.from_arrays(arrays, ["buckets", "shares", "label"])

    texts = docs.join(F.broadcast(chosen), "id").select("text", "label")
    found = per_slice(texts, "text", "buckets array<int>, shares array<float>, label int", work, SLICE).toArrow()
    found = found.combine_chunks()
    bucket_lists, share_lists = (found.column(i).combine_chunks() for i in (0, 1))
    lengths = np.diff(bucket_lists.offsets.to_numpy())
    return train(bucket_lists.flatten().to_numpy(), share_lists.flatten().to_numpy(), lengths, found.column(2).to_numpy())


def score_toxicity(docs: DataFrame, model: SubwordModel, text_column: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is toxic, in place of any column of that name.

    Whole texts count. NULL, empty and very short texts have no pieces and get
    the share of toxic texts that the model expects; equal texts score alike.
    """
    kept = docs.drop("score")
    schema = T.StructType([*kept.schema, T.StructField("score", T.DoubleType())])
    margins = docs.sparkSession.sparkContext.broadcast((model.margins(), model.offsets))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = score(batch.column(text_column).to_pylist(), *margins.value)
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], schema.names)

    return per_slice(kept, text_column, schema, work, SLICE)


def in_training(key: str = "doc_id") -> Column:
    """Three of four documents, by the checksum of their id; the others are held out to judge the model."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4, F.lit(0)) != 2


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Score every document of the folder with a model of its labelled training documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    known = docs.where(in_training()).withColumnRenamed("doc_id", "id")
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    return score_toxicity(docs, fit(known, labels)).select(
        "doc_id", (~in_training()).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
