"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Each document's word shingles give 128 minima. Bands of whole minima propose
pairs; two low bits of every minimum, packed into four numbers, estimate their
similarity; pairs that may reach the threshold are then compared on full sets.

Documents with equal sets count as one. Within a bucket every document is
first compared with the bucket's smallest id only, which joins a group of
copies without trying all its pairs. Pairs across what is still apart follow,
estimated from more minima, since edited copies come close to the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.text import mix, per_slice, read_table, stored, text_bytes
from revlens.operators.graph import connected_components

MINIMA = 128
BAND_ROWS = 4  # 32 bands: a pair at similarity 0.8 meets in none of them once in 20 million times
BITS = 2
MORE_MINIMA = 1024  # for documents that are still apart from others in their buckets
SLICE = 2_000_000

LETTER = np.arange(256)
LETTER[65:91] += 32  # A-Z count as a-z
CODES = mix(LETTER.astype(np.uint64) + np.uint64(1))
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
FACTORS = mix(np.arange(1, MORE_MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
SHIFTS = mix(np.arange(10_001, MORE_MINIMA + 10_001, dtype=np.uint64))


def word_hashes(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each lower-cased word, text after text, and the bounds of each text's words."""
    blank = np.concatenate((BLANK[raw], [True]))
    edge = np.zeros(len(raw) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(~blank[:-1] & (np.concatenate(([True], blank[:-2])) | edge[:-1]))
    ends = np.flatnonzero(~blank[:-1] & (blank[1:] | edge[1:])) + 1
    # A word's polynomial is the difference of two prefix sums, moved back to place 0.
    powers = np.cumprod(np.full(len(raw) + 1, BASE))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(CODES[raw] * powers[:-1])))
    back = np.cumprod(np.full(len(raw) + 1, INVERSE))
    return mix((sums[ends] - sums[starts]) * back[starts]), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and their bounds.

    A text with fewer words than ``width`` has its whole sequence as one shingle.
    """
    words, bounds = word_hashes(*text_bytes(texts))
    last = np.repeat(bounds[1:], np.diff(bounds))
    at = np.arange(len(words))
    first = np.zeros(len(words) + 1, bool)
    first[bounds[:-1]] = True
    at = at[(at + width <= last) | first[:-1]]
    shingles = np.zeros(len(at), np.uint64)
    for step in range(width):
        inside = at + step < last[at]
        word = words[np.minimum(at + step, max(len(words) - 1, 0))] if len(words) else words
        shingles = mix(shingles + np.where(inside, word, np.uint64(step + 1)))
    cuts = np.searchsorted(at, bounds)
    sets = [np.unique(shingles[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def signatures(shingles: np.ndarray, bounds: np.ndarray, count: int = MINIMA) -> tuple[np.ndarray, np.ndarray]:
    """(packed low bits of ``count`` minima, band keys of the first ``MINIMA``) of every set; no set may be empty."""
    hashes = zip(FACTORS[:count], SHIFTS[:count])
    minima = np.stack([np.minimum.reduceat(shingles * a + b, bounds[:-1]) for a, b in hashes], axis=1)
    minima = mix(minima)
    low = (minima & np.uint64(2**BITS - 1)).reshape(len(minima), -1, 64 // BITS)
    packed = np.bitwise_or.reduce(low << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS)), axis=2)
    bands = minima[:, :MINIMA].reshape(len(minima), -1, BAND_ROWS)
    keys = np.zeros(bands.shape[:2], np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)
    for row in range(BAND_ROWS):
        keys = mix(keys + bands[:, :, row])
    return packed, keys


def _lists(values: np.ndarray, full: np.ndarray) -> pa.Array:
    """Rows of ``values`` as lists where ``full``, empty lists elsewhere."""
    ends = np.concatenate(([0], np.cumsum(full * values.shape[1])))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.ravel().view(np.int64)))


def sign_documents(docs: DataFrame, width: int) -> DataFrame:
    """``id, n_shingles, print_a, print_b, bits, bands`` from ``id, text``; equal sets have equal prints."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, bounds = shingle_sets(batch.column(1), width)
        sizes = np.diff(bounds)
        full = sizes > 0
        packed, keys = np.zeros((0, MINIMA * BITS // 64), np.uint64), np.zeros((0, MINIMA // BAND_ROWS), np.uint64)
        if full.any():
            packed, keys = signatures(shingles, np.append(bounds[:-1][full], bounds[-1]))
        prints = []
        for seed in (1, 2):
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(seed)))))
            prints.append(pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)))
        arrays = [batch.column(0), pa.array(sizes), *prints, _lists(packed, full), _lists(keys, full)]
        return pa.RecordBatch.from_arrays(arrays, ["id", "n_shingles", "print_a", "print_b", "bits", "bands"])

    schema = "id long, n_shingles long, print_a long, print_b long, bits array<long>, bands array<long>"
    return per_slice(docs, "text", schema, work, SLICE)


def estimate(a: Column, b: Column, count: int = MINIMA) -> Column:
    """Similarity from packed low bits of ``count`` minima, corrected for bits that agree by chance."""
    ones = F.lit(int("01" * 32, 2))

    def differ(x: Column, y: Column) -> Column:
        other = x.bitwiseXOR(y)
        return F.bit_count(other.bitwiseOR(F.shiftrightunsigned(other, 1)).bitwiseAND(ones))

    size = count * BITS // 64
    if count == MINIMA:
        unequal = reduce(Column.__add__, (differ(F.get(a, F.lit(i)), F.get(b, F.lit(i))) for i in range(size)))
    else:  # spelled out, so many terms would make a method too long for Java to compile
        unequal = F.aggregate(F.zip_with(a, b, differ), F.lit(0), Column.__add__)
    chance = 2.0**-BITS
    return (1 - unequal / count - chance) / (1 - chance)


def may_reach(a: Column, b: Column, percent: int, count: int = MINIMA) -> Column:
    """Whether the estimate is at most five standard errors below the similarity."""
    chance = 2.0**-BITS
    equal = chance + (1 - chance) * percent / 100
    error = (equal * (1 - equal) / count) ** 0.5 / (1 - chance)
    return estimate(a, b, count) >= percent / 100 - 5 * error


def _longer_signatures(sets: DataFrame) -> DataFrame:
    """``id, bits, bands`` of shingle sets, with the low bits of ``MORE_MINIMA`` minima."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                ids, lists = batch.slice(start, 500).columns
                bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy())))
                packed, keys = signatures(lists.flatten().to_numpy().view(np.uint64), bounds, MORE_MINIMA)
                full = np.ones(len(ids), bool)
                yield pa.RecordBatch.from_arrays([ids, _lists(packed, full), _lists(keys, full)], ["id", "bits", "bands"])

    return sets.select("id", "shingles").mapInArrow(run, "id long, bits array<long>, bands array<long>")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""
    both = pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b").join(
        sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a"
    )
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - F.col("shared")
    return both.select("a", "b", "set_a", "set_b", shared.alias("shared")).where(F.col("shared") * 100 >= union * percent).select("a", "b")


def _shareable(sets: DataFrame, ids: DataFrame, percent: int) -> DataFrame:
    """``id, size, common``: the size of each set, and how much of it any other set of ``ids`` has.

    Copies with many edits have shingles that nobody else has. Sets with too
    many of them can reach the similarity with no other, and are left out.
    """
    asked = sets.join(ids, "id", "left_semi")
    alone = (
        asked.select("id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
        .where("n = 1")
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("alone"))
    )
    size = F.size("shingles")
    counted = asked.join(alone, "id", "left").select(
        "id", size.alias("size"), (size - F.coalesce("alone", F.lit(0))).alias("common")
    )
    return stored(counted.where(F.col("common") * 100 >= F.col("size") * percent), "shareable")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """``id, n_shingles, component_id, kept`` for every document.

    Documents are linked if their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` % or more; a component is named by its
    smallest id, which is the one kept. Documents without words, and rows with
    a NULL id, are linked with nothing and kept. An id that comes again must
    bring the same text; each of its rows is returned.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stored(sign_documents(texts, width), "signatures")
    same = ["n_shingles", "print_a", "print_b"]
    linkable = signed.where("n_shingles > 0 AND id IS NOT NULL")
    classes = linkable.groupBy(*same).agg(F.min(F.struct("id", "bits", "bands")).alias("first"))
    classes = stored(classes.select(*same, "first.*"), "shingle-classes")
    members = classes.select("id", "bits", F.explode("bands").alias("band"))
    pivots = members.groupBy("band").agg(F.min(F.struct("id", "bits")).alias("pivot"), F.count(F.lit(1)).alias("n"))
    members = stored(members.join(pivots.where("n > 1"), "band"), "shared-bands")
    first = stored(
        members.where((F.col("id") != F.col("pivot.id")) & may_reach(F.col("bits"), F.col("pivot.bits"), percent))
        .select(F.col("pivot.id").alias("a"), F.col("id").alias("b"))
        .distinct(),
        "pivot-pairs",
    )
    wanted = members.select("id").distinct()

    def shingle_lists(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, bounds = shingle_sets(batch.column(1), width)
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(shingles.view(np.int64)))
        return pa.RecordBatch.from_arrays([batch.column(0), lists], ["id", "shingles"])

    found = per_slice(texts.join(wanted, "id", "left_semi"), "text", "id long, shingles array<long>", shingle_lists, SLICE)
    sets = stored(found, "shingle-sets")
    links = stored(_confirm(first, sets, percent), "pivot-links")
    nodes = classes.select("id")
    edges = lambda df: df.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    parts = stored(connected_components(wanted, edges(links)), "pivot-components")

    # In buckets that still hold several components, all outside the largest meet all others.
    placed = members.select("band", "id").join(parts, "id")
    counts = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy("band").agg(F.max(F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("parts"))
    apart = stored(
        placed.join(main.where("parts > 1").select("band", F.col("main.component").alias("main")), "band"), "apart"
    )
    # Without the sets left out first, some of the others have too little in common as well.
    shareable = _shareable(sets, _shareable(sets, apart.select("id").distinct(), percent).select("id"), percent)
    longer = _longer_signatures(sets.join(shareable, "id", "left_semi"))
    apart = stored(apart.join(shareable.join(longer, "id"), "id"), "apart-signed")
    outside = apart.where("component != main").select(
        "band", *(F.col(c).alias(f"{c}_x") for c in ("bits", "bands", "component", "size", "common")), F.col("id").alias("x")
    )
    # Two sets share at most what either has in common with any other.
    possible = F.least("common", "common_x") * (100 + percent) >= (F.col("size") + F.col("size_x")) * percent
    crossing = (F.col("component") != F.col("component_x")) & ((F.col("component") == F.col("main")) | (F.col("id") < F.col("x")))
    both = F.col("bits"), F.col("bits_x")
    # A pair that shares several buckets comes from one of them only.
    once = F.col("band") == F.array_min(F.array_intersect("bands", "bands_x"))
    second = stored(
        apart.join(outside, "band")
        .where(crossing & possible & may_reach(*both, percent) & once & may_reach(*both, percent, MORE_MINIMA))
        .select(F.least("id", "x").alias("a"), F.greatest("id", "x").alias("b"))
        .join(first, ["a", "b"], "left_anti"),
        "crossing-pairs",
    )
    more = stored(_confirm(second, sets, percent), "crossing-links")
    components = connected_components(nodes, edges(links.unionByName(more)))
    named = classes.select(*same, "id").join(components, "id").select(*same, "component")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return signed.select("id", *same).join(named, same, "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """The documents with all their columns, one of each group of near duplicates."""
    dropped = near_duplicates(docs, id_column, text_column, width, percent).where("NOT kept").select(id_column)
    return docs.join(dropped, id_column, "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of every document in the folder, by four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), width=4)
