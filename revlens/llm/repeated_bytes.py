"""Remove byte strings that occur twice or more, within a document or across documents.

A string of ``LENGTH`` bytes counts as repeated if it also starts anywhere else.
Its anchor is the gram with the smallest hash in it, so equal strings have equal
anchors at equal places. Neighbouring strings share an anchor; together they are
a piece, and pieces spread over the cluster by the hash of their anchor gram.

Pieces that come again as a whole are repeated throughout. Where pieces of one
gram differ, they are lined up at the anchor and sorted column by column from
the right: each round puts one more symbol before every suffix, which updates
the order of the suffixes, the symbols before them (their Burrows-Wheeler
transform) and the prefixes that neighbours have in common. Columns are as wide
as a piece, never as a document, and move between tasks in shuffle files only.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.near_duplicates import BASE
from revlens.llm.text import mix, per_slice, read_table, row_key, stored, text_bytes

LENGTH = 400
GRAM = 64
WINDOW = LENGTH - GRAM + 1  # grams in a string; a piece has at most as many strings
SLICE = 500_000
TOGETHER = 20_000  # pieces that one task sorts at once
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
LOW = np.uint64(2**32 - 1)


def gram_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on."""
    hashes, width, factor = BYTE_CODES[raw], 1, int(BASE)
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        hashes ^= hashes >> np.uint64(29)
        width, factor = 2 * width, factor * factor % 2**64
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def cut_pieces(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, start, strings, anchor, gram hash) of every piece, with places counted in ``raw``."""
    if len(raw) < LENGTH:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    hashes = gram_hashes(raw)
    # The place in the low bits makes the leftmost of equal grams the smallest.
    least = sliding_minimum((hashes & ~LOW) | np.arange(len(hashes), dtype=np.uint64), WINDOW)
    anchor = (least & LOW).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(anchor)]
    anchor[np.arange(len(anchor)) + LENGTH > bounds[text + 1]] = -1  # reaches into the next text
    starts = np.flatnonzero(np.diff(anchor, prepend=-2))
    strings = np.diff(starts, append=len(anchor))
    starts, strings = starts[anchor[starts] >= 0], strings[anchor[starts] >= 0]
    return text[starts], starts, strings, anchor[starts], hashes[anchor[starts]]


def repeated_starts(contents: list[bytes], anchors: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """(piece, place) of every string that another piece of the same gram has too.

    ``grams`` must be sorted. Pieces are lined up at their anchors.
    """
    n, sizes = len(contents), np.fromiter(map(len, contents), np.int64, len(contents))
    shift = anchors.max() - anchors
    columns = np.zeros((int((shift + sizes).max()), n), np.uint16)
    piece = np.repeat(np.arange(n), sizes)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    columns[place + shift[piece], piece] = np.frombuffer(b"".join(contents), np.uint8).astype(np.uint16) + 1
    group = np.unique(grams, return_inverse=True)[1] * 257
    order, common, found = np.arange(n), np.zeros(n, np.int64), []
    for column in range(len(columns) - 1, -1, -1):
        symbols = columns[column][order]
        keys = group[order] + symbols
        moved = np.argsort(keys, kind="stable")
        keys, order = keys[moved], order[moved]
        # What neighbours share now is one symbol more than the least between their old places.
        same = np.flatnonzero((keys[1:] == keys[:-1]) & (symbols[moved[1:]] > 0)) + 1
        between = np.stack((moved[same - 1] + 1, moved[same] + 1), axis=1).ravel()
        shared = np.zeros(n, np.int64)
        if len(same):
            shared[same] = np.minimum.reduceat(np.append(common, 0), between)[::2] + 1
        common = shared
        long = common >= LENGTH
        if long.any():
            hit = order[long | np.append(long[1:], False)]
            found.append(np.stack((hit, column - shift[hit]), axis=1))
    return np.concatenate(found) if found else np.zeros((0, 2), np.int64)


def _pieces(texts: DataFrame) -> DataFrame:
    """``key, start, strings, anchor, gram, digest`` of all pieces; places are counted in the text."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        raw, bounds = text_bytes(batch.column(1))
        text, start, strings, anchor, gram = cut_pieces(raw, bounds)
        data = memoryview(raw)
        ends = start + strings + LENGTH - 1
        digest = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(start.tolist(), ends.tolist())]
        small = [pa.array(x.astype(np.int32)) for x in (start - bounds[text], strings, anchor - start)]
        hashes = [pa.array(x.view(np.int64)) for x in (gram, np.array(digest, np.uint64))]
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(text)), *small, *hashes],
            ["key", "start", "strings", "anchor", "gram", "digest"],
        )

    return per_slice(texts, "text", "key long, start int, strings int, anchor int, gram long, digest long", work, SLICE)


def _contents(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the wanted pieces."""
    lists = wanted.groupBy("key").agg(F.collect_list(F.struct("start", "strings", "anchor", "gram", "n")).alias("pieces"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for key, text, pieces in zip(*(batch.column(i).to_pylist() for i in range(3))):
            raw = text.encode()
            for p in pieces:
                content = raw[p["start"] : p["start"] + p["strings"] + LENGTH - 1]
                rows.append((key, p["start"], p["anchor"], p["gram"], p["n"], content))
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    names = ["key", "start", "anchor", "gram", "n", "content"]
    # Rows that repeat a document have one key; any of them has the text.
    joined = texts.join(lists, "key")
    return per_slice(joined, "text", "key long, start int, anchor int, gram long, n long, content binary", work)


def _windows(contents: DataFrame) -> DataFrame:
    """Repeated strings of grams with very many differing pieces, by counting each string's hash."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                data = row["content"]
                count = len(data) - LENGTH + 1
                hashes = [xxhash.xxh3_128_intdigest(data[i : i + LENGTH]) for i in range(count)]
                arrays = [
                    pa.array([row["key"]] * count, pa.int64()),
                    pa.array(np.arange(count) + row["start"], pa.int64()),
                    pa.array([h.to_bytes(16, "little") for h in hashes], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(arrays, ["key", "first", "window"])

    windows = contents.mapInArrow(run, "key long, first long, window binary")
    twice = windows.groupBy("window").count().where("count > 1").select("window")
    return windows.join(twice, "window").select("key", "first", (F.col("first") + LENGTH).alias("last"))


def _sorted_columns(contents: DataFrame, tasks: int) -> DataFrame:
    """``key, first, last`` of bytes under repeated strings, from pieces that come once."""

    def work(table: pa.Table) -> pa.Table:
        table = table.sort_by("gram").combine_chunks()
        anchors, grams = (table[x].to_numpy().astype(np.int64) for x in ("anchor", "gram"))
        hits = repeated_starts(table["content"].to_pylist(), anchors, grams)
        hits = hits[table["n"].to_numpy()[hits[:, 0]] == 1]
        hits = hits[np.lexsort((hits[:, 1], hits[:, 0]))]
        heads = np.flatnonzero((np.diff(hits[:, 0], prepend=-1) != 0) | (np.diff(hits[:, 1], prepend=-2) != 1))
        runs = np.diff(heads, append=len(hits))
        piece, place = hits[heads, 0], hits[heads, 1]
        first = table["start"].to_numpy()[piece] + place
        return pa.table({"key": table["key"].to_numpy()[piece], "first": first, "last": first + runs + LENGTH - 1})

    spread = contents.groupBy(F.pmod(F.xxhash64("gram"), F.lit(tasks)))
    return spread.applyInArrow(work, "key long, first long, last long")


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """``key, first, last``: byte ranges of ``key, text`` rows that repeated strings cover."""
    pieces = stored(_pieces(texts), "pieces")
    one = F.struct("key", "start", "strings", "anchor", "gram")
    groups = stored(pieces.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min(one).alias("one")), "piece-groups")
    whole = pieces.join(groups.where("n > 1").select("digest"), "digest").select(
        "key", F.col("start").cast("long").alias("first"), (F.col("start") + F.col("strings") + LENGTH - 1).cast("long").alias("last")
    )
    groups = groups.select("n", "one.*")
    rivals = groups.groupBy("gram").agg(F.count(F.lit(1)).alias("rivals"), F.min("n").alias("least"))
    # A gram whose pieces all come again needs no closer look.
    contested = groups.join(rivals.where("rivals > 1 AND least = 1"), "gram")
    contents = stored(_contents(texts, contested.drop("rivals", "least")), "piece-contents")
    crowded = contents.groupBy("gram").count().where(F.col("count") > TOGETHER).select("gram")
    tasks = -(-contents.count() // TOGETHER)
    return (
        whole.unionByName(_sorted_columns(contents.join(crowded, "gram", "left_anti"), max(tasks, 1)))
        .unionByName(_windows(contents.join(crowded, "gram", "left_semi")))
    )


def cut_ranges(raw: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The bytes outside all ranges, and the number of separate runs that were cut."""
    kept, done, runs = [], 0, 0
    for first, last in sorted(ranges):
        if first > done or not runs:
            kept.append(raw[done:first])
            runs += 1
        done = max(done, last)
    return b"".join([*kept, raw[done:]]), runs


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every document.

    ``kept`` has the remaining bytes; a cut may fall inside a character. A NULL
    text is empty. Rows that repeat a document repeat its strings, so both lose
    them. Other columns are not read.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), row_key(id_column, text_column).alias("key")
    )
    ranges = repeated_ranges(texts.select("key", "text"))
    lists = stored(ranges.groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("ranges")), "ranges")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            raw = text.encode()
            kept, runs = cut_ranges(raw, [(r["first"], r["last"]) for r in ranges or []])
            rows.append((len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
        return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], [id_column, *names])

    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return per_slice(texts.join(lists, "key", "left").select("id", "text", "ranges"), "text", schema, work)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated 400-byte strings take from every document of the folder."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")
