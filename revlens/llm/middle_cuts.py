"""Fill-in-the-middle examples: part of the documents get their middle moved to the end.

Every place where a text may be cut is kept in a set of compressed containers,
65,536 offsets wide: a sorted array where places are few, a bitmap where they
are many, and runs where they follow each other. Cumulative counts find the
container of the k-th place, and a search within it gives the offset, so a cut
costs the same in a short note and in a book.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.text import per_slice, read_table, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
WIDTH_BITS = 16
ARRAY_LIMIT = 4096  # beyond this many places a bitmap is smaller than an array
ADDED = "n long, form string, prefix_chars long, middle_chars long, output string"


class ArrayContainer:
    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.low[k])


class BitmapContainer:
    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << WIDTH_BITS, bool)
        bits[low] = True
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.counts = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.counts, k, side="right"))
        k -= int(self.counts[word - 1]) if word else 0
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[k])


class RunContainer:
    def __init__(self, starts: np.ndarray, sizes: np.ndarray):
        self.starts, self.counts = starts.astype(np.uint16), np.cumsum(sizes)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.counts, k, side="right"))
        return int(self.starts[run]) + k - (int(self.counts[run - 1]) if run else 0)


def container(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted offsets below 65,536."""
    firsts = np.flatnonzero(np.diff(low, prepend=-2) != 1)
    if 4 * len(firsts) < min(2 * len(low), 8192):
        return RunContainer(low[firsts], np.diff(firsts, append=len(low)))
    return ArrayContainer(low) if len(low) <= ARRAY_LIMIT else BitmapContainer(low)


@dataclass
class BoundarySet:
    """Sorted distinct offsets in containers, with the number of offsets up to each container's end."""

    keys: np.ndarray
    containers: list
    counts: np.ndarray

    @classmethod
    def of(cls, offsets: np.ndarray) -> BoundarySet:
        high = offsets >> WIDTH_BITS
        firsts = np.flatnonzero(np.diff(high, prepend=-1))
        parts = np.split(offsets & ((1 << WIDTH_BITS) - 1), firsts[1:])
        return cls(high[firsts], list(map(container, parts)), np.cumsum([len(x) for x in parts]))

    def __len__(self) -> int:
        return int(self.counts[-1])

    def select(self, k: int) -> int:
        """The k-th smallest offset, from 0."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        place = int(np.searchsorted(self.counts, k, side="right"))
        before = int(self.counts[place - 1]) if place else 0
        return (int(self.keys[place]) << WIDTH_BITS) + self.containers[place].select(k - before)


def word_ends(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words end in texts laid end to end, and how many of these ends each text has.

    A word takes the white space before it along; white space at a text's end
    is a word of its own.
    """
    space = (data == 32) | ((data >= 9) & (data <= 13))
    ends = np.zeros(len(data), bool)
    ends[:-1] = ~space[:-1] & space[1:]
    ends[bounds[1:][np.diff(bounds) > 0] - 1] = True
    places = np.flatnonzero(ends) + 1
    return places, np.diff(np.searchsorted(places, bounds, side="right"))


def characters(data: np.ndarray) -> int:
    """Code points in UTF-8 bytes."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def draws(seed: int, key: object) -> tuple[int, ...]:
    """Four random 32-bit integers that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4))


def rearrange(key: object, data: np.ndarray, ends: np.ndarray, seed: int, share: int, spm_share: int) -> tuple:
    """One document's form, prefix and middle length in characters, and output."""
    text = data.tobytes()
    first, second, chosen, order = draws(seed, key)
    marked = any(x.encode() in text for x in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or chosen % 100 >= share:
        return "plain", None, None, text.decode()
    places = BoundarySet.of(np.concatenate(([0], ends)))
    a, b = sorted((places.select(first % len(places)), places.select(second % len(places))))
    prefix, middle, suffix = (text[x:y].decode() for x, y in ((0, a), (a, b), (b, len(text))))
    lengths = characters(data[:a]), characters(data[a:b])
    if order % 100 < spm_share:
        return "spm", *lengths, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return "psm", *lengths, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def move_middles(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 42,
    share: int = 50,
    spm_share: int = 80,
) -> DataFrame:
    """Cut ``share`` percent of the documents at two random word ends and move the middle to the end.

    Of those, ``spm_share`` percent begin with the suffix, the others with the
    prefix. Returns id, n (words), form (plain, spm or psm), prefix_chars and
    middle_chars (NULL if plain) and output. Whole texts are used.

    A NULL text counts as empty; empty texts and texts that spell one of the
    markers stay plain. Rows that repeat an id and text get the same output, and
    so do reruns; a NULL id is treated as an id of its own. Other columns are
    left out, whatever their names.
    """
    wanted = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType([wanted.schema["id"], *T.StructType.fromDDL(ADDED)])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds = text_bytes(batch.column(1))
        places, sizes = word_ends(data, bounds)
        stops = np.cumsum(sizes)
        rows = [
            rearrange(key, data[a:b], places[stop - n : stop] - a, seed, share, spm_share)
            for key, a, b, stop, n in zip(batch.column(0).to_pylist(), bounds[:-1], bounds[1:], stops, sizes)
        ]
        form, prefix, middle, output = zip(*rows)
        columns = [pa.array(sizes, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())]
        return pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.array(output, pa.string())], schema.names)

    return per_slice(wanted, "text", schema, work).withColumnRenamed("id", id_column)


def original_text(form: str = "form", output: str = "output") -> Column:
    """The text as it was before :func:`move_middles`, from its form and output."""
    # No part of a cut text holds a marker, so splitting at the markers gives the parts back.
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    first, second, middle = parts[1], parts[2], parts[3]
    return (
        F.when(F.col(form) == "plain", F.col(output))
        .when(F.col(form) == "spm", F.concat(second, middle, first))
        .otherwise(F.concat(first, middle, second))
    )


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Move middles in the folder's documents; digests of each output and of the text restored from it."""
    moved = move_middles(read_table(spark, folder, "documents"))
    return moved.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(), 256).alias("restored_sha256"),
    )
