"""Token ids in directly addressable codes: small files, and any token without decoding a block.

An id is cut into 8-bit chunks, lowest first. Level k holds the k-th chunks of
all ids that have one, a bitmap that says which of them go on in level k + 1,
and a directory with the number of set bits before every 512 bits. The place of
an id's next chunk is the number of set bits before its own bit.

Blocks of ids are rows of a Parquet table, so any store that Spark reaches can
hold them, and a lost executor repeats only its own blocks.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.text import read_table, stored, text_slices, tokenizer_file
from revlens.llm.vocabulary import Ragged, SpacedWords, WordIds

RANK_BITS = 512
# No pre-token crosses a single space between two other characters: it starts with it.
# Only where white space meets more white space can a space belong to both sides.
CUT = re.compile(r"(?<=\S) (?=\S)")
DOUBLE_SPACE = re.compile(r"\s\s")
FIRST = "\x02"  # marks a text's first part, which has no space before it


@dataclass
class PackedIds:
    """Ids in levels of chunks, continuation bits and rank directories."""

    size: int
    chunks: list[bytes]
    more: list[bytes]
    ranks: list[bytes]

    @classmethod
    def pack(cls, ids: np.ndarray) -> PackedIds:
        packed, rest = cls(len(ids), [], [], []), ids.astype(np.uint32)
        while len(rest) or not packed.chunks:
            going_on = rest > 255
            bits = np.packbits(going_on, bitorder="little")
            padded = np.zeros(-(-len(rest) // RANK_BITS) * RANK_BITS, bool)
            padded[: len(rest)] = going_on
            counts = padded.reshape(-1, RANK_BITS).sum(axis=1)
            packed.chunks.append((rest & 255).astype(np.uint8).tobytes())
            packed.more.append(bits.tobytes())
            packed.ranks.append((np.cumsum(counts) - counts).astype("<u4").tobytes())
            rest = rest[going_on] >> 8
        return packed

    def unpack(self) -> np.ndarray:
        """All ids."""
        ids, places = np.zeros(self.size, np.uint32), np.arange(self.size)
        for level, (chunks, more) in enumerate(zip(self.chunks, self.more)):
            ids[places] |= np.frombuffer(chunks, np.uint8).astype(np.uint32) << np.uint32(8 * level)
            bits = np.unpackbits(np.frombuffer(more, np.uint8), count=len(places), bitorder="little")
            places = places[bits.astype(bool)]
        return ids

    def __getitem__(self, place: int) -> int:
        """The id at ``place``; reads one chunk and at most 512 bits of each level."""
        if not 0 <= place < self.size:
            raise IndexError(place)
        value = 0
        for level, (chunks, more, ranks) in enumerate(zip(self.chunks, self.more, self.ranks)):
            value |= chunks[place] << (8 * level)
            if not more[place >> 3] >> (place & 7) & 1:
                break
            block = place // RANK_BITS
            before = int.from_bytes(more[block * RANK_BITS // 8 : (place >> 3) + 1], "little")
            before &= (1 << (place - block * RANK_BITS)) - 1
            place = int.from_bytes(ranks[4 * block : 4 * block + 4], "little") + before.bit_count()
        return value


class TextEncoder:
    """Whole texts to ids with a tokenizers file, remembering the ids of their parts."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.whole = [FIRST, *(t.content for t in self.model.get_added_tokens_decoder().values())]
        self.words = SpacedWords(self.model)
        self.parts = WordIds(self._encode_parts)

    def _encode_parts(self, parts: list[str]) -> Ragged:
        first = np.fromiter((p.startswith(FIRST) for p in parts), bool, len(parts))
        texts = self.words.lists([parts[i][1:] for i in np.flatnonzero(first)])
        words = self.words.encode([parts[i] for i in np.flatnonzero(~first)])
        both = Ragged(np.append(texts.flat, words.flat), np.append(texts.sizes, words.sizes))
        return both.take(np.argsort(np.argsort(~first, kind="stable")))

    def _cut(self, text: str) -> list[str]:
        """Parts of a text that can be encoded by themselves; texts that spell a special token stay whole."""
        if any(map(text.__contains__, self.whole)):
            return [FIRST + text]
        text = FIRST + text
        return CUT.split(text) if DOUBLE_SPACE.search(text) else text.split(" ")

    def encode(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by ``end_id``, and each text's number of ids."""
        parts = [self._cut(x) if x else [] for x in texts]
        numbers = self.parts.number(parts)
        ids = self.parts.table.take(numbers)
        ends = np.concatenate(([0], np.cumsum(ids.sizes)))[np.cumsum(list(map(len, parts)), dtype=np.int64)]
        return np.insert(ids.flat, ends, end_id), np.diff(ends, prepend=0) + 1


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of the file at ``path``, loaded once per worker."""
    return TextEncoder(path)


def write_packed(docs: DataFrame, id_column: str, text_column: str, path: str, end_id: int = 0) -> DataFrame:
    """Encode documents in ascending id order and store their packed ids; the stored table.

    ``part`` and ``block`` give the order of blocks. A NULL text has the end id
    alone, a NULL document id comes first, and repeated ids stay side by side.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    schema = (
        f"part int, block int, doc_ids array<{kind}>, sizes array<long>, n_ids long, "
        "chunks array<binary>, more array<binary>, ranks array<binary>"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, encoder = TaskContext.get().partitionId(), 0, text_encoder(path)
        for batch in batches:
            for docs_slice in text_slices(batch, "text"):
                ids, sizes = encoder.encode(docs_slice.column(1).to_pylist(), end_id)
                packed = PackedIds.pack(ids)
                row = [part, block, docs_slice.column(0).to_pylist(), sizes.tolist(), len(ids)]
                row += [packed.chunks, packed.more, packed.ranks]
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names)
                block += 1

    names = [x.split()[0] for x in schema.split(", ")]
    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    lists = [pa.list_(pa.binary())] * 3
    types = [pa.int32(), pa.int32(), pa.list_(id_type), pa.list_(pa.int64()), pa.int64(), *lists]
    ordered = (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
    )
    return stored(ordered.mapInArrow(run, schema), "packed-tokens")


def read_documents(blocks: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document, from the stored blocks: id, first place in the corpus, number of ids and their checksum."""
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, block, n_ids, *levels = (batch.column(i)[row].as_py() for i in (0, 1, 4, 5, 6, 7))
                data = memoryview(PackedIds(n_ids, *levels).unpack().astype("<u4")).cast("B")
                sizes = batch.column(3)[row].values.to_numpy()
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                arrays = [pa.array([x] * len(sizes), pa.int32()) for x in (part, block)]
                arrays += [batch.column(2)[row].values, *(pa.array(x, pa.int64()) for x in (ends - sizes, sizes, sums))]
                yield pa.RecordBatch.from_arrays(arrays, ["part", "block", "id", "offset", "n_tokens", "ids_crc32"])

    columns = f"part int, block int, id {kind}, offset long, n_tokens long, ids_crc32 long"
    found = blocks.mapInArrow(run, columns)
    # Ids before each part, then before each block of a part: no task sees more than the list of parts.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("in_part"))
        .join(parts.select("part", before.alias("before")), "part")
        .select("part", "block", (F.col("in_part") + F.col("before")).alias("first"))
    )
    return found.join(starts, ["part", "block"]).select(
        F.col("id").alias(id_column), (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the ids of every document in the folder and report each document as read back."""
    docs = read_table(spark, folder, "documents")
    return read_documents(write_packed(docs, "doc_id", "text", tokenizer_file("byte_bpe_50k.json")))
