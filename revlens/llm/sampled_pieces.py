"""Sampled sentencepiece segmentation, and lossless decoding.

Every way to cut a word into pieces is a path through its lattice. A forward
pass sums the probability of all paths to each place; a backward pass draws
pieces from the end, each in proportion to the paths through it, so a whole
segmentation comes up with its own probability. The draws depend on the row's
key alone: reruns and other partitionings give the same pieces.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.text import MIX_1, mix, per_slice, read_table, row_key, tokenizer_file
from revlens.llm.vocabulary import Ragged, number_words

MARK = "▁"  # how vocabularies write the space before a word
MODEL = "piece_bpe_32k.model"
SLICE = 1_500_000  # text bytes whose words are numbered together
LATTICE = 150_000  # characters of distinct words whose lattices are in memory at once


def stable_order(values: np.ndarray) -> np.ndarray:
    """Stable sort order of numbers under 2**32, by 16 bits at a time, for which numpy counts instead of comparing."""
    order = np.argsort((values & 65535).astype(np.uint16), kind="stable")
    if len(values) and values.max() > 65535:
        order = order[np.argsort((values[order] >> 16).astype(np.uint16), kind="stable")]
    return order


class PieceLattice:
    """Pieces of a sentencepiece model with log probabilities, as bytes with plain spaces.

    Models trained by merging store a piece's rank as its score; its
    probability is then taken to fall with the rank, as word frequencies do.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.bytes_of, self.ids, self.byte_ids, scores = [b""] * size, {}, {}, np.zeros(size)
        for i in range(size):
            piece, scores[i] = model.id_to_piece(i), model.get_score(i)
            if model.is_byte(i):
                self.bytes_of[i] = bytes([int(piece[1:-1], 16)])
                self.byte_ids[self.bytes_of[i][0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or MARK in piece[1:]):
                self.bytes_of[i] = piece.replace(MARK, " ").encode()
                self.ids[self.bytes_of[i]] = i
        ranks = (scores == np.round(scores)).all()
        self.log_p = -np.log(np.maximum(-scores, 0) + 10) if ranks else scores
        self.log_p[list(self.byte_ids.values())] = self.log_p.min()
        self.pool = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self.sizes = np.array(list(map(len, self.bytes_of)))
        # Pieces by hash, with a bit table that rules out most other strings first.
        pieces = np.array(list(self.ids.values()))
        self.lengths = np.unique(self.sizes[pieces])
        hashes = np.zeros(size, np.uint64)
        for i in pieces:
            hashes[i] = self.extend(np.zeros(1, np.uint64), np.frombuffer(self.bytes_of[i], np.uint8)[None, :])[0]
        self.sorted_ids = pieces[np.argsort(hashes[pieces])].astype(np.int32)
        self.sorted_hashes = hashes[self.sorted_ids]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.sorted_hashes >> np.uint64(44)] = True
        self.byte_id = np.array([self.byte_ids[x] for x in range(256)], np.int32)

    @staticmethod
    def extend(hashes: np.ndarray, more: np.ndarray) -> np.ndarray:
        """Hashes of strings after further bytes, one row of ``more`` for each string."""
        for column in more.T:
            hashes = (hashes + column + np.uint64(1)) * MIX_1
            hashes ^= hashes >> np.uint64(32)
        return hashes

    def edges(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every piece that fits somewhere in a word: (start, length, piece), and the word of each byte.

        Words stand in one string, each after a space. Only a piece's first
        byte can be a space, so no piece reaches from one word into the next.
        """
        raw = np.frombuffer((" " + " ".join(words)).encode(), np.uint8)
        firsts = np.flatnonzero(raw == 32).astype(np.int32)
        room = np.repeat(np.append(firsts[1:], len(raw)), np.diff(firsts, append=len(raw))) - np.arange(len(raw), dtype=np.int32)
        at, hashes, found, length = np.arange(len(raw), dtype=np.int32), np.zeros(len(raw), np.uint64), [], 0
        for wanted in self.lengths:
            while length < wanted:
                left = room[at] > length
                at, hashes = at[left], hashes[left]
                hashes = self.extend(hashes, raw[at + length][:, None])
                length += 1
            maybe = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
            place = np.minimum(np.searchsorted(self.sorted_hashes, hashes[maybe]), len(self.sorted_ids) - 1)
            hit = self.sorted_hashes[place] == hashes[maybe]
            found.append((at[maybe[hit]], np.full(hit.sum(), length, np.int32), self.sorted_ids[place[hit]]))
        start, size, piece = map(np.concatenate, zip(*found))
        # A character without a piece of its own is spelled in bytes.
        width = np.select([raw < 0x80, raw < 0xC0, raw < 0xE0, raw < 0xF0], [1, 0, 2, 3], 4)
        spelled = width > 0
        spelled[start[size == width[start]]] = False
        lone = np.flatnonzero(spelled).astype(np.int32)
        lone = np.concatenate([lone[width[lone] > k] + k for k in range(4)])
        start, size = np.concatenate((start, lone)), np.concatenate((size, np.ones(len(lone), np.int32)))
        return start, size, np.concatenate((piece, self.byte_id[raw[lone]])), np.cumsum(raw == 32, dtype=np.int32) - np.int32(1)


@functools.lru_cache(maxsize=2)
def piece_lattice(path: str) -> PieceLattice:
    """The pieces of the model at ``path``, loaded once per worker."""
    return PieceLattice(path)


class Filtered:
    """Lattices of many words, with the forward pass done."""

    def __init__(self, lattice: PieceLattice, words: list[str], temperature: float):
        start, size, piece, word_of = lattice.edges(words)
        # One node for each place between a word's bytes, word after word.
        widths = np.bincount(word_of, minlength=len(words)) + 1
        self.first = (np.cumsum(widths) - widths).astype(np.int32)
        self.last = self.first + (widths - 1).astype(np.int32)
        word = word_of[start]
        end = start + size + word - self.first[word]
        # By end first: a place is final before any piece starts from it.
        order = stable_order(word)
        order = order[stable_order(end[order])]
        start, end, piece = start[order] + word[order], end[order], piece[order]
        to = start + size[order]
        log_p = lattice.log_p[piece] / temperature
        total = np.full(widths.sum(), -np.inf)
        total[self.first] = 0.0
        bounds = np.flatnonzero(np.diff(end, prepend=-1, append=-1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            ways = total[start[a:b]] + log_p[a:b]
            cuts = np.flatnonzero(np.diff(to[a:b], prepend=-1))
            best = np.maximum.reduceat(ways, cuts)
            shift = np.repeat(np.where(np.isfinite(best), best, 0.0), np.diff(cuts, append=b - a))
            with np.errstate(divide="ignore"):
                total[to[a + cuts]] = np.log(np.add.reduceat(np.exp(ways - shift), cuts)) + shift[cuts]
        # Edges into a node stand together; ``draw`` rises from the node's number to the next.
        reached = np.isfinite(total[start])
        order = np.flatnonzero(reached)[stable_order(to[reached])]
        self.start, self.piece, to = start[order], piece[order], to[order]
        chance = np.cumsum(np.exp(total[self.start] + log_p[order] - total[to]))
        heads = np.flatnonzero(np.diff(to, prepend=-1))
        sizes = np.diff(heads, append=len(to))
        before = np.concatenate(([0.0], chance))[heads]
        self.draw = to + np.minimum(chance - np.repeat(before, sizes), 1.0)
        self.draw[heads + sizes - 1] = to[heads] + 1.0

    def sample(self, words: np.ndarray, seeds: np.ndarray) -> Ragged:
        """Pieces of each word occurrence, drawn from its end to its start."""
        # Equal words stand together, so that neighbouring draws read the same memory.
        active = np.argsort(words, kind="stable")
        first, node, seeds = self.first[words[active]], self.last[words[active]], seeds[active]
        counts, drawn = np.zeros(len(words), np.int64), []
        while len(active):
            place = (node - first).astype(np.uint64)
            chance = (mix(seeds + place) >> np.uint64(11)).astype(np.float64) * 2.0**-53
            edge = np.searchsorted(self.draw, np.minimum(node + chance, np.nextafter(node + 1.0, 0)), "right")
            drawn.append((active, self.piece[edge]))
            counts[active] += 1
            node = self.start[edge]
            left = node != first
            node, active, first, seeds = node[left], active[left], first[left], seeds[left]
        flat, ends = np.zeros(counts.sum(), np.int32), np.cumsum(counts)
        for step, (rows, pieces) in enumerate(drawn):
            flat[ends[rows] - 1 - step] = pieces
        return Ragged(flat, counts)


def sample_words(
    lattice: PieceLattice, distinct: list[str], places: np.ndarray, seeds: np.ndarray, temperature: float
) -> Ragged:
    """Pieces of each word occurrence; ``places`` are the occurrences' numbers among the distinct words.

    Words of similar length share a lattice, which is then filled in few steps.
    """
    lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))
    by_length = np.argsort(lengths, kind="stable")
    rank = np.empty_like(by_length)
    rank[by_length] = np.arange(len(distinct))
    places = rank[places]
    order = np.argsort(places, kind="stable")
    places, seeds = places[order], seeds[order]
    group = np.cumsum(lengths[by_length] + 1) // LATTICE
    bounds = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
    found = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        rows = slice(*np.searchsorted(places, (a, b)))
        filtered = Filtered(lattice, [distinct[i] for i in by_length[a:b]], temperature)
        found.append(filtered.sample(places[rows] - a, seeds[rows]))
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return Ragged(np.concatenate([x.flat for x in found]), np.concatenate([x.sizes for x in found])).take(back)


def sample_texts(texts: pa.Array, keys: np.ndarray, path: str, temperature: float, seed: int) -> pa.Array:
    """A list of piece ids for each text; NULL for NULL."""
    words = [x.split(" ") if x is not None else [] for x in texts.to_pylist()]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    distinct, places = number_words(words)
    row_seeds = mix(keys.view(np.uint64) + np.uint64(seed))
    order = np.arange(len(places)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    seeds = mix(np.repeat(row_seeds, sizes) + order.astype(np.uint64))
    if not len(places):
        return pa.array([None if n == 0 else [] for n in sizes], pa.list_(pa.int32()))
    pieces = sample_words(piece_lattice(path), distinct, places, seeds, temperature)
    ends = np.concatenate(([0], np.cumsum(pieces.sizes)))[np.concatenate(([0], np.cumsum(sizes)))]
    return pa.ListArray.from_arrays(
        pa.array(ends, pa.int32()), pa.array(pieces.flat), mask=pa.array(sizes == 0)
    )


def decode_lists(pieces: pa.Array, path: str) -> pa.Array:
    """The text of each list of piece ids; NULL for NULL."""
    lattice = piece_lattice(path)
    ids = pieces.flatten().to_numpy()
    raw = Ragged(lattice.pool, lattice.sizes).take(ids)
    counts = pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(zero_copy_only=False)
    bounds = np.concatenate(([0], np.cumsum(raw.sizes)))[np.concatenate(([0], np.cumsum(counts)))]
    data = raw.flat.tobytes()
    # Each text starts with the space that marks its first word.
    return pa.array([data[a + 1 : b].decode() if b > a else None for a, b in zip(bounds[:-1], bounds[1:])], pa.string())


def encode_sampled(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    path: str | None = None,
    temperature: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """``id, pieces, n_pieces, lossless``: a sampled segmentation of every text.

    The id column is the key of the draws. ``lossless`` says that decoding gave
    the text back. A NULL text has NULL pieces; an empty one has the piece of
    its leading space; equal rows get equal pieces. Other columns are not read.
    """
    path = path or tokenizer_file(MODEL)
    kind = docs.schema[id_column].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(1)
        pieces = sample_texts(texts, batch.column(2).to_numpy(), path, temperature, seed)
        same = pc.fill_null(pc.equal(decode_lists(pieces, path), texts), pc.is_null(texts))
        arrays = [batch.column(0), pieces, pc.fill_null(pc.list_value_length(pieces), 0), same]
        return pa.RecordBatch.from_arrays(arrays, [id_column, "pieces", "n_pieces", "lossless"])

    rows = docs.select(F.col(id_column), F.col(text_column).alias("_text"), row_key(id_column).alias("_key"))
    return per_slice(rows, "_text", f"`{id_column}` {kind}, pieces array<int>, n_pieces int, lossless boolean", work, SLICE)


def decode_pieces(encoded: DataFrame, id_column: str = "doc_id", path: str | None = None) -> DataFrame:
    """``id, text`` of rows with a ``pieces`` column: exactly the text that was encoded."""
    path = path or tokenizer_file(MODEL)
    kind = encoded.schema[id_column].dataType.simpleString()

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), decode_lists(batch.column(1), path)], [id_column, "text"])

    return encoded.select(id_column, "pieces").mapInArrow(run, f"`{id_column}` {kind}, text string")


def sampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled pieces of every document in the folder."""
    return encode_sampled(read_table(spark, folder, "documents"))
