"""Secrets in text: known patterns, and strings too random to be words.

Strings of 20 or more key characters that no pattern covers are scored by how
much better even use of an encoding's alphabet explains them than a model of
ordinary names, joined words, paths and numbers does. The stretch with the most
evidence decides, so a key is found behind any filler. It must also pass a
battery of tests for chance in its encoding: chi-squared for even use of the
alphabet, runs, and serial correlation. Small p-values mean that a string is
more random than ordinary text. Long strings get a larger share of the error
budget; a document's findings are accepted together, so that the expected share
of false ones stays under the level.
"""

from __future__ import annotations

import hashlib
import math
import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revlens.llm.text import per_slice, read_table

KINDS = {
    "assign": re.compile(
        r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"
        r"|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    ),
    "access": re.compile(r"AKIA([A-Z0-9]+)"),
    "hex": re.compile(r"([0-9a-f]{24,})"),
}
SHORTEST = {"assign": 6, "access": 16, "hex": 24}  # characters of the value
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
# Alphabets of common encodings, smallest first.
ENCODINGS = {
    "decimal": "0123456789",
    "hex": "0123456789abcdef",
    "upper_hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64_url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
# Half bits of surprise, in base 36, of each letter a-z after a, b, ... z and at the start of a word,
# from the pieces of a public multilingual vocabulary by their frequency.
LETTER_PAIRS = (
    "ga89heafagc696iai686bbefaf 7dge4fhh8ci5gh7gi7ad6hiiai 7hbg6hi69i89gh5gh9e6aiiieh 7fga3gdi5gidee7hi9ae9eghbh 9f97bccgdhg8a5fcd468gcdbeh "
    "7hgg67gi5ii9gg5gi7e88ihhdi 8ghg4fb68ii9e88gi7ac9iiici 6fgg2hii6iiffd7hibf8cihidi bc899b9hhge8947cga77haifid 5iif3iiibhdiie5geg9i5iiiii "
    "8ghi2gdf5igbf7ahic8bcheidh 7gg84cgi6ie6fh7eihaaafhi7i 59gf3ggi7iie9e77igbgaiiici 9i866d5h9gcegb9gih75cdiidh ecaagbcgdhc884bai5a96b9gfh "
    "6igf5hg9aih7gh68i5b89iihdi hiiiiiiiiiibidiegdgf0iiiii 7gca3fch7icdba6fib98bdhiah ah9g5fg87icddf89gg749heidh 7hdg5gi55iidfg7fi7aaahehah "
    "aaaa8daibhg796hai566hgifgh 6ihh2ihi5iigfi8higgggiiifi 5hhg5hi55ihfh86hiaageidhfi 9f7f7bid7iihdif4ihg3eficbi bdcd6hfi9hi98856ic5aiieggh "
    "6gif2iig7ighfe7iiihc9ibi99 797999ba9dda9a98f977cc9hdg"
).split()
SIGNS = "+/_-"
# How often a small letter, a capital, a digit or a sign follows each of them in ordinary strings.
KIND_PAIRS = np.array([[0.86, 0.08, 0.02, 0.04], [0.33, 0.60, 0.03, 0.04], [0.06, 0.04, 0.75, 0.15], [0.50, 0.20, 0.20, 0.10]])
# Ordinary strings also repeat characters or count up and down, and copy what came before.
STEADY, COPIED = 0.2, 0.3
COPY_AFTER = 4  # characters that must have occurred before in the same order
SLICE = 2_000_000  # text bytes searched together
LEAST_CHANCE = 1e-3  # a random string fails the tests for chance about this often
MASK = "[SECRET]"


def _ordinary_pairs() -> np.ndarray:
    """Probability of each ASCII character after each other one in ordinary strings, without copies."""
    letters = np.array([[0.5 ** (int(x, 36) / 2) for x in row] for row in LETTER_PAIRS])
    letters /= letters.sum(axis=1, keepdims=True)
    groups = [string.ascii_lowercase, string.ascii_uppercase, string.digits, SIGNS]
    table = np.zeros((128, 128))
    for i, before in enumerate(groups):
        for j, after in enumerate(groups):
            if j > 1:
                shares = np.full((len(before), len(after)), 1 / len(after))
            elif i > 1 or (i, j) == (0, 1):  # a new word
                shares = np.tile(letters[26], (len(before), 1))
            else:
                shares = letters[:26]
            table[np.ix_([*map(ord, before)], [*map(ord, after)])] = KIND_PAIRS[i, j] * shares
    return table


ORDINARY = _ordinary_pairs()
OUTSIDE = -1e4  # score of a character that an encoding lacks; no stretch reaches across it
RANKS = np.array([[x.find(chr(c)) for c in range(128)] for x in ENCODINGS.values()])
GAINS = np.array([[-math.log(len(x)) if chr(c) in x else OUTSIDE for c in range(128)] for x in ENCODINGS.values()])


def surprise(codes: np.ndarray) -> np.ndarray:
    """Negative log probability of each character after the first in an ordinary string."""
    steps = np.diff(codes)
    steady = np.concatenate(([False], steps[1:] == steps[:-1]))
    chance = (1 - STEADY) * ORDINARY[codes[:-1], codes[1:]] + STEADY * steady
    if len(codes) > COPY_AFTER:
        # The latest earlier place with the same characters before it foretells the next one.
        windows = np.zeros(len(codes) - COPY_AFTER, np.int64)
        for k in range(COPY_AFTER):
            windows = windows * 128 + codes[k : k + len(windows)]
        order = np.argsort(windows, kind="stable")
        again = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
        here, earlier = order[again + 1] + COPY_AFTER, order[again] + COPY_AFTER
        chance[here - 1] = (1 - COPIED) * chance[here - 1] + COPIED * (codes[here] == codes[earlier])
    return -np.log(chance)


def battery_p(ranks: np.ndarray, size: int) -> float:
    """How well places in an alphabet of ``size`` characters agree with pure chance, by three tests.

    Chi-squared for even use of the alphabet, the number of runs in its lower and
    upper half, and the correlation of neighbours; the smallest p-value counts,
    three times.
    """
    n = len(ranks)
    uneven = size * float((np.bincount(ranks, minlength=size) ** 2).sum()) / n - n
    z = [(uneven - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n)]
    upper = 2 * ranks >= size
    high = int(upper.sum())
    both = 2 * high * (n - high)
    if not both:
        return 3 * 0.5 ** (n - 1)
    if both > n:
        runs = 1 + int(np.count_nonzero(upper[1:] != upper[:-1]))
        z.append(abs(runs - both / n - 1) / math.sqrt(both * (both - n) / (n * n * (n - 1))))
    off = ranks - ranks.mean()
    z.append(abs(float((off[1:] * off[:-1]).sum() / (off * off).sum()) + 1 / n) * math.sqrt(n))
    tails = [math.erfc(x / math.sqrt(2)) for x in z]
    return min(1.0, 3 * min(tails[0] / 2, *tails[1:]))


def randomness_p(value: str) -> float:
    """Bound on the chance that an ordinary string has a stretch that looks as random in any encoding.

    A likelihood ratio exceeds ``x`` with a chance of at most ``1 / x``; the
    bound adds this up over all encodings and places where a stretch may start.
    The stretch must then pass the tests for chance in its encoding: what is
    neither an ordinary string nor random, such as a counter, is no secret.
    """
    codes = np.frombuffer(value.encode("ascii"), np.uint8).astype(np.int64)
    if len(codes) < 2:
        return 1.0
    sums = np.cumsum(surprise(codes) + GAINS[:, codes[1:]], axis=1)
    before = np.concatenate((np.zeros((len(sums), 1)), sums[:, :-1]), axis=1)
    rises = sums - np.minimum.accumulate(before, axis=1)
    encoding, end = np.unravel_index(int(rises.argmax()), rises.shape)
    p = min(1.0, len(ENCODINGS) * len(codes) * math.exp(-max(0.0, float(rises[encoding, end]))))
    if p < 1:
        start = int(before[encoding, : end + 1].argmin())
        stretch = RANKS[encoding, codes[start + 1 : end + 2]]
        if battery_p(stretch, len(list(ENCODINGS.values())[encoding])) < LEAST_CHANCE:
            return 1.0
    return p


def accepted(p_values: list[float], lengths: list[int], level: float) -> list[bool]:
    """Step-up false-discovery control with weights in proportion to length, 64 characters at most."""
    weights = np.minimum(lengths, 64).astype(float)
    scaled = np.array(p_values) / (weights / weights.mean())
    order = np.sort(scaled)
    passed = np.flatnonzero(order <= level * np.arange(1, len(order) + 1) / len(order))
    return (scaled <= order[passed[-1]]).tolist() if len(passed) else [False] * len(order)


def find_secrets(text: str, level: float = 1e-4) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind; ``random`` spans overlap no pattern's."""
    found = []
    for order, (kind, pattern) in enumerate(KINDS.items()):
        for m in pattern.finditer(text):
            if m.end(1) - m.start(1) >= SHORTEST[kind]:
                found.append((m.start(), order, kind, m.end()))
    known = sorted((start, end) for start, _, _, end in found)
    free, i = [], 0
    for m in CANDIDATE.finditer(text):
        while i < len(known) and known[i][1] <= m.start():
            i += 1
        if not any(start < m.end() and end > m.start() for start, end in known[i : i + len(KINDS) + 1]):
            free.append(m)
    if free:
        keep = accepted([randomness_p(m[0]) for m in free], [len(m[0]) for m in free], level)
        found += [(m.start(), len(KINDS), "random", m.end()) for m, ok in zip(free, keep) if ok]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def mask_secrets(text: str | None, level: float = 1e-4, mask: str = MASK) -> str | None:
    """The text with every secret replaced; overlapping spans give one mask."""
    spans = find_secrets(text, level) if text else []
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if spans else text


def scan_secrets(docs: DataFrame, id_column: str, text_column: str, level: float = 1e-4) -> DataFrame:
    """Counts and places of secrets in every document.

    Spans are ``kind:start:end`` in characters, comma-joined; ``base_sha256``
    is the hash of the patterns' spans alone. A NULL or empty text has none.
    """
    names = ["n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in batch.column(1).to_pylist():
            spans = find_secrets(text or "", level)
            counts = [sum(k == kind for k, _, _ in spans) for kind in (*KINDS, "random")]
            base, every = (",".join("%s:%d:%d" % s for s in spans if s[0] in kinds) for kinds in (KINDS, (*KINDS, "random")))
            rows.append((*counts, hashlib.sha256(base.encode()).hexdigest(), every))
        return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], [id_column, *names])

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, {', '.join(n + ' long' for n in names[:4])}, base_sha256 string, spans string"
    return per_slice(docs.select(id_column, text_column), text_column, schema, work, SLICE)


def remove_secrets(
    docs: DataFrame, text_column: str = "text", length_column: str | None = "n_chars", level: float = 1e-4
) -> DataFrame:
    """All documents and columns, with secrets masked in the text and the length column brought up to date."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        place = batch.schema.get_field_index(text_column)
        old = batch.column(place).to_pylist()
        new = [mask_secrets(x, level) for x in old]
        batch = batch.set_column(place, batch.schema.field(place), pa.array(new, batch.schema.field(place).type))
        if length_column in batch.schema.names:
            place = batch.schema.get_field_index(length_column)
            kept = batch.column(place).to_pylist()
            sizes = [n if a == b else len(b) for n, a, b in zip(kept, old, new)]
            batch = batch.set_column(place, batch.schema.field(place), pa.array(sizes, batch.schema.field(place).type))
        return batch

    return per_slice(docs, text_column, T.StructType(docs.schema.fields), work, SLICE)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of the folder."""
    return scan_secrets(read_table(spark, folder, "documents"), "doc_id", "text")
