"""Quality rules from tokeniser fertility.

Text that a vocabulary was made for takes few tokens per character. Encoded
data, broken encodings and machine noise take many, fall back to single bytes,
or repeat a few tokens. Each document is measured with public vocabularies and
compared with the bands of its main script.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revlens.llm.text import WORD, mix, per_slice, read_table, tokenizer_file
from revlens.llm.vocabulary import vocabulary

VOCABULARIES = ("piece_bpe_32k.model",)
SYMBOLS = "#*$%&|<>"
SLICE = 2_000_000  # text bytes split into words together


@dataclass(frozen=True)
class Band:
    """Accepted range of the measures for one script."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy_share: float


# Bands lie between clean text (messages and short sentences in 50 languages) and noise
# (random letters of the script, bytes read in a wrong encoding), as measured
# with the default vocabulary. It spells Telugu, Malayalam, Gujarati and Sinhala
# largely in bytes, so they have a band of their own; alphabets that it spells
# in nothing but bytes are ``other``, where noise measures the same as text. Text
# without letters is never kept. Entropy is a share of the most that the
# document's token count allows.
BANDS = {
    "latin": Band(1.3, 9.0, 0.15, 0.3),
    "greek": Band(0.6, 6.0, 0.4, 0.3),
    "cyrillic": Band(1.15, 6.0, 0.4, 0.3),
    "semitic": Band(0.6, 6.0, 0.5, 0.3),
    "caucasian": Band(0.6, 6.0, 0.4, 0.3),
    "indic": Band(0.52, 6.0, 0.62, 0.25),
    "indic_bytes": Band(0.33, 6.0, 0.85, 0.25),
    "east_asian": Band(0.42, 4.0, 0.5, 0.25),
    "other": Band(0.2, 9.0, 1.0, 0.25),
    "none": Band(float("inf"), float("inf"), 0.0, 1.0),
}
SCRIPTS = tuple(BANDS)
# First and last code point of the blocks that hold each script's letters.
SCRIPT_BLOCKS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "semitic": [(0x590, 0x77F), (0x8A0, 0x8FF)],
    "caucasian": [(0x530, 0x58F), (0x10A0, 0x10FF)],
    "indic": [
        (0x900, 0x9FF), (0xB80, 0xBFF), (0xC80, 0xCFF), (0xE00, 0xE7F), (0xF00, 0xFFF), (0x1000, 0x109F), (0x1780, 0x17FF)
    ],
    "indic_bytes": [(0xA80, 0xAFF), (0xC00, 0xC7F), (0xD00, 0xDFF)],
    "east_asian": [
        (0x1100, 0x11FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xAC00, 0xD7AF), (0xFF66, 0xFFDC), (0x20000, 0x323AF)
    ],
}
NO_SCRIPT = SCRIPTS.index("none")
# The last entry stands for all code points from there on, which are no letters.
SCRIPT_OF = np.array([SCRIPTS.index("other") if chr(c).isalpha() else NO_SCRIPT for c in range(0x323B1)], np.uint8)
for _name, _blocks in SCRIPT_BLOCKS.items():
    for _first, _last in _blocks:
        SCRIPT_OF[_first : _last + 1] = SCRIPTS.index(_name)

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, script string, chars_per_token double, byte_share double, token_entropy double"
)


def main_script(text: str) -> str:
    """The script of most letters in the text; ``none`` without letters."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.bincount(SCRIPT_OF[np.minimum(points, len(SCRIPT_OF) - 1)], minlength=NO_SCRIPT + 1)[:NO_SCRIPT]
    return SCRIPTS[int(counts.argmax())] if counts.any() else "none"


def repeated_window_words(codes: np.ndarray, width: int = 5) -> int:
    """How many words lie in a window of ``width`` words that occurs twice or more."""
    if len(codes) <= width:
        return 0
    n = len(codes) - width + 1
    windows = np.zeros(n, np.uint64)
    for step in range(width):
        windows = mix(windows + codes[step : step + n].astype(np.uint64) + np.uint64(1))
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    covered = np.zeros(len(codes), bool)
    found = np.flatnonzero(np.isin(windows, twice))
    for step in range(width):
        covered[found + step] = True
    return int(covered.sum())


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = text.split("\n")
    seen = set(lines)
    if len(seen) == len(lines):
        return 0
    # Only lines without a word are left out of the count.
    blank = sum(not WORD.search(x) for x in lines)
    return len(lines) - blank - sum(bool(WORD.search(x)) for x in seen)


def entropy(ids: np.ndarray) -> float:
    """Bits per token of the token distribution."""
    counts = np.bincount(ids)
    shares = counts[counts > 0] / len(ids)
    return float(-(shares * np.log2(shares)).sum())


def judge(texts: list[str | None], paths: list[str], bands: dict[str, Band]) -> list[tuple]:
    """The values of ``MEASURES`` for each text."""
    split = [WORD.findall(x or "") for x in texts]
    ends, encoded = np.cumsum([0, *map(len, split)]), []
    for v in map(vocabulary, paths):
        codes = v.words.number(split)
        ids = v.words.table.take(codes)
        encoded.append((ids.flat, np.concatenate(([0], np.cumsum(ids.sizes)))[ends], v.fallback))
    rows = []
    for i, text in enumerate(texts):
        text, own = text or "", codes[ends[i] : ends[i + 1]]
        n, chars, repeated = len(own), sum(map(len, split[i])), repeated_window_words(own)
        base_failed = n < 10 or 100 * repeated > 20 * n
        script, n_tokens, n_bytes, bits, room = main_script(text), 0, 0, 0.0, 0.0
        for flat, bounds, fallback in encoded if n else []:
            ids = flat[bounds[i] : bounds[i + 1]]
            n_tokens += len(ids)
            n_bytes += int(fallback[ids].sum())
            bits += entropy(ids) / len(paths)
            room += float(np.log2(len(ids))) / len(paths)
        fertility = chars * len(paths) / n_tokens if n_tokens else 0.0
        byte_share = n_bytes / n_tokens if n_tokens else 0.0
        band = bands[script]
        fits = (
            band.min_chars_per_token <= fertility <= band.max_chars_per_token
            and byte_share <= band.max_byte_share
            and bits >= band.min_entropy_share * room
        )
        symbols = sum(map(text.count, SYMBOLS))
        kept = bool(not base_failed and fits)
        rows.append(
            (n, chars, symbols, duplicate_lines(text), repeated, base_failed, kept, script, fertility, byte_share, bits)
        )
    return rows


def _paths(paths: list[str] | None) -> list[str]:
    return paths or [tokenizer_file(x) for x in VOCABULARIES]


def measure_quality(
    docs: DataFrame, id_column: str, text_column: str, paths: list[str] | None = None, bands: dict[str, Band] = BANDS
) -> DataFrame:
    """The id and the measures and verdict of every document, in one pass without a shuffle.

    Figures average over the vocabularies. A NULL or blank text has no words
    and fails the base rules; repeated rows give repeated results; other
    columns are not read.
    """
    paths = _paths(paths)
    names = [x.split()[0] for x in MEASURES.split(", ")]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = zip(*judge(batch.column(1).to_pylist(), paths, bands))
        return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], [id_column, *names])

    kind = docs.schema[id_column].dataType.simpleString()
    return per_slice(docs.select(id_column, text_column), text_column, f"`{id_column}` {kind}, {MEASURES}", work, SLICE)


def filter_quality(
    docs: DataFrame, text_column: str = "text", paths: list[str] | None = None, bands: dict[str, Band] = BANDS
) -> DataFrame:
    """The documents that pass, with all their columns."""
    paths, kept = _paths(paths), [x.split()[0] for x in MEASURES.split(", ")].index("kept")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = judge(batch.column(batch.schema.get_field_index(text_column)).to_pylist(), paths, bands)
        return batch.filter(pa.array([r[kept] for r in rows]))

    return per_slice(docs, text_column, T.StructType(docs.schema.fields), work, SLICE)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document in the folder."""
    return measure_quality(read_table(spark, folder, "documents"), "doc_id", "text")
