"""Word-by-word encoding with public vocabularies, remembered within a Python worker."""

from __future__ import annotations

import functools
import itertools
import os

import numpy as np


# Spark already runs a worker on every core.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


# Workers outlive a stage, and so does what they remember.
WORDS_KEPT = 150_000


class Ragged:
    """Integer sequences of differing length, end to end in one array."""

    def __init__(self, flat: np.ndarray, sizes: np.ndarray):
        self.flat, self.sizes = flat, sizes
        self.starts = np.cumsum(sizes) - sizes

    def take(self, rows: np.ndarray) -> Ragged:
        """The sequences at ``rows``, in that order."""
        sizes = self.sizes[rows]
        shift = self.starts[rows] - (np.cumsum(sizes) - sizes)
        return Ragged(self.flat[np.repeat(shift, sizes) + np.arange(sizes.sum())], sizes)


def ragged(lists: list[list[int]]) -> Ragged:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return Ragged(np.fromiter(itertools.chain.from_iterable(lists), np.int32, sizes.sum()), sizes)


def number_words(texts_words: list[list[str]]) -> tuple[list[str], np.ndarray]:
    """The distinct words of all texts, and each word's place among them, text after text."""
    numbers = dict.fromkeys(itertools.chain.from_iterable(texts_words))
    distinct = list(numbers)
    numbers.update(zip(distinct, range(len(distinct))))
    places = map(numbers.__getitem__, itertools.chain.from_iterable(texts_words))
    return distinct, np.fromiter(places, np.int64, sum(map(len, texts_words)))


class WordIds(dict):
    """Token ids of words, encoded when first seen; the dict gives each word's number.

    Vocabularies split text at white space before they merge pieces, so a
    text's ids are those of its words in turn. When the memory holds ``limit``
    words, those met in a single call are forgotten, and at least half of all;
    that changes speed only.
    """

    def __init__(self, encode, limit: int = 400_000):
        self.encode, self.limit = encode, limit
        self.fresh, self.table = [], Ragged(np.zeros(0, np.int32), np.zeros(0, np.int64))
        self.calls = np.zeros(0, np.int32)  # in which each word was met, halved when others are forgotten

    def forget(self) -> None:
        least = 2
        while np.count_nonzero(self.calls >= least) > self.limit // 2:
            least += 1
        kept = self.calls >= least
        words = list(itertools.compress(self, kept))
        self.clear()
        self.update(zip(words, range(len(words))))
        self.table, self.calls = self.table.take(np.flatnonzero(kept)), self.calls[kept] // 2

    def __missing__(self, word: str) -> int:
        self.fresh.append(word)
        number = self[word] = len(self)
        return number

    def number(self, texts_words: list[list[str]]) -> np.ndarray:
        """The number of every word, text after text; ``table`` then has the ids of all of them."""
        if len(self) > self.limit:
            self.forget()
        words = itertools.chain.from_iterable(texts_words)
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, sum(map(len, texts_words)))
        ids = self.encode(self.fresh)
        self.fresh = []
        self.table = Ragged(np.append(self.table.flat, ids.flat), np.append(self.table.sizes, ids.sizes))
        met = np.zeros(len(self), np.int32)
        met[numbers] = 1
        met[: len(self.calls)] += self.calls
        self.calls = met
        return numbers


class SpacedWords:
    """Ids of words that follow a space, by a tokenizers model.

    Many words go into one call. In byte-level vocabularies each of them then
    begins at a piece that starts with a space; where that does not give one
    beginning for each word, every word is encoded by itself.
    """

    GROUP = 64

    def __init__(self, model):
        self.model = model
        pieces = map(model.id_to_token, range(model.get_vocab_size()))
        self.opens = np.array([(x or "").startswith("Ġ") for x in pieces])  # how byte-level pieces write a space

    def lists(self, texts: list[str]) -> Ragged:
        return ragged([x.ids for x in self.model.encode_batch_fast(texts, add_special_tokens=False)])

    def encode(self, words: list[str]) -> Ragged:
        plain = np.fromiter((w != "" and " " not in w and w == w.strip() for w in words), bool, len(words))
        joined = [words[i] for i in np.flatnonzero(plain)]
        groups = [" " + " ".join(joined[i : i + self.GROUP]) for i in range(0, len(joined), self.GROUP)]
        flat = self.lists(groups).flat
        starts = np.flatnonzero(self.opens[flat])
        if len(starts) != len(joined):
            return self.lists([" " + w for w in words])
        others = self.lists([" " + words[i] for i in np.flatnonzero(~plain)])
        both = Ragged(np.append(flat, others.flat), np.append(np.diff(starts, append=len(flat)), others.sizes))
        return both.take(np.argsort(np.argsort(~plain, kind="stable")))


class Vocabulary:
    """One vocabulary file: a sentencepiece ``.model`` or a tokenizers ``.json``."""

    def __init__(self, path: str):
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_file=path)
            size = model.get_piece_size()
            self.fallback = np.array([model.is_byte(i) for i in range(size)])
            encode = lambda words: ragged(model.encode(words, num_threads=1))
        else:
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            size = model.get_vocab_size()
            # A byte-level piece that is no whole character decodes to U+FFFD.
            self.fallback = np.array(["�" in x for x in model.decode_batch([[i] for i in range(size)])])
            encode = SpacedWords(model).encode
        self.words = WordIds(encode, WORDS_KEPT)


@functools.lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, loaded once per worker."""
    return Vocabulary(path)
