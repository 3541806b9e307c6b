"""Finding benchmark passages in documents by greedy string tiling."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package

#: Characters of benchmark text that one pass over the documents looks for.
BLOCK = 8_000_000
#: Scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_WORD = re.compile(r"[^\W_]+")
_WORD_OR_SIGN = re.compile(rf"[^\W_{_UNSPACED}]+|(?=[^\W_])[{_UNSPACED}]")
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LEAKS = "array<struct<item_id: long, coverage: double, matched_words: long, tiles: long>>"


def words_of(text: str) -> list[str]:
    """Letters and digits in lower case; marks and spacing don't count.

    In scripts without spaces each character is a word.
    """
    return (_WORD if text.isascii() else _WORD_OR_SIGN).findall(text.lower())


def _spans(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in all ranges from ``first`` to before ``last``, and how many each range has."""
    count = last - first
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum()), count


class Passages:
    """The items of one block, with every run of ``tile`` words as a seed; shorter items are one seed each."""

    def __init__(self, items: list[tuple[int, str]], tile: int, percent: int) -> None:
        self._tile, self._percent = tile, percent
        texts = [words_of(text) for _, text in items]
        self._number = {w: k for k, w in enumerate(sorted(set().union(*texts)), start=1)}
        self._ids = [item_id for item_id, _ in items]
        self._lengths = np.array([len(t) for t in texts], np.int64)
        seeds = [self._runs(self._numbers(t), tile) for t in texts]
        hashes = np.concatenate([h for h, _ in seeds]) if seeds else np.empty(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self._hash = hashes[order]
        self._item = np.repeat(np.arange(len(items)), [len(at) for _, at in seeds])[order]
        self._at = np.concatenate([at for _, at in seeds])[order] if seeds else np.empty(0, np.int64)
        self._short = {}
        for size in range(1, tile):
            if len(own := np.flatnonzero(self._lengths == size)):
                self._short[size] = own, np.concatenate([self._runs(self._numbers(texts[k]), size)[0] for k in own])

    def _numbers(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self._number.get, words, repeat(0)), np.uint64, len(words))

    def _runs(self, numbers: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each run of ``size`` words that the block knows, and where it starts."""
        n = len(numbers) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        known = np.cumsum(np.r_[0, numbers != 0])
        at = np.flatnonzero(known[size:] - known[:n] == size)
        value = np.zeros(len(at), np.uint64)
        for k in range(size):
            value = value * _ODD + numbers[at + k]
        return value, at

    def leaks(self, text: str) -> list[tuple[int, float, int, int]]:
        """The items that the text covers: id, share of words, words and tiles."""
        numbers = self._numbers(words_of(text))
        found = []
        for size, (items, hashes) in self._short.items():
            held = items[np.isin(hashes, self._runs(numbers, size)[0])]
            found += [(self._ids[k], 1.0, size, 1) for k in held.tolist()]
        value, at = self._runs(numbers, self._tile)
        by_value = np.argsort(value, kind="stable")
        value, at = value[by_value], at[by_value]
        seed = self._seeds_within_reach(value)
        first = np.searchsorted(value, self._hash[seed])
        places, times = _spans(first, np.searchsorted(value, self._hash[seed], side="right"))
        item, here, there = np.repeat(self._item[seed], times), np.repeat(self._at[seed], times), at[places]
        ends = np.flatnonzero(np.diff(item, append=-1)) + 1
        for begin, end in zip([0, *ends[:-1]], ends, strict=False):
            k = int(item[begin])
            words, tiles = self._tiling(here[begin:end], there[begin:end])
            if 100 * words >= self._percent * self._lengths[k]:
                found.append((self._ids[k], words / int(self._lengths[k]), words, tiles))
        return found

    def _seeds_within_reach(self, value: np.ndarray) -> np.ndarray:
        """Seeds that a text has (sorted hashes), by item, of items that they cover well enough.

        No tiling can exceed the words of an item that lie in any seed.  Many items may share
        some seeds, such as an opening, so all of them are measured at once.
        """
        value = np.unique(value)
        seed, _ = _spans(np.searchsorted(self._hash, value), np.searchsorted(self._hash, value, side="right"))
        if not len(seed):
            return seed
        seed = seed[np.lexsort((self._at[seed], self._item[seed]))]
        item, here = self._item[seed], self._at[seed]
        last = np.diff(item, append=-1) != 0
        fresh = np.where(last, self._tile, np.minimum(np.diff(here, append=0), self._tile))
        begins = np.flatnonzero(np.r_[True, last[:-1]])
        near = 100 * np.add.reduceat(fresh, begins) >= self._percent * self._lengths[item[begins]]
        return seed[np.repeat(near, np.diff(begins, append=len(seed)))]

    def _tiling(self, here: np.ndarray, there: np.ndarray) -> tuple[int, int]:
        """Mark the longest common run, again and again, each word once on either side."""
        words = tiles = 0
        order = np.lexsort((here, there - here))
        here, there = here[order], there[order]
        while len(here):
            starts = np.flatnonzero(np.r_[True, (np.diff(here) != 1) | (np.diff(there) != 1)])
            lengths = np.diff(starts, append=len(here))
            best = int(lengths.argmax())
            a, b = here[starts[best]], there[starts[best]]
            size = int(lengths[best]) + self._tile - 1
            words, tiles = words + size, tiles + 1
            free = ((here + self._tile <= a) | (here >= a + size)) & ((there + self._tile <= b) | (there >= b + size))
            here, there = here[free], there[free]
        return words, tiles


def _finder(items: Broadcast[list[tuple[int, str]]], tile: int, percent: int) -> Callable[[Column], Column]:
    @F.pandas_udf(_LEAKS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        passages = Passages(items.value, tile, percent)
        for texts in batches:
            yield pd.Series([passages.leaks(text) for text in texts.fillna("")], dtype=object)

    return find


def _passes(docs: DataFrame, benchmark: DataFrame, tile: int, percent: int) -> Iterator[Column]:
    """For each block of the benchmark, the leaks of ``docs.text``."""
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(benchmark["item_id"].cast("long"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK + 1
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield _finder(spark.sparkContext.broadcast([tuple(row) for row in own.collect()]), tile, percent)(docs["text"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, tile: int = 5, percent: int = 80) -> DataFrame:
    """One row per document and benchmark item that it holds, in whatever order its parts stand.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``.  Runs of
    at least ``tile`` common words are marked, the longest first, and an item counts as
    leaked when they cover ``percent`` of its words: ``coverage``, ``matched_words``, ``tiles``.
    An item of fewer than ``tile`` words is leaked where all of it stands in one run, so an
    item of one word is found in every document that has the word.  In scripts without
    spaces each character counts as a word.

    The benchmark is taken in blocks of ``BLOCK`` characters, each sent to all tasks for
    one pass over the documents, so that its size is bounded by disk alone.  Null and
    empty texts, and items without words, give no rows.  Repeated documents each give
    their rows; repeated items count once.
    """
    found = [
        docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.inline(leaks))
        for leaks in _passes(docs, benchmark, tile, percent)
    ]
    return reduce(DataFrame.unionByName, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame, tile: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no benchmark item (see ``find_leaks``)."""
    for leaks in _passes(docs, benchmark, tile, percent):
        docs = docs.where(F.size(leaks) == 0)
    return docs
