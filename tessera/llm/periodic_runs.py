"""Finding and collapsing passages that repeat a few words over and over.

A run is a stretch of words with period q (words q apart are equal) that no neighbouring
word extends.  Its first two periods start a maximal pair: two suffixes of the text that
differ in the word on their left, q apart, with all but q words of the run in common.
Every maximal pair that is close enough for its common length is such a start, so the
runs are read off the pairs and nothing needs to be extended.

The pairs come from the tree of LCP intervals over the sorted suffixes, walked from the
leaves up: each node keeps its positions in lists by the word on their left, and joining
two children compares only lists of different words, within the distance that counts.
Suffixes are sorted for many texts at once by doubling, and those without a near enough
partner of another left word leave before the tree is built.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.session import ship_package

#: Words whose suffixes are sorted together; a longer text is sorted by itself.
WORDS_AT_ONCE = 1 << 19
_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


class Suffixes:
    """The suffixes of several texts that share their first words with another one of their text.

    ``order`` holds their positions in sorted order and ``common`` the words that each
    has in common with the one before it, 0 at the first.
    """

    def __init__(self, owner: np.ndarray, code: np.ndarray, least: int) -> None:
        size = len(code)
        self._ranks = [np.r_[owner * (int(code.max(initial=0)) + 1) + code, -1]]
        rank = np.zeros(size + 1, np.int64)
        rank[-1] = -1
        alive = np.arange(size)
        self.order = alive
        step = 1
        while len(alive):
            after = alive + step
            inside = after < size
            inside[inside] = owner[after[inside]] == owner[alive[inside]]
            if step == 1:
                following = np.where(inside, code[np.where(inside, after, 0)] + 1, 0)
                key = self._ranks[0][alive] * (int(code.max()) + 2) + following
                group = np.zeros(size, np.int64)
            else:
                group = rank[alive]
                key = group * (size + 1) + np.where(inside, rank[np.where(inside, after, 0)] + 1, 0)
            by_key = np.argsort(key, kind="stable")
            alive, key, group = alive[by_key], key[by_key], group[by_key]
            new_key = np.r_[True, key[1:] != key[:-1]]
            at = np.arange(len(alive))
            first = np.maximum.accumulate(np.where(new_key, at, 0))
            first_of_group = np.maximum.accumulate(np.where(np.r_[True, group[1:] != group[:-1]], at, 0))
            rank[alive] = group + first - first_of_group
            self._ranks.append(rank.copy())
            shared = ~(new_key & np.r_[new_key[1:], True])
            alive = alive[shared]
            step *= 2
            if step <= least:
                self.order = alive
        self.order = self.order[np.argsort(rank[self.order])]
        self.common = np.r_[0, self._in_common(self.order[:-1], self.order[1:])] if len(self.order) else self.order

    def _in_common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words in common from positions ``a`` and ``b`` on."""
        total = np.zeros(len(a), np.int64)
        for level in range(len(self._ranks) - 1, -1, -1):
            rank = self._ranks[level]
            total += (rank[a + total] == rank[b + total]).astype(np.int64) << level
        return total


def _with_near_partner(order: np.ndarray, common: np.ndarray, left: np.ndarray, least: int, ratio: int) -> np.ndarray:
    """Which suffixes can be in a pair: one of another left word is near for the longest common part."""
    longest = np.maximum(common, np.r_[common[1:], 0])
    by_place = np.lexsort((order, np.cumsum(common < least)))
    group, place, word = np.cumsum(common < least)[by_place], order[by_place], left[order][by_place]
    at = np.arange(len(order))
    new = np.r_[True, (group[1:] != group[:-1]) | (word[1:] != word[:-1])]
    before = np.maximum.accumulate(np.where(new, at, 0)) - 1
    ends = np.r_[new[1:], True]
    after = np.minimum.accumulate(np.where(ends, at, len(order))[::-1])[::-1] + 1
    far = np.iinfo(np.int64).max // ratio
    distance = np.full(len(order), far)
    for other in (before, after):
        inside = (other >= 0) & (other < len(order))
        near = inside & (group[np.where(inside, other, 0)] == group)
        distance[near] = np.minimum(distance[near], np.abs(place[other[near]] - place[near]))
    found = np.zeros(len(order), bool)
    found[by_place] = ratio * distance <= longest[by_place]
    return found


class _Node:
    """The positions under an LCP interval, in sorted lists by the word on their left."""

    __slots__ = ("by_left", "size")

    def __init__(self, position: int, left: int) -> None:
        self.by_left = {left: [position]}
        self.size = 1

    def take(self, other: _Node) -> None:
        for left, places in other.by_left.items():
            own = self.by_left.setdefault(left, [])
            for place in places:
                insort(own, place)
        self.size += other.size


def maximal_pairs(order: list[int], common: list[int], left: list[int], least: int, ratio: int) -> Iterator[tuple[int, int, int]]:
    """``(position, distance, words in common)`` of all maximal pairs at least ``ratio`` times as long as far apart."""
    waiting: list[tuple[int, _Node]] = []
    node = None
    for position, shared, word in zip([*order, 0], [*common, 0], [*left, 0], strict=True):
        while waiting and waiting[-1][0] >= shared:
            length, other = waiting.pop()
            small, large = sorted((node, other), key=lambda n: n.size)
            reach = length // ratio
            for left_word, places in small.by_left.items():
                for other_word, others in large.by_left.items():
                    if other_word == left_word:
                        continue
                    for place in places:
                        for k in range(bisect_left(others, place - reach), len(others)):
                            if others[k] > place + reach:
                                break
                            yield min(place, others[k]), abs(place - others[k]), length
            large.take(small)
            node = large
        if node is not None and shared >= least:
            waiting.append((shared, node))
        node = _Node(position, word)


def runs_of(texts: list[list[bytes]], times: int, words: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text as ``(start, length, period)``, by start and then period."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    lengths = np.array([len(t) for t in texts], np.int64)
    if not lengths.sum():
        return found
    code = pa.array([word for t in texts for word in t], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), lengths)
    begins = np.cumsum(lengths) - lengths
    ratio = times - 1
    least = min(max(words - period, ratio * period) for period in range(1, words + 1))
    suffixes = Suffixes(owner, code, least)
    order, common = suffixes.order, suffixes.common
    if not len(order):
        return found
    left = np.r_[-1, code[:-1]]
    left[begins[lengths > 0]] = -1
    stay = np.flatnonzero(_with_near_partner(order, common, left, least, ratio))
    if not len(stay):
        return found
    common = np.r_[0, np.minimum.reduceat(common[: stay[-1] + 1], stay[:-1] + 1)] if len(stay) > 1 else np.zeros(1, np.int64)
    order = order[stay]
    shortest: defaultdict[tuple[int, int], int] = defaultdict(lambda: 1 << 62)
    for start, period, shared in maximal_pairs(order.tolist(), common.tolist(), left[order].tolist(), least, ratio):
        if shared + period >= words:
            stretch = (start, shared + period)
            shortest[stretch] = min(shortest[stretch], period)
    for start, period, length in sorted((start, period, length) for (start, length), period in shortest.items()):
        text = int(owner[start])
        found[text].append((start - int(begins[text]), length, period))
    return found


def _collapsed(text: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words without what follows the first period of a run."""
    if runs:
        change = np.zeros(len(text) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        text = [text[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(text).decode()


def collapse_runs(docs: DataFrame, times: int = 4, words: int = 6) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its periodic runs, and the text without their repetitions.

    Words are what ASCII white space parts.  ``runs`` lists every stretch of words that
    repeats its first ``period`` words, the fewest that do, at least ``times`` times (two
    or more; the last time may be cut short beyond that), has ``words`` words or more and
    cannot be extended, by ``start`` and then ``period``; words are numbered from 0.
    ``text`` holds the words, parted by single spaces, without those that lie in any run
    after its first period.

    A null text has no words and comes back empty.  Repeated rows and null ids come back
    as they are; other columns are not read.  An empty table gives no rows.
    """
    if times < 2:
        raise ValueError("a run repeats its period at least twice")
    ship_package(docs.sparkSession)

    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text.encode().split() for text in batch["text"].fillna("")]
            runs: list[list[tuple[int, int, int]]] = []
            held = 0
            for k, text in enumerate(texts):
                if held and held + len(text) > WORDS_AT_ONCE:
                    runs += runs_of(texts[len(runs) : k], times, words)
                    held = 0
                held += len(text)
            runs += runs_of(texts[len(runs) :], times, words)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": [len(text) for text in texts],
                    "runs": [[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in runs],
                    "text": [_collapsed(text, own) for text, own in zip(texts, runs, strict=True)],
                }
            )

    return docs.select(docs["doc_id"].cast("long"), "text").mapInPandas(collapse, _SCHEMA)
