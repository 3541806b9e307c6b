"""Byte-level BPE vocabularies: reading the file, and cutting texts into independent units."""

from __future__ import annotations

import json
import re
from itertools import accumulate

import numpy as np

#: The split pattern of byte-level BPE, with white space as Unicode defines it.
PRE_TOKEN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_TWO_SPACES = re.compile(r"\s\s")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
NO_RANK = np.int64(1 << 40)


def units(text: str) -> list[str]:
    """Cut a text before each space that stands alone between two words.

    The split pattern never joins characters across such a place, so the tokens of a
    text are those of its units, and a unit needs tokenizing only once.
    """
    first, *rest = _LONE_SPACE.split(text) if _TWO_SPACES.search(text) else text.split(" ")
    return [first, *[" " + unit for unit in rest]]


def special_tokens(tokenizer_json: str) -> dict[str, int]:
    return {token["content"]: token["id"] for token in json.loads(tokenizer_json)["added_tokens"]}


def special_pattern(tokenizer_json: str) -> re.Pattern[str] | None:
    """Finds the special strings of a vocabulary in a text; each is one token there."""
    found = sorted(special_tokens(tokenizer_json), key=len, reverse=True)
    return re.compile("(" + "|".join(map(re.escape, found)) + ")") if found else None


def byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabulary file."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = accumulate((byte not in shown for byte in range(256)), initial=0)
    return [chr(byte if byte in shown else 256 + k) for byte, k in zip(range(256), hidden, strict=False)]


def merges(tokenizer_json: str) -> list[list[str]]:
    """The pairs of symbols that merge, the first to merge first."""
    return [m.split(" ") if isinstance(m, str) else m for m in json.loads(tokenizer_json)["model"]["merges"]]


class MergeTable:
    """The merges of a vocabulary as sorted arrays: pair of symbols -> rank -> joined symbol."""

    def __init__(self, tokenizer_json: str) -> None:
        model = json.loads(tokenizer_json)["model"]
        ids = model["vocab"]
        pairs = merges(tokenizer_json)
        self.of_byte = np.array([ids[c] for c in byte_letters()], np.int64)
        self.base = np.int64(max(ids.values()) + 1)
        keys = np.array([ids[a] * int(self.base) + ids[b] for a, b in pairs], np.int64)
        self._ranks = np.argsort(keys, kind="stable")
        self._keys = keys[self._ranks]
        self.joined = np.array([ids[a + b] for a, b in pairs], np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours, NO_RANK where they never merge."""
        keys = left * self.base + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], NO_RANK)

    def count_symbols(self, sequences: list[bytes]) -> np.ndarray:
        """How many symbols each byte sequence has once no pair can merge.

        All sequences lie end to end in one array.  In every round each one merges its
        lowest-ranked pair wherever it occurs, from the left, and finished ones leave.
        """
        result = np.zeros(len(sequences), np.int64)
        length = np.array([len(s) for s in sequences], np.int64)
        owner = np.flatnonzero(length)
        length = length[owner]
        symbol = self.of_byte[np.frombuffer(b"".join(sequences), np.uint8)]
        rank = np.full(len(symbol), NO_RANK)
        if len(symbol) > 1:
            rank[:-1] = self.ranks(symbol[:-1], symbol[1:])
        rank[np.cumsum(length) - 1] = NO_RANK
        while len(owner):
            lowest = np.minimum.reduceat(rank, np.cumsum(length) - length)
            done = lowest == NO_RANK
            if done.any():
                result[owner[done]] = length[done]
                stay = np.repeat(~done, length)
                symbol, rank = symbol[stay], rank[stay]
                owner, length, lowest = owner[~done], length[~done], lowest[~done]
                if not len(owner):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, length))
            run_start = np.r_[True, np.diff(at) != 1]
            begun = np.maximum.accumulate(np.where(run_start, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - begun) % 2 == 0]
            ends = np.cumsum(length) - 1
            is_end = np.zeros(len(symbol), bool)
            is_end[ends] = True
            symbol[at] = self.joined[rank[at]]
            last = is_end[at + 1]
            is_end[at[last]] = True
            length -= np.bincount(np.searchsorted(ends, at), minlength=len(length))
            stay = np.ones(len(symbol), bool)
            stay[at + 1] = False
            at = np.cumsum(stay)[at] - 1
            symbol, rank, is_end = symbol[stay], rank[stay], is_end[stay]
            changed = np.zeros(len(symbol), bool)
            changed[at] = True
            changed[at[at > 0] - 1] = True
            touched = np.flatnonzero(changed)
            inner = touched[~is_end[touched]]
            rank[touched] = NO_RANK
            rank[inner] = self.ranks(symbol[inner], symbol[inner + 1])
        return result
