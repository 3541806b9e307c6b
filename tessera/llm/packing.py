"""Packing tokenized documents into fixed-length training sequences.

The pieces to pack are known by their lengths alone, so the search runs on small rows.
They are dealt to islands at random.  Each island breeds packings with a grouping
genetic algorithm: a crossover injects whole well-filled sequences of one parent into
the other, drops the sequences that hold the same pieces, and best-fits what that
displaces.  After each round the length patterns of exactly filled sequences migrate
to all islands, full sequences settle, and the pieces of the others are dealt anew.
"""

from __future__ import annotations

import json
import random
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.bpe import PRE_TOKEN, byte_letters, merges, special_tokens
from tessera.llm.storage import Steps
from tessera.session import ship_package

END_OF_DOCUMENT = 0
#: Pieces an island holds on average.
ISLAND = 2000
#: Tokens a sequence may lack and still settle, round by round; in the last round all settle.
SLACK = (0, 2, 8, None)
GENERATIONS = 12
PARENTS = 4
#: Patterns of exactly filled sequences that migrate after a round, the most frequent first.
ELITES = 2000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACES = _PIECES + ", sequence long, offset long, fill long"
#: Numbers an island has for its sequences.
_NUMBERS = 1 << 20


def token_ids(tokenizer_json: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids, as little-endian 32-bit numbers.

    Special strings inside a text are single tokens.  The vocabulary's merges must be
    in the order of its ids, as they are in every file that a byte-level trainer writes.
    A text that the fast encoder refuses, such as one with a million spaces in a row, goes
    to the library that the vocabulary file belongs to.
    """
    ids = json.loads(tokenizer_json)["model"]["vocab"]
    merged = [ids[a + b] for a, b in merges(tokenizer_json)]
    if merged != sorted(merged):
        raise ValueError("the merges of this vocabulary are not in the order of its ids")
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    special = special_tokens(tokenizer_json)
    ranks = {bytes(map(byte_of.__getitem__, token)): k for token, k in ids.items() if token not in special}
    encoding = tiktoken.Encoding("corpus", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens=special)
    library = Tokenizer.from_str(tokenizer_json)

    def ids_of(text: str) -> bytes:
        try:
            found = encoding.encode(text, allowed_special="all", disallowed_special=())
        except ValueError:
            found = library.encode(text, add_special_tokens=False).ids
        return np.array(found, "<u4").tobytes()

    return ids_of


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """The pieces of every document: its ids and the end mark, cut only where it exceeds ``capacity``."""
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = token_ids(vocabulary.value)
        for batch in batches:
            rows: list[tuple[object, int, int, int, int]] = []
            for doc_id, text in zip(batch["doc_id"], batch["text"].fillna(""), strict=True):
                ids = memoryview(ids_of(text) + END_OF_DOCUMENT.to_bytes(4, "little"))
                total = len(ids) // 4
                ends = range((total - 1) % capacity + 1, total + 1, capacity)
                for piece, end in enumerate(ends):
                    start = ends[piece - 1] if piece else 0
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInPandas(cut, _PIECES)


class Packing:
    """Sequences as lists of pieces, with those that have room found by their room."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.groups: dict[int, list[int]] = {}
        self.room: dict[int, int] = {}
        self._with_room: defaultdict[int, set[int]] = defaultdict(set)
        self._rooms = 0  # bit r is set when a sequence has room r
        self._next = 0

    def add(self, group: list[int], room: int) -> None:
        self.groups[self._next] = group
        self._place(self._next, room)
        self._next += 1

    def _place(self, k: int, room: int) -> None:
        self.room[k] = room
        self._with_room[room].add(k)
        self._rooms |= 1 << room

    def _lift(self, k: int) -> int:
        room = self.room.pop(k)
        self._with_room[room].discard(k)
        if not self._with_room[room]:
            self._rooms &= ~(1 << room)
        return room

    def remove(self, k: int) -> list[int]:
        self._lift(k)
        return self.groups.pop(k)

    def best_fit(self, pieces: list[int], lengths: list[int]) -> None:
        """Put each piece, longest first, where it leaves least room, or into a new sequence."""
        for piece in sorted(pieces, key=lengths.__getitem__, reverse=True):
            fitting = self._rooms >> lengths[piece]
            if fitting:
                room = (fitting & -fitting).bit_length() - 1 + lengths[piece]
                k = next(iter(self._with_room[room]))
                self._lift(k)
                self.groups[k].append(piece)
                self._place(k, room - lengths[piece])
            else:
                self.add([piece], self.capacity - lengths[piece])

    def fitness(self) -> float:
        """Mean squared fill: for equal numbers of sequences, fuller ones beside emptier ones win."""
        return sum((1 - room / self.capacity) ** 2 for room in self.room.values()) / len(self.room)

    def copy(self) -> Packing:
        twin = Packing(self.capacity)
        for k, group in self.groups.items():
            twin.add(group.copy(), self.room[k])
        return twin


def _settled_by(patterns: list[tuple[int, ...]], lengths: list[int], capacity: int) -> Packing:
    """A packing that starts from the migrant patterns this island can fill."""
    by_length: defaultdict[int, list[int]] = defaultdict(list)
    for piece, length in enumerate(lengths):
        by_length[length].append(piece)
    packing = Packing(capacity)
    for pattern in patterns:
        need = Counter(pattern)
        while all(len(by_length[length]) >= n for length, n in need.items()):
            packing.add([by_length[length].pop() for length in pattern], 0)
    packing.best_fit([piece for group in by_length.values() for piece in group], lengths)
    return packing


def _cross(parent: Packing, donor: Packing, lengths: list[int], rng: random.Random) -> Packing:
    child = parent.copy()
    home = {piece: k for k, group in child.groups.items() for piece in group}
    full = sorted(donor.groups, key=lambda k: (donor.room[k], rng.random()))
    injected = [k for k in full[: len(full) // 2] if rng.random() < 0.3]
    taken = {piece for k in injected for piece in donor.groups[k]}
    loosened = sorted(child.groups, key=child.room.__getitem__, reverse=True)[: len(full) // 10]
    emptied = {home[piece] for piece in taken} | set(loosened)
    displaced = [piece for k in sorted(emptied) for piece in child.remove(k) if piece not in taken]
    for k in injected:
        child.add(donor.groups[k].copy(), donor.room[k])
    child.best_fit(displaced, lengths)
    return child


def evolve(lengths: list[int], migrants: list[tuple[int, ...]], capacity: int, seed: int) -> Packing:
    """The best packing an island breeds; its first parent is best fit decreasing, so it's never worse than that."""
    rng = random.Random(seed)
    first = Packing(capacity)
    first.best_fit(list(range(len(lengths))), lengths)
    parents = [first, _settled_by(migrants, lengths, capacity)]
    least = -(-sum(lengths) // capacity)
    rank = lambda p: (-len(p.groups), p.fitness())
    for _ in range(GENERATIONS):
        if min(len(p.groups) for p in parents) == least:
            break
        a, b = rng.sample(parents, 2)
        parents = sorted([*parents, _cross(a, b, lengths, rng), _cross(b, a, lengths, rng)], key=rank)[-PARENTS:]
    return max(parents, key=rank)


def breed(loose: DataFrame, islands: int, migrants: list[tuple[int, ...]], capacity: int, seed: int) -> DataFrame:
    """Deal pieces to islands at random and place each where its island's best packing has it."""
    sent = loose.sparkSession.sparkContext.broadcast(migrants)

    def settle(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].tolist()
        best = evolve(lengths, sent.value, capacity, seed=int(key[0]))
        order = [piece for group in best.groups.values() for piece in group]
        sizes = [len(group) for group in best.groups.values()]
        sequence = np.repeat(np.arange(len(sizes)), sizes)
        placed = rows.iloc[order].reset_index(drop=True)
        before = placed.groupby(sequence)["length"].cumsum() - placed["length"]
        fill = placed.groupby(sequence)["length"].transform("sum")
        return placed.drop(columns="island").assign(sequence=key[0] * _NUMBERS + sequence, offset=before, fill=fill)

    dealt = loose.withColumn("island", F.floor(F.rand(seed) * islands).cast("long"))
    return dealt.groupBy("island").applyInPandas(settle, _PLACES)


def elites(placed: DataFrame, capacity: int) -> list[tuple[int, ...]]:
    """The most frequent length patterns of exactly filled sequences, at most ``ELITES``."""
    patterns = placed.where(F.col("fill") == capacity).groupBy("sequence").agg(F.sort_array(F.collect_list("length")).alias("pattern"))
    best = patterns.groupBy("pattern").count().orderBy(F.desc("count"), "pattern").limit(ELITES)
    return [tuple(row["pattern"]) for row in best.collect()]


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    A document is the token ids of its whole text, then ``END_OF_DOCUMENT``.  One that
    exceeds ``capacity`` is cut into full pieces behind a first piece with the rest.
    One row per piece: ``doc_id``, ``piece``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset`` (its place there, without gaps).

    Null and empty texts are one end mark.  Repeated rows and rows without an id are
    packed like any other, each on its own.  Other columns are not read.  An empty table
    gives no rows.
    """
    spark = docs.sparkSession
    steps = Steps(spark, "packing")
    pieces = steps.keep(token_pieces(docs, tokenizer_file, capacity))
    whole = F.col("length") == capacity
    placed = [
        pieces.where(whole).select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    ]
    loose = pieces.where(~whole)
    migrants: list[tuple[int, ...]] = []
    for round_no, slack in enumerate(SLACK):
        islands = max(1, round(loose.count() / ISLAND))
        bred = steps.keep(breed(loose, islands, migrants, capacity, seed=round_no))
        settles = F.lit(True) if slack is None else F.col("fill") >= capacity - slack
        number = -1 - (F.col("sequence") * len(SLACK) + round_no)
        placed.append(bred.where(settles).select(*pieces.columns, number.alias("sequence_id"), "offset"))
        if slack is not None:
            migrants = elites(bred, capacity)
            loose = bred.where(~settles).select(*pieces.columns)
    return reduce(DataFrame.unionByName, placed)
