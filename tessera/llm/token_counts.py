"""Token counts of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from tessera.llm.bpe import PRE_TOKEN, MergeTable, special_pattern, units
from tessera.session import ship_package

_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
#: Units whose counts a task remembers, so that its memory doesn't grow with the corpus.
REMEMBERED = 400_000


class TokenCounter:
    """Counts tokens without forming them: each new unit is merged once, many at a time."""

    def __init__(self, tokenizer_json: str) -> None:
        self._merges = MergeTable(tokenizer_json)
        self._special = special_pattern(tokenizer_json)
        self._split = regex.compile(PRE_TOKEN).findall
        self._known: dict[str, int] = {}
        self._pieces: dict[str, int] = {}

    def _learn(self, new: list[str]) -> None:
        pieces = [self._split(unit) for unit in new]
        distinct = list(set(chain.from_iterable(pieces)) - self._pieces.keys())
        counts = self._merges.count_symbols([p.encode() for p in distinct])
        self._pieces.update(zip(distinct, counts.tolist(), strict=True))
        count_of = self._pieces.__getitem__
        self._known.update((unit, sum(map(count_of, cut))) for unit, cut in zip(new, pieces, strict=True))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special string inside a text is one token."""
        sections = [self._special.split(t) if self._special and self._special.search(t) else [t] for t in texts]
        cut = [list(chain.from_iterable(units(s) for s in parts[::2])) for parts in sections]
        for known in (self._known, self._pieces):
            if len(known) > REMEMBERED:
                known.clear()
        new = set().union(*cut) - self._known.keys()
        if new:
            self._learn(list(new))
        return [sum(map(self._known.__getitem__, c)) + len(p) // 2 for c, p in zip(cut, sections, strict=True)]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its UTF-8 bytes and tokens.

    ``tokenizer_file`` is the JSON of a byte-level BPE vocabulary; no begin or end
    tokens are added and nothing is cut off.  Null and empty texts have no bytes and
    no tokens.  Repeated rows and null ids come back as they are; other columns are
    not read.  ``over_limit`` says whether a text has more than ``limit`` tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(vocabulary.value)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            n_tokens = np.array([n for k in range(0, len(texts), 500) for n in counter.count(texts[k : k + 500])], np.int64)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": np.array([len(t.encode()) for t in texts], np.int64),
                    "n_tokens": n_tokens,
                    "over_limit": n_tokens > limit,
                }
            )

    return docs.select(docs["doc_id"].cast("long"), "text").mapInPandas(count, _SCHEMA)
