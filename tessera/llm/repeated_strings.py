"""Removing every byte that lies in a 200-byte string found elsewhere in the corpus.

Sorting all suffixes, or merging sorted shards symbol by symbol, would move every byte of
the corpus some two hundred times.  Here the shared intervals are refined by content
instead.  Each 200-byte window names an anchor, the least hash among its 64-byte strings,
so equal windows name equal anchors.  Windows in a row with one anchor form a run.  Runs
whose anchor occurs once hold nothing repeated; anchors with one kind of run hold nothing
else.  Only where runs around an anchor differ, at the edges of repeated passages, are
single windows compared.  No step depends on chance but for 128-bit hashes of content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.near_dup import mixed
from tessera.llm.storage import Steps
from tessera.llm.touched import split_touched
from tessera.session import ship_package

ANCHOR = 64
#: Bytes that are hashed at a time; longer texts go in overlapping pieces.
PIECE = 1 << 20
_KEY = ["doc_id", "sign"]
_STEP = 0x9E3779B97F4A7C15
_PLACE = (1 << 22) - 1


class Hashes:
    """Hashes of any substring of a byte array, from running sums of a polynomial modulo 2^64."""

    _byte = np.random.default_rng(1).integers(0, 2**64, 256, dtype=np.uint64)
    _up = _down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        if len(Hashes._up) <= len(data):
            size = max(2 * PIECE, len(data)) + 1
            Hashes._up = np.cumprod(np.r_[np.uint64(1), np.full(size, _STEP, np.uint64)])
            Hashes._down = np.cumprod(np.r_[np.uint64(1), np.full(size, pow(_STEP, -1, 2**64), np.uint64)])
        self._sum = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._byte[data] * self._up[: len(data)], out=self._sum[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sum[end] - self._sum[start]) * self._down[start])

    def all(self, size: int) -> np.ndarray:
        """The hash of the string of ``size`` bytes at every position."""
        return mixed((self._sum[size:] - self._sum[:-size]) * self._down[: len(self._sum) - size])


def _least_places(values: np.ndarray, width: int) -> np.ndarray:
    """Where the least value (the first, if several) of each ``width`` neighbours is."""
    keyed = (values & ~np.uint64(_PLACE)) | np.arange(len(values), dtype=np.uint64)
    rows = np.full(-(-len(keyed) // width) * width, np.iinfo(np.uint64).max)
    rows[: len(keyed)] = keyed
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return (np.minimum(back[:count], ahead[width - 1 : width - 1 + count]) & np.uint64(_PLACE)).astype(np.int64)


def runs_of(texts: list[bytes], size: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first start, windows, anchor and kind.

    Runs are of one kind if their anchors stand at the same place in equal strings.
    """
    found: list[tuple[np.ndarray, ...]] = []
    group: list[tuple[int, int, bytes]] = []

    def finish() -> None:
        data = np.frombuffer(b"".join(piece for *_, piece in group), np.uint8)
        lengths = np.array([len(piece) for *_, piece in group])
        hashes = Hashes(data)
        anchors = hashes.all(ANCHOR)
        place = _least_places(anchors, size - ANCHOR + 1)
        owner = np.repeat(np.arange(len(group)), lengths)[: len(place)]
        start = np.flatnonzero(np.arange(len(place)) + size <= np.cumsum(lengths)[owner])
        place, owner = place[start], owner[start]
        new = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])])
        windows = np.diff(new, append=len(start))
        first, place, owner = start[new], place[new], owner[new]
        whole = hashes.of(first, first + windows - 1 + size)
        kind = mixed(whole * np.uint64(_STEP) + ((place - first) * (1 << 20) + windows).astype(np.uint64))
        text, offset = (np.array(x, np.int64) for x in list(zip(*group, strict=True))[:2])
        begun = np.cumsum(lengths) - lengths
        found.append((text[owner], first - begun[owner] + offset[owner], windows, anchors[place].view(np.int64), kind.view(np.int64)))
        group.clear()

    held = 0
    for k, text in enumerate(texts):
        for offset in range(0, len(text) - size + 1, PIECE):
            piece = text[offset : offset + PIECE + size - 1]
            group.append((k, offset, piece))
            held += len(piece)
            if held >= PIECE:
                finish()
                held = 0
    if group:
        finish()
    empty = np.empty(0, np.int64)
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (empty,) * 5


def _runs(rows: DataFrame, size: int, anchors_only: bool) -> DataFrame:
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text, start, windows, anchor, kind = runs_of([t.encode() for t in batch["text"]], size)
            if anchors_only:
                yield pd.DataFrame({"anchor": anchor})
            else:
                own = batch[_KEY].iloc[text].reset_index(drop=True)
                yield own.assign(start=start, windows=windows, anchor=anchor, kind=kind)

    if anchors_only:
        return rows.select("text").mapInPandas(scan, "anchor long")
    return rows.mapInPandas(scan, "doc_id long, sign long, start long, windows int, anchor long, kind long")


def _windows(steps: Steps, rows: DataFrame, samples: DataFrame, size: int) -> DataFrame:
    """The hash of every window in the sample run of each kind."""

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, runs in zip(batch["text"], batch["runs"], strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                hashes = [Hashes(data[run["start"] : run["start"] + run["windows"] - 1 + size]).all(size) for run in runs]
                lengths = [len(h) for h in hashes]
                columns = {c: np.repeat(np.array([run[c] for run in runs], np.int64), lengths) for c in ("anchor", "kind", "copies")}
                place = np.concatenate([np.arange(n) for n in lengths])
                yield pd.DataFrame(columns | {"place": place, "window": np.concatenate(hashes).view(np.int64)})

    run = F.struct("start", "windows", "anchor", "kind", "copies")
    by_text = steps.keep(samples.groupBy(*_KEY).agg(F.collect_list(run).alias("runs")).withColumn("mark", F.xxhash64(*_KEY)))
    touched, _ = split_touched(steps, rows, by_text)
    texts = _with(touched, by_text.drop("mark"), "inner").dropDuplicates(_KEY)
    return texts.select("text", "runs").mapInPandas(single, "anchor long, kind long, copies long, place int, window long")


def _with(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join what was found in texts to their rows; an id may be null."""
    found = found.withColumnsRenamed({"doc_id": "found_id", "sign": "found_sign"})
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("sign") == F.col("found_sign"))
    return rows.join(found, same, how).drop("found_id", "found_sign")


def _cut(rows: DataFrame, size: int) -> DataFrame:
    """Take the repeated windows out of each text."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, starts, counts in zip(batch["text"], batch["starts"], batch["counts"], strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int32)
                if starts is not None:
                    np.add.at(change, starts, 1)
                    np.add.at(change, np.asarray(starts) + np.asarray(counts) - 1 + size, -1)
                removed = np.cumsum(change[:-1]) > 0
                spans = int((np.diff(np.r_[False, removed].astype(np.int8)) == 1).sum())
                out.append((len(data), int(removed.sum()), spans, hashlib.sha256(data[~removed].tobytes()).hexdigest()))
            result = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), result], axis=1)

    return rows.select("doc_id", "text", "starts", "counts").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def without_repeated_strings(docs: DataFrame, size: int = 200) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with what is left of its bytes.

    A byte of the UTF-8 text is removed when some string of ``size`` bytes that covers it
    also starts anywhere else, in the same text or another one; strings are judged on the
    input and may overlap.  ``n_bytes`` counts the text's bytes, ``n_removed`` the removed
    ones, ``n_spans`` their maximal runs, and ``kept_sha256`` is the lowercase hex digest of the rest.

    A null text counts as empty; texts shorter than ``size`` keep everything.  A repeated
    row repeats its text.  Other columns are not read.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    steps = Steps(spark, "repeated_strings")
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("sign", F.xxhash64("text")).withColumn("mark", F.xxhash64(*_KEY))
    shared = steps.keep(_runs(rows, size, True).groupBy("anchor").count().where("count > 1").select("anchor"))
    runs = steps.keep(_runs(rows, size, False).join(shared, "anchor"))
    steps.drop(shared)

    kinds = steps.keep(
        runs.groupBy("anchor", "kind").agg(F.count("*").alias("copies"), F.min(F.struct(*_KEY, "start", "windows")).alias("sample"))
    )
    edges = steps.keep(kinds.groupBy("anchor").count().where("count > 1").select("anchor"))
    samples = kinds.join(edges, "anchor").select("sample.*", "anchor", "kind", "copies")
    windows = steps.keep(_windows(steps, rows, samples, size))
    recurring = steps.keep(windows.groupBy("anchor", "window").agg(F.sum("copies").alias("copies")).where("copies > 1").drop("copies"))
    lone = windows.where("copies = 1").join(recurring, ["anchor", "window"])
    places = steps.keep(lone.groupBy("anchor", "kind").agg(F.sort_array(F.collect_list("place")).alias("places")))
    for table in (edges, windows, recurring):
        steps.drop(table)

    repeated = kinds.where("copies > 1").select("anchor", "kind", F.lit(None).cast("array<int>").alias("places")).unionByName(places)
    found = runs.join(steps.keep(repeated), ["anchor", "kind"]).select(
        *_KEY,
        F.explode(F.coalesce(F.transform("places", lambda p: F.struct((F.col("start") + p).alias("start"), F.lit(1).alias("count"))),
                             F.array(F.struct("start", F.col("windows").alias("count"))))).alias("span"),
    )
    spans = found.groupBy(*_KEY).agg(F.collect_list("span.start").alias("starts"), F.collect_list("span.count").alias("counts"))
    spans = steps.keep(spans.withColumn("mark", F.xxhash64(*_KEY)))
    for table in (kinds, places, runs):
        steps.drop(table)
    touched, others = split_touched(steps, rows, spans)
    touched = _with(touched, spans.drop("mark"), "left")
    return _cut(touched.unionByName(others, allowMissingColumns=True), size)
