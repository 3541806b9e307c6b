"""Mining hard negatives: rows of another label that score just below an anchor's positives.

Vectors become whole numbers, so that every score is exact and ties are real.  Anchors are
taken in blocks of bounded size; each block is sent to all tasks, which multiply it with
their own rows tile by tile.  A tile's product is worked out by Strassen's recursion on
64-bit integers.  A task keeps one short sorted list for each anchor (its best positives),
and in a second pass one for each anchor and positive (the best rows in the window below
it); such lists merge by keeping the best of both, first within tasks and then across them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import Steps
from tessera.session import ship_package

#: Numbers in the anchor vectors that are sent to all tasks at once: 32 MB.
SENT = 1 << 22
#: Anchors and rows on the sides of a tile.
TILE = (256, 2048)
#: Products with a side shorter than this are multiplied directly.
DIRECT = 64
_NONE = np.iinfo(np.int64).min
_FOUND = "anchor int, anchor_id long, window int, score long, vec_id long"
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` over 64-bit integers with seven products of half the size, not eight.

    Odd sides are padded with a zero row or column.  Sums may pass 64 bits on the way:
    they wrap, and results that fit are right.
    """
    if min(*a.shape, b.shape[1]) < DIRECT:
        return a @ b
    rows, columns = len(a), b.shape[1]
    a = np.pad(a, [(0, n % 2) for n in a.shape])
    b = np.pad(b, [(0, n % 2) for n in b.shape])
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    m1 = product(a11 + a22, b11 + b22)
    m2 = product(a21 + a22, b11)
    m3 = product(a11, b12 - b22)
    m4 = product(a22, b21 - b11)
    m5 = product(a11 + a12, b22)
    m6 = product(a21 - a11, b11 + b12)
    m7 = product(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


class BestLists:
    """For each of many queries, the best rows seen so far: higher scores first, then smaller ids."""

    def __init__(self, queries: int, size: int) -> None:
        self.score = np.full((queries, size), _NONE)
        self.vec_id = np.full((queries, size), np.iinfo(np.int64).max)

    def merge(self, queries: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a table of scores (changed here) of rows whose ``ids`` ascend."""
        size = self.score.shape[1]
        at = np.arange(len(scores))
        new_score, new_id = [], []
        for _ in range(size):
            best = scores.argmax(axis=1)
            if (scores[at, best] < self.score[queries, -1]).all():
                break
            new_score.append(scores[at, best])
            new_id.append(np.where(new_score[-1] == _NONE, np.iinfo(np.int64).max, ids[best]))
            scores[at, best] = _NONE
        if new_score:
            score = np.column_stack([self.score[queries], *new_score])
            vec_id = np.column_stack([self.vec_id[queries], *new_id])
            order = np.lexsort((vec_id, ~score))[:, :size]
            self.score[queries] = np.take_along_axis(score, order, 1)
            self.vec_id[queries] = np.take_along_axis(vec_id, order, 1)

    def rows(self, anchor_ids: np.ndarray) -> pd.DataFrame:
        query, place = np.nonzero(self.score != _NONE)
        anchor, window = np.divmod(query, len(self.score) // len(anchor_ids))
        found = {"score": self.score[query, place], "vec_id": self.vec_id[query, place]}
        return pd.DataFrame({"anchor": anchor, "anchor_id": anchor_ids[anchor], "window": window} | found)


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = vectors.map(len).to_numpy()
    result = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    if len(vectors):
        result[np.arange(result.shape[1]) < lengths[:, None]] = np.concatenate(vectors.to_numpy())
    return result


def _search(rows: DataFrame, anchors: pd.DataFrame, keep: int, windows: list[np.ndarray] | None) -> DataFrame:
    """Each task's ``keep`` best rows for every anchor: of its label, or of others in each window of scores."""
    spark = rows.sparkSession
    n_windows = windows[0].shape[1] if windows else 1
    sent = spark.sparkContext.broadcast((anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["vector"]), windows))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own_id, own_label, own, bounds = sent.value
        best = BestLists(len(own) * n_windows, keep)
        for batch in batches:
            batch = batch.sort_values("vec_id")
            vectors = _matrix(batch["vector"])
            width = min(vectors.shape[1], own.shape[1])
            for start in range(0, len(batch), TILE[1]):
                tile = slice(start, start + TILE[1])
                ids, labels = batch["vec_id"].to_numpy()[tile], batch["label"].to_numpy()[tile]
                for first in range(0, len(own), TILE[0]):
                    last = min(first + TILE[0], len(own))
                    scores = product(own[first:last, :width], vectors[tile, :width].T)
                    same = own_label[first:last, None] == labels
                    if bounds is None:
                        scores[~same | (own_id[first:last, None] == ids)] = _NONE
                        best.merge(slice(first, last), scores, ids)
                        continue
                    scores[same] = _NONE
                    for k in range(n_windows):
                        low, high = (bound[first:last, k, None] for bound in bounds)
                        inside = np.where((scores >= low) & (scores <= high), scores, _NONE)
                        best.merge(slice(first * n_windows + k, last * n_windows, n_windows), inside, ids)
        yield best.rows(own_id)

    return rows.mapInPandas(search, _FOUND)


def _best(found: DataFrame, keep: int) -> DataFrame:
    """Merge the lists of all tasks; ``rank`` counts from 1."""
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def _windows(positives: pd.DataFrame, n_anchors: int, keep: int, between: tuple[int, int]) -> list[np.ndarray]:
    """The least and greatest score that a negative may have, for each anchor and positive."""
    low, high = np.full((n_anchors, keep), 1), np.full((n_anchors, keep), 0)
    at = positives["anchor"].to_numpy(), positives["rank"].to_numpy() - 1
    exact = positives["score"].astype(object)
    low[at] = (-(-exact * between[0] // 100)).astype("int64")
    high[at] = (exact * between[1] // 100).astype("int64")
    return [low, high]


def hard_negatives(
    vectors: DataFrame, is_anchor: Callable[[Column], Column], positives: int = 5, negatives: int = 3, between: tuple[int, int] = (50, 95)
) -> DataFrame:
    """The hardest rows of other labels for each anchor and each of its best rows of the same label.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` tells from an id
    whether a row is an anchor.  Components count as ``floor(256 * x)``, and a score is the
    inner product of such vectors, a shorter one ending in zeros.  Higher scores come
    first, and of equal ones the smaller ``vec_id``.  An anchor's positives are its first
    ``positives`` rows with its label and another id.  For each, the first ``negatives``
    rows of another label come back whose score is ``between`` these per cent of the positive's, both
    ends included, with ``rank`` from 1.  A positive without such rows gives none.

    Rows take no part if id, label or vector is null, if a component is null, infinite or
    not a number, or if the vector is so long that its score with itself would pass 2^62.
    Each of several rows with one id counts as a row.  Other columns are not read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    steps = Steps(spark, "hard_negatives")
    whole = F.transform("embedding", lambda x: F.floor(F.lit(256.0) * x.cast("double")))
    bound = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.lit(256.0) * F.abs(x.cast("double")) + 1, F.lit(2.0)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (bound < 2.0**62))
    rows = rows.select(rows["vec_id"].cast("long"), rows["label"].cast("long"), whole.alias("vector"))
    chosen = rows.where(is_anchor(F.col("vec_id")))
    n_anchors, width = chosen.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = ceil(n_anchors * (width or 1) / SENT)
    chosen = steps.keep(chosen.withColumn("block", F.monotonically_increasing_id() % blocks)) if blocks else chosen
    result = spark.createDataFrame([], _RESULT)
    for block in range(blocks):
        anchors = chosen.where(F.col("block") == block).toArrow().to_pandas()
        best = steps.keep(_best(_search(rows, anchors, positives, None), positives))
        windows = _windows(best.select("anchor", "rank", "score").toArrow().to_pandas(), len(anchors), positives, between)
        found = _best(_search(rows, anchors, negatives, windows), negatives)
        best = best.select("anchor", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        found = found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(best, ["anchor", "window"])
        result = result.unionByName(steps.keep(found.select(*result.columns)))
    return result
