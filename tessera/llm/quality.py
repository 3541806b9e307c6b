"""Quality scores of documents from a factorisation machine.

The inputs are the hashed words of the whole text, statistics of its structure and its
size.  Every pair of inputs interacts through low-rank factors; the sum over all pairs
is half of (sum of factors) squared minus the sum of their squares, so that scoring takes
time in proportion to the text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package

WORD_SLOTS = 1 << 15
RANK = 8
#: Labelled rows that a fit uses at most, taken in the order of a hash of their ids.
FIT_ROWS = 10_000
EPOCHS = 12
#: Scores from which a document is accepted.
ACCEPT = 0.3

_CLASSES = np.zeros((256, 12))
for _k, _members in enumerate(
    [
        range(ord("a"), ord("z") + 1),
        range(ord("A"), ord("Z") + 1),
        range(ord("0"), ord("9") + 1),
        b" ",
        b"\n\r",
        b".,;:'\"-()",
        b"!?",
        b"#$%&*@^~+=",
        b"|/\\<>[]{}_`",
        range(128, 256),
        range(0, 9),
        b"\t\x0b\x0c",
    ]
):
    _CLASSES[list(_members), _k] = 1
STATISTICS = _CLASSES.shape[1] + 6


def inputs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The word slots that a text fills, and its statistics, each about 0 to 1."""
    raw = text.encode()
    words = raw.lower().split()
    distinct = set(words)
    slots = np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct)) % WORD_SLOTS
    lines = raw.split(b"\n")
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASSES / max(1, len(raw))
    more = [
        np.log1p(len(raw)) / 12,
        np.log1p(len(words)) / 10,
        len(distinct) / max(1, len(words)),
        len(set(lines)) / len(lines),
        min(1.0, len(raw) / max(1, len(words)) / 20),
        np.log1p(len(lines)) / 8,
    ]
    return np.unique(slots), np.r_[np.sqrt(shares), more]


@dataclass
class FactorisationMachine:
    """Bias, linear weights and factors; the statistics follow the word slots."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def score(self, text: str) -> float:
        slots, statistics = inputs(text)
        share = 1 / np.sqrt(max(1, len(slots)))
        values = (statistics - self.mean) / self.spread
        z = self.bias + self.weights[slots].sum() * share + self.weights[WORD_SLOTS:] @ values
        own = self.factors[slots] * share
        known = self.factors[WORD_SLOTS:] * values[:, None]
        total = own.sum(axis=0) + known.sum(axis=0)
        z += 0.5 * ((total**2).sum() - (own**2).sum() - (known**2).sum())
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 7) -> FactorisationMachine:
    """Fit to (slots, statistics, label) rows by Adam on the logistic loss.

    Without rows every score is 1, so that nothing is rejected for want of labels.
    """
    size = WORD_SLOTS + STATISTICS
    if not rows:
        return FactorisationMachine(30.0, np.zeros(size), np.zeros((size, RANK)), np.zeros(STATISTICS), np.ones(STATISTICS))
    rng = np.random.default_rng(seed)
    statistics = np.array([s for _, s, _ in rows])
    mean, spread = statistics.mean(axis=0), statistics.std(axis=0) + 0.01
    statistics = (statistics - mean) / spread
    label = np.array([y for *_, y in rows], float)
    parameters = np.zeros((size, 1 + RANK))
    parameters[:, 1:] = rng.normal(0, 0.01, (size, RANK))
    rate = np.clip(label.mean(), 0.01, 0.99)
    bias = float(np.log(rate / (1 - rate)))
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), 128):
            batch = order[at : at + 128]
            counts = [len(rows[k][0]) for k in batch]
            row = np.r_[np.repeat(np.arange(len(batch)), counts), np.repeat(np.arange(len(batch)), STATISTICS)]
            column = np.r_[np.concatenate([rows[k][0] for k in batch]), np.tile(np.arange(WORD_SLOTS, size), len(batch))]
            value = np.r_[np.repeat(1 / np.sqrt(np.maximum(1, counts)), counts), statistics[batch].ravel()][:, None]
            taken = parameters[column] * value
            sums = np.stack([np.bincount(row, taken[:, k], len(batch)) for k in range(1 + RANK)], axis=1)
            squares = np.bincount(row, (taken[:, 1:] ** 2).sum(axis=1), len(batch))
            z = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares)
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - label[batch]) / len(batch)
            slope = np.c_[np.ones(len(row)), sums[row, 1:] - taken[:, 1:]] * value * error[row][:, None]
            gradient = np.stack([np.bincount(column, slope[:, k], size) for k in range(1 + RANK)], axis=1)
            gradient += 1e-5 * parameters
            step += 1
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient**2 - second)
            parameters -= 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            bias -= 0.1 * float(error.sum())
    return FactorisationMachine(bias, parameters[:, 0], parameters[:, 1:], mean, spread)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring: one id in five, by checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> FactorisationMachine:
    """Learn ``labels.quality`` (0 or 1) from at most ``rows`` labelled documents that aren't held out.

    Only the inputs of these rows come to the driver.  Labels that are null, or without a
    document, are left out; a document with several labels counts once with each.
    """
    ship_package(docs.sparkSession)
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    sample = usable.select(F.col("doc_id").cast("long").alias("id"), F.col("quality").cast("int").alias("quality")).distinct()
    sample = sample.orderBy(F.xxhash64("id"), "id", "quality").limit(rows)
    labelled = docs.join(F.broadcast(sample), docs["doc_id"] == sample["id"]).select(sample["id"], docs["text"], sample["quality"])

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [inputs(text) for text in batch["text"].fillna("")]
            yield pd.DataFrame(
                {"id": batch["id"], "slots": [s for s, _ in parts], "statistics": [s for _, s in parts], "quality": batch["quality"]}
            )

    prepared = labelled.mapInPandas(prepare, "id long, slots array<int>, statistics array<double>, quality int").toPandas()
    prepared = prepared.sort_values("id", kind="stable")
    slots = [np.asarray(filled, np.int64) for filled in prepared["slots"]]
    return train(list(zip(slots, prepared["statistics"], prepared["quality"], strict=True)))


def score(docs: DataFrame, model: FactorisationMachine) -> Column:
    """The score of ``docs.text``, 0 to 1, higher where quality 1 is likelier; a null text counts as empty."""
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([sent.value.score(text) for text in texts.fillna("")], dtype=float)

    return scores(docs["text"])


def score_documents(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``held_out``, ``score``, and ``predicted``, 1 from ``accept`` on.

    The model learns from ``labels`` (``doc_id``, ``quality``) as ``fit`` says.  Only the
    text is scored, so repeated texts score alike, whatever their other columns hold.
    A row without an id is scored and isn't held out.
    """
    scored = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.coalesce(held_out(docs["doc_id"]), F.lit(False)).alias("held_out"),
        score(docs, fit(docs, labels)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= accept).cast("int"))


def accepted(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """The rows of ``docs``, all columns, that score at least ``accept``."""
    return docs.where(score(docs, fit(docs, labels)) >= accept)
