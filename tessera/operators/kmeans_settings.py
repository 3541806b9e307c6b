"""Online k-means under many settings at once, over batches that follow each other.

Each batch moves the centroids that the batch before it left: its rows go to the nearest
centroid as it was before the batch, and rows x_1..x_n that reach centroid c in id order
leave ``(1-a)^n c + sum_r a (1-a)^(n-r) x_r``.  That map is made of two numbers, n and the
sum, and the maps of two neighbouring stretches of rows combine into that of both:
``(n1 + n2, (1-a)^n2 s1 + s2)``.  So tasks read their own stretch of a batch, in id order,
and only their maps are shuffled and combined.  One scan of a batch serves all settings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.vectorized import nearest_to
from tessera.operators.copies import without_copies
from tessera.session import ship_package

_MAPS = "piece long, start long, cluster int, n long, moves array<double>"
#: Stretches of rows whose maps one task combines for a cluster (some 25 MB for images).
STRETCHES = 1000


@dataclass(frozen=True)
class KMeansSetting:
    k: int
    alpha: float


@dataclass
class _Model:
    """A setting's centroids: rows ``begin`` to ``end`` of all centroids, moved by ids above ``last_seed``."""

    alpha: float
    begin: int
    end: int
    last_seed: int


def write_batches(rows: DataFrame, path: str, batch: str, order: str = "image_id") -> DataFrame:
    """Store ``rows`` by ``batch``, each in stretches sorted by ``order``; copies of a row are dropped."""
    once = without_copies(rows, order)
    placed = once.repartitionByRange(batch, order).sortWithinPartitions(batch, order)
    placed = placed.withColumn("piece", F.spark_partition_id().cast("long"))
    placed.write.partitionBy(batch).parquet(path)
    return rows.sparkSession.read.schema(placed.schema).parquet(path)


def _stretch_maps(shared, order: str, vector: str):
    """What each stretch of rows does to every centroid that it reaches."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centroids, models = shared.value
        for batch in batches:
            for piece, rows in batch.groupby("piece", sort=False):
                x, ids = np.vstack(rows[vector].to_numpy()), rows[order].to_numpy()
                products = x @ centroids.T
                found = []
                for model in models:
                    among = slice(model.begin, model.end)
                    nearest = nearest_to(x, centroids[among], products[:, among]) + model.begin
                    nearest[ids <= model.last_seed] = -1
                    for cluster in np.unique(nearest[nearest >= 0]):
                        own = x[nearest == cluster]
                        weights = model.alpha * (1 - model.alpha) ** np.arange(len(own) - 1, -1, -1)
                        found.append((piece, ids[0], cluster, len(own), weights @ own))
                yield pd.DataFrame(found, columns=["piece", "start", "cluster", "n", "moves"])

    return read


def _combined(rates: np.ndarray):
    """One map for neighbouring stretches of rows that reach the same centroid."""

    def combine(maps: pd.DataFrame) -> pd.DataFrame:
        maps = maps.sort_values("start")
        cluster, n = maps["cluster"].iloc[0], maps["n"].to_numpy()
        later = n.sum() - n.cumsum()
        moves = (1 - rates[cluster]) ** later @ np.vstack(maps["moves"].to_numpy())
        first = maps.iloc[0]
        return pd.DataFrame({"piece": [first["piece"]], "start": [first["start"]], "cluster": [cluster], "n": [n.sum()], "moves": [moves]})

    return combine


def train(
    rows: DataFrame, settings: list[KMeansSetting], path: str, batch: str, order: str = "image_id", vector: str = "pixels"
) -> list[np.ndarray]:
    """Each setting's centroids after all batches of ``rows``, in the order of ``batch``.

    A setting's first k rows by ``order`` are its start centroids and move nothing; fewer rows
    give fewer centroids.  ``path`` names a new folder for the rows by batch.  The centroids
    of all settings are broadcast with every batch, and their number is that of the
    clusters in ``settings``, whatever the size of ``rows``.
    """
    spark = rows.sparkSession
    ship_package(spark)
    stored = write_batches(rows.select(batch, order, vector), path, batch, order)
    most = max(s.k for s in settings)
    seeds = stored.select(order, vector).orderBy(order).limit(most).collect()
    if not seeds:
        return [np.zeros((0, 0)) for _ in settings]
    models, begin = [], 0
    for s in settings:
        own = seeds[: s.k]
        models.append(_Model(s.alpha, begin, begin + len(own), own[-1][order]))
        begin += len(own)
    centroids = np.vstack([[r[vector] for r in seeds[: s.k]] for s in settings]).astype(np.float64)
    rates = np.concatenate([np.full(m.end - m.begin, m.alpha) for m in models])
    combine = _combined(rates)

    # One job for each batch, as a batch needs the centroids that the last one left.
    for (value,) in stored.select(batch).distinct().orderBy(batch).collect():
        shared = spark.sparkContext.broadcast((centroids, models))
        maps = stored.where(F.col(batch) == value).select("piece", order, vector).mapInPandas(_stretch_maps(shared, order, vector), _MAPS)
        near = maps.groupBy("cluster", F.floor(F.col("piece") / STRETCHES)).applyInPandas(combine, _MAPS)
        moved = near.groupBy("cluster").applyInPandas(combine, _MAPS).collect()
        for r in moved:
            c = r["cluster"]
            centroids[c] = centroids[c] * (1 - rates[c]) ** r["n"] + np.asarray(r["moves"])
        shared.destroy()
    return [centroids[m.begin : m.end] for m in models]
