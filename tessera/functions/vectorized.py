"""Arrow-batched scoring against a small model: nearest centroid and linear scores.

Scoring one image against k centroids of 3072 values, or ten classes of 1024
weights, is tens of thousands of multiply-adds.  As higher-order functions
those run interpreted, one lambda call per element (about 15 ms per image for
ten centroids); as NumPy over an Arrow batch they are one matrix product per
few thousand rows.  The model is collected once (its size is fixed by classes
or clusters times width, and checked), shared with executors as a broadcast
variable, and each task scores whole batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tessera.session import ship_package

# Differences held at once when measuring distances from rows to centroids (64 MB).
_DIFFERENCES = 8 << 20


def _matrix(s: pd.Series) -> np.ndarray:
    return np.vstack(s.to_numpy()).astype(np.float64, copy=False)


def distances_to(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Euclidean distances (n x k), summing squared differences directly."""
    out = np.empty((x.shape[0], c.shape[0]))
    step = max(1, _DIFFERENCES // max(1, c.size))
    for i in range(0, x.shape[0], step):
        d = x[i:i + step, None, :] - c[None, :, :]
        out[i:i + step] = np.sqrt(np.einsum("nkd,nkd->nk", d, d))
    return out


def nearest_to(x: np.ndarray, c: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Index of the nearest of ``c`` for each row, the lowest on ties, as ``distances_to`` gives them.

    ``products`` is ``x @ c.T``.  It settles all rows but those with two distances that rounding
    could swap, and these are measured directly.
    """
    squares = np.einsum("kd,kd->k", c, c)
    away = squares - 2 * products
    slack = 1e-10 * (np.einsum("nd,nd->n", x, x) + squares.max())
    nearest = np.argmin(away, axis=1)
    unsure = (away <= (away.min(axis=1) + slack)[:, None]).sum(axis=1) != 1
    if unsure.any():
        nearest[unsure] = np.argmin(distances_to(x[unsure], c), axis=1)
    return nearest


def nearest_centroid(spark: SparkSession, centroids: np.ndarray):
    """Column function: index of the nearest centroid, the lowest on ties."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(np.asarray(centroids, dtype=np.float64))

    @pandas_udf("int")
    def nearest(px: pd.Series) -> pd.Series:
        if len(px) == 0:
            return pd.Series([], dtype="int32")
        return pd.Series(np.argmin(distances_to(_matrix(px), shared.value), axis=1).astype(np.int32))

    return nearest


def centroid_distances(spark: SparkSession, centroids: np.ndarray):
    """Column function: array of distances to every centroid, in cluster order."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(np.asarray(centroids, dtype=np.float64))

    @pandas_udf("array<double>")
    def distances(px: pd.Series) -> pd.Series:
        if len(px) == 0:
            return pd.Series([], dtype=object)
        return pd.Series(list(distances_to(_matrix(px), shared.value)))

    return distances


def linear_predictions(spark: SparkSession, weights: np.ndarray, intercepts: np.ndarray):
    """Column function: array with one prediction per model.

    ``weights`` is (models, classes, width), ``intercepts`` (models, classes);
    each prediction is the first class with the highest ``w.x + b``.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast((np.asarray(weights, np.float64), np.asarray(intercepts, np.float64)))

    @pandas_udf("array<int>")
    def predict(features: pd.Series) -> pd.Series:
        if len(features) == 0:
            return pd.Series([], dtype=object)
        w, b = shared.value
        x = _matrix(features)
        scores = np.einsum("mkd,nd->nmk", w, x) + b[None, :, :]
        return pd.Series(list(np.argmax(scores, axis=2).astype(np.int32)))

    return predict


def apply(fn, col: Column | str) -> Column:
    return fn(F.col(col) if isinstance(col, str) else col)
