"""Linear one-vs-rest classifiers as Spark jobs: scoring, exact passes, fits.

* ``predict`` scores rows against any number of stored models, which are broadcast in
  blocks of bounded size.
* ``parallel_pass`` updates all models once with every row: shards of rows make the pass
  side by side, and their weights are averaged.
* ``single_pass`` is the exact sequential pass (one update per row in order),
  run in bounded pieces by :mod:`tessera.operators.ordered`.
* ``fit`` trains to convergence, each model in a task of its own, on a sample of
  bounded size that a hash of the row ids picks; ``fit_in_parts`` fits parts of the rows
  side by side and averages them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import vectorized as vec
from tessera.functions.images import NUM_CLASSES, PLANE
from tessera.operators.learners import LinearModels, Setting
from tessera.operators.ordered import DEFAULT_ROWS_PER_PIECE, ordered_recurrence
from tessera.session import ship_package, spread_groups
from tessera.sources.model_store import model_side_fits_broadcast
from tessera.sources.tables import PARAMS

#: Labelled rows that a fit to convergence learns from at most: about 80 MB of features.
FIT_ROWS = 10_000
#: Rows that one shard of a parallel pass has on average.
SHARD_ROWS = 2_000

WEIGHT_FIELDS = [
    T.StructField("class", T.IntegerType()),
    T.StructField("w", T.ArrayType(T.DoubleType())),
    T.StructField("b", T.DoubleType()),
    T.StructField("t", T.LongType()),
]


def setting_from_params(model: str, params: dict | None) -> Setting:
    params = params or {}
    return Setting(
        family=model,
        alpha=params.get("alpha"),
        eta0=params.get("eta0"),
        c=params.get("c"),
        loss=params.get("loss"),
        learning_rate=params.get("learning_rate"),
    )


def params_column(setting: Setting):
    """The stored ``params`` struct for a setting (unused fields null)."""
    return F.struct(
        F.lit(setting.alpha).cast("double").alias("alpha"),
        F.lit(setting.eta0).cast("double").alias("eta0"),
        F.lit(setting.c).cast("double").alias("c"),
        F.lit(setting.loss).cast("string").alias("loss"),
        F.lit(setting.learning_rate).cast("string").alias("learning_rate"),
    ).cast(PARAMS)


# ---- scoring ---------------------------------------------------------------------------


def predictor(models: DataFrame, features: str = "features") -> Callable[[DataFrame], DataFrame]:
    """``predict`` for any number of tables, such as the batches of a stream: the models are broadcast once."""
    weights = F.size("ws") * F.size(F.get("ws", F.lit(0))["w"])
    sizes = models.select("model", "version", weights.alias("n")).orderBy("model", "version").collect()
    blocks: list[list[tuple[str, int | None]]] = []
    held = 0
    for model, version, n in sizes:
        if not blocks or not model_side_fits_broadcast(held + n, 1):
            blocks.append([])
            held = 0
        blocks[-1].append((model, version))
        held += n
    if not blocks:
        return lambda rows: rows.select(
            "*",
            F.lit(None).cast("string").alias("model"),
            F.lit(None).cast("int").alias("version"),
            F.lit(None).cast("int").alias("prediction"),
        ).limit(0)
    scorers = []
    for block in blocks:
        in_block = F.struct("model", "version").isin([F.struct(F.lit(m), F.lit(v).cast("int")) for m, v in block])
        part = models if len(blocks) == 1 else models.where(in_block)
        scorers.append(_block_predictor(models.sparkSession, part.select("model", "version", "ws").collect(), features))
    return lambda rows: reduce(DataFrame.unionByName, [score(rows) for score in scorers])


def predict(rows: DataFrame, models: DataFrame, features: str = "features") -> DataFrame:
    """One row per input row and model: adds model, version and ``prediction``.

    ``models`` has one row per (model, version) with ``ws`` = array of
    struct(class, w, b) in class order.  Models are taken in blocks of bounded size: the
    weights of a block are collected and broadcast, and each Arrow batch of rows is scored
    against all of them with one matrix product; the prediction is the first class
    with the top score.
    """
    return predictor(models, features)(rows)


def _block_predictor(spark: SparkSession, loaded: list[Row], features: str) -> Callable[[DataFrame], DataFrame]:
    w = np.stack([np.stack([np.asarray(c["w"], dtype=np.float64) for c in r["ws"]]) for r in loaded])
    b = np.stack([np.asarray([c["b"] for c in r["ws"]], dtype=np.float64) for r in loaded])
    fn = vec.linear_predictions(spark, w, b)
    names = F.array(*[F.lit(r["model"]) for r in loaded])
    versions = F.array(*[F.lit(r["version"]).cast("int") for r in loaded])
    zipped = F.arrays_zip(names.alias("model"), versions.alias("version"), fn(F.col(features)).alias("prediction"))
    return lambda rows: rows.select("*", F.explode(zipped).alias("_p")).select(
        *rows.columns, "_p.model", "_p.version", "_p.prediction"
    )


# ---- helpers to move weights between pandas and Spark --------------------------------------


def _state_to_models(setting: Setting, state: pd.DataFrame, dim: int, n_classes: int) -> LinearModels:
    lm = LinearModels([setting], n_classes, dim)
    if len(state):
        st = state.sort_values("class")
        lm.set_weights(
            np.vstack([np.asarray(w, dtype=np.float64) for w in st["w"]]),
            st["b"].to_numpy(dtype=np.float64),
            st["t"].to_numpy(dtype=np.int64),
        )
    return lm


def _models_to_state(lm: LinearModels, setting_index: int = 0) -> pd.DataFrame:
    k = lm.n_classes
    sl = slice(setting_index * k, (setting_index + 1) * k)
    w = lm.weights()[sl]
    return pd.DataFrame(
        {
            "class": np.arange(k, dtype=np.int32),
            "w": [w[i] for i in range(k)],
            "b": lm.b[sl].astype(np.float64),
            "t": lm.t[sl].astype(np.int64),
        }
    )


def _matrix(col: pd.Series) -> np.ndarray:
    return np.vstack([np.asarray(v, dtype=np.float64) for v in col]) if len(col) else np.zeros((0, 0))


# ---- exact single pass -------------------------------------------------------------------


def single_pass(
    spark: SparkSession,
    rows: DataFrame,
    settings: dict[str, Setting],
    work_dir: str,
    start: DataFrame | None = None,
    order: list[str] | None = None,
    features: str = "features",
    dim: int = PLANE,
    n_classes: int = NUM_CLASSES,
    rows_per_piece: int = DEFAULT_ROWS_PER_PIECE,
) -> DataFrame:
    """One exact pass of each model in ``settings`` over ``rows`` in ``order``.

    ``start`` holds (model, class, w, b, t) to continue from; models missing
    from it start at zero.  Returns (model, class, w, b, t).
    """
    order = order or ["image_id"]
    names = list(settings)
    data = rows.select(F.explode(F.array(*[F.lit(n) for n in names])).alias("model"), *order, features, "label")
    schema = T.StructType([T.StructField("model", T.StringType())] + WEIGHT_FIELDS)
    if start is None:
        start = spark.createDataFrame([], schema)

    def step(key, state: pd.DataFrame, piece: pd.DataFrame) -> pd.DataFrame:
        setting = settings[key[0]]
        lm = _state_to_models(setting, state, dim, n_classes)
        if len(piece):
            lm.partial_fit(_matrix(piece[features]), piece["label"].to_numpy())
        return _models_to_state(lm)

    return ordered_recurrence(
        spark, data, ["model"], order, start.select(schema.fieldNames()), schema, step, work_dir,
        rows_per_piece=rows_per_piece,
    )


# ---- passes and fits in parts whose weights are averaged -------------------------------------

_PART_SCHEMA = "part_of long, model string, class int, w array<double>, b double, steps long, n long"


def _weighted(part_of: int, lm: LinearModels, names: list[str], steps: int, n: int) -> pd.DataFrame:
    """The weights of a trained part, times its rows."""
    k = lm.n_classes
    return pd.DataFrame(
        {
            "part_of": part_of,
            "model": np.repeat(names, k),
            "class": np.tile(np.arange(k, dtype=np.int32), len(names)),
            "w": list(lm.weights() * n),
            "b": lm.b * n,
            "steps": steps,
            "n": n,
        }
    )


def _added(parts: pd.DataFrame) -> pd.DataFrame:
    groups = parts.groupby(["part_of", "model", "class"], sort=False)
    sums = groups.agg({"w": lambda w: np.sum(np.stack(w.to_numpy()), axis=0), "b": "sum", "steps": "max", "n": "sum"})
    return sums.reset_index()


def _average(parts: DataFrame) -> DataFrame:
    """Mean weights by rows: added up within each task first, then across tasks."""

    def add(batches):
        total = None
        for batch in batches:
            total = _added(batch if total is None else pd.concat([total, batch]))
        if total is not None:
            yield total

    sums = parts.mapInPandas(add, _PART_SCHEMA).groupBy("part_of", "model", "class").applyInPandas(_added, _PART_SCHEMA)
    mean = F.transform("w", lambda v: v / F.col("n"))
    return sums.select("part_of", "model", "class", mean.alias("w"), (F.col("b") / F.col("n")).alias("b"), "steps", "n")


def parallel_pass(
    rows: DataFrame,
    settings: dict[str, Setting],
    start: DataFrame,
    order: list[str] | None = None,
    features: str = "features",
    dim: int = PLANE,
    n_classes: int = NUM_CLASSES,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Every model in ``settings`` updated once with every row; returns (model, class, w, b, t).

    ``start`` holds (model, class, w, b, t) to continue from; models missing from it start
    at zero.  A hash of ``order`` (columns that name a row; rows equal in them are copies
    and count once) deals the rows to shards of some ``shard_rows``, so the result does
    not depend on how ``rows`` is partitioned.  Each shard makes the pass in that
    order, and the weights are averaged by the shards' rows; ``t`` grows by the rows
    of the largest shard.  ``rows`` is read twice, so features should be written before.
    """
    order = order or ["image_id"]
    names = list(settings)
    ship_package(rows.sparkSession)
    w, b, t = np.zeros((len(names), n_classes, dim)), np.zeros((len(names), n_classes)), np.ones((len(names), n_classes), np.int64)
    for r in start.where(F.col("model").isin(names)).collect():
        at = names.index(r["model"]), r["class"]
        w[at], b[at], t[at] = r["w"], r["b"], r["t"]
    n_rows = rows.count()
    if not n_rows:
        begun = [(m, c, w[k, c].tolist(), float(b[k, c]), int(t[k, c])) for k, m in enumerate(names) for c in range(n_classes)]
        return rows.sparkSession.createDataFrame(begun, "model string, class int, w array<double>, b double, t long")
    shared = rows.sparkSession.sparkContext.broadcast((w, b, t))

    def train(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.drop_duplicates(order).sort_values(order)
        lm = LinearModels([settings[m] for m in names], n_classes, dim)
        lm.set_weights(*shared.value)
        lm.partial_fit(_matrix(shard[features]), shard["label"].to_numpy())
        return _weighted(0, lm, names, len(shard), len(shard))

    shard = F.pmod(F.xxhash64(*order), F.lit(ceil(n_rows / shard_rows)))
    trained = rows.select(*order, features, "label").groupBy(shard.alias("shard")).applyInPandas(train, _PART_SCHEMA)
    steps = F.element_at(F.create_map(*[F.lit(x) for k, m in enumerate(names) for x in (m, int(t[k].max()))]), F.col("model"))
    return _average(trained).select("model", "class", "w", "b", (steps + F.col("steps")).cast("long").alias("t"))


def fit_in_parts(
    rows: DataFrame,
    settings: dict[str, Setting],
    counts: list[int],
    id_col: str = "image_id",
    features: str = "features",
    dim: int = PLANE,
    n_classes: int = NUM_CLASSES,
    fit_rows: int = FIT_ROWS,
) -> DataFrame:
    """Fits to convergence on parts of the rows, averaged: (part_of, model, class, w, b, steps, n).

    For each number in ``counts``, a hash of the id deals the rows (one for each id) to that
    many parts.  Each part is fitted from zero by itself, as ``fit`` does, and weighs as many
    rows as it has, ``n`` in all; like there, at most ``fit_rows`` of a part are learned from.
    """
    ship_package(rows.sparkSession)
    names = list(settings)
    ids = rows.select(id_col, F.explode(F.array(*[F.lit(n) for n in counts])).alias("part_of"))
    ids = ids.withColumn("part", F.pmod(F.xxhash64(F.lit("part"), id_col), "part_of"))
    own = Window.partitionBy("part_of", "part")
    place = F.row_number().over(own.orderBy(F.xxhash64(id_col), id_col))
    sizes = ids.groupBy("part_of", "part").agg(F.count("*").alias("n"))
    chosen = ids.withColumn("place", place).where(F.col("place") <= fit_rows).drop("place").join(F.broadcast(sizes), ["part_of", "part"])

    def train(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(id_col, kind="stable")
        lm = LinearModels([settings[m] for m in names], n_classes, dim)
        epochs = lm.fit(_matrix(part[features]), part["label"].to_numpy())
        return _weighted(int(part["part_of"].iloc[0]), lm, names, int(epochs.max()) * len(part), int(part["n"].iloc[0]))

    dealt = rows.select(id_col, features, "label").join(chosen, id_col)
    groups = spread_groups(dealt, ["part_of", "part"], sum(counts)).groupBy("part_of", "part")
    return _average(groups.applyInPandas(train, _PART_SCHEMA))


# ---- fit to convergence on a bounded sample ---------------------------------------------------


def fit_sample(rows: DataFrame, id_col: str, limit: int = FIT_ROWS) -> DataFrame:
    """The rows of the first ``limit`` ids by hash: all rows of a table that is no larger."""
    ids = rows.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(limit)
    return rows.join(F.broadcast(ids), id_col, "left_semi")


def fit(
    rows: DataFrame,
    settings: dict[str, Setting],
    id_col: str = "image_id",
    features: str = "features",
    dim: int = PLANE,
    n_classes: int = NUM_CLASSES,
    max_epochs: int = 10000,
    fit_rows: int = FIT_ROWS,
) -> DataFrame:
    """Train each model in ``settings`` from zero to convergence, the models in parallel.

    Returns (model, class, w, b, t).  Every pass visits the rows in ``id_col`` order.
    A fit revisits its rows until it converges, so they must fit in one task: it learns
    from at most ``fit_rows`` of them, chosen by a hash of the id.
    """
    ship_package(rows.sparkSession)
    names = list(settings)
    sample = fit_sample(rows.select(id_col, features, "label"), id_col, fit_rows)
    copies = sample.withColumn("model", F.explode(F.array(*[F.lit(name) for name in names])))
    out_schema = T.StructType([T.StructField("model", T.StringType()), *WEIGHT_FIELDS])

    def train(key, pdf):
        pdf = pdf.sort_values(id_col, kind="stable")
        x = _matrix(pdf[features])
        y = pdf["label"].to_numpy()
        lm = LinearModels([settings[key[0]]], n_classes, dim)
        epochs = lm.fit(x, y, max_epochs=max_epochs)
        st = _models_to_state(lm, 0)
        st["t"] = 1 + len(y) * int(epochs[:n_classes].max())
        st["model"] = key[0]
        return st[out_schema.fieldNames()]

    trained = spread_groups(copies, ["model"], len(names)).groupBy("model").applyInPandas(train, out_schema)
    return trained.select("model", "class", "w", "b", "t")


def models_table(weights: DataFrame) -> DataFrame:
    """Collapse (model, class, w, b[, version]) rows into one scoring row per model."""
    if "version" not in weights.columns:
        weights = weights.withColumn("version", F.lit(None).cast("int"))
    return weights.groupBy("model", "version").agg(
        F.array_sort(F.collect_list(F.struct("class", "w", "b"))).alias("ws")
    )
