"""Online k-means: seeding, assignment, batch update and the exact recurrence.

The model is k centroids in raw pixel space, updated with a constant rate
alpha: the nearest centroid moves by ``c <- c + alpha (x - c)``.  The first k
rows ever seen become the centroids and move nothing.

* ``seed`` is a distributed top-k on the order column.
* ``assign`` scores Arrow batches of rows against broadcast centroids (model-sized).
* ``batch_update`` moves the centroids with a batch assigned against the
  batch-start centroids.  Unrolled, n rows reaching centroid c give
  ``(1-a)^n c + sum_r a (1-a)^(n-r) x_r``.  The weights come from ranks of the ids,
  and each task sums its own rows, so no row's values are shuffled.
* ``batch_fit`` trains a model that way over all rows at once.
* ``recurrence`` is the exact per-row algorithm (each row sees the centroids the
  previous row left), run per key with :mod:`tessera.operators.ordered`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import vectorized as vec
from tessera.functions.images import euclidean_distance
from tessera.operators.ordered import DEFAULT_ROWS_PER_PIECE, ordered_recurrence
from tessera.operators.rank import rank_within
from tessera.session import ship_package
from tessera.sources.model_store import model_side_fits_broadcast
from tessera.workspace import new_run_dir

K = 10
ALPHA = 0.1
#: What is left of a centroid's weight when older rows no longer count, and when a double holds nothing of it.
FORGOTTEN = 1e-16
NOTHING = 5e-324
#: Row weights that are sent to all tasks at once (some 50 MB); more are joined by Spark's own choice.
MOST_SENT = 1_000_000


def horizon(alpha: float, negligible: float = FORGOTTEN) -> int:
    """How many of a cluster's latest rows matter at this rate (at rate 0 none does, and one is kept)."""
    return 1 if alpha >= 1 or alpha == 0 else math.ceil(math.log(negligible) / math.log1p(-alpha))


def seed(rows: DataFrame, k: int = K, order: str = "image_id") -> DataFrame:
    """The first k rows by ``order`` become clusters 0..k-1 (duplicates kept)."""
    first = rows.orderBy(order).limit(k)
    return first.withColumn(
        "cluster", (F.row_number().over(Window.orderBy(order)) - 1).cast("int")
    )


def centroid_model(seeds: DataFrame, vector: str = "pixels") -> DataFrame:
    """Collapse seed rows (cluster, vector) into one model row of ``centroids``."""
    return seeds.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("cluster", vector))),
            lambda s: s[vector],
        ).alias("centroids")
    )


def collect_centroids(model: DataFrame) -> np.ndarray | None:
    """The model's centroids as a (k x width) array, after checking their size.

    A stored model is bounded by construction (k clusters of the image width);
    it is collected once and checked before it is broadcast.
    """
    row = model.select("centroids").first()
    if row is None or not row[0]:
        return None
    cents = np.asarray(row[0], dtype=np.float64)
    if not model_side_fits_broadcast(cents.shape[0], cents.shape[1]):
        raise ValueError(
            f"a {cents.shape[0]} x {cents.shape[1]} centroid model is too large to broadcast; "
            "assign with assign_exploded instead"
        )
    return cents


def assigner(model: DataFrame, vector: str = "pixels") -> Callable[[DataFrame], DataFrame]:
    """``assign`` for any number of tables, such as the batches of a stream: the model is broadcast once."""
    cents = collect_centroids(model)
    if cents is None:
        return lambda rows: rows.withColumn("cluster", F.lit(None).cast("int")).limit(0)
    fn = vec.nearest_centroid(model.sparkSession, cents)
    return lambda rows: rows.withColumn("cluster", fn(F.col(vector)))


def assign(rows: DataFrame, model: DataFrame, vector: str = "pixels") -> DataFrame:
    """Add ``cluster``: index of the nearest centroid, the lowest on ties.

    Rows are scored in Arrow batches against the broadcast centroids.  With no
    centroids there is nothing to assign to, and no row is returned.
    """
    return assigner(model, vector)(rows)


def distances(rows: DataFrame, model: DataFrame, vector: str = "pixels") -> DataFrame:
    """Add ``distances``: the Euclidean distance to every centroid, in cluster order."""
    cents = collect_centroids(model)
    if cents is None:
        return rows.withColumn("distances", F.lit(None).cast("array<double>")).limit(0)
    fn = vec.centroid_distances(rows.sparkSession, cents)
    return rows.withColumn("distances", fn(F.col(vector)))


def assign_exploded(rows: DataFrame, centroid_rows: DataFrame, id_col: str, vector: str = "pixels") -> DataFrame:
    """Nearest centroid for models too large to broadcast: join on dimension.

    Both sides are exploded to (position, value) and joined on position, so the
    work shuffles by dimension instead of copying the model to every task.
    """
    x = rows.select(id_col, F.posexplode(vector).alias("d", "x"))
    c = centroid_rows.select("cluster", F.posexplode("centroid").alias("d", "c"))
    sq = x.join(c, "d").groupBy(id_col, "cluster").agg(
        F.sum((F.col("x") - F.col("c")) * (F.col("x") - F.col("c"))).alias("sq")
    )
    best = sq.groupBy(id_col).agg(F.min(F.struct(F.sqrt("sq"), F.col("cluster"))).alias("m"))
    return rows.join(best.select(id_col, F.col("m.cluster").alias("cluster")), id_col)


# ---- batch update ---------------------------------------------------------------------


def _weighted_sums(vector: str):
    """Per task and cluster, the sum of its rows' vectors times their weights."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for cluster, rows in batch.groupby("cluster"):
                part = rows["weight"].to_numpy() @ np.vstack(rows[vector].to_numpy())
                sums[cluster] = sums[cluster] + part if cluster in sums else part
        if sums:
            yield pd.DataFrame({"cluster": list(sums), "s": list(sums.values())})

    return add


def batch_update(
    assigned: DataFrame,
    start: DataFrame,
    alpha: float = ALPHA,
    order: str = "image_id",
    vector: str = "pixels",
    negligible: float = NOTHING,
) -> DataFrame:
    """New centroids after ``assigned`` rows (with ``cluster``) move ``start``.

    ``start`` has (cluster, centroid).  Rows with equal order value are copies
    and count once.  Returns cluster, centroid, n_assigned for every start
    cluster; a cluster with no rows keeps its centroid.

    A row's weight follows from its place in its cluster alone, so only ids are shuffled
    and ranked.  Rows whose weight is below ``negligible``, by default those that a double
    can't tell from 0, are counted but not added.
    """
    spark = assigned.sparkSession
    ship_package(spark)
    placed = assigned.select(F.col("cluster").cast("int").alias("cluster"), order)
    path = new_run_dir(spark, "kmeans_places")
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)

    copies = placed.groupBy("cluster", order).agg(F.count("*").alias("copies"))
    counts = copies.groupBy("cluster").agg(F.count("*").alias("n_assigned"))
    later = F.col("n_assigned") - F.col("rank")
    latest = horizon(alpha, negligible)
    weights = (
        rank_within(copies, ["cluster"], [order])
        .join(F.broadcast(counts), "cluster")
        .where(later < latest)
        .select("cluster", order, (alpha * F.pow(F.lit(1.0 - alpha), later) / F.col("copies")).alias("weight"))
    )
    if latest * start.count() <= MOST_SENT:
        weights = F.broadcast(weights)
    sums = assigned.select(order, vector).join(weights, order).select("cluster", "weight", vector)
    sums = sums.mapInPandas(_weighted_sums(vector), "cluster int, s array<double>")
    sums = (
        sums.select("cluster", F.posexplode("s").alias("d", "v"))
        .groupBy("cluster", "d")
        .agg(F.sum("v").alias("v"))
        .groupBy("cluster")
        .agg(F.array_sort(F.collect_list(F.struct("d", "v"))).alias("moves"))
    )
    kept = F.pow(F.lit(1.0 - alpha), F.col("n_assigned"))
    moved = F.zip_with("centroid", "moves", lambda c, m: c * kept + m["v"])
    return (
        start.select(F.col("cluster").cast("int"), "centroid")
        .join(counts, "cluster", "left")
        .join(sums, "cluster", "left")
        .select(
            "cluster",
            F.coalesce(moved, "centroid").alias("centroid"),
            F.coalesce("n_assigned", F.lit(0)).cast("long").alias("n_assigned"),
        )
    )


def batch_fit(
    rows: DataFrame,
    state: DataFrame | None = None,
    k: int = K,
    alpha: float = ALPHA,
    order: str = "image_id",
    vector: str = "pixels",
) -> DataFrame:
    """Train one model, or continue ``state``, with all rows assigned in parallel.

    ``state`` and the result have cluster, centroid, n_updates.  The first rows by
    ``order`` fill the clusters that ``state`` lacks and move nothing; all later
    rows go to the nearest centroid as it was before any of them moved it.
    """
    spark = rows.sparkSession
    schema = T.StructType(KMEANS_STATE_FIELDS)
    start = [] if state is None else state.select(schema.fieldNames()).collect()
    if len(start) < k:
        first = rows.select(order).distinct().orderBy(order).limit(k - len(start))
        picked = rows.join(F.broadcast(first), order, "left_semi").dropDuplicates([order])
        seeds = seed(picked, k - len(start), order).select(
            F.col("cluster") + len(start), F.col(vector).cast("array<double>"), F.lit(0).cast("long")
        )
        start += seeds.collect()
        rows = rows.join(F.broadcast(first), order, "left_anti")
    start = spark.createDataFrame([tuple(r) for r in start], schema)
    assigned = assign(rows, centroid_model(start, "centroid"), vector)
    moved = batch_update(assigned, start, alpha, order, vector)
    return moved.join(start.select("cluster", "n_updates"), "cluster").select(
        "cluster", "centroid", (F.col("n_updates") + F.col("n_assigned")).alias("n_updates")
    )


# ---- the exact recurrence ---------------------------------------------------------------

KMEANS_STATE_FIELDS = [
    T.StructField("cluster", T.IntegerType()),
    T.StructField("centroid", T.ArrayType(T.DoubleType())),
    T.StructField("n_updates", T.LongType()),
]


def kmeans_step(k: int = K, alpha: float = ALPHA, vector: str = "pixels"):
    """Pandas step of the exact recurrence for one key's piece of rows."""

    def step(key, state: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        state = state.sort_values("cluster")
        cents = [np.asarray(c, dtype=np.float64) for c in state["centroid"]]
        counts = [int(n) for n in state["n_updates"]]
        mat = np.vstack(cents) if cents else None
        for vec in rows[vector]:
            x = np.asarray(vec, dtype=np.float64)
            if len(cents) < k:
                cents.append(x.copy())
                counts.append(0)
                mat = np.vstack(cents)
                continue
            diff = mat - x
            j = int(np.argmin(np.sqrt(np.einsum("ij,ij->i", diff, diff))))
            mat[j] = mat[j] + alpha * (x - mat[j])
            counts[j] += 1
        n = 0 if mat is None else mat.shape[0]
        return pd.DataFrame(
            {
                "cluster": np.arange(n, dtype=np.int32),
                "centroid": [mat[i] for i in range(n)],
                "n_updates": np.asarray(counts, dtype=np.int64),
            }
        )

    return step


def recurrence(
    spark: SparkSession,
    rows: DataFrame,
    work_dir: str,
    key_cols: list[str] | None = None,
    order: list[str] | None = None,
    k: int = K,
    alpha: float = ALPHA,
    vector: str = "pixels",
    initial_state: DataFrame | None = None,
    rows_per_piece: int = DEFAULT_ROWS_PER_PIECE,
) -> DataFrame:
    """Exact online k-means per key: cluster, centroid, n_updates (+ key columns).

    With no key columns one model is trained over all rows.  ``initial_state``
    continues earlier models (rows of key columns + cluster, centroid, n_updates).
    """
    order = order or ["image_id"]
    keyed = key_cols is not None and len(key_cols) > 0
    key_cols = list(key_cols) if keyed else ["_key"]
    data = rows if keyed else rows.withColumn("_key", F.lit(0))
    data = data.select(*key_cols, *order, vector)
    key_fields = [f for f in data.schema.fields if f.name in key_cols]
    schema = T.StructType(key_fields + KMEANS_STATE_FIELDS)
    if initial_state is None:
        initial_state = spark.createDataFrame([], schema)
    elif not keyed:
        initial_state = initial_state.withColumn("_key", F.lit(0))
    state = ordered_recurrence(
        spark,
        data,
        key_cols,
        order,
        initial_state,
        schema,
        kmeans_step(k, alpha, vector),
        work_dir,
        rows_per_piece=rows_per_piece,
    )
    return state if keyed else state.drop("_key")
