"""Learners, k-means, folds, ranks and metrics against worked examples and brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.vectorized import distances_to, nearest_to
from tessera.operators import kmeans, metrics
from tessera.workspace import new_run_dir

X2 = np.array([[1.0, 2.0], [2.0, 0.0]])
# One binary model (class 0 is the positive class): row 1 positive, row 2 negative.
Y2 = np.array([0, 1])


def _plain_pass(setting, x, y, n_classes):
    """Plain per-class loop of the same rules, for comparison."""
    w = np.zeros((n_classes, x.shape[1]))
    b = np.zeros(n_classes)
    t = 1
    alpha, eta0, c = setting.alpha or 0, setting.eta0 or 0, setting.c or 0
    for xi, yi in zip(x, y):
        for k in range(n_classes):
            s = 1.0 if yi == k else -1.0
            z = s * (w[k] @ xi + b[k])
            hinge = max(0.0, 1 - z)
            shrink = 1.0
            if setting.family == "perceptron":
                u = eta0 if z <= 0 else 0.0
            elif setting.family == "sgd":
                eta = 1 / (alpha * (alpha ** -0.75 + t - 1)) if setting.learning_rate == "optimal" else eta0
                u = (eta if z <= 1 else 0.0) if setting.loss == "hinge" else eta * min(2 * hinge, 1e12)
                shrink = max(0.0, 1 - eta * alpha)
            else:
                sq = xi @ xi
                u = min(c, hinge / sq) if setting.loss == "hinge" else hinge / (sq + 1 / (2 * c))
            w[k] = shrink * w[k] + u * s * xi
            b[k] += u * s
        t += 1
    return w, b


# ---- k-means ---------------------------------------------------------------------------------


def _rows(spark, vectors, key=None):
    data = [(i, key, [float(v) for v in vec]) for i, vec in enumerate(vectors)]
    return spark.createDataFrame(data, "image_id long, source string, pixels array<double>")


def _exact(vectors, k, alpha):
    cents, counts = [], []
    for v in vectors:
        v = np.asarray(v, dtype=float)
        if len(cents) < k:
            cents.append(v.copy())
            counts.append(0)
            continue
        j = int(np.argmin([np.linalg.norm(c - v) for c in cents]))
        cents[j] = cents[j] + alpha * (v - cents[j])
        counts[j] += 1
    return cents, counts


def test_nearest_by_products_equals_measured_distances():
    rng = np.random.default_rng(12)
    c = rng.integers(0, 3, size=(12, 5)).astype(float)
    c[7] = c[2]
    x = np.concatenate([rng.integers(0, 3, size=(400, 5)), c, 1e8 + rng.random((50, 5))]).astype(float)
    assert nearest_to(x, c, x @ c.T).tolist() == np.argmin(distances_to(x, c), axis=1).tolist()


def test_recurrence_golden_case(spark):
    rows = _rows(spark, [[0, 0], [10, 0], [5, 0], [5.2, 0]])
    out = kmeans.recurrence(spark, rows.select("image_id", "pixels"), new_run_dir(spark, "t"), k=2)
    got = {r["cluster"]: (r["centroid"], r["n_updates"]) for r in out.collect()}
    assert got[0][0] == pytest.approx([0.97, 0]) and got[1][0] == pytest.approx([10, 0])
    assert (got[0][1], got[1][1]) == (2, 0)


def test_batch_update_golden_case(spark):
    rows = _rows(spark, [[5, 0], [5.2, 0]])
    start = spark.createDataFrame([(0, [0.0, 0.0]), (1, [10.0, 0.0])], "cluster int, centroid array<double>")
    model = kmeans.centroid_model(start.withColumnRenamed("centroid", "pixels"))
    moved = kmeans.batch_update(kmeans.assign(rows, model), start, alpha=0.1)
    got = {r["cluster"]: (r["centroid"], r["n_assigned"]) for r in moved.collect()}
    assert got[0] == (pytest.approx([0.5, 0.0]), 1)
    assert got[1] == (pytest.approx([9.52, 0.0]), 1)


def test_recurrence_in_many_pieces_matches_plain_loop(spark):
    rng = np.random.default_rng(11)
    vecs = rng.normal(size=(120, 6)) * 10
    vecs[5] = vecs[2]  # duplicate seeds are kept
    rows = _rows(spark, vecs)
    doubled = rows.unionByName(rows.filter(F.col("image_id") % 7 == 0))  # copies count once
    out = kmeans.recurrence(
        spark, doubled.select("image_id", "pixels"), new_run_dir(spark, "t"), k=4, rows_per_piece=16
    )
    cents, counts = _exact(vecs, 4, 0.1)
    got = {r["cluster"]: r for r in out.collect()}
    for j in range(4):
        assert np.allclose(got[j]["centroid"], cents[j], rtol=1e-12, atol=1e-12)
        assert got[j]["n_updates"] == counts[j]


def test_keyed_recurrence_with_a_hot_key(spark):
    rng = np.random.default_rng(5)
    hot = rng.normal(size=(90, 4))
    small = rng.normal(size=(3, 4))
    rows = _rows(spark, hot, "hot").unionByName(
        _rows(spark, small, "small").withColumn("image_id", F.col("image_id") + 1000)
    )
    out = kmeans.recurrence(
        spark, rows.select("source", "image_id", "pixels"), new_run_dir(spark, "t"),
        key_cols=["source"], k=3, rows_per_piece=10,
    )
    got = {(r["source"], r["cluster"]): r for r in out.collect()}
    cents, counts = _exact(hot, 3, 0.1)
    for j in range(3):
        assert np.allclose(got[("hot", j)]["centroid"], cents[j], atol=1e-12)
        assert got[("hot", j)]["n_updates"] == counts[j]
    assert sorted(c for s, c in got if s == "small") == [0, 1, 2]


def test_batch_update_matches_closed_form_over_many_pieces(spark):
    rng = np.random.default_rng(2)
    vecs = rng.normal(size=(200, 5)) * 3
    start_c = rng.normal(size=(3, 5)) * 3
    rows = _rows(spark, vecs)
    start = spark.createDataFrame([(i, [float(v) for v in c]) for i, c in enumerate(start_c)], "cluster int, centroid array<double>")
    model = kmeans.centroid_model(start.withColumnRenamed("centroid", "pixels"))
    assigned = kmeans.assign(rows.repartition(7), model)
    moved = {r["cluster"]: r for r in kmeans.batch_update(assigned, start).collect()}
    near = np.argmin(((vecs[:, None, :] - start_c[None]) ** 2).sum(-1), axis=1)
    for j in range(3):
        xs = vecs[near == j]
        c = start_c[j].copy()
        for x in xs:
            c = c + 0.1 * (x - c)
        assert np.allclose(moved[j]["centroid"], c, rtol=1e-10, atol=1e-10)
        assert moved[j]["n_assigned"] == len(xs)


# ---- folds, ranks, metrics, grid -----------------------------------------------------------------


def test_metric_bundle_golden_case(spark):
    preds = spark.createDataFrame(
        [(0, 0), (0, 1), (1, 1), (1, 1), (2, 0), (2, 3)], "label int, prediction int"
    ).withColumn("g", F.lit("m"))
    b = metrics.bundle(preds, ["g"]).first()
    assert b["classes"] == [0, 1, 2, 3] and b["accuracy"] == 0.5
    assert b["confusion"] == [[1, 1, 0, 0], [0, 2, 0, 0], [1, 0, 0, 1], [0, 0, 0, 0]]
    assert b["precision"] == pytest.approx([0.5, 2 / 3, 0, 0])
    assert b["recall"] == pytest.approx([0.5, 1, 0, 0])
    assert b["f1"] == pytest.approx([0.5, 0.8, 0, 0])
    cells = metrics.dense_cells(preds, ["g"])
    assert cells.count() == 16 and cells.agg(F.sum("n")).first()[0] == 6


def test_kmeans_batch_fit_continues_and_counts_copies_once(spark):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((90, 5)) * 10
    table = spark.createDataFrame([(k // 10, k % 10, v.tolist()) for k, v in enumerate(x)], "a long, b long, pixels array<double>")
    rows = table.union(table.where("b = 3")).selectExpr("struct(a, b) as at", "pixels")
    parts = [rows.where("at.a = 0 and at.b < 2"), rows.where("at.a < 5 and (at.a > 0 or at.b > 1)"), rows.where("at.a >= 5")]
    state, centroids, counts = None, np.empty((0, 5)), np.zeros(4, int)
    for part, own in zip(parts, (x[:2], x[2:50], x[50:]), strict=True):
        state = kmeans.batch_fit(part, state, k=4, order="at")
        missing = 4 - len(centroids)
        centroids = np.vstack([centroids, own[:missing]])
        start = centroids.copy()
        for v in own[missing:]:
            j = np.linalg.norm(start - v, axis=1).argmin()
            centroids[j] += 0.1 * (v - centroids[j])
            counts[j] += 1
        got = state.orderBy("cluster").collect()
        assert [r["n_updates"] for r in got] == counts[: len(got)].tolist()
        assert np.allclose([r["centroid"] for r in got], centroids)


def test_slow_rates_and_copies_in_one_batch(spark):
    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(60, 4))
    rows = _rows(spark, vecs).withColumn("cluster", F.lit(0))
    rows = rows.union(rows).union(rows.where("image_id % 3 = 0"))
    start = spark.createDataFrame([(0, [1.0] * 4), (1, [2.0] * 4)], "cluster int, centroid array<double>")
    for alpha in (0.0, 1e-4, 0.5, 1.0):
        want = np.ones(4)
        for x in vecs:
            want = want + alpha * (x - want)
        got = {r["cluster"]: r for r in kmeans.batch_update(rows, start, alpha).collect()}
        assert np.allclose(got[0]["centroid"], want) and got[0]["n_assigned"] == 60
        assert got[1]["centroid"] == [2.0] * 4 and got[1]["n_assigned"] == 0
