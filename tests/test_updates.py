"""Parallel updates, message packing, keyed streams and cluster quality against plain versions.

Images, labels and models here are made up for the tests.
"""

from __future__ import annotations

from itertools import combinations
from uuid import uuid4

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.images import IMAGE_WIDTH
from tessera.operators import kmeans, linear
from tessera.plans import archive_messages, clustering
from tessera.plans.rows import with_features
from tessera.sources import messages as wire
from tessera.sources.model_store import ModelStore
from tessera.sources.tables import read_table
from tessera.streaming import jobs, keyed_clusters
from tessera.workspace import work_root
NO_MODELS = "model string, class int, w array<double>, b double, t long"


def folder(spark, name: str) -> str:
    return f"{work_root(spark)}/{name}-{uuid4().hex}"


def learning_table(spark, n: int = 60, dim: int = 6):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 3, n)
    x = rng.standard_normal((n, dim)) + np.eye(dim)[labels] * 3
    rows = [(k, x[k].tolist(), int(labels[k])) for k in range(n)]
    return spark.createDataFrame(rows + rows[:5], "image_id long, features array<double>, label int"), x, labels


def by_model(weights) -> dict:
    return {(r["model"], r["class"]): (np.array(r["w"]), r["b"], r["t"]) for r in weights.collect()}


def test_more_models_than_one_broadcast_holds(spark, monkeypatch):
    from tessera.sources import model_store

    monkeypatch.setattr(linear, "model_side_fits_broadcast", lambda n, width: model_store.model_side_fits_broadcast(n, width, limit=8 * 4000))
    rows, x, _ = learning_table(spark)
    rng = np.random.default_rng(2)
    w = rng.standard_normal((1000, 3, 6))
    stored = [("sgd", v, c, w[v, c].tolist(), 0.0) for v in range(1000) for c in range(3)]
    models = linear.models_table(spark.createDataFrame(stored, "model string, version int, class int, w array<double>, b double"))
    got = linear.predict(rows.where("image_id in (10, 20)"), models).collect()
    assert len(got) == 2000
    assert all(r["prediction"] == int(np.argmax(w[r["version"]] @ x[r["image_id"]])) for r in got)


def test_archived_images_survive_the_wire(spark, odd):
    archive = read_table(spark, odd, "labelled_images")
    lines = archive_messages.message_lines(archive, train_records=7, score_records=9).select("channel", "batch_no", "value")
    path = folder(spark, "messages")
    lines.write.parquet(path)
    items = wire.decode_items(spark.read.parquet(path), keep=("channel", "batch_no"))
    assert wire.rejected(items).count() == 0
    got = {(r["channel"], r["batch_no"], r["pos"]): (r["pixels"], r["label"]) for r in wire.split_label(wire.valid_records(items)).collect()}
    expected: dict[str, dict] = {"train": {}, "score": {}}
    for r in archive.collect():
        split = (r["split"] or "").strip().lower()
        pixels = r["pixels"] or []
        whole = len(pixels) == IMAGE_WIDTH and all(v is not None and np.isfinite(v) for v in pixels)
        if whole and r["label"] in range(10) and split in ("train", "test"):
            expected["train" if split == "train" else "score"][r["image_id"]] = (pixels, r["label"])
    for channel, size in (("train", 7), ("score", 9)):
        for place, image in enumerate(sorted(expected[channel])):
            assert got.pop((channel, place // size, place % size)) == expected[channel][image]
    assert not got


def test_records_are_shuffled_only_into_their_messages(spark, monkeypatch):
    rows = [(k, "train" if k % 3 else "test", k % 10, [float(k)] * IMAGE_WIDTH) for k in (*range(20), 4, 9)]
    archive = spark.createDataFrame(rows, "image_id long, split string, label int, pixels array<double>")

    def lines():
        found = archive_messages.message_lines(archive, train_records=4, score_records=3)
        return found._jdf.queryExecution().optimizedPlan().toString(), sorted(found.select("msg_id", "value").collect())

    plan, sent = lines()
    monkeypatch.setattr(archive_messages, "MOST_SENT", 0)
    joined_plan, joined = lines()
    assert "strategy=broadcast" in plan and len(sent) == 7
    assert joined == sent and plan.count("strategy=broadcast") == joined_plan.count("strategy=broadcast") + 1


def test_cluster_agreement_equals_counting_pairs(spark):
    rng = np.random.default_rng(4)
    rows = [(v, int(c), 1.5, int(c if rng.random() < 0.6 else rng.integers(3))) for v in (1, 2) for c in rng.integers(0, 3, 40)]
    rows += [(3, 0, 1.0, 5), (4, 1, 1.0, 5), (4, 1, 2.0, 5)]
    schema = "version int, cluster int, distance double, label int"
    got = {r["version"]: r for r in clustering.match_with_labels(spark.createDataFrame(rows, schema)).collect()}
    for version in (1, 2):
        own = [(c, label) for v, c, _, label in rows if v == version]
        pairs = list(combinations(own, 2))
        both = sum(a == b for a, b in pairs)
        same_cluster, same_label = (sum(a[k] == b[k] for a, b in pairs) for k in (0, 1))
        chance = same_cluster * same_label / len(pairs)
        assert got[version]["adjusted_rand"] == pytest.approx((both - chance) / ((same_cluster + same_label) / 2 - chance))
        most = sum(max(sum(x == (c, label) for x in own) for label in range(3)) for c in range(3))
        assert got[version]["purity"] == pytest.approx(most / 40) and got[version]["mean_distance"] == 1.5
    assert got[3]["adjusted_rand"] is None and got[4]["adjusted_rand"] is None and got[4]["mean_distance"] == 1.5


@pytest.fixture(scope="module")
def message_parts(spark, sf0001):
    """Messages of three feeders in arrival order, as a folder of several files."""
    archive = read_table(spark, sf0001, "labelled_images")
    lines = archive_messages.message_lines(archive, train_records=2, score_records=2).where("channel = 'train'")
    at = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("batch_no"))
    lines = lines.withColumns({"received_at": at, "producer": F.concat(F.lit("feeder-"), (F.col("batch_no") % 3).cast("string"))})
    path = folder(spark, "parts")
    kept = lines.where("batch_no < 6").orderBy("batch_no").collect()
    for k in range(0, len(kept), 2):
        spark.createDataFrame(kept[k : k + 2], lines.schema).coalesce(1).write.mode("append").parquet(path)
    return path, kept


def test_models_by_producer_do_not_depend_on_cuts_and_restarts(spark, message_parts):
    path, _ = message_parts
    results = []
    for files in (1, 100):
        out = folder(spark, "keyed")
        for _ in range(2):
            source = jobs.folder_source(spark, path, max_files_per_trigger=files)
            keyed_clusters.run_keyed_clusters(source, f"{out}/models", f"{out}/checkpoint", k=2)
        rows = keyed_clusters.latest_models(spark, f"{out}/models").orderBy("producer", "cluster").collect()
        results.append([(r["producer"], r["cluster"], r["n_updates"], r["centroid"]) for r in rows])
    assert results[0] == results[1]
    records = wire.split_label(wire.valid_records(wire.decode_items(spark.read.parquet(path), keep=("producer", "received_at", "msg_id"))))
    for producer in ("feeder-0", "feeder-1", "feeder-2"):
        images = [np.array(r["pixels"]) for r in records.where(F.col("producer") == producer).orderBy("received_at", "msg_id", "pos").collect()]
        centroids, counts = images[:2], [0, 0]
        for x in images[2:]:
            nearest = int(np.argmin([np.linalg.norm(x - c) for c in centroids]))
            centroids[nearest] = centroids[nearest] + 0.1 * (x - centroids[nearest])
            counts[nearest] += 1
        own = [r for r in results[0] if r[0] == producer]
        assert [r[2] for r in own] == counts and all(np.allclose(r[3], c) for r, c in zip(own, centroids, strict=True))


def test_every_batch_is_timed_once(spark, sf0001, message_parts):
    path, kept = message_parts
    out = folder(spark, "timed")
    models = jobs.scoring.LoadedModels(ModelStore(spark, sf0001), clusters=False)
    for _ in range(2):
        jobs.run_scoring(
            jobs.folder_source(spark, path, max_files_per_trigger=1), models, f"{out}/tables", f"{out}/checkpoint",
            metrics_out=False, clusters_out=False, predictions_out=True, timings_out=True,
        )
    rows = spark.read.parquet(f"{out}/tables/timings").orderBy("batch_id").collect()
    assert [r["batch_id"] for r in rows] == [0, 1, 2] and sum(r["n_messages"] for r in rows) == len(kept)
    assert [r["started_at"] for r in rows] == sorted(r["started_at"] for r in rows) and all(r["processing_ms"] > 0 for r in rows)
    scored = spark.read.parquet(f"{out}/tables/predictions").select("msg_id", "pos").distinct().count()
    assert sum(r["n_records"] for r in rows) == scored > 0


def test_features_are_worked_out_once(spark, sf0001):
    rows = with_features(read_table(spark, sf0001, "labelled_images")).select("image_id", "features")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("+ 2048)") == 1


def test_rows_that_matter_at_any_rate():
    assert [kmeans.horizon(alpha) for alpha in (0.0, 0.1, 1.0)] == [1, 350, 1]
