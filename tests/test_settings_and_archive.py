"""Settings of k-means, training without suspect labels, and archiving a stream, against plain versions.

Images, labels and messages here are made up for the tests.
"""

from __future__ import annotations

from uuid import uuid4

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.operators.kmeans_settings import KMeansSetting, train
from tessera.plans.archive_messages import message_lines
from tessera.sources import messages as wire
from tessera.sources.tables import read_table
from tessera.streaming import archiving, jobs
from tessera.workspace import table_path, work_root


def folder(spark, name: str) -> str:
    return f"{work_root(spark)}/{name}-{uuid4().hex}"


def plain_batches(rows, k: int, alpha: float) -> np.ndarray:
    by_id = sorted(rows)
    centroids = np.array([x for _, _, x in by_id[:k]])
    for day in sorted({day for _, day, _ in by_id}):
        start = centroids.copy()
        for _, own_day, x in by_id[k:]:
            if own_day == day:
                nearest = int(np.argmin(np.linalg.norm(start - x, axis=1)))
                centroids[nearest] = centroids[nearest] + alpha * (np.array(x) - centroids[nearest])
    return centroids


@pytest.mark.parametrize("parts", [1, 7])
def test_settings_learn_from_batches_in_order(spark, parts, monkeypatch):
    monkeypatch.setattr("tessera.operators.kmeans_settings.STRETCHES", 2)
    rng = np.random.default_rng(3)
    rows = [(int(i), int(rng.integers(4)), rng.standard_normal(5).tolist()) for i in rng.permutation(300)]
    table = spark.createDataFrame(rows + rows[:20], "image_id long, day long, pixels array<double>").repartition(parts)
    settings = [KMeansSetting(3, 0.1), KMeansSetting(8, 0.5), KMeansSetting(400, 0.1)]
    trained = train(table, settings, folder(spark, "days"), "day")
    for setting, centroids in zip(settings, trained, strict=True):
        assert np.allclose(centroids, plain_batches(rows, setting.k, setting.alpha), atol=1e-9)


def test_no_rows_give_no_centroids(spark):
    nothing = spark.createDataFrame([], "image_id long, day long, pixels array<double>")
    assert [len(c) for c in train(nothing, [KMeansSetting(3, 0.1)], folder(spark, "days"), "day")] == [0]


def folded(spark, n: int = 90, dim: int = 6):
    """Three classes in five folds; every 15th label is made up to be wrong."""
    rng = np.random.default_rng(5)
    true = rng.integers(0, 3, n)
    x = rng.standard_normal((n, dim)) * 0.3 + np.eye(dim)[true] * 4
    labels = np.where(np.arange(n) % 15 == 7, (true + 1) % 3, true)
    rows = [(k, int(labels[k]), k % 5, x[k].tolist()) for k in range(n)]
    return spark.createDataFrame(rows, "image_id long, label int, fold int, features array<double>"), x, labels


def test_messages_sent_again_are_archived_once(spark, sf0001):
    """Five messages; one is sent three times, its earliest arrival in the last file, and one is made up to be broken."""
    archive = read_table(spark, sf0001, "labelled_images")
    at = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("msg_id"))
    lines = message_lines(archive, train_records=2, score_records=2).withColumns({"sent_at": at, "received_at": at})
    kept = lines.orderBy("msg_id").limit(5).collect()
    schema = lines.schema
    again = [spark.createDataFrame([kept[1]], schema).withColumns({"msg_id": F.lit(i).cast("long"), "received_at": F.timestamp_seconds(F.lit(s))}) for i, s in ((100, 1_800_000_000), (101, 1_600_000_000))]
    broken = spark.createDataFrame([kept[0]], schema).withColumns({"value": F.lit("{"), "msg_id": F.lit(102).cast("long")})
    path = folder(spark, "sent")
    for part in (spark.createDataFrame(kept[:3], schema), again[0], spark.createDataFrame(kept[3:], schema), broken, again[1]):
        part.coalesce(1).write.mode("append").parquet(path)

    results = []
    for files in (1, 100):
        out = folder(spark, "archived")
        for _ in range(2):
            source = jobs.folder_source(spark, path, max_files_per_trigger=files)
            archiving.run_landing_of_records(source, f"{out}/landed", f"{out}/checkpoint")
        added = archiving.enlarge_archive(archive, f"{out}/landed", f"{out}/tables")
        results.append(sorted(added.collect()))
        rejects = spark.read.parquet(f"{out}/landed/rejects").select("msg_id", "reason").collect()
        assert [tuple(r) for r in rejects] == [(102, "bad_json")]
        enlarged = spark.read.parquet(table_path(f"{out}/tables", "labelled_images"))
        assert enlarged.exceptAll(archive).exceptAll(added.drop("msg_id", "pos")).count() == 0
        assert enlarged.count() == archive.count() + len(results[-1])
    assert results[0] == results[1]

    rows = results[0]
    sent = spark.createDataFrame([r for r in kept if r["msg_id"] != kept[1]["msg_id"]], schema).unionByName(again[1])
    expected = wire.split_label(wire.valid_records(wire.decode_items(sent))).collect()
    assert {(r["msg_id"], r["pos"]): (r["pixels"], r["label"]) for r in rows} == {(r["msg_id"], r["pos"]): (r["pixels"], r["label"]) for r in expected}
    assert len({r["image_id"] for r in rows}) == len(rows) == len(expected)
    assert min(r["image_id"] for r in rows) > archive.agg(F.max("image_id")).first()[0]
    assert {r["split"] for r in rows if r["msg_id"] != 101} <= {"train", "test"}


def test_messages_sent_a_microsecond_apart_both_count(spark, sf0001):
    archive = read_table(spark, sf0001, "labelled_images")
    line = message_lines(archive, train_records=1, score_records=1).limit(1)
    at = F.timestamp_micros(F.lit(1_700_000_000_000_000) + F.col("msg_id"))
    two = line.drop("msg_id").crossJoin(spark.range(2).withColumnRenamed("id", "msg_id")).withColumn("sent_at", at)
    path, out = folder(spark, "sent"), folder(spark, "archived")
    two.select(line.columns).write.parquet(path)
    archiving.run_landing_of_records(jobs.folder_source(spark, path), f"{out}/landed", f"{out}/checkpoint")
    assert archiving.enlarge_archive(archive, f"{out}/landed", f"{out}/tables").count() == 2
