"""Streams equal the batch jobs, however the input is cut and however often restarted."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import messages as batch_messages
from tessera.sources.model_store import ModelStore
from tessera.sources.tables import read_table
from tessera.operators import linear
from tessera.streaming import jobs


def _arrivals(spark, tables_dir: str, channel: str | None = None):
    msgs = read_table(spark, tables_dir, "image_messages")
    if channel:
        msgs = msgs.filter(F.col("channel") == channel)
    return msgs.orderBy("received_at", "msg_id").collect()


def _drop_files(spark, rows, folder: str, start: int, stop: int) -> None:
    """Write messages start..stop-1 as one Parquet file each, in arrival order."""
    from tessera.sources.tables import IMAGE_MESSAGES

    for i in range(start, stop):
        spark.createDataFrame([rows[i]], IMAGE_MESSAGES).coalesce(1).write.parquet(f"{folder}/m{i:05d}")


def _inbox(spark, rows, n):
    folder = tempfile.mkdtemp(prefix="inbox-")
    _drop_files(spark, rows, folder, 0, n)
    return folder


def _source(spark, folder, channel=None):
    # Each message file sits in its own sub-folder, so read them with a recursive glob.
    return jobs.folder_source(spark, f"{folder}/*", channel=channel, max_files_per_trigger=1)


def test_ingest_equals_batch_decode_across_a_restart(spark, sf001):
    rows = _arrivals(spark, sf001)
    folder = _inbox(spark, rows, 2)
    out = tempfile.mkdtemp(prefix="ingest-")
    jobs.run_ingest(_source(spark, folder), f"{out}/tables", f"{out}/checkpoint")
    _drop_files(spark, rows, folder, 2, len(rows))
    jobs.run_ingest(_source(spark, folder), f"{out}/tables", f"{out}/checkpoint")
    got = spark.read.parquet(f"{out}/tables/examples").drop("batch_id")
    want = batch_messages.split_label(spark, sf001)
    assert got.count() == want.count()
    assert got.select("msg_id", "pos", "pixels", "label").exceptAll(want).count() == 0
    rejects = spark.read.parquet(f"{out}/tables/rejects").drop("batch_id")
    assert rejects.exceptAll(batch_messages.decode_rejects(spark, sf001)).count() == 0


def test_replayed_batch_does_not_duplicate(spark, sf001):
    rows = _arrivals(spark, sf001)
    folder = _inbox(spark, rows, len(rows))
    out = tempfile.mkdtemp(prefix="replay-")
    jobs.run_ingest(_source(spark, folder), f"{out}/tables", f"{out}/checkpoint")
    first = spark.read.parquet(f"{out}/tables/examples").count()
    # Forget that the last batch finished: the restart must redo it in place.
    commits = f"{out}/checkpoint/commits"
    last = max(os.listdir(commits), key=lambda n: int(n) if n.isdigit() else -1)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    jobs.run_ingest(_source(spark, folder), f"{out}/tables", f"{out}/checkpoint")
    assert spark.read.parquet(f"{out}/tables/examples").count() == first


def test_landing_keeps_every_row_once(spark, sf001):
    rows = _arrivals(spark, sf001)
    folder = _inbox(spark, rows, 1)
    out = tempfile.mkdtemp(prefix="land-")
    jobs.run_message_landing(_source(spark, folder), f"{out}/raw", f"{out}/checkpoint")
    _drop_files(spark, rows, folder, 1, len(rows))
    jobs.run_message_landing(_source(spark, folder), f"{out}/raw", f"{out}/checkpoint")
    raw = spark.read.parquet(f"{out}/raw")
    assert raw.count() == len(rows)
    assert raw.exceptAll(read_table(spark, sf001, "image_messages")).count() == 0


@pytest.mark.parametrize("per_file", [True, False])
def test_kmeans_stream_is_independent_of_batch_cuts(spark, sf001, per_file):
    rows = _arrivals(spark, sf001, "train")
    folder = _inbox(spark, rows, len(rows))
    out = tempfile.mkdtemp(prefix="km-")
    store = ModelStore(spark, None, root=f"{out}/models")
    source = jobs.folder_source(spark, f"{folder}/*", "train", max_files_per_trigger=1 if per_file else None)
    jobs.run_kmeans_training(source, store, f"{out}/work", f"{out}/checkpoint")
    got = {r["cluster"]: r for r in jobs.KMeansVersions(store, f"{out}/work").final().collect()}
    # The same recurrence run once over all records in arrival order.
    recs = (
        jobs.scoring.valid_examples(read_table(spark, sf001, "image_messages").filter("channel = 'train'"))[0]
        .orderBy("received_at", "msg_id", "pos")
        .collect()
    )
    cents, counts = [], []
    for r in recs:
        x = np.asarray(r["pixels"])
        if len(cents) < 10:
            cents.append(x.copy())
            counts.append(0)
            continue
        j = int(np.argmin([np.linalg.norm(c - x) for c in cents]))
        cents[j] = cents[j] + 0.1 * (x - cents[j])
        counts[j] += 1
    assert sorted(got) == list(range(len(cents)))
    for j, c in enumerate(cents):
        assert np.allclose(got[j]["centroid"], c, rtol=1e-12)
        assert got[j]["n_updates"] == counts[j]


def test_scoring_stream_matches_batch_scoring(spark, sf001):
    rows = _arrivals(spark, sf001, "score")
    folder = _inbox(spark, rows, len(rows))
    out = tempfile.mkdtemp(prefix="score-")
    models = jobs.scoring.LoadedModels(ModelStore(spark, sf001))
    jobs.run_scoring(
        _source(spark, folder, "score"), models, f"{out}/tables", f"{out}/checkpoint", predictions_out=True
    )
    got = spark.read.parquet(f"{out}/tables/predictions").drop("batch_id")
    msgs = read_table(spark, sf001, "image_messages").filter("channel = 'score'")
    examples, _ = jobs.scoring.valid_examples(msgs)
    want = jobs.scoring.record_predictions(examples, linear.predictor(ModelStore(spark, sf001).classifier_models()))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    lines = spark.read.schema("cluster int, label int").csv(f"{out}/tables/assignments")
    assert lines.count() == spark.read.parquet(f"{out}/tables/clusters").count()


def test_first_message_only_keeps_one_message_per_batch(spark, sf001):
    rows = _arrivals(spark, sf001)
    folder = _inbox(spark, rows, len(rows))
    out = tempfile.mkdtemp(prefix="first-")
    trigger = jobs.Trigger(first_message_only=True)
    # All files in one micro-batch: only the earliest message survives.
    source = jobs.folder_source(spark, f"{folder}/*")
    jobs.run_ingest(source, f"{out}/tables", f"{out}/checkpoint", trigger)
    kept = spark.read.parquet(f"{out}/tables/examples").select("msg_id").distinct().collect()
    assert [r["msg_id"] for r in kept] == [rows[0]["msg_id"]]


def test_metrics_are_written_under_their_headings(spark):
    # Made-up metrics of one message.
    row = (7, "sgd", 2, 32, [3, 5], [[1, 0], [31, 0]], 1 / 32, [1 / 32, 0.0], [1.0, 0.0], [2 / 33, 0.0])
    rows = spark.createDataFrame([row], jobs.T.StructType(jobs.METRIC_FIELDS))
    assert jobs.metrics_as_text(rows).first()["report"].split("\n") == [
        "model: sgd", "metrics:", "Confusion matrix:", "1 0", "31 0", "Accuracy:", "0.0313",
        "Precisions:", "0.0313 0.0000", "Recalls:", "1.0000 0.0000", "F1 Scores:", "0.0606 0.0000",
    ]


def test_every_scored_message_has_a_report(spark, sf001):
    reports = jobs.metrics_report(spark, sf001).collect()
    scored = jobs.evaluate_stream(spark, sf001).collect()
    assert scored
    assert sorted((r["msg_id"], r["model"], r["version"]) for r in reports) == sorted((r["msg_id"], r["model"], r["version"]) for r in scored)
    lines = {(r["msg_id"], r["model"]): r["report"].split("\n") for r in reports}
    for r in scored:
        matrix = lines[r["msg_id"], r["model"]][3 : 3 + len(r["classes"])]
        assert [[int(n) for n in line.split(" ")] for line in matrix] == r["confusion"]


def test_suspect_labels_are_those_all_classifiers_contradict(spark, sf001):
    from tessera.plans import evaluation

    predicted: dict[int, set[int]] = {}
    for r in evaluation.linear_predict(spark, sf001).collect():
        predicted.setdefault(r["image_id"], set()).add(r["prediction"])
    stored = {r["image_id"]: r for r in read_table(spark, sf001, "labelled_images").select("image_id", "source", "label").collect()}
    want = {
        (k, stored[k]["source"], stored[k]["label"], min(classes))
        for k, classes in predicted.items()
        if len(classes) == 1 and stored[k]["label"] in range(10) and stored[k]["label"] not in classes
    }
    got = evaluation.suspect_labels(spark, sf001).collect()
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want
