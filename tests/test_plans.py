"""Plan shapes: scans read only needed columns and no job pairs every row with every row."""

from __future__ import annotations

import contextlib
import io

import pytest

from tessera.plans import clustering, evaluation, features, messages


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        features.validate_images,
        features.greyscale_images,
        clustering.kmeans_assign,
        clustering.cluster_label_counts,
        evaluation.archive_predictions,
        evaluation.accuracy,
        evaluation.metrics_by_source,
    ],
)
def test_archive_jobs_prune_columns_and_avoid_cross_products(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema:") and "pixels" in line]
    assert scans, plan
    for line in scans:
        assert "captured_at" not in line and "loaded_at" not in line


@pytest.mark.parametrize(
    "job", [features.greyscale_images, features.normalize_images, features.center_images, features.standardize_images]
)
def test_only_images_with_repeated_ids_are_shuffled(spark, sf001, tmp_path, job):
    stored = spark.read.parquet(f"{sf001}/labelled_images.parquet")
    stored.repartition(4 * spark.sparkContext.defaultParallelism).write.parquet(str(tmp_path / "labelled_images.parquet"))
    found = job(spark, str(tmp_path))
    plan = _plan(found)
    sent = [step for step in plan.split("\n\n") if ") Exchange\n" in step and "first#" in step]
    assert "Union" in plan and len(sent) == 1  # one branch shuffles whole images, the other none
    rows = lambda df: {r[0]: r[1] for r in df.collect()}
    assert rows(found) == rows(job(spark, sf001)) and found.count() == len(rows(found))


def test_message_jobs_parse_each_message_once(spark, sf001):
    plan = _plan(messages.microbatch_windows(spark, sf001))
    assert plan.count("from_json(") == 1
    assert "producer" not in [l for l in plan.splitlines() if l.startswith("ReadSchema:")][0]
