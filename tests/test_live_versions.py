"""A stream scored with the model versions live at each message's arrival.  Registry times are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import linear
from tessera.plans import scoring
from tessera.sources.model_store import ModelStore
from tessera.sources.tables import MODEL_VERSIONS, read_table
from tessera.streaming import jobs
from tessera.streaming.live_versions import LiveClassifiers, evaluate_live_versions, run_live_scoring
from tessera.workspace import new_run_dir


def expected(spark, tables_dir, registry):
    """Every usable version scores every record; the live one of each message is picked afterwards."""
    store = ModelStore(spark, tables_dir)
    messages = read_table(spark, tables_dir, "image_messages").where("channel = 'score'")
    predict = linear.predictor(store.classifier_models(store.usable_classifier_versions()))
    rows = scoring.record_predictions(scoring.valid_examples(messages)[0], predict, keep=("msg_id", "received_at", "label")).collect()
    live = {(r["model"], r["version"]): r["committed_at"] for r in registry if r["status"] == "committed" and r["committed_at"]}
    counts = {}
    for r in rows:
        usable = [s["version"] for s in rows if s["msg_id"] == r["msg_id"] and s["model"] == r["model"]]
        in_time = [v for v in usable if (r["model"], v) in live and live[r["model"], v] <= r["received_at"]]
        if in_time and r["version"] == max(in_time):
            n, right = counts.get((r["msg_id"], r["model"], r["version"]), (0, 0))
            counts[r["msg_id"], r["model"], r["version"]] = n + 1, right + (r["prediction"] == r["label"])
    return counts


def by_key(df):
    return {(r["msg_id"], r["model"], r["version"]): (r["n_rows"], r["n_correct"]) for r in df.collect()}


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_each_message_meets_the_versions_of_its_time(spark, tables, request):
    folder = request.getfixturevalue(tables)
    found = by_key(evaluate_live_versions(spark, folder))
    assert found == expected(spark, folder, read_table(spark, folder, "model_versions").collect())


def test_versions_committed_while_the_stream_runs(spark, sf0001, tmp_path):
    rows = read_table(spark, sf0001, "image_messages").where("channel = 'score' and length(value) > 20000").limit(1)
    weights = read_table(spark, sf0001, "classifier_weights").where("model = 'sgd' and version = 1").drop("version")
    weights.withColumn("version", F.explode(F.array(F.lit(1), F.lit(2)))).write.partitionBy("model", "version").parquet(str(tmp_path / "classifier_weights"))
    registry, inbox, out = str(tmp_path / "model_versions"), str(tmp_path / "inbox"), new_run_dir(spark, "live_test")
    models = LiveClassifiers(ModelStore(spark, root=str(tmp_path)))
    day = lambda n: dt.datetime(2026, 3, n)

    def arrive(msg_id, n):
        own = rows.withColumns({"msg_id": F.lit(msg_id).cast("long"), "received_at": F.lit(day(n))})
        own.coalesce(1).write.mode("append").parquet(inbox)
        run_live_scoring(jobs.folder_source(spark, inbox, max_files_per_trigger=1), models, f"{out}/tables", f"{out}/checkpoint")

    def commit(version, n):
        row = ("sgd", version, "run", "committed", day(n), day(n), None)
        spark.createDataFrame([row], MODEL_VERSIONS).write.mode("append").parquet(registry)

    commit(1, 5)
    arrive(1, 4)
    arrive(2, 6)
    commit(2, 8)
    arrive(3, 7)
    arrive(4, 9)
    found = by_key(spark.read.parquet(f"{out}/tables/scores"))
    assert sorted(key[::2] for key in found) == [(2, 1), (3, 1), (4, 2)]
