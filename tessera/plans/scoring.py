"""Scoring decoded message records with stored models, for batches and streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import kmeans, linear, metrics
from tessera.plans.rows import with_features
from tessera.sources import messages as wire
from tessera.sources.model_store import ModelStore
from tessera.sources.tables import read_table
from tessera.workspace import new_run_dir

WINDOW = "5 seconds"
Scorer = Callable[[DataFrame], DataFrame]


class LoadedModels:
    """Stored models, read once and sent to the tasks once for all batches of a stream.

    ``predict`` and ``assign`` score a table of records, and are None for models left out.
    """

    def __init__(self, store: ModelStore, classifiers: bool = True, clusters: bool = True):
        self.predict = linear.predictor(store.classifier_models()) if classifiers else None
        self.assign = kmeans.assigner(store.kmeans_model()) if clusters else None


def valid_examples(batch: DataFrame, keep=("msg_id", "channel", "received_at")) -> tuple[DataFrame, DataFrame]:
    """Decode a batch of messages: (valid records with pixels and label, rejects)."""
    items = wire.decode_items(batch, keep=tuple(keep))
    return wire.split_label(wire.valid_records(items)), wire.rejected(items)


def record_predictions(examples: DataFrame, predict: Scorer, keep=("msg_id", "pos", "label")) -> DataFrame:
    rows = with_features(examples).select(*keep, "features")
    return predict(rows).select(*keep, "model", "version", "prediction")


def record_clusters(examples: DataFrame, assign: Scorer) -> DataFrame:
    return assign(examples.select("msg_id", "pos", "label", "pixels")).select("msg_id", "pos", "cluster", "label")


def metrics_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric bundle per five-second arrival window of the score channel and per model."""
    msgs = read_table(spark, tables_dir, "image_messages").filter(F.col("channel") == "score")
    examples, _ = valid_examples(msgs)
    examples = examples.withColumn(
        "window_start", F.window("received_at", WINDOW).start
    )
    models = LoadedModels(ModelStore(spark, tables_dir), clusters=False)
    preds = record_predictions(examples, models.predict, keep=("window_start", "msg_id", "pos", "label"))
    b = metrics.bundle(preds, ["window_start", "model"])
    out = new_run_dir(spark, "window_metrics")
    b.write.mode("overwrite").partitionBy("window_start").parquet(out)
    return spark.read.schema(b.schema).parquet(out).select(
        "window_start", "model", "n_rows", "classes", "confusion", "accuracy", "precision", "recall", "f1"
    )
