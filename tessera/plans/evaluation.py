"""Scoring the archive with stored classifiers, and the metric reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import linear, metrics
from tessera.plans.rows import images, labelled, learning_rows, one_per_id, usable, with_features
from tessera.sources.model_store import EXPORT_NAMES, ModelStore
from tessera.workspace import new_run_dir


def load_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest committed, complete and finite version of each stored model."""
    return ModelStore(spark, tables_dir).chosen_versions()


def save_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export each chosen version to its own folder under the export names.

    A rerun overwrites; a manifest row is written only after its export finished.
    """
    store = ModelStore(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "exports")
    chosen = store.chosen_versions().collect()
    manifest = []
    for row in sorted(chosen, key=lambda r: EXPORT_NAMES[r["model"]]):
        name = EXPORT_NAMES[row["model"]]
        src = store.centroids() if row["model"] == "kmeans" else store.weights()
        part = src.filter((F.col("model") == row["model"]) & (F.col("version") == row["version"]))
        part.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        n = spark.read.parquet(f"{out_dir}/{name}").count()
        manifest.append((name, row["model"], int(row["version"]), int(n)))
    spark.createDataFrame(
        manifest, "file_name string, model string, version int, n_rows bigint"
    ).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/_manifest")
    return spark.read.parquet(f"{out_dir}/_manifest")


def eval_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable, non-flat, labelled test images with features."""
    return learning_rows(spark, tables_dir, "test")


def predictions(rows: DataFrame, models: DataFrame, keep: list[str]) -> DataFrame:
    """Predict with every model, then drop copies on (image_id, model)."""
    scored = linear.predict(rows.select(*keep, "features"), models).select(*keep, "model", "version", "prediction")
    return one_per_id(scored, ["image_id", "model"])


def archive_predictions(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    models = ModelStore(spark, tables_dir).classifier_models()
    return predictions(eval_rows(spark, tables_dir), models, ["image_id", "label", *extra])


def linear_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction of every usable stored classifier for every usable non-flat image."""
    rows = with_features(usable(images(spark, tables_dir)))
    models = ModelStore(spark, tables_dir).classifier_models()
    out = new_run_dir(spark, "predictions")
    predictions(rows, models, ["image_id"]).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("image_id", "model", "version", "prediction")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.dense_cells(archive_predictions(spark, tables_dir), ["model"])


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.accuracy(archive_predictions(spark, tables_dir), ["model"])


def precision_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    pc = metrics.per_class(archive_predictions(spark, tables_dir), ["model"])
    return pc.select("model", "class", "tp", "n_predicted", "precision")


def recall_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    pc = metrics.per_class(archive_predictions(spark, tables_dir), ["model"])
    return pc.select("model", "class", "tp", "n_true", "recall")


def f1_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    pc = metrics.per_class(archive_predictions(spark, tables_dir), ["model"])
    return pc.select("model", "class", "f1")


def evaluate_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full metric bundle per model on the test images, written as a metrics table."""
    b = metrics.bundle(archive_predictions(spark, tables_dir), ["model", "version"])
    out = new_run_dir(spark, "metrics")
    b.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(
        "model", "version", "n_rows", "classes", "confusion", "accuracy", "precision", "recall", "f1"
    )


def metrics_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = archive_predictions(spark, tables_dir, extra=("source",))
    return metrics.bundle(preds, ["source", "model"]).drop("version")


def suspect_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images whose label is probably wrong: every usable classifier predicts the same other class."""
    rows = with_features(labelled(usable(images(spark, tables_dir))))
    models = ModelStore(spark, tables_dir).classifier_models()
    scored = linear.predict(rows.select("image_id", "source", "label", "features"), models)
    agreed = scored.groupBy("image_id").agg(
        F.any_value("source").alias("source"),
        F.any_value("label").alias("label"),
        F.min("prediction").alias("suggested_label"),
        F.max("prediction").alias("highest"),
    )
    return agreed.where("suggested_label = highest and suggested_label != label").drop("highest")


def accuracy_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of every usable committed classifier version on the test images."""
    store = ModelStore(spark, tables_dir)
    models = store.classifier_models(store.usable_classifier_versions())
    rows = eval_rows(spark, tables_dir).select("image_id", "label", "features")
    scored = linear.predict(rows, models).select("image_id", "label", "model", "version", "prediction")
    scored = one_per_id(scored, ["image_id", "model", "version"])
    return metrics.accuracy(scored, ["model", "version"])
