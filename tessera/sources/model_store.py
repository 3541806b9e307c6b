"""Models as versioned tables.

Three tables describe stored models: ``classifier_weights`` (one row per model,
version and one-vs-rest class), ``cluster_centroids`` (one row per version and
cluster) and ``model_versions`` (the registry).  A version is used only when the
registry marks it ``committed`` and its rows are complete and finite.

A store reads an optional read-only folder of existing tables plus its own
writable root.  Writing a version overwrites ``<table>/model=<m>/version=<v>``
and then appends a ``committed`` registry row, so a crash mid-write leaves an
uncommitted version that readers ignore, and a rerun replaces rather than
duplicates it.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tessera.functions.images import IMAGE_WIDTH, NUM_CLASSES, PLANE, all_finite
from tessera.sources.tables import (
    CLASSIFIER_WEIGHTS,
    CLUSTER_CENTROIDS,
    MODEL_VERSIONS,
    read_table,
)

CLASSIFIERS = ("perceptron", "sgd", "passive_aggressive")
KMEANS = "kmeans"
# Export names: 'ml' prefix numbered perceptron, sgd, passive_aggressive; 'cl' for k-means.
EXPORT_NAMES = {
    "perceptron": "ml_model1",
    "sgd": "ml_model2",
    "passive_aggressive": "ml_model3",
    "kmeans": "cl_model1",
}
# Largest model side joined to every row by broadcast; beyond it a shuffle is used.
BROADCAST_MODEL_BYTES = 64 * 1024 * 1024


def _try_read(spark: SparkSession, schema, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException:
        return None


@dataclass
class ModelStore:
    spark: SparkSession
    tables_dir: str | None = None
    root: str | None = None

    # ---- reading -------------------------------------------------------------
    def _union(self, name: str, schema) -> DataFrame:
        parts = []
        if self.tables_dir:
            parts.append(read_table(self.spark, self.tables_dir, name))
        if self.root:
            own = _try_read(self.spark, schema, f"{self.root}/{name}")
            if own is not None:
                parts.append(own.select(*schema.fieldNames()))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def weights(self) -> DataFrame:
        return self._union("classifier_weights", CLASSIFIER_WEIGHTS)

    def centroids(self) -> DataFrame:
        return self._union("cluster_centroids", CLUSTER_CENTROIDS)

    def registry(self) -> DataFrame:
        return self._union("model_versions", MODEL_VERSIONS)

    def committed(self) -> DataFrame:
        return (
            self.registry()
            .filter(F.col("status") == "committed")
            .select("model", "version")
            .distinct()
        )

    def usable_classifier_versions(self, width: int = PLANE) -> DataFrame:
        """Every committed classifier version with one finite row per class."""
        w = self.weights().filter(F.col("model").isin(*CLASSIFIERS))
        ok_row = (
            F.col("class").between(0, NUM_CLASSES - 1)
            & (F.size("w") == width)
            & all_finite(F.col("w"))
            & ~F.isnan("b")
            & (F.abs("b") != F.lit(float("inf")))
        )
        per_version = w.groupBy("model", "version").agg(
            F.count("*").alias("n"),
            F.countDistinct("class").alias("n_classes"),
            F.min(F.coalesce(ok_row, F.lit(False)).cast("int")).alias("all_ok"),
        )
        complete = per_version.filter(
            (F.col("n") == NUM_CLASSES) & (F.col("n_classes") == NUM_CLASSES) & (F.col("all_ok") == 1)
        ).select("model", "version")
        return complete.join(self.committed(), ["model", "version"], "left_semi")

    def usable_kmeans_versions(self, width: int = IMAGE_WIDTH) -> DataFrame:
        c = self.centroids().filter(F.col("model") == KMEANS)
        ok_row = (F.size("centroid") == width) & all_finite(F.col("centroid"))
        per_version = c.groupBy("model", "version").agg(
            F.count("*").alias("n"),
            F.countDistinct("cluster").alias("n_clusters"),
            F.min("cluster").alias("lo"),
            F.max("cluster").alias("hi"),
            F.min(F.coalesce(ok_row, F.lit(False)).cast("int")).alias("all_ok"),
        )
        complete = per_version.filter(
            (F.col("n") >= 1)
            & (F.col("lo") == 0)
            & (F.col("hi") == F.col("n") - 1)
            & (F.col("n_clusters") == F.col("n"))
            & (F.col("all_ok") == 1)
        ).select("model", "version")
        return complete.join(self.committed(), ["model", "version"], "left_semi")

    def chosen_versions(self) -> DataFrame:
        """Highest usable version of each model; a model with none gives no row."""
        both = self.usable_classifier_versions().unionByName(self.usable_kmeans_versions())
        return both.groupBy("model").agg(F.max("version").alias("version"))

    def chosen_classifier_rows(self) -> DataFrame:
        chosen = self.chosen_versions().filter(F.col("model").isin(*CLASSIFIERS))
        return self.weights().join(F.broadcast(chosen), ["model", "version"], "left_semi")

    def chosen_centroid_rows(self) -> DataFrame:
        chosen = self.chosen_versions().filter(F.col("model") == KMEANS)
        return self.centroids().join(F.broadcast(chosen), ["model", "version"], "left_semi")

    def classifier_models(self, versions: DataFrame | None = None) -> DataFrame:
        """One row per (model, version): ``ws`` = array of struct(class, w, b) by class."""
        rows = (
            self.chosen_classifier_rows()
            if versions is None
            else self.weights().join(F.broadcast(versions), ["model", "version"], "left_semi")
        )
        return rows.groupBy("model", "version").agg(
            F.array_sort(F.collect_list(F.struct("class", "w", "b"))).alias("ws")
        )

    def kmeans_model(self) -> DataFrame:
        """One row: version, alpha, k and ``centroids`` in cluster order."""
        rows = self.chosen_centroid_rows()
        return rows.groupBy("model", "version").agg(
            F.first("alpha").alias("alpha"),
            F.first("k").alias("k"),
            F.transform(
                F.array_sort(F.collect_list(F.struct("cluster", "centroid"))),
                lambda s: s["centroid"],
            ).alias("centroids"),
        )

    # ---- writing -------------------------------------------------------------
    def _require_root(self) -> str:
        if not self.root:
            raise ValueError("this model store has no writable root")
        return self.root

    def next_version(self, model: str) -> int:
        top = (
            self.registry()
            .filter(F.col("model") == model)
            .agg(F.max("version"))
            .collect()[0][0]
        )
        return int(top or 0) + 1

    def _is_committed(self, model: str, version: int | None) -> bool:
        own = (F.col("model") == model) & (F.col("version") == version)
        return version is not None and not self.committed().where(own).isEmpty()

    def _commit(self, model: str, version: int, run_id: str, rows_seen: int | None) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        row = [(model, version, run_id, "committed", now, now, rows_seen)]
        (
            self.spark.createDataFrame(row, MODEL_VERSIONS)
            .coalesce(1)
            .write.mode("append")
            .parquet(f"{self._require_root()}/model_versions")
        )

    def write_classifier(
        self,
        model: str,
        weights: DataFrame,
        version: int | None = None,
        run_id: str | None = None,
        rows_seen: int | None = None,
    ) -> int:
        """Write ``weights`` (class, w, b, t, params) as a version, then commit it.

        A version that is committed already stays as it is, so work done again changes nothing.
        """
        if self._is_committed(model, version):
            return version
        version = version or self.next_version(model)
        path = f"{self._require_root()}/classifier_weights/model={model}/version={version}"
        weights.select("class", "w", "b", "t", "params").coalesce(1).write.mode(
            "overwrite"
        ).parquet(path)
        self._commit(model, version, run_id or f"run-{uuid.uuid4().hex[:8]}", rows_seen)
        return version

    def write_kmeans(
        self,
        centroids: DataFrame,
        k: int,
        alpha: float,
        version: int | None = None,
        run_id: str | None = None,
        rows_seen: int | None = None,
    ) -> int:
        """Write ``centroids`` (cluster, centroid) as a k-means version, then commit it.

        As with classifiers, a committed version stays as it is.
        """
        if self._is_committed(KMEANS, version):
            return version
        version = version or self.next_version(KMEANS)
        path = f"{self._require_root()}/cluster_centroids/model={KMEANS}/version={version}"
        centroids.select(
            F.lit(k).cast("int").alias("k"),
            F.lit(alpha).cast("double").alias("alpha"),
            F.col("cluster").cast("int"),
            "centroid",
        ).coalesce(1).write.mode("overwrite").parquet(path)
        self._commit(KMEANS, version, run_id or f"run-{uuid.uuid4().hex[:8]}", rows_seen)
        return version


def model_side_fits_broadcast(model_rows: int, width: int, limit: int = BROADCAST_MODEL_BYTES) -> bool:
    """Size check for a model broadcast to every row: rows x width doubles."""
    return model_rows * width * 8 <= limit
