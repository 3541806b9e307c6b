"""Scoring a stream with the classifier versions that were live when each message arrived.

Versions may be committed while the stream runs.  Each micro-batch looks at the registry,
and weights are read and sent to the tasks again only when other versions are live.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import linear
from tessera.plans import scoring
from tessera.sources.model_store import ModelStore
from tessera.streaming import jobs
from tessera.workspace import new_run_dir

_SCORES = "msg_id long, model string, version int, n_rows long, n_correct long"


class LiveClassifiers:
    """The usable classifier versions of a store, each live from its commit on."""

    def __init__(self, store: ModelStore) -> None:
        self.store = store
        self._registry: list[tuple[str, int, int]] = []
        self._usable: list[tuple[str, int, int]] = []
        self._loaded: tuple[list[tuple[str, int]], Callable[[DataFrame], DataFrame]] | None = None

    def refresh(self) -> None:
        """Take up versions committed since the last call."""
        committed = self.store.registry().where("status = 'committed' and committed_at is not null")
        since = F.min(F.unix_micros("committed_at"))
        registry = sorted(map(tuple, committed.groupBy("model", "version").agg(since).collect()))
        if registry != self._registry:
            usable = {tuple(r) for r in self.store.usable_classifier_versions().collect()}
            self._usable = [row for row in registry if row[:2] in usable]
            self._registry = registry

    def live_at(self, time: Column) -> Column:
        """The highest version of each model live at ``time``, as an array of (model, version)."""
        found = []
        for model in sorted({row[0] for row in self._usable}):
            own = [F.when(F.unix_micros(time) >= since, version) for m, version, since in self._usable if m == model]
            found.append(F.struct(F.lit(model).alias("model"), F.array_max(F.array(*own)).cast("int").alias("version")))
        if not found:
            return F.lit(None).cast("array<struct<model:string,version:int>>")
        return F.filter(F.array(*found), lambda x: x["version"].isNotNull())

    def predictor(self, versions: list[tuple[str, int]]) -> Callable[[DataFrame], DataFrame]:
        if self._loaded is None or self._loaded[0] != versions:
            chosen = self.store.spark.createDataFrame(versions, "model string, version int")
            self._loaded = versions, linear.predictor(self.store.classifier_models(chosen))
        return self._loaded[1]


def run_live_scoring(
    source: DataFrame, models: LiveClassifiers, out_dir: str, checkpoint: str, trigger: jobs.Trigger = jobs.AVAILABLE_NOW
) -> None:
    """Write ``scores`` per message and model, and the ``rejects``, batch by batch.

    The versions follow from a message's own arrival time, so neither the cut into batches
    nor a restart changes a score, as long as commits carry true times.
    """

    def score(batch: DataFrame, batch_id: int) -> None:
        models.refresh()
        examples, rejects = scoring.valid_examples(batch)
        jobs._quarantine(rejects, f"{out_dir}/rejects", batch_id)
        live = models.live_at(F.col("received_at"))
        versions = sorted(map(tuple, batch.select(F.inline(live)).distinct().collect()))
        if not versions:
            return
        scored = scoring.record_predictions(examples, models.predictor(versions), keep=("msg_id", "received_at", "label"))
        scored = scored.where(F.exists(live, lambda x: (x["model"] == F.col("model")) & (x["version"] == F.col("version"))))
        counts = scored.groupBy("msg_id", "model", "version").agg(
            F.count("*").alias("n_rows"), F.count_if(F.col("prediction") == F.col("label")).alias("n_correct")
        )
        counts.write.mode("overwrite").parquet(jobs._batch_path(f"{out_dir}/scores", batch_id))

    jobs._for_each_batch(source, checkpoint, score, trigger)


def evaluate_live_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of each score message under the classifier versions that were live at its arrival."""
    out = new_run_dir(spark, "live_versions")
    models = LiveClassifiers(ModelStore(spark, tables_dir))
    run_live_scoring(jobs.message_source(spark, tables_dir, "score"), models, f"{out}/tables", f"{out}/checkpoint")
    scores = jobs._read_batches(spark, f"{out}/tables/scores", _SCORES)
    return scores.select("msg_id", "model", "version", "n_rows", "n_correct", (F.col("n_correct") / F.col("n_rows")).alias("accuracy"))
