"""A separate online k-means model for each feeder, kept as state of a stream."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.operators import kmeans
from tessera.plans import scoring
from tessera.session import ship_package
from tessera.streaming.jobs import ARRIVAL, AVAILABLE_NOW, Trigger, _batch_path, _read_batches, _run, message_source
from tessera.workspace import new_run_dir

_MODEL = T.StructType([T.StructField("producer", T.StringType()), *kmeans.KMEANS_STATE_FIELDS])
_STATE = "centroids array<array<double>>, n_updates array<long>"


def run_keyed_clusters(
    source: DataFrame, out_dir: str, checkpoint: str, k: int = kmeans.K, alpha: float = kmeans.ALPHA, trigger: Trigger = AVAILABLE_NOW
) -> None:
    """Move each producer's centroids by its records, one after another in arrival order.

    The centroids are the state of the stream, so a restart goes on from the last finished
    micro-batch.  Each micro-batch writes the models it moved to ``out_dir``.  The records
    that one producer sends within a micro-batch are held in one task: limit the source's
    intake (``max_bytes_per_trigger``) to bound them.
    """
    ship_package(source.sparkSession)
    step = kmeans.kmeans_step(k, alpha)

    def move(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        centroids, n_updates = state.get if state.exists else ([], [])
        before = pd.DataFrame({"cluster": range(len(centroids)), "centroid": centroids, "n_updates": n_updates})
        moved = step(key, before, pd.concat(list(batches)).sort_values(ARRIVAL))
        state.update(([c.tolist() for c in moved["centroid"]], moved["n_updates"].tolist()))
        yield moved.assign(producer=key[0])[_MODEL.fieldNames()]

    records, _ = scoring.valid_examples(source, keep=("msg_id", "producer", "received_at"))
    moved = (
        records.select("producer", *ARRIVAL, "pixels")
        .groupBy("producer")
        .applyInPandasWithState(move, _MODEL, _STATE, "update", GroupStateTimeout.NoTimeout)
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(out_dir, batch_id))

    _run(moved.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish), trigger)


def latest_models(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each producer's model as the last micro-batch that moved it left it."""
    rows = _read_batches(spark, out_dir, T.StructType([*_MODEL.fields, T.StructField("batch_id", T.LongType())]))
    last = rows.groupBy("producer").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, ["producer", "batch_id"]).select(*_MODEL.fieldNames())


def kmeans_stream_by_producer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroids and update counts of every feeder after the whole training stream."""
    run = new_run_dir(spark, "kmeans_by_producer")
    run_keyed_clusters(message_source(spark, tables_dir, "train"), f"{run}/models", f"{run}/checkpoint")
    return latest_models(spark, f"{run}/models")
