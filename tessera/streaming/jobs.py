"""Structured Streaming jobs over the message stream.

Every job reads messages with ``readStream`` and an explicit schema, keeps its
offsets in a checkpoint, and writes each micro-batch idempotently: outputs go to
``<table>/batch_id=<n>`` with overwrite, so a batch replayed after a crash
replaces its own output instead of adding to it.  Models trained by a stream
are versioned by batch: batch n reads the newest version written by an earlier
batch and writes its own, so a replayed batch never trains twice and a batch
without valid records writes nothing.

The ``(spark, tables_dir)`` functions run a stream over the ``image_messages``
table until all available input is processed (``availableNow``) and return the
final output table.  The ``run_*`` functions take any streaming DataFrame of
messages and explicit output folders, for use with other sources and triggers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import kmeans, linear, metrics, tuning
from tessera.operators.learners import FAMILIES, default_setting
from tessera.plans import scoring
from tessera.plans.rows import learning_rows, one_per_id, with_features
from tessera.sources import messages as wire
from tessera.sources.model_store import ModelStore
from tessera.sources.sinks import write_assignments
from tessera.sources.tables import IMAGE_MESSAGES, read_table
from tessera.workspace import new_run_dir, table_path

ARRIVAL = ["received_at", "msg_id", "pos"]
TRIGGER_INTERVAL = "5 seconds"
TRIGGER_MS = 5000


# ---- sources and running ------------------------------------------------------------------


#: Bytes of message files that one micro-batch takes at most, but always one file.
BYTES_PER_TRIGGER = 4 << 30


def message_source(
    spark: SparkSession,
    tables_dir: str,
    channel: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """The ``image_messages`` table of a tables folder, read as a stream in batches of limited size."""
    reader = spark.readStream.schema(IMAGE_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    # As a pattern the path may name one file or a folder of parts; a plain path must be a folder.
    stream = reader.parquet(table_path(tables_dir, "image_messages").replace(".parquet", ".parque[t]"))
    return stream if channel is None else stream.filter(F.col("channel") == channel)


def socket_source(spark: SparkSession, host: str, port: int, channel: str | None = None) -> DataFrame:
    """Message lines from a TCP socket, stamped on arrival.

    A socket delivers bare lines and cannot replay them, so this suits
    interactive feeds only; a file or log source gives restartable streams.
    """
    lines = spark.readStream.format("socket").option("host", host).option("port", port).load()
    stream = lines.select(
        F.xxhash64("value", F.current_timestamp()).alias("msg_id"),
        F.lit(channel).cast("string").alias("channel"),
        F.lit(None).cast("string").alias("producer"),
        F.lit(None).cast("long").alias("batch_no"),
        F.current_timestamp().alias("sent_at"),
        F.current_timestamp().alias("received_at"),
        F.col("value"),
    )
    return stream


def folder_source(
    spark: SparkSession, folder: str, channel: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Messages arriving as Parquet files in a folder, read as a stream."""
    reader = spark.readStream.schema(IMAGE_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(folder)
    return stream if channel is None else stream.filter(F.col("channel") == channel)


@dataclass(frozen=True)
class Trigger:
    """How a stream runs.

    ``available_now`` processes everything already there and stops; otherwise
    micro-batches are cut every ``interval`` until ``timeout`` seconds pass (or
    forever).  ``first_message_only`` keeps only the earliest message of each
    micro-batch and drops the rest, as a single-message-per-trigger consumer does.
    """

    available_now: bool = True
    interval: str = TRIGGER_INTERVAL
    timeout: float | None = None
    first_message_only: bool = False


AVAILABLE_NOW = Trigger()


def every_five_seconds(timeout: float | None = None, first_message_only: bool = False) -> Trigger:
    return Trigger(available_now=False, timeout=timeout, first_message_only=first_message_only)


def _run(writer, trigger: Trigger = AVAILABLE_NOW) -> None:
    """Start a stream and wait for it as ``trigger`` says."""
    if trigger.available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger.interval)
    query = writer.start()
    if trigger.timeout:
        query.awaitTermination(trigger.timeout)
        query.stop()
    else:
        query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))


def _batch_path(table: str, batch_id: int) -> str:
    return f"{table}/batch_id={batch_id}"


def _first_message(batch: DataFrame) -> DataFrame:
    w = Window.orderBy("received_at", "msg_id")
    return batch.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def _for_each_batch(
    source: DataFrame, checkpoint: str, fn: Callable[[DataFrame, int], None], trigger: Trigger = AVAILABLE_NOW
) -> None:
    """Run ``fn`` on every non-empty micro-batch (persisted while it runs)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if trigger.first_message_only:
            batch = _first_message(batch)
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                fn(batch, batch_id)
        finally:
            batch.unpersist()

    _run(source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle), trigger)


def _read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All batch outputs of a table (empty with the given schema if none)."""
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# ---- raw landing and ingestion ----------------------------------------------------------------


def run_message_landing(source: DataFrame, raw_dir: str, checkpoint: str, trigger: Trigger = AVAILABLE_NOW) -> None:
    """Append every message unchanged to a raw Parquet table (exactly once)."""
    _run(
        source.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", raw_dir)
        .outputMode("append"),
        trigger,
    )


def message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the message stream unchanged in an append-only raw table."""
    run = new_run_dir(spark, "message_stream")
    run_message_landing(message_source(spark, tables_dir), f"{run}/raw", f"{run}/checkpoint")
    return spark.read.schema(IMAGE_MESSAGES).parquet(f"{run}/raw")


EXAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.DoubleType())),
        T.StructField("label", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _quarantine(rejects: DataFrame, table: str, batch_id: int) -> None:
    rejects.select("msg_id", "channel", "pos", "reason").write.mode("overwrite").parquet(
        _batch_path(table, batch_id)
    )


def run_ingest(source: DataFrame, out_dir: str, checkpoint: str, trigger: Trigger = AVAILABLE_NOW) -> None:
    """Decode messages into ``examples`` and ``rejects`` tables, one folder per batch."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        items = wire.decode_items(batch).persist()
        try:
            wire.split_label(wire.valid_records(items)).select(
                "msg_id", "channel", "pos", "pixels", "label"
            ).write.mode("overwrite").parquet(_batch_path(f"{out_dir}/examples", batch_id))
            _quarantine(wire.rejected(items), f"{out_dir}/rejects", batch_id)
        finally:
            items.unpersist()

    _for_each_batch(source, checkpoint, ingest, trigger)


def ingest_messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples table of decoded records, exactly once across restarts."""
    run = new_run_dir(spark, "ingest")
    run_ingest(message_source(spark, tables_dir), f"{run}/tables", f"{run}/checkpoint")
    return _read_batches(spark, f"{run}/tables/examples", EXAMPLE_SCHEMA).drop("batch_id")


# ---- scoring streams ---------------------------------------------------------------------------

METRIC_FIELDS = [
    T.StructField("msg_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("classes", T.ArrayType(T.IntegerType())),
    T.StructField("confusion", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("precision", T.ArrayType(T.DoubleType())),
    T.StructField("recall", T.ArrayType(T.DoubleType())),
    T.StructField("f1", T.ArrayType(T.DoubleType())),
]
METRIC_SCHEMA = T.StructType(METRIC_FIELDS + [T.StructField("batch_id", T.LongType())])
CLUSTER_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

TIMING_SCHEMA = T.StructType(
    [
        T.StructField("started_at", T.TimestampType()),
        T.StructField("processing_ms", T.LongType()),
        T.StructField("n_messages", T.LongType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("over_trigger", T.BooleanType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def metrics_as_text(metrics_rows: DataFrame) -> DataFrame:
    """A readable ``report`` per message and model: each metric under its heading, shares to four decimals."""
    share = lambda x: x.cast("decimal(9,4)").cast("string")
    in_line = lambda values, shown: F.array_join(F.transform(values, shown), " ")
    matrix = F.array_join(F.transform("confusion", lambda row: in_line(row, lambda n: n.cast("string"))), "\n")
    parts = [
        F.concat(F.lit("model: "), "model"),
        *(F.lit("metrics:"), F.lit("Confusion matrix:"), matrix),
        *(F.lit("Accuracy:"), share(F.col("accuracy"))),
        *(F.lit("Precisions:"), in_line("precision", share)),
        *(F.lit("Recalls:"), in_line("recall", share)),
        *(F.lit("F1 Scores:"), in_line("f1", share)),
    ]
    return metrics_rows.select("msg_id", "model", "version", F.concat_ws("\n", *parts).alias("report"))


def run_scoring(
    source: DataFrame,
    models: scoring.LoadedModels,
    out_dir: str,
    checkpoint: str,
    metrics_out: bool = True,
    clusters_out: bool = True,
    predictions_out: bool = False,
    reports_out: bool = False,
    timings_out: bool = False,
    trigger: Trigger = AVAILABLE_NOW,
) -> None:
    """Score each batch of score-channel messages with models loaded once.

    Writes per batch: ``rejects``; per-message metric bundles (``metrics``) and, on
    request, the same as readable text (``reports``);
    per-record cluster assignments (``clusters``) and their headerless CSV lines
    (``assignments``); per-record predictions (``predictions``) and, on request, how long
    a batch took until they were written (``timings``).
    """
    spark = source.sparkSession

    def note_time(batch: DataFrame, batch_id: int, started_at: datetime) -> None:
        took = max(1, round((datetime.now(timezone.utc) - started_at).total_seconds() * 1000))
        written = spark.read.parquet(_batch_path(f"{out_dir}/predictions", batch_id))
        n_records = written.select("msg_id", "pos").distinct().count()
        row = [(started_at, took, batch.count(), n_records, took > TRIGGER_MS)]
        timings = spark.createDataFrame(row, T.StructType(TIMING_SCHEMA.fields[:-1]))
        timings.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/timings", batch_id))

    def score(batch: DataFrame, batch_id: int) -> None:
        started_at = datetime.now(timezone.utc)
        examples, rejects = scoring.valid_examples(batch)
        examples = examples.persist()
        try:
            _quarantine(rejects, f"{out_dir}/rejects", batch_id)
            if (metrics_out or predictions_out) and models.predict is not None:
                preds = scoring.record_predictions(examples, models.predict).persist()
                if predictions_out:
                    preds.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/predictions", batch_id))
                if timings_out:
                    note_time(batch, batch_id, started_at)
                if metrics_out:
                    written = _batch_path(f"{out_dir}/metrics", batch_id)
                    metrics.bundle(preds, ["msg_id", "model", "version"]).select(
                        *[f.name for f in METRIC_FIELDS]
                    ).write.mode("overwrite").parquet(written)
                    if reports_out:
                        rows = batch.sparkSession.read.schema(T.StructType(METRIC_FIELDS)).parquet(written)
                        metrics_as_text(rows).write.mode("overwrite").parquet(_batch_path(f"{out_dir}/reports", batch_id))
                preds.unpersist()
            if clusters_out and models.assign is not None:
                assigned = scoring.record_clusters(examples, models.assign).persist()
                assigned.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/clusters", batch_id))
                write_assignments(assigned, _batch_path(f"{out_dir}/assignments", batch_id))
                assigned.unpersist()
        finally:
            examples.unpersist()

    _for_each_batch(source, checkpoint, score, trigger)


def _score_run(spark: SparkSession, tables_dir: str, job: str, store: ModelStore | None = None, **outputs):
    run = new_run_dir(spark, job)
    store = store or ModelStore(spark, tables_dir)
    models = scoring.LoadedModels(
        store,
        classifiers=outputs.get("metrics_out", True) or outputs.get("predictions_out", False),
        clusters=outputs.get("clusters_out", True),
    )
    run_scoring(message_source(spark, tables_dir, "score"), models, f"{run}/tables", f"{run}/checkpoint", **outputs)
    return f"{run}/tables"


def evaluate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-message metric bundles of every stored classifier over the score stream."""
    out = _score_run(spark, tables_dir, "evaluate_stream")
    return _read_batches(spark, f"{out}/metrics", METRIC_SCHEMA).drop("batch_id")


def metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable report of every stored classifier on each message of the score stream, written as it is scored."""
    out = _score_run(spark, tables_dir, "metrics_report", clusters_out=False, reports_out=True)
    schema = T.StructType([*METRIC_FIELDS[:3], T.StructField("report", T.StringType())])
    return _read_batches(spark, f"{out}/reports", schema)


def cluster_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest stored centroid of every valid score record, with CSV lines appended."""
    out = _score_run(spark, tables_dir, "cluster_stream", metrics_out=False)
    return _read_batches(spark, f"{out}/clusters", CLUSTER_SCHEMA).drop("batch_id")


def stream_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-record predictions of every stored classifier, appended per batch."""
    out = _score_run(
        spark, tables_dir, "stream_predictions", metrics_out=False, clusters_out=False, predictions_out=True
    )
    return _read_batches(spark, f"{out}/predictions", PREDICTION_SCHEMA).drop("batch_id")


def stream_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each micro-batch of the score stream took against the five-second trigger."""
    out = _score_run(
        spark, tables_dir, "stream_lag", metrics_out=False, clusters_out=False, predictions_out=True, timings_out=True
    )
    timings = _read_batches(spark, f"{out}/timings", TIMING_SCHEMA)
    return timings.select("batch_id", *TIMING_SCHEMA.fieldNames()[:-1])


def run_cluster_label_counts(
    source: DataFrame, models: scoring.LoadedModels, out_dir: str, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
) -> None:
    """Running (cluster, label) counts kept as streaming state; each batch rewrites the table."""
    examples, _ = scoring.valid_examples(source, keep=("msg_id",))
    assigned = scoring.record_clusters(examples, models.assign)
    counts = assigned.groupBy("cluster", "label").agg(F.count("*").alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    _run(
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish),
        trigger,
    )


def stream_cluster_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_cluster_counts")
    models = scoring.LoadedModels(ModelStore(spark, tables_dir), classifiers=False)
    run_cluster_label_counts(
        message_source(spark, tables_dir, "score"), models, f"{run}/counts", f"{run}/checkpoint"
    )
    return _read_batches(
        spark,
        f"{run}/counts",
        T.StructType(
            [
                T.StructField("cluster", T.IntegerType()),
                T.StructField("label", T.IntegerType()),
                T.StructField("n", T.LongType()),
            ]
        ),
    )


def metrics_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric bundle per five-second arrival window and model (batch over the table)."""
    return scoring.metrics_by_window(spark, tables_dir)


# ---- training streams -----------------------------------------------------------------------------


def _latest_before(store: ModelStore, model: str, batch_id: int) -> int | None:
    """Newest committed version written by a batch before ``batch_id`` (version = batch + 1)."""
    top = (
        store.committed()
        .filter((F.col("model") == model) & (F.col("version") <= batch_id))
        .agg(F.max("version"))
        .first()[0]
    )
    return int(top) if top is not None else None


def _weights_of(store: ModelStore, model: str, version: int) -> DataFrame:
    return store.weights().filter((F.col("model") == model) & (F.col("version") == version))


def _ordered_examples(batch: DataFrame) -> DataFrame:
    examples, _ = scoring.valid_examples(batch)
    return examples


class KMeansVersions:
    """Stream-trained k-means versions: centroids in the store, update counts beside them."""

    def __init__(self, store: ModelStore, work: str):
        self.store, self.work = store, work

    def state(self, version: int) -> DataFrame:
        cents = self.store.centroids().filter(
            (F.col("model") == "kmeans") & (F.col("version") == version)
        )
        counts = self.store.spark.read.parquet(f"{self.work}/counts/version={version}")
        return cents.join(counts, "cluster").select("cluster", "centroid", "n_updates")

    def save(self, state: DataFrame, version: int, k: int, alpha: float) -> None:
        state.select("cluster", "n_updates").write.mode("overwrite").parquet(
            f"{self.work}/counts/version={version}"
        )
        self.store.write_kmeans(state.select("cluster", "centroid"), k, alpha, version=version)

    def advance(
        self, rows: DataFrame, batch_id: int, k: int = kmeans.K, alpha: float = kmeans.ALPHA, exact: bool = True
    ) -> None:
        """Continue the newest earlier version over ``rows`` in arrival order; save as batch+1.

        Unless ``exact``, all rows are assigned in parallel, against the earlier version.
        """
        prev = _latest_before(self.store, "kmeans", batch_id)
        state = self.state(prev) if prev is not None else None
        if exact:
            new = kmeans.recurrence(
                self.store.spark, rows, f"{self.work}/batch={batch_id}", order=ARRIVAL, k=k, alpha=alpha,
                initial_state=state,
            )
        else:
            arrived = rows.select(F.struct(*ARRIVAL).alias("arrival"), "pixels")
            new = kmeans.batch_fit(arrived, state, k, alpha, order="arrival")
        path = f"{self.work}/state/batch={batch_id}"
        new.write.mode("overwrite").parquet(path)
        self.save(self.store.spark.read.parquet(path), batch_id + 1, k, alpha)

    def final(self) -> DataFrame:
        top = self.store.committed().filter(F.col("model") == "kmeans").agg(F.max("version")).first()[0]
        if top is None:
            return self.store.spark.createDataFrame([], T.StructType(kmeans.KMEANS_STATE_FIELDS))
        return self.state(int(top))


def run_kmeans_training(
    source: DataFrame,
    store: ModelStore,
    work: str,
    checkpoint: str,
    k: int = kmeans.K,
    alpha: float = kmeans.ALPHA,
    trigger: Trigger = AVAILABLE_NOW,
) -> None:
    """Exact online k-means over the stream in arrival order; one version per batch."""
    versions = KMeansVersions(store, work)

    def train(batch: DataFrame, batch_id: int) -> None:
        rows = _ordered_examples(batch).select(*ARRIVAL, "pixels")
        if not rows.isEmpty():
            versions.advance(rows, batch_id, k, alpha)

    _for_each_batch(source, checkpoint, train, trigger)


def kmeans_stream_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online k-means over the training stream, restartable; final centroids and update counts."""
    run = new_run_dir(spark, "kmeans_stream")
    store = ModelStore(spark, None, root=f"{run}/models")
    run_kmeans_training(message_source(spark, tables_dir, "train"), store, f"{run}/work", f"{run}/checkpoint")
    return KMeansVersions(store, f"{run}/work").final()


def _linear_step(
    spark: SparkSession,
    store: ModelStore,
    rows: DataFrame,
    settings: dict,
    batch_id: int,
    work: str,
    fresh: dict | None = None,
    exact: bool = True,
) -> None:
    """One pass per family over ``rows``, from the newest earlier version; save.

    Unless ``exact``, shards of the rows make the pass side by side, all families at once.
    """
    starts = []
    for family in settings:
        prev = _latest_before(store, family, batch_id)
        if fresh and family in fresh:
            starts.append(fresh[family])
        elif prev is not None:
            starts.append(_weights_of(store, family, prev).select("model", "class", "w", "b", "t"))
    start = None
    for s in starts:
        start = s if start is None else start.unionByName(s)
    if exact:
        state = linear.single_pass(spark, rows, settings, f"{work}/batch={batch_id}", start=start, order=ARRIVAL)
    else:
        state = linear.parallel_pass(rows, settings, start, order=ARRIVAL)
    path = f"{work}/state/batch={batch_id}"
    state.write.mode("overwrite").parquet(path)
    state = spark.read.parquet(path)
    for family, setting in settings.items():
        part = state.filter(F.col("model") == family).withColumn("params", linear.params_column(setting))
        store.write_classifier(family, part, version=batch_id + 1)


def run_linear_training(
    source: DataFrame, store: ModelStore, work: str, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
) -> None:
    """Perceptron, SGD and passive-aggressive with default settings, one pass per record."""
    spark = source.sparkSession
    settings = {f: default_setting(f) for f in FAMILIES}

    def train(batch: DataFrame, batch_id: int) -> None:
        rows = with_features(_ordered_examples(batch)).select(*ARRIVAL, "features", "label")
        if rows.isEmpty():
            return
        _linear_step(spark, store, rows, settings, batch_id, work)

    _for_each_batch(source, checkpoint, train, trigger)


def _final_weights(spark: SparkSession, store: ModelStore) -> DataFrame:
    latest = store.committed().filter(F.col("model").isin(*FAMILIES)).groupBy("model").agg(
        F.max("version").alias("version")
    )
    return store.weights().join(latest, ["model", "version"], "left_semi")


def linear_stream_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untuned linear classifiers trained over the training stream; final weights per class."""
    run = new_run_dir(spark, "linear_stream")
    store = ModelStore(spark, None, root=f"{run}/models")
    run_linear_training(message_source(spark, tables_dir, "train"), store, f"{run}/work", f"{run}/checkpoint")
    return _final_weights(spark, store).select("model", "class", "w", "b", "t")


# ---- the full training stream ------------------------------------------------------------------


TUNING_SCHEMA = T.StructType(
    [
        T.StructField("family", T.StringType()),
        T.StructField("candidate_id", T.IntegerType()),
        T.StructField("cv_accuracy", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("eta0", T.DoubleType()),
        T.StructField("c", T.DoubleType()),
        T.StructField("loss", T.StringType()),
        T.StructField("learning_rate", T.StringType()),
    ]
)


def run_training(
    source: DataFrame,
    grid: DataFrame,
    store: ModelStore,
    work: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> None:
    """Tune once on the first batch with a valid record, then update all models per batch.

    The first such batch runs five-fold cross-validation over the grid, refits
    each family's best candidate on the batch, and then (as every later batch
    does) makes one pass over the batch.  K-means sees every valid record, flat
    images included.  The chosen settings are written once to ``tuning``, and rejected
    messages and records of every batch to ``rejects``.
    """
    spark = source.sparkSession
    tuning_dir = f"{work}/tuning"
    full_grid = tuning.parameter_grid(grid)
    clusters = KMeansVersions(store, f"{work}/kmeans")

    def tuned_settings(before: int) -> dict | None:
        t = _read_batches(spark, tuning_dir, TUNING_SCHEMA).filter(F.col("batch_id") < before).collect()
        if not t:
            return None
        return {
            r["family"]: linear.setting_from_params(r["family"], r.asDict()) for r in t
        }

    def train(batch: DataFrame, batch_id: int) -> None:
        examples, rejects = scoring.valid_examples(batch)
        _quarantine(rejects, f"{work}/rejects", batch_id)
        examples = examples.persist()
        try:
            if examples.isEmpty():
                return
            rows = with_features(examples).select(*ARRIVAL, "features", "label").persist()
            settings = tuned_settings(batch_id)
            fresh = None
            if settings is None and not rows.isEmpty():
                settings, fresh = _tune_on_batch(spark, rows, full_grid, batch_id, tuning_dir, f"{work}/cv")
            if settings is not None and not rows.isEmpty():
                _linear_step(spark, store, rows, settings, batch_id, f"{work}/linear", fresh=fresh, exact=False)
            rows.unpersist()
            clusters.advance(examples.select(*ARRIVAL, "pixels"), batch_id, exact=False)
        finally:
            examples.unpersist()

    _for_each_batch(source, checkpoint, train, trigger)


def _tune_on_batch(spark, rows: DataFrame, grid: DataFrame, batch_id: int, tuning_dir: str, work: str):
    """Cross-validate the grid on one batch and refit each family's best on it."""
    keyed = rows.withColumn("image_id", F.xxhash64("msg_id", "pos")).withColumn(
        "seq", F.struct(*ARRIVAL)
    )
    folds = tuning.stratified_folds(keyed.select("seq", "label"), order="seq").select("seq", "fold")
    folded = keyed.join(folds, "seq")
    path = f"{work}/batch={batch_id}/folded"
    folded.write.mode("overwrite").parquet(path)
    folded = spark.read.parquet(path)
    distinct = tuning.distinct_candidates(grid)
    scores = tuning.cross_validate(spark, folded, distinct)
    twin = tuning.candidate_map(grid)
    full = twin.join(scores.withColumnRenamed("candidate_id", "effective_id"), ["family", "effective_id"])
    best = tuning.best_per_family(full.select("family", "candidate_id", "cv_accuracy", "finite"))
    chosen = best.join(grid, ["family", "candidate_id"]).select(
        "family", "candidate_id", "cv_accuracy", F.lit(batch_id).cast("long").alias("batch_id"),
        "alpha", "eta0", "c", "loss", "learning_rate",
    )
    chosen.drop("batch_id").write.mode("overwrite").parquet(_batch_path(tuning_dir, batch_id))
    picked = chosen.collect()
    settings = {r["family"]: linear.setting_from_params(r["family"], r.asDict()) for r in picked}
    refit = linear.fit(folded.select("image_id", "features", "label"), settings)
    fresh = {f: refit.filter(F.col("model") == f).select("model", "class", "w", "b", "t") for f in settings}
    return settings, fresh


def _train_run(spark: SparkSession, tables_dir: str, job: str):
    run = new_run_dir(spark, job)
    store = ModelStore(spark, None, root=f"{run}/models")
    grid = read_table(spark, tables_dir, "tuning_grid")
    run_training(message_source(spark, tables_dir, "train"), grid, store, f"{run}/work", f"{run}/checkpoint")
    return run, store


def _final_test_accuracy(spark: SparkSession, tables_dir: str, store: ModelStore) -> DataFrame:
    weights = _final_weights(spark, store)
    models = linear.models_table(weights.select("model", "version", "class", "w", "b"))
    rows = learning_rows(spark, tables_dir, "test").select("image_id", "label", "features")
    preds = one_per_id(
        linear.predict(rows, models).select("image_id", "label", "model", "version", "prediction"),
        ["image_id", "model"],
    )
    return metrics.accuracy(preds, ["model", "version"]).select(
        "model", "version", F.col("accuracy").alias("test_accuracy")
    )


def train_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune once, train over the training stream, and report final test accuracy per classifier."""
    _, store = _train_run(spark, tables_dir, "train_stream")
    return _final_test_accuracy(spark, tables_dir, store)


def stream_tune_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The settings chosen on the first training batch with a valid record, per family."""
    run, _ = _train_run(spark, tables_dir, "stream_tune_once")
    return _read_batches(spark, f"{run}/work/tuning", TUNING_SCHEMA)


def train_then_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the training stream, save, then score the score stream with only those models."""
    run, store = _train_run(spark, tables_dir, "train_then_evaluate")
    latest = store.committed().groupBy("model").agg(F.max("version").alias("version"))
    models = scoring.LoadedModels(_LatestOnly(store, latest))
    out = f"{run}/scoring"
    run_scoring(
        message_source(spark, tables_dir, "score"), models, f"{out}/tables", f"{out}/checkpoint"
    )
    return _read_batches(spark, f"{out}/tables/metrics", METRIC_SCHEMA).select(
        "msg_id", "model", "n_rows", "accuracy"
    )


class _LatestOnly:
    """A view of a store that offers only its newest committed version of each model."""

    def __init__(self, store: ModelStore, latest: DataFrame):
        self.store, self.latest = store, latest

    def classifier_models(self) -> DataFrame:
        return self.store.classifier_models(self.latest.filter(F.col("model").isin(*FAMILIES)))

    def kmeans_model(self) -> DataFrame:
        rows = self.store.centroids().join(
            F.broadcast(self.latest.filter(F.col("model") == "kmeans")), ["model", "version"], "left_semi"
        )
        return rows.groupBy("model", "version").agg(
            F.first("alpha").alias("alpha"),
            F.first("k").alias("k"),
            F.transform(
                F.array_sort(F.collect_list(F.struct("cluster", "centroid"))), lambda s: s["centroid"]
            ).alias("centroids"),
        )
