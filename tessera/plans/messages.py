"""Batch jobs over the wire table: decoding, quarantine and arrival windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.images import preprocess
from tessera.sources import messages as wire
from tessera.session import spread_small_scan
from tessera.sources.tables import read_table
from tessera.workspace import new_run_dir

WINDOW = "5 seconds"


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_small_scan(read_table(spark, tables_dir, "image_messages"), "msg_id")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per valid record: msg_id, channel, pos and its 3073 values."""
    items = wire.decode_items(messages(spark, tables_dir))
    return wire.valid_records(items).select("msg_id", "channel", "pos", "values")


def decode_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected message (pos null) and rejected record, with its reason."""
    items = wire.decode_items(messages(spark, tables_dir))
    return wire.rejected(items).select("msg_id", "channel", "pos", "reason")


def split_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records as 3072 pixels and an integer label."""
    items = wire.decode_items(messages(spark, tables_dir), keep=("msg_id",))
    return wire.split_label(wire.valid_records(items)).select("msg_id", "pos", "pixels", "label")


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined messages and rows per channel and reason."""
    rej = decode_rejects(spark, tables_dir)
    return rej.groupBy("channel", "reason").agg(
        F.count_distinct("msg_id").alias("n_messages"), F.count("*").alias("n_rows")
    )


def _window_start(col: str = "received_at"):
    return F.window(col, WINDOW).start.alias("window_start")


def microbatch_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, valid records and rejects per channel and five-second arrival window."""
    counted = wire.message_counts(messages(spark, tables_dir))
    return counted.groupBy("channel", _window_start()).agg(
        F.count("*").alias("n_messages"),
        F.sum("n_valid_records").cast("long").alias("n_valid_records"),
        F.sum(F.col("rejected_whole").cast("long")).alias("n_rejected_messages"),
        F.sum("n_rejected_records").cast("long").alias("n_rejected_records"),
    )


def first_message_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and window, the first arrival and how many others it drops."""
    m = messages(spark, tables_dir)
    return m.groupBy("channel", _window_start()).agg(
        F.min(F.struct("received_at", "msg_id"))["msg_id"].alias("msg_id"),
        F.count("*").alias("n_messages"),
    ).withColumn("n_dropped", F.col("n_messages") - 1)


def record_features(items: DataFrame) -> DataFrame:
    """Valid records with label and 1024 standardized grey features (null if flat)."""
    recs = wire.split_label(wire.valid_records(items))
    return recs.withColumn("features", preprocess("pixels")).drop("pixels")


def preprocess_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features for every valid record, written as a table and read back."""
    items = wire.decode_items(messages(spark, tables_dir), keep=("msg_id",))
    out = new_run_dir(spark, "message_features")
    record_features(items).select("msg_id", "pos", "label", "features").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
