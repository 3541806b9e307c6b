"""Schemas and readers for the archive, wire and model tables.

Every read names its schema, so a file with an unexpected layout fails loudly
instead of being inferred, and Catalyst can prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.workspace import table_path

LABELLED_IMAGES = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.DoubleType())),
    ]
)

IMAGE_MESSAGES = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("producer", T.StringType()),
        T.StructField("batch_no", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

TUNING_GRID = T.StructType(
    [
        T.StructField("family", T.StringType()),
        T.StructField("param", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)

PARAMS = T.StructType(
    [
        T.StructField("alpha", T.DoubleType()),
        T.StructField("eta0", T.DoubleType()),
        T.StructField("c", T.DoubleType()),
        T.StructField("loss", T.StringType()),
        T.StructField("learning_rate", T.StringType()),
    ]
)

CLASSIFIER_WEIGHTS = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("class", T.IntegerType()),
        T.StructField("w", T.ArrayType(T.DoubleType())),
        T.StructField("b", T.DoubleType()),
        T.StructField("t", T.LongType()),
        T.StructField("params", PARAMS),
    ]
)

CLUSTER_CENTROIDS = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("centroid", T.ArrayType(T.DoubleType())),
    ]
)

MODEL_VERSIONS = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("rows_seen", T.LongType()),
    ]
)

SCHEMAS = {
    "labelled_images": LABELLED_IMAGES,
    "image_messages": IMAGE_MESSAGES,
    "tuning_grid": TUNING_GRID,
    "classifier_weights": CLASSIFIER_WEIGHTS,
    "cluster_centroids": CLUSTER_CENTROIDS,
    "model_versions": MODEL_VERSIONS,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table from a folder of ``<name>.parquet`` tables."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_stream_table(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a Parquet table (file, folder or glob) as a stream with its schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
