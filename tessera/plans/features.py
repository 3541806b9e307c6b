"""Per-image feature jobs over the archive: validation and the preprocessing steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tessera.functions import images as fx
from tessera.operators.copies import without_copies
from tessera.plans.rows import images, one_per_id, usable
from tessera.session import spread_small_scan
from tessera.sources.tables import read_table
from tessera.workspace import new_run_dir


def validate_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status per distinct image: 'ok' or the first problem found."""
    df = images(spark, tables_dir).select(
        "image_id",
        fx.norm_split("split").alias("split_norm"),
        fx.image_status("pixels", "label", "split").alias("status"),
    )
    return one_per_id(df)


def _each_image(spark: SparkSession, tables_dir: str, *columns: Column | str) -> DataFrame:
    """``columns`` of every usable image, copies once."""
    table = read_table(spark, tables_dir, "labelled_images")
    rows = spread_small_scan(table, "image_id")
    if rows is table:
        return usable(without_copies(table, "image_id")).select(*columns)
    # A small table has just been partitioned by id, so dropping copies needs no further shuffle.
    return one_per_id(usable(rows).select(*columns))


def greyscale_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1024 grey values per image: the plain mean of the three colour planes."""
    return _each_image(spark, tables_dir, "image_id", fx.greyscale("pixels").alias("grey"))


def normalize_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw pixel values divided by 255, unclipped."""
    return _each_image(spark, tables_dir, "image_id", fx.normalize("pixels").alias("scaled"))


def center_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw pixel values minus the image's own mean."""
    return _each_image(spark, tables_dir, "image_id", fx.center("pixels").alias("centered"))


def standardize_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw pixel values z-scored within the image; null for a flat image."""
    return _each_image(spark, tables_dir, "image_id", fx.standardize("pixels").alias("z"))


def features_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Write (image_id, label, split, source, features) for training and scoring."""
    out_dir = out_dir or new_run_dir(spark, "features")
    df = _each_image(
        spark,
        tables_dir,
        "image_id",
        "label",
        fx.norm_split("split").alias("split"),
        "source",
        fx.preprocess("pixels").alias("features"),
    )
    df.write.mode("overwrite").parquet(out_dir)
    return out_dir


def preprocess_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greyscale then z-score: 1024 features per image, written as a table."""
    path = features_table(spark, tables_dir)
    return spark.read.parquet(path).select("image_id", "label", "features")
