"""Row selections over the image archive, shared by every archive job.

Rows that repeat an ``image_id`` are identical copies, so anything computed
from one row is the same for its copy.  Jobs therefore compute first and drop
copies last, on the narrowest projection that still identifies the result:
the wide pixel arrays are never shuffled just to remove a copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.images import norm_split, preprocess, valid_label, valid_pixels
from tessera.session import spread_small_scan
from tessera.sources.tables import read_table


def images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_small_scan(read_table(spark, tables_dir, "labelled_images"), "image_id")


def usable(df: DataFrame) -> DataFrame:
    """Images with exactly 3072 non-null finite pixel values."""
    return df.filter(valid_pixels("pixels"))


def in_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(norm_split("split") == split)


def labelled(df: DataFrame) -> DataFrame:
    return df.filter(valid_label("label"))


def with_features(df: DataFrame) -> DataFrame:
    """Add ``features``, and leave out images whose grey values are all equal: they have none.

    The features pass through a generator, across which Spark neither copies an expression
    nor pushes a filter, so they are worked out once for each image.
    """
    return df.select("*", F.explode(F.array(preprocess("pixels"))).alias("features")).where("features is not null")


def learning_rows(spark: SparkSession, tables_dir: str, split: str) -> DataFrame:
    """Usable, non-flat, labelled rows of one split, with ``features``."""
    return with_features(labelled(in_split(usable(images(spark, tables_dir)), split)))


def one_per_id(df: DataFrame, key: str | list[str] = "image_id") -> DataFrame:
    return df.dropDuplicates([key] if isinstance(key, str) else key)


def count_distinct_ids(df: DataFrame, key: str = "image_id") -> int:
    return df.agg(F.count_distinct(key)).first()[0]
