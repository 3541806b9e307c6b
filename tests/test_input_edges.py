"""Inputs at the edges: tables in one file or many, odd JSON, images of one colour.  All made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions.images import norm_split
from tessera.operators.kmeans import horizon
from tessera.plans import evaluation
from tessera.sources.messages import message_items
from tessera.streaming import jobs

RECORD = '{"0":{"a":1,"b":2,"label":3}}'


@pytest.mark.parametrize(
    ("value", "accepted"),
    [
        (RECORD, True),
        (RECORD + "\n", True),
        ("\t" + RECORD + "\r\n", True),
        (RECORD.replace(":", " : "), True),
        (RECORD.replace('"', "'"), False),
        (RECORD + RECORD, False),
        (RECORD + "," + RECORD, False),
        (RECORD + " x}", False),
        (RECORD[:-1], False),
        ("[" + RECORD + "]", False),
        ("", False),
        ("null", False),
    ],
)
def test_only_one_json_object_is_a_message(spark, value, accepted):
    items = spark.createDataFrame([(value,)], "value string").select(message_items("value", width=3).alias("items")).first()["items"]
    assert [item["reason"] for item in items] == ([None] if accepted else ["bad_json"])


def test_an_empty_object_has_no_records(spark):
    assert spark.createDataFrame([("{}",)], "value string").select(message_items("value").alias("items")).first()["items"] == []


def test_split_is_trimmed_of_all_white_space(spark):
    rows = spark.createDataFrame([("train\n",), ("\tTest ",), ("other",)], "split string").select(norm_split("split").alias("s")).collect()
    assert [row["s"] for row in rows] == ["train", "test", None]


def test_stream_reads_a_file_and_a_folder_alike(spark, sf0001, tmp_path):
    table = spark.read.parquet(f"{sf0001}/image_messages.parquet")
    table.repartition(3).write.parquet(str(tmp_path / "image_messages.parquet"))
    ids = lambda folder: sorted(row["msg_id"] for row in jobs.message_stream(spark, folder).collect())
    assert ids(str(tmp_path)) == ids(sf0001) == sorted(row["msg_id"] for row in table.collect())


def test_images_of_one_grey_value_are_left_out(spark, sf0001, tmp_path):
    for name in ("classifier_weights", "cluster_centroids", "model_versions"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    images = spark.read.parquet(f"{sf0001}/labelled_images.parquet")
    planes = F.flatten(F.array(*[F.array_repeat(F.lit(float(v)), 1024) for v in (10, 20, 30)]))
    colour = images.where("label between 0 and 9").limit(1).withColumns({"image_id": F.lit(-5).cast("long"), "split": F.lit("test"), "pixels": planes})
    images.unionByName(colour).write.parquet(str(tmp_path / "labelled_images.parquet"))
    ids = {row["image_id"] for row in evaluation.linear_predict(spark, str(tmp_path)).collect()}
    assert ids and -5 not in ids
    assert evaluation.accuracy(spark, str(tmp_path)).exceptAll(evaluation.accuracy(spark, sf0001)).isEmpty()


def test_horizon_follows_the_rate():
    assert 345 < horizon(0.1) <= 350 and horizon(0.01) > 3600 and horizon(1.0) == 1
