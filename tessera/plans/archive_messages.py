"""Packing archived images into the message lines that the streams read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.images import IMAGE_WIDTH, norm_split
from tessera.operators.rank import rank_within
from tessera.plans.rows import images, labelled, one_per_id, usable
from tessera.sources import messages as wire
from tessera.sources.tables import IMAGE_MESSAGES
from tessera.workspace import new_run_dir

#: Records in a full message of each channel.
TRAIN_RECORDS, SCORE_RECORDS = 500, 1000
#: Images whose places are sent to every task at most (some 100 MB), so that only finished records are shuffled.
MOST_SENT = 2_000_000


def message_lines(archive: DataFrame, train_records: int = TRAIN_RECORDS, score_records: int = SCORE_RECORDS) -> DataFrame:
    """Usable, labelled images as messages in the columns of ``image_messages``.

    Training images go to the channel ``train`` and test images to ``score``, in order of
    image_id, and only a channel's last message may be short.  ``batch_no`` counts a
    channel's messages from 0.  Copies of an image give one record.
    """
    channel = F.when(norm_split("split") == "train", "train").when(norm_split("split") == "test", "score")
    rows = labelled(usable(archive)).withColumn("channel", channel).where("channel is not null")
    places = rank_within(one_per_id(rows.select("image_id", "channel")), ["channel"], ["image_id"])
    size = F.when(F.col("channel") == "train", train_records).otherwise(score_records)
    place = F.col("rank") - 1
    places = places.select("image_id", "channel", F.floor(place / size).alias("batch_no"), (place % size).cast("int").alias("pos"))

    names = F.array(*[F.lit(f"px{k}") for k in range(IMAGE_WIDTH)], F.lit("label"))
    record = F.to_json(F.map_from_arrays(names, F.concat("pixels", F.array(F.col("label").cast("double")))))
    if places.count() <= MOST_SENT:
        places = F.broadcast(places)
    placed = rows.select("image_id", "channel", record.alias("record")).join(places, ["image_id", "channel"])
    in_order = F.array_sort(F.collect_set(F.struct("pos", "record")))
    lines = placed.groupBy("channel", "batch_no").agg(in_order.alias("records"))
    keyed = F.transform("records", lambda r: F.concat(F.lit('"'), r["pos"].cast("string"), F.lit('":'), r["record"]))
    return lines.select(
        (2 * F.col("batch_no") + (F.col("channel") == "score").cast("long")).alias("msg_id"),
        "channel",
        F.lit("archive").alias("producer"),
        "batch_no",
        F.current_timestamp().alias("sent_at"),
        F.current_timestamp().alias("received_at"),
        F.concat(F.lit("{"), F.array_join(keyed, ","), F.lit("}")).alias("value"),
    )


def archive_to_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the image archive as messages, and return the records that they hold."""
    out = new_run_dir(spark, "archive_messages")
    message_lines(images(spark, tables_dir)).write.parquet(out)
    written = spark.read.schema(IMAGE_MESSAGES).parquet(out)
    records = wire.valid_records(wire.decode_items(written, keep=("channel", "batch_no")))
    return wire.split_label(records).select("channel", "batch_no", "pos", "pixels", "label")
