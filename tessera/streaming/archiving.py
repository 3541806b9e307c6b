"""Adding the records of a message stream to the image archive, each exactly once.

A message may be sent several times, any time apart, and only its earliest arrival counts.
Which one that is can't be known while messages still arrive, so the stream only lands what
it decodes, and ``enlarge_archive`` settles it from a table with one narrow row for each
message.  Its result follows from the landed messages alone, however the stream was cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.rank import rank_within
from tessera.sources import messages as wire
from tessera.sources.tables import LABELLED_IMAGES, read_table
from tessera.streaming.jobs import AVAILABLE_NOW, Trigger, _batch_path, _for_each_batch, _quarantine, _read_batches, message_source
from tessera.workspace import new_run_dir, table_path

#: Ids set aside for the records of a message.  A record takes at least six characters of a
#: text, and a text holds fewer than 2^31 bytes, so positions stay below.
IDS_PER_MESSAGE = 1 << 29

_BATCH = T.StructField("batch_id", T.LongType())
_ARRIVALS = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("sending", T.StringType()),
        _BATCH,
    ]
)
_RECORDS = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        *[f for f in LABELLED_IMAGES if f.name != "image_id"],
        _BATCH,
    ]
)


def run_landing_of_records(source: DataFrame, out_dir: str, checkpoint: str, trigger: Trigger = AVAILABLE_NOW) -> None:
    """Write ``arrivals``, ``records`` and ``rejects`` tables, one folder for each micro-batch."""
    sent = F.struct("channel", "producer", "batch_no", F.unix_micros("sent_at").alias("sent_at"), F.sha2("value", 256).alias("value"))
    split = F.when(F.col("channel") == "score", "test").otherwise("train")

    def land(batch: DataFrame, batch_id: int) -> None:
        arrivals = batch.select("msg_id", "received_at", F.sha2(F.to_json(sent), 256).alias("sending"))
        arrivals.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/arrivals", batch_id))
        items = wire.decode_items(batch, keep=("msg_id", "channel", "producer", "sent_at", "received_at")).persist()
        try:
            records = wire.split_label(wire.valid_records(items)).select(
                "msg_id",
                "pos",
                F.col("producer").alias("source"),
                split.alias("split"),
                F.col("sent_at").alias("captured_at"),
                F.col("received_at").alias("loaded_at"),
                "label",
                "pixels",
            )
            records.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/records", batch_id))
            _quarantine(wire.rejected(items), f"{out_dir}/rejects", batch_id)
        finally:
            items.unpersist()

    _for_each_batch(source.where("channel in ('train', 'score')"), checkpoint, land, trigger)


def enlarge_archive(archive: DataFrame, landed: str, out_dir: str) -> DataFrame:
    """Write ``archive`` and all landed records to the table ``labelled_images`` in ``out_dir``.

    Records of a message sent again count once.  New ids follow the archive's highest, in order
    of arrival, so messages that arrive later leave them as they are.  Returns the new rows,
    with the message and position that each came from.
    """
    spark = archive.sparkSession
    arrivals = _read_batches(spark, f"{landed}/arrivals", _ARRIVALS)
    earliest = arrivals.groupBy("sending").agg(F.min(F.struct("received_at", "msg_id")).alias("first")).select("first.*")
    numbered = rank_within(earliest.withColumn("all", F.lit(0)), ["all"], ["received_at", "msg_id"])
    highest = archive.agg(F.max("image_id")).first()[0]
    first_id = F.lit(0 if highest is None else highest + 1) + (F.col("rank") - 1) * IDS_PER_MESSAGE
    new = _read_batches(spark, f"{landed}/records", _RECORDS).join(numbered.select("msg_id", first_id.alias("first_id")), "msg_id")
    new = new.withColumn("image_id", F.col("first_id") + F.col("pos")).select("msg_id", "pos", *LABELLED_IMAGES.fieldNames())
    new.write.parquet(f"{out_dir}/added")
    new = spark.read.schema(new.schema).parquet(f"{out_dir}/added")
    archive.unionByName(new.drop("msg_id", "pos")).write.parquet(table_path(out_dir, "labelled_images"))
    return new


def archive_stream_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The image archive enlarged by every record of the message stream; returns the added rows."""
    run = new_run_dir(spark, "archive_stream")
    run_landing_of_records(message_source(spark, tables_dir), f"{run}/landed", f"{run}/checkpoint")
    return enlarge_archive(read_table(spark, tables_dir, "labelled_images"), f"{run}/landed", f"{run}/tables")
