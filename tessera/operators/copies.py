"""Dropping copies of wide rows without shuffling the rows that have none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits in one of Spark's bitmaps, and bitmaps in a whole marker (16 MB).
_BITS = 1 << 15
_BITMAPS = 1 << 12


def without_copies(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with one row for each value of ``key``, where rows of equal key are copies.

    Repeated keys are found from the key column alone, and all tasks get a bitmap of their
    hashes, of 16 MB at most.  Only rows whose bit is set are shuffled; the others stay where
    they are read.  So the table is read twice, but its wide columns are neither written nor sent.
    """
    place = F.pmod(F.xxhash64(key), F.lit(_BITS * _BITMAPS))
    part, bit = F.floor(place / _BITS), place % _BITS
    repeated = rows.groupBy(key).count().where("count > 1")
    marker = repeated.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.col("_bits").isNotNull() & (F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1)
    marked = rows.withColumn("_part", part).join(F.broadcast(marker), "_part", "left").withColumn("_set", is_set)
    several = marked.where("_set").select(*rows.columns).dropDuplicates([key])
    return marked.where("not _set").select(*rows.columns).unionByName(several)
