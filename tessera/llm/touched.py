"""Finding the few rows that a result concerns, so that only their texts cross the network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import Steps

#: Bits in one row of a marker, as Spark's bitmaps have them, and bits in a whole marker (16 MB).
_ROW_BITS = 1 << 15
_MOST_BITS = 1 << 27


def split_touched(steps: Steps, rows: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have a partner of equal ``mark`` (long) in ``found``, and those that have none.

    All tasks get a bitmap with the marks in ``found``, of some 64 bits a mark and 16 MB at
    most.  A row whose bit is not set has no partner and can stay where it is; of those
    without a partner, one in 64 goes with the others, and more only past the greatest size.
    """
    bits = min(_MOST_BITS, max(_ROW_BITS, 1 << (64 * found.count()).bit_length()))
    place = F.pmod("mark", F.lit(bits))
    part, bit = F.floor(place / _ROW_BITS), place % _ROW_BITS
    marker = steps.keep(found.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits")))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.col("bits").isNotNull() & (F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1)
    marked = rows.withColumn("part", part).join(F.broadcast(marker), "part", "left").withColumn("is_set", is_set)
    return marked.where("is_set").select(*rows.columns), marked.where("not is_set").select(*rows.columns)
