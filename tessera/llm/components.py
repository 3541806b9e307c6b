"""Connected components of links, found by rounds of star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import Steps


def _to_least(steps: Steps, links: DataFrame, large: bool) -> DataFrame:
    """One star step over links (``a`` > ``b``): neighbours move to the least one.

    The large star moves each node's larger neighbours, the small star its smaller
    ones.  A node's least neighbour is an aggregate and never a collected list, and it
    is written before the join, so that a node with very many links can be split.
    """
    sides = links if not large else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = steps.keep(sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
    moved = sides.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        up = least.select("a", F.col("least").alias("b"))
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(up)
    return moved.where("a != b").distinct()


def _settled(stars: DataFrame) -> bool:
    """Whether every id has one link, to an id without a smaller neighbour."""
    roles = stars.select(F.col("a").alias("id"), F.lit(1).alias("up")).unionByName(stars.select(F.col("b").alias("id"), F.lit(0).alias("up")))
    return roles.groupBy("id").agg(F.sum("up").alias("up"), F.min("up").alias("least")).where("up > 1 or (up = 1 and least = 0)").isEmpty()


def connected(steps: Steps, links: DataFrame) -> DataFrame:
    """``(id, label)`` for every id in ``links`` (longs ``a``, ``b``): the least id it reaches.

    Links may repeat, point either way or join an id to itself; ids without a link to
    another one get no row.
    """
    stars = steps.keep(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while not _settled(stars):
        large = steps.keep(_to_least(steps, stars, large=True))
        stars = steps.keep(_to_least(steps, large, large=False))
    members = stars.select(F.col("a").alias("id"), F.col("b").alias("label"))
    return members.unionByName(stars.select(F.col("b").alias("id"), F.col("b").alias("label")).distinct())
