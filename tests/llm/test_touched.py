"""Splitting rows by a marker of the keys that a result concerns."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.llm.storage import Steps
from tessera.llm.touched import split_touched


def test_every_row_with_a_partner_is_touched(spark):
    rows = spark.range(40_000).select("id", F.xxhash64("id").alias("mark"))
    found = rows.where("id % 100 = 7").select("mark")
    touched, others = split_touched(Steps(spark, "test"), rows, found)
    ids = {r["id"] for r in touched.collect()}
    assert ids >= set(range(7, 40_000, 100)) and len(ids) < 400 + 40_000 / 32
    assert others.columns == rows.columns and sorted([*ids, *(r["id"] for r in others.collect())]) == list(range(40_000))


def test_nothing_found_touches_no_row(spark):
    rows = spark.range(10).select("id", F.xxhash64("id").alias("mark"))
    touched, others = split_touched(Steps(spark, "test"), rows, rows.where("id < 0"))
    assert touched.count() == 0 and others.count() == 10
