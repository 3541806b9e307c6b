"""Preparing a text corpus for language-model training, from raw documents to packed sequences.

Each stage takes ``(spark, docs, tables)``: the documents that the stage before it kept
and the folder of the stored tables.  Its result is written and read again as the next
one's input.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, line_dedup, near_dup, packing, quality
from tessera.llm.storage import Steps
from tessera.workspace import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return quality.accepted(docs, spark.read.parquet(table_path(tables, "labels")))


def cut_repeated_runs(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut runs of lines that an earlier document has; leave out documents of nothing else."""
    cut = line_dedup.without_repeated_runs(docs)
    cut = cut.where((F.col("n_lines_removed") == 0) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("n_lines_removed") == 0, F.col("n_chars")).otherwise(length))
    return cut.select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_dup.one_of_each_group(docs, words=5, percent=80)


def leave_out_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(table_path(tables, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the tokens of the remaining documents into sequences of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=2048)


STAGES: list[tuple[str, Stage]] = [
    ("quality", reject_low_quality),
    ("repeated runs", cut_repeated_runs),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", leave_out_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Take ``documents`` through all stages; the result places every remaining piece in a sequence."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    steps = Steps(spark, "corpus")
    for _, stage in STAGES:
        docs = steps.keep(stage(spark, docs, tables))
    return docs
